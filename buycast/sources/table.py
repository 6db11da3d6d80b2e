"""Versioned Parquet tables with atomic commits.

Spark's overwrite deletes the old files before the new ones are complete. Here every write goes to
a new folder, ``<path>/_versions/version=<n>``, and is committed once its manifest exists. A failed
write leaves an uncommitted folder that readers ignore, and the previous version stays intact.
Nothing is deleted, and each path supports one writer at a time. Spark's file listing skips
``_versions``, so a plain Parquet read of the path fails rather than mixing old rows with new ones.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number, xxhash64
from pyspark.sql.types import StructType

from buycast.errors import SettingsMismatchError
from buycast.sources.files import FileSystemClient, fingerprint
from buycast.sources.scratch import materialize

MAX_LAYERS = 16
_UNPARTITIONED_KEY = ""


def _to_manifest_value(value: Any) -> Any:
    """Round-trip ``value`` through manifest JSON: dates become strings, tuples become lists."""
    return json.loads(json.dumps(value, default=str))


class VersionStore:
    """Manages the version folders and manifests under a table path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self.root = f"{self.path}/_versions"
        self.files = FileSystemClient(spark, self.path)
        self._published = 0

    def folder(self, version: int) -> str:
        return f"{self.root}/version={version}"

    def numbers(self) -> list[int]:
        name_parts = (name.partition("=") for name in self.files.names(self.root))
        return sorted(
            int(number) for prefix, _, number in name_parts if prefix == "version"
        )

    def next_number(self) -> int:
        """Return the next version number, skipping the listing if this store wrote the latest."""
        if self._published and not self.files.exists(self.folder(self._published + 1)):
            return self._published + 1
        return max(self.numbers(), default=0) + 1

    def publish(self, version: int, **manifest: Any) -> None:
        manifest_json = json.dumps({"version": version, **manifest}, default=str)
        self.files.create_text(self._manifest_path(version), manifest_json)
        self._published = version

    def latest(self) -> dict[str, Any] | None:
        """Return the manifest of the latest committed version, if any."""
        for path in map(self._manifest_path, reversed(range(1, self.next_number()))):
            if self.files.exists(path):
                return json.loads(self.files.read_text(path))
        return None

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder(version)}/_manifest.json"


class VersionedTable:
    """A table whose manifest maps each partition to the versions (layers) containing its rows.

    Every write accepts metadata as ``notes``, such as the last delivery processed. It is committed
    atomically with the rows, so a job's recorded progress is always consistent with its data.

    Args:
        partition_by: A date or integer column to partition the files by.
        key: Primary key columns. A row appended later replaces one with the same key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        key: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._versions = VersionStore(spark, path)
        self._partition_by = partition_by
        self._key = key

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def notes(self) -> dict[str, Any]:
        return (self._versions.latest() or {}).get("notes", {})

    def require_notes(self, **expected: Any) -> None:
        """Raise ``SettingsMismatchError`` if a stored note differs from its expected value."""
        path = self._versions.path
        stored_notes = self.notes()
        for name, value in _to_manifest_value(expected).items():
            if stored_notes.get(name, value) != value:
                raise SettingsMismatchError(
                    f"{path} is for another {name}: {stored_notes[name]}"
                )

    def layers(self) -> dict[str, list[int]]:
        """Map each partition value, as a string, to the versions containing its rows."""
        return (self._versions.latest() or {}).get("layers", {})

    def unused_folders(self) -> list[str]:
        """Return older, unreferenced version folders, which a retention job may remove."""
        manifest = self._versions.latest() or {"version": 0, "layers": {}}
        referenced = {
            version for versions in manifest["layers"].values() for version in versions
        }
        older_versions = (
            n for n in self._versions.numbers() if n < manifest["version"]
        )
        return [self._versions.folder(n) for n in older_versions if n not in referenced]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        manifest = self._versions.latest()
        if manifest is None:
            raise FileNotFoundError(f"no complete table at {self._versions.path}")
        layers = manifest["layers"]
        if partitions is not None:
            layers = {value: layers.get(value, []) for value in map(str, partitions)}
        column = manifest["partition_by"]
        folders = [
            self._versions.folder(version) + (f"/{column}={value}" if column else "")
            for value, versions in layers.items()
            for version in versions
        ]
        schema = StructType.fromJson(manifest["schema"])
        reader = self._spark.read.schema(schema).option("basePath", self._versions.root)
        df = reader.parquet(*folders)
        if manifest["key"] and any(len(versions) > 1 for versions in layers.values()):
            dedup_window = Window.partitionBy(*manifest["key"]).orderBy(desc("version"))
            df = df.withColumn("_age", row_number().over(dedup_window)).filter(
                "_age = 1"
            )
        return df.select(*schema.names)

    def holds(self, **notes: Any) -> bool:
        """Return whether the table exists and was committed with exactly these notes."""
        return self.exists() and self.notes() == _to_manifest_value(notes)

    def ensure(self, build: Callable[[], DataFrame], **notes: Any) -> DataFrame:
        """Read the table, first writing ``build()`` if the table is missing or its notes differ."""
        if not self.holds(**notes):
            self.replace(build(), **notes)
        return self.read()

    def create(self, schema: StructType, **notes: Any) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(self._versions.next_number(), schema, layers={}, notes=notes)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        self._write(rows, notes, lambda new_layers: new_layers)

    def replace_partitions(
        self, rows: DataFrame, values: Iterable[object], **notes: Any
    ) -> None:
        """Overwrite the partitions in ``values`` or ``rows``, emptying those with no new rows."""
        base_layers = self.layers() | {str(value): [] for value in values}
        self._write(rows, notes, lambda new_layers: base_layers | new_layers)

    def append(
        self,
        rows: DataFrame,
        compact: Callable[[DataFrame], DataFrame] | None = None,
        **notes: Any,
    ) -> None:
        """Append rows as a new layer. ``compact`` rewrites partitions exceeding ``MAX_LAYERS``."""
        old = self.layers()
        self._write(
            rows, notes, lambda new: old | {p: old.get(p, []) + new[p] for p in new}
        )
        to_compact = [
            value for value, layers in self.layers().items() if len(layers) > MAX_LAYERS
        ]
        if compact and to_compact:
            self.replace_partitions(compact(self.read(to_compact)), to_compact, **notes)

    def upsert(self, rows: DataFrame, **notes: Any) -> None:
        """Idempotently insert or replace rows by key, writing only the given rows."""
        if not self._key:
            raise ValueError("only a table with a key can take upserts")
        self.append(rows, compact=lambda df: df, **notes)

    def _write(
        self,
        rows: DataFrame,
        notes: dict[str, Any],
        merge_layers: Callable[[dict], dict],
    ) -> None:
        version = self._versions.next_number()
        folder = self._versions.folder(version)
        if self._partition_by:
            repartitioned_df = _repartition_for_write(rows, self._partition_by)
            repartitioned_df.write.partitionBy(self._partition_by).parquet(folder)
            name_parts = (
                name.partition("=") for name in self._versions.files.names(folder)
            )
            values = [
                value for column, _, value in name_parts if column == self._partition_by
            ]
        else:
            rows.write.parquet(folder)
            values = [_UNPARTITIONED_KEY]
        layers = merge_layers({value: [version] for value in values})
        self._publish(version, rows.schema, layers=layers, notes=notes)

    def _publish(self, version: int, schema: StructType, **state: Any) -> None:
        layout = {"partition_by": self._partition_by, "key": self._key}
        self._versions.publish(version, schema=schema.jsonValue(), **layout, **state)


def _repartition_for_write(rows: DataFrame, column: str) -> DataFrame:
    """Repartition so small partitions produce one file each and large ones span several tasks."""
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return rows.hint("rebalance", column)
    # The rebalance hint requires AQE, which is disabled in stateful streaming micro-batches.
    return materialize(rows).repartitionByRange(column, xxhash64(*rows.columns))


def pin_settings(spark: SparkSession, job_folder: str, **settings: Any) -> None:
    """Save a job's settings on its first run; raise ``SettingsMismatchError`` if they change."""
    settings_table = VersionedTable(spark, f"{job_folder}/settings")
    settings_table.create(StructType(), **settings)
    settings_table.require_notes(**settings)


def read_table_or_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read ``path`` as a ``VersionedTable`` if it has versions, otherwise as plain Parquet."""
    if VersionStore(spark, path).numbers():
        return VersionedTable(spark, path).read()
    return spark.read.parquet(path)


def fingerprint_stored_data(spark: SparkSession, path: str) -> str:
    """Return a digest that changes whenever ``read_table_or_parquet`` may return different rows."""
    store = VersionStore(spark, path)
    if manifest := store.latest():
        return f"{manifest['version']}-{fingerprint(spark, f'{store.root}/*')}"
    return fingerprint(spark, path)
