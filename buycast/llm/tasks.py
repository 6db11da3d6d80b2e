"""Helpers for running this package's NumPy code in Spark tasks on size-bounded Arrow batches."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from buycast.sources.files import FileSystemClient
from buycast.sources.scratch import new_scratch_path

Columns = Sequence[Sequence | np.ndarray | pa.Array]

SLICE_BYTES = 4 * 1024 * 1024
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Distribute this library to the executors and limit the size of Arrow batches sent to Python.

    Spark's default batches hold up to 64 MB, and each task keeps several copies off-heap.
    A batch size already configured on the session is left unchanged.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, SLICE_BYTES)
    _distribute_library(spark)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to current and future executors, once per application."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).resolve().parents[1]
    # If the library was imported from an archive, it was already shipped with the job.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        fs = FileSystemClient(spark, path)
        fs.create_bytes(path, buffer.getvalue())
        spark.sparkContext.addPyFile(fs.uri(path))
    _contexts_with_library.add(spark.sparkContext)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns in ``schema`` order."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield _to_record_batch(columns, arrow_schema)
        # Python workers are reused, and Arrow would otherwise retain this task's peak memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func`` to batch slices that each hold a few megabytes of the ``sized_by`` column."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, sized_by)), schema
    )


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single table. The caller must bound the group size."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(*group_cols).applyInArrow(process_group, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], sized_by: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices, each ending with the row where ``sized_by`` reaches ``max_bytes``."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[sized_by]).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(end_offsets):
            stop = 1 + int(
                np.searchsorted(
                    end_offsets, max_bytes + (end_offsets[start - 1] if start else 0)
                )
            )
            yield batch.slice(start, stop - start)
            start = stop


def to_utf8_bytes(column: pa.Array) -> list[bytes]:
    """Return a string column's values as raw bytes, without decoding them."""
    return column.cast(pa.large_binary()).to_pylist()


def rows_to_columns(rows: Iterable[Sequence]) -> Columns:
    """Transpose rows into the columnar layout that the ``map_*`` functions expect."""
    return list(zip(*rows, strict=True))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(columns) or [[] for _ in schema], schema=schema)
