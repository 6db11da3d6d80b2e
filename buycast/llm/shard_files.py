"""Binary shard files that Spark tasks write and read directly.

Each task attempt writes uniquely named files and returns the names as rows. Spark commits those
rows as the manifest, so files from failed or duplicate attempts are never listed or read.
"""

import posixpath
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from buycast.sources.files import FileSystemClient

MANIFEST = "manifest"
MAX_READ_TASKS = 100_000


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Check that ``folder`` has no manifest yet and return the URI tasks should write to."""
    fs_client = FileSystemClient(spark, folder)
    if fs_client.exists(f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds a set of files")
    return fs_client.uri(folder).rstrip("/")


def new_shard_name(suffix: str) -> str:
    return f"shard-{uuid.uuid4().hex}{suffix}"


def commit_shards(manifest: DataFrame, folder: str) -> None:
    """Write ``manifest`` to commit the shards listed in its ``name`` column."""
    manifest.hint("rebalance").write.parquet(f"{folder}/{MANIFEST}")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per committed shard, with its URI in ``path``."""
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}")
    root = FileSystemClient(spark, folder).uri(folder).rstrip("/")
    return manifest.withColumn("path", concat(lit(f"{root}/"), "name"))


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a list of large files into as many partitions, up to ``MAX_READ_TASKS``."""
    return files.repartition(min(max(files.count(), 1), MAX_READ_TASKS))


def create(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop and Arrow use different URI schemes for S3.
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
