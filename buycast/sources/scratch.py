"""Checkpoints and intermediate results, kept in shared storage to survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from buycast.session import is_local
from buycast.sources.files import fingerprint

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"
WORKSPACE_CONF_KEY = "spark.buycast.workspace"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a local session, whose tasks all see one disk, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_CONF_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF_KEY} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="buycast-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, name: str, *input_paths: str) -> str:
    """Return a recurring job's output directory, a workspace path that is stable across runs.

    The workspace is set by ``spark.buycast.workspace``; without one, each run gets a new directory.
    A job that resumes from existing output passes its ``input_paths``, so that it restarts in a new
    directory when the files under those paths change.
    """
    workspace = spark.conf.get(WORKSPACE_CONF_KEY, None)
    if not workspace:
        return new_scratch_path(spark, name)
    return f"{workspace}/{name}" + (
        f"-{fingerprint(spark, *input_paths)}" if input_paths else ""
    )


def reusable_folder(spark: SparkSession, name: str) -> str:
    """Return the directory for shared stages, which track their inputs and rebuild when they change.

    It is in the workspace or, if none is set, under this application's ID in the shared directory.
    """
    app_dir = f"{get_shared_dir(spark)}/{spark.sparkContext.applicationId}"
    return f"{spark.conf.get(WORKSPACE_CONF_KEY, app_dir)}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so it can be reused without recomputation."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
