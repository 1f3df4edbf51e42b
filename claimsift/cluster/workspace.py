"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from claimsift.cluster import files
from claimsift.cluster.settings import default_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Upstream shuffle files can be cleaned up once a table is written. Small Arrow batches bound the
# memory that each Python worker uses on top of the executor heap.
_WRITE_DEFAULTS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="claimsift-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def make_unique_path(folder: str, prefix: str) -> str:
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active scratch directory, or else the checkpoint directory."""
    return make_unique_path(_scratch_dir.get() or get_checkpoint_dir(spark), prefix)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Place this thread's new workspace paths in a temporary directory that is deleted on exit."""
    with files.temporary_folder(spark, get_checkpoint_dir(spark)) as folder:
        token = _scratch_dir.set(folder)
        try:
            yield
        finally:
            _scratch_dir.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that executor loss never forces a recompute."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_at(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back."""
    with default_settings(rows.sparkSession, _WRITE_DEFAULTS):
        rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a new Parquet directory in the shared workspace and read it back.

    This truncates the lineage like a checkpoint, but also gives downstream steps column pruning and
    cheap row counts.
    """
    return materialize_at(rows, new_workspace_path(rows.sparkSession, prefix))
