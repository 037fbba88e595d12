"""Store intermediate results in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.storage.files import PARQUET_COMPRESSION_OPTIONS, TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[tuple[SparkSession, TemporaryFolder] | None] = ContextVar(
    "scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the checkpoint directory."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def create_temp_dir(spark: SparkSession) -> str:
    """Create a temporary folder under the checkpoint directory, deleted on application exit."""
    return TemporaryFolder(spark, _get_scratch_root(spark)).path


def materialize(df: DataFrame, dense: bool = False) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, so it is computed only once.

    Unlike a cache, the copy survives executor loss, truncates the lineage, and gives downstream
    steps column pruning and accurate size statistics. It lasts until the enclosing
    ``scratch_scope`` or the application exits. ``dense`` enables Zstandard compression, which
    saves space but is slightly slower.
    """
    spark = df.sparkSession
    read_session, folder = _scratch_scope.get() or (
        spark,
        TemporaryFolder(spark, _get_scratch_root(spark)),
    )
    path = f"{folder.path}/{uuid4().hex}"
    df.write.options(**(PARQUET_COMPRESSION_OPTIONS if dense else {})).parquet(path)
    return read_session.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this scope on exit, so streaming queries do not accumulate it.

    Materialized data is read back through ``spark``. A micro-batch belongs to the stream's own
    session, where adaptive query execution may be disabled; its materialized copy is planned like
    any batch job.
    """
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    token = _scratch_scope.set((spark, folder))
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.remove()


def _get_scratch_root(spark: SparkSession) -> str:
    return f"{get_checkpoint_dir(spark).rstrip('/')}/ledgerloom"
