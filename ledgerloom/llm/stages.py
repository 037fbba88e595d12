"""Checkpoint corpus pipeline stages so that an interrupted run can resume."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from ledgerloom.operators.frames import union_all
from ledgerloom.storage import files


def files_digest(*tables: DataFrame) -> str:
    """Hash the tables' file paths, sizes and modification times without reading data columns."""
    file_hash = xxhash64(
        *(f"_metadata.file_{n}" for n in ("path", "size", "modification_time"))
    )
    hashes = union_all(
        df.select(file_hash.cast("decimal(38,0)").alias("file")) for df in tables
    )
    return hashes.agg(F.hex(xxhash64(F.sum("file")))).first()[0]


def load_or_compute(
    spark: SparkSession, stage_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the committed result from ``stage_dir``, computing and writing it first if none exists.

    Each attempt writes to its own subdirectory, so partial output is neither read nor deleted.
    """
    for attempt in files.children(spark, stage_dir):
        if files.is_committed(spark, f"{stage_dir}/{attempt}"):
            return spark.read.parquet(f"{stage_dir}/{attempt}")
    path = f"{stage_dir}/attempt-{uuid4().hex}"
    compute().write.parquet(path)
    files.mark_committed(spark, path)
    return spark.read.parquet(path)
