"""Streaming file sources for input tables and landing folders."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ledgerloom.banks import BANKS, Bank
from ledgerloom.sources.landing import read_statement_folder
from ledgerloom.sources.tables import SCHEMAS, has_table, union_raw_tables

# Cap the micro-batch size so little work is lost if the query stops while processing a backlog.
_BATCH_BYTES_PER_CORE = 512 * 2**20


def stream_raw(
    spark: SparkSession,
    folder: str,
    banks: Iterable[Bank] = BANKS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the union of the banks' raw tables."""
    return union_raw_tables(
        {
            bank: _stream_table(spark, folder, bank.table, files_per_batch)
            for bank in banks
        }
    )


def stream_statement_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``statement_files`` table if it exists, otherwise the folder's landed CSV files.

    Each landed file path is read only once, so a corrected statement needs a new file name.
    """
    if has_table(spark, folder, "statement_files"):
        return _stream_table(spark, folder, "statement_files", files_per_batch)
    return read_statement_folder(_create_stream_reader(spark, files_per_batch), folder)


def _stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None
) -> DataFrame:
    # Use a glob so the table can be a single file; a plain path must be a directory.
    glob_pattern = f"{folder}/{{{name}.parquet}}"
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[name])
        .parquet(glob_pattern)
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # Files copied in with an old modification time must not be skipped as already processed.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    num_cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", num_cores * _BATCH_BYTES_PER_CORE)
