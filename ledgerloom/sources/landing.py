"""Read landed files, match them to banks and add lineage columns to their records."""

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    col,
    lit,
    make_valid_utf8,
    regexp_extract,
    timestamp_add,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from ledgerloom.banks import Bank
from ledgerloom.functions.dates import timestamp_ntz_literal

Reader = DataFrameReader | DataStreamReader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# A landing folder has one subfolder per holder: <holder_id>/data/<bank>/...
_HOLDER_AND_PATH_PATTERN = r"(?s).*/([0-9]+)/(data/.*)"


def is_in_folder(folder: str, extension: str) -> Column:
    """Check whether ``file_path`` is directly in the folder and has exactly this extension."""
    return col("file_path").rlike(rf"\A{re.escape(folder)}/[^/]+\.{extension}\z")


def is_statement_of(bank: Bank) -> Column:
    """Check whether ``file_path`` is one of the bank's CSV statements."""
    return is_in_folder(bank.landing_folder, "csv")


def with_lineage(records: DataFrame, bank: Bank, run_time: datetime) -> DataFrame:
    """Add lineage columns and project the extracted records to the bank's bronze schema."""
    return records.select(
        "file_id",
        "line_no",
        "holder_id",
        *bank.columns,
        col("file_path").alias("_sdc_filename"),
        lit(bank.table).alias("_sdc_stream"),
        timestamp_ntz_literal(run_time).alias("_sdc_batched_at"),
    )


def read_landed_files(reader: Reader, folder: str, glob_pattern: str) -> DataFrame:
    """Recursively read matching files in the holders' folders as binary, one row per file.

    ``file_id`` is a hash of the holder and the path, so it is stable across runs.
    """
    files = reader.schema(_BINARY_FILE_SCHEMA).load(
        folder,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=glob_pattern,
    )
    holder_id = regexp_extract("path", _HOLDER_AND_PATH_PATTERN, 1).try_cast("bigint")
    file_path = regexp_extract("path", _HOLDER_AND_PATH_PATTERN, 2)
    modified_at_utc = timestamp_add(
        "MICROSECOND",
        unix_micros("modificationTime"),
        timestamp_ntz_literal(datetime(1970, 1, 1)),
    )
    return files.filter(holder_id.isNotNull()).select(
        xxhash64(holder_id, file_path).alias("file_id"),
        holder_id.alias("holder_id"),
        file_path.alias("file_path"),
        modified_at_utc.alias("modified_at"),
        "content",
    )


def read_statement_folder(reader: Reader, folder: str) -> DataFrame:
    """Read the CSV files in a landing folder into the ``statement_files`` schema."""
    text = make_valid_utf8(col("content").cast("string"))
    return read_landed_files(reader, folder, "*.csv").withColumn("content", text)
