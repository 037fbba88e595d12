"""Streaming ingestion of CSV statements into the bronze layer."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from ledgerloom.banks import CSV_BANKS, Bank
from ledgerloom.functions.dates import utc_now
from ledgerloom.models.bronze import is_filtered_record
from ledgerloom.models.tables import BRONZE, QUARANTINE, RECEIPTS
from ledgerloom.operators.frames import union_all
from ledgerloom.session import run_in_parallel
from ledgerloom.sources.landing import is_statement_of
from ledgerloom.sources.statements import (
    get_malformed_lines,
    parse_statement_lines,
    extract_statement_records,
)
from ledgerloom.storage.scratch import materialize, scratch_scope
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.streaming.runner import run_batches


def ingest_files(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> DataFrame:
    """Append each incoming file's records to bronze and quarantine its malformed lines.

    A file's receipt is written last, so a file with a receipt is fully loaded.
    """

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        with scratch_scope(warehouse.spark):
            ingest_bank = partial(
                _ingest_bank_files, warehouse, materialize(batch), batch_name
            )
            receipt_dfs = run_in_parallel(warehouse.spark, ingest_bank, CSV_BANKS)
            warehouse.apply(RECEIPTS, union_all(receipt_dfs), batch_name)

    additional_tables = [
        layer[bank] for layer in (BRONZE, QUARANTINE) for bank in CSV_BANKS
    ]
    return run_batches(
        warehouse, RECEIPTS, files, process_batch, every, additional_tables
    )


def _ingest_bank_files(
    warehouse: Warehouse, files: DataFrame, batch: str, bank: Bank
) -> DataFrame:
    """Ingest one bank's files and return a receipt with row counts for each file."""
    lines_df = materialize(parse_statement_lines(files, bank))
    is_malformed = col("defect").isNotNull()
    is_filtered = is_filtered_record(bank)
    warehouse.apply(
        BRONZE[bank],
        extract_statement_records(lines_df, bank, utc_now()).filter(~is_filtered),
        batch,
    )
    warehouse.apply(QUARANTINE[bank], get_malformed_lines(lines_df), batch)
    counts_df = lines_df.groupBy("file_id").agg(
        count_if(~is_malformed & ~is_filtered).alias("loaded_rows"),
        count_if(is_malformed).alias("quarantined_lines"),
        count_if(~is_malformed & is_filtered).alias("filtered_rows"),
    )
    return (
        files.filter(is_statement_of(bank))
        .select("file_id", "holder_id", "file_path", lit(bank.code).alias("bank_code"))
        .join(counts_df, "file_id", "left")
        .fillna(0)
    )
