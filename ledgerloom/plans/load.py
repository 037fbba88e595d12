"""Load landed statements into bronze. Each load fully overwrites the bank's table."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ledgerloom.banks import BANKS, CSV_BANKS, ITAU, Bank
from ledgerloom.models.bronze import is_filtered_record
from ledgerloom.models.tables import BRONZE, QUARANTINE
from ledgerloom.operators.frames import union_all
from ledgerloom.session import run_in_parallel
from ledgerloom.sources import statements, workbooks
from ledgerloom.sources.tables import union_raw_tables
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def load_csv(
    warehouse: Warehouse, files_df: DataFrame, bank: Bank, run_time: datetime
) -> DataFrame:
    """Load a bank's CSV statements, quarantine malformed lines and return the bronze table."""
    lines_df = materialize(statements.parse_statement_lines(files_df, bank))
    records_df = statements.extract_statement_records(lines_df, bank, run_time)
    return _overwrite_bank_tables(
        warehouse, bank, records_df, statements.get_malformed_lines(lines_df)
    )


def load_workbooks(
    warehouse: Warehouse, workbooks_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Convert and load Itaú workbooks, quarantine unreadable ones and return the bronze table."""
    records_df = workbooks.extract_workbook_records(
        workbooks.convert(workbooks_df), run_time
    )
    return _overwrite_bank_tables(
        warehouse, ITAU, records_df, workbooks.find_unreadable_workbooks(workbooks_df)
    )


def load_all(
    warehouse: Warehouse,
    files_df: DataFrame,
    workbooks_df: DataFrame,
    run_time: datetime,
) -> None:
    """Load the statements of all banks in parallel."""

    def load_bank(bank: Bank) -> DataFrame:
        if bank in CSV_BANKS:
            return load_csv(warehouse, files_df, bank, run_time)
        return load_workbooks(warehouse, workbooks_df, run_time)

    run_in_parallel(warehouse.spark, load_bank, BANKS)


def find_unloadable_files(files_df: DataFrame, workbooks_df: DataFrame) -> DataFrame:
    """Return one row per file and defect, with the affected line count and first line for CSVs."""
    malformed_df = union_all(
        statements.get_malformed_lines(statements.parse_statement_lines(files_df, bank))
        for bank in CSV_BANKS
    )
    csv_defects_df = malformed_df.groupBy(
        "file_id", "holder_id", "file_path", "defect"
    ).agg(count("*").alias("lines"), F.min("line_no").alias("first_line_no"))
    return union_all(
        [csv_defects_df, workbooks.find_unreadable_workbooks(workbooks_df)]
    )


def read_bronze(warehouse: Warehouse) -> DataFrame:
    """Read the three bronze tables and union them into one raw DataFrame."""
    return union_raw_tables(
        {bank: warehouse.read(table) for bank, table in BRONZE.items()}
    )


def _overwrite_bank_tables(
    warehouse: Warehouse, bank: Bank, records_df: DataFrame, invalid_df: DataFrame
) -> DataFrame:
    valid_df = records_df.filter(~is_filtered_record(bank))
    bronze_df, quarantine_df = warehouse.replace_all(
        {BRONZE[bank]: valid_df, QUARANTINE[bank]: invalid_df}
    )
    if quarantined_count := quarantine_df.count():
        logger.warning(
            "%d entries could not be loaded; see %s",
            quarantined_count,
            QUARANTINE[bank],
        )
    return bronze_df
