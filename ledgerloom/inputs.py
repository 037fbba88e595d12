"""Readers that load a job's inputs from its input folder.

The folder holds input tables, landed files or a warehouse. A layer that is persisted there is read
directly. Any other is computed from its upstream layer, and only as far as the job requires.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from ledgerloom.banks import BANKS, Bank, bank_by_code
from ledgerloom.models import gold, silver
from ledgerloom.models.canonical import canonicalize
from ledgerloom.models.tables import BRONZE, MONTHLY, SILVER
from ledgerloom.sources import tables
from ledgerloom.sources.excel import read_workbook_folder
from ledgerloom.sources.landing import read_landed_files, read_statement_folder
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse, build_month_filter


def read_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``statement_files`` table, falling back to the CSV files landed in the folder."""
    if tables.has_table(spark, folder, "statement_files"):
        return tables.read_table(spark, folder, "statement_files")
    _require_landed_files(spark, folder)
    return read_statement_folder(spark.read, folder)


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``itau_workbooks`` table, falling back to the workbooks landed in the folder."""
    if tables.has_table(spark, folder, "itau_workbooks"):
        return tables.read_table(spark, folder, "itau_workbooks")
    _require_landed_files(spark, folder)
    return read_workbook_folder(spark, folder)


def read_landed(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the results of ``read_statement_files`` and ``read_workbooks``."""
    return read_statement_files(spark, folder), read_workbooks(spark, folder)


def read_conversion_log(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read the ``conversion_log`` table, or return ``None`` if it does not exist."""
    if tables.has_table(spark, folder, "conversion_log"):
        return tables.read_table(spark, folder, "conversion_log")
    return None


def read_raw_tables(
    spark: SparkSession, folder: str, banks: Iterable[Bank] = BANKS
) -> dict[Bank, DataFrame]:
    """Read each bank's raw table, falling back to its bronze table in the warehouse."""
    return {
        bank: (
            tables.read_table(spark, folder, bank.table)
            if tables.has_table(spark, folder, bank.table)
            else Warehouse(spark, folder).read(BRONZE[bank])
        )
        for bank in banks
    }


def require_raw_tables(spark: SparkSession, folder: str) -> None:
    """Fail fast if a bank's table, or one of its columns, is missing."""
    for bank, raw_df in read_raw_tables(spark, folder).items():
        if tables.has_table(spark, folder, bank.table):
            raw_df = spark.read.parquet(tables.table_path(folder, bank.table))
        tables.require_columns(bank.table, raw_df)


def read_raw(spark: SparkSession, folder: str, bank: str | None = None) -> DataFrame:
    """Read the unified raw rows for one bank or all banks."""
    banks = BANKS if bank is None else [bank_by_code(bank)]
    return tables.union_raw_tables(read_raw_tables(spark, folder, banks))


def read_account_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the unified raw rows of statements that include ``account_no`` and ``line_no``."""
    bank_tables = tables.ACCOUNT_LINES.items()
    lines_by_bank = {
        bank: tables.read_table(spark, folder, name) for bank, name in bank_tables
    }
    return tables.union_raw_tables(lines_by_bank, "account_no", "line_no")


def read_canonical(
    spark: SparkSession, folder: str, bank: str | None = None
) -> DataFrame:
    """Read the typed rows for one bank or all banks, including duplicates."""
    return canonicalize(read_raw(spark, folder, bank))


def read_movements(
    spark: SparkSession,
    folder: str,
    bank: str | None = None,
    only: Column | str = "true",
) -> DataFrame:
    """Read silver rows without ``movement_type``, skipping matching and other banks' tables.

    ``only`` filters before deduplication, so it must match all duplicates of a row or none.
    """
    warehouse = Warehouse(spark, folder)
    if warehouse.exists(SILVER):
        silver_df = silver.filter_movements(warehouse.read(SILVER), bank)
        return silver_df.filter(only).drop("movement_type", *silver.OPTIONAL_COLUMNS)
    canonical_df = read_canonical(spark, folder, bank).filter(only)
    return silver.deduplicate_movements(canonical_df.drop(*silver.OPTIONAL_COLUMNS))


def read_silver(
    spark: SparkSession,
    folder: str,
    without: Sequence[str] = silver.OPTIONAL_COLUMNS,
    month: str | None = None,
) -> DataFrame:
    """Read silver rows for one month or all months, by default with only the report columns."""
    warehouse = Warehouse(spark, folder)
    if warehouse.exists(SILVER):
        silver_df = warehouse.read(SILVER, months=build_month_filter(month)).drop(
            *without
        )
    else:
        silver_df = silver.build_silver(read_raw(spark, folder), without)
    return silver.filter_movements(silver_df, month=month)


def read_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly cash flow per holder and bank."""
    warehouse = Warehouse(spark, folder)
    if warehouse.exists(MONTHLY):
        return warehouse.read(MONTHLY)
    return gold.monthly_cashflow(read_silver(spark, folder, silver.DETAIL_COLUMNS))


def read_monthly_total(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly cash flow per holder."""
    return gold.monthly_total(read_monthly(spark, folder))


def read_reusable_silver(
    spark: SparkSession, folder: str, *extra_columns: str
) -> DataFrame:
    """Return the movement key, type and ``extra_columns`` from ``read_silver`` for cheap reuse."""
    return _materialize_unless_stored(
        read_silver(spark, folder), folder, "movement_type", *extra_columns
    )


def read_reusable_movements(spark: SparkSession, folder: str, bank: str) -> DataFrame:
    """Return the movement key and description from ``read_movements`` for cheap reuse."""
    return _materialize_unless_stored(
        read_movements(spark, folder, bank), folder, "description"
    )


def read_reusable_movement_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key columns of every movement for cheap reuse."""
    return _materialize_unless_stored(read_movements(spark, folder), folder)


def _materialize_unless_stored(
    movements: DataFrame, folder: str, *extra_columns: str
) -> DataFrame:
    selected_df = movements.select(*silver.MOVEMENT_KEY, *extra_columns)
    is_stored = Warehouse(selected_df.sparkSession, folder).exists(SILVER)
    return selected_df if is_stored else materialize(selected_df, dense=True)


def _require_landed_files(spark: SparkSession, folder: str) -> None:
    # Loading from the wrong folder would overwrite bronze with empty tables.
    if read_landed_files(spark.read, folder, "*").isEmpty():
        raise tables.MissingInputError(
            f"no input tables and no landed files in {folder}"
        )
