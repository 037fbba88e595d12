"""Entry points for data quality checks and audits on a warehouse or a directory of raw tables.

Queries that inspect stored layers do not modify them. They read bronze from ``data_dir``, and the
other layers from ``warehouse_dir``, from ``data_dir`` if it is a warehouse, or from the session's
default warehouse. Temporary layers are built only if no warehouse exists.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.banks import ITAU
from ledgerloom.functions.amounts import cast_decimals_to_double
from ledgerloom.inputs import (
    read_account_lines,
    read_canonical,
    read_movements,
    read_raw,
    read_raw_tables,
    read_silver,
    read_reusable_silver,
)
from ledgerloom.models import balances, tables
from ledgerloom.models.silver import DETAIL_COLUMNS, build_silver
from ledgerloom.plans import validate
from ledgerloom.plans.build import MODELS, open_or_build
from ledgerloom.quality import (
    checks,
    profiling,
    reconcile,
    row_loss,
    sampling,
    statements,
)
from ledgerloom.quality.balances import reconcile_cashflow, check_continuity
from ledgerloom.storage.warehouse import Warehouse, build_month_filter

logger = logging.getLogger(__name__)


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct amount string per bank with its parsed value, or null if unparseable."""
    return cast_decimals_to_double(
        profiling.profile_amount_parsing(read_raw(spark, data_dir))
    )


def parse_mixed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string with its parsed date, or null if unparseable."""
    return profiling.profile_date_parsing(read_raw(spark, data_dir))


def amount_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit amount strings for values that the standard parser rejects or likely misparses."""
    return profiling.profile_amount_formats(read_raw(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw business column to detect missing fields and format changes."""
    return profiling.profile_columns(read_raw_tables(spark, data_dir))


def row_loss_by_cause(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw rows excluded from silver and count them by cause."""
    raw_df = read_raw(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    rejected_df = warehouse.replace(
        tables.REJECTED_ROWS, row_loss.rejected_rows(raw_df)
    )
    return row_loss.count_loss_by_cause(raw_df, rejected_df)


def statement_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the movements in each ingested Itaú statement against its change in balance."""
    return cast_decimals_to_double(
        statements.check_balances(read_raw(spark, data_dir, ITAU.code))
    )


def statement_balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Itaú and BBVA statements with running balance breaks, which suggest missing lines."""
    return statements.find_balance_breaks(read_canonical(spark, data_dir))


def statement_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each statement's opening balance with the account's previous closing balance."""
    return cast_decimals_to_double(
        check_continuity(balances.statement_spans(read_account_lines(spark, data_dir)))
    )


def reconcile_cashflow_to_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly movements with balance changes to detect missing or duplicated amounts."""
    lines_df = read_account_lines(spark, data_dir)
    month_end_balances_df = balances.month_end_balances(lines_df)
    return cast_decimals_to_double(
        reconcile_cashflow(
            build_silver(lines_df, DETAIL_COLUMNS), month_end_balances_df
        )
    )


def missing_statement_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's months without movements, which usually indicate a missing statement."""
    return statements.missing_months(read_canonical(spark, data_dir))


def overlapping_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find differently named statement files that have movements in common."""
    return statements.find_overlapping_files(read_canonical(spark, data_dir))


def suspected_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movements missed by deduplication because case, whitespace or empty fields differ."""
    return cast_decimals_to_double(
        statements.find_suspected_duplicates(read_movements(spark, data_dir))
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 20 movements per bank, month and movement type."""
    silver_df = read_reusable_silver(spark, data_dir, "description")
    return cast_decimals_to_double(sampling.stratified_sample(silver_df))


def reconcile_by_movement_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize silver by month and movement type so transfers do not cause false mismatches."""
    return cast_decimals_to_double(
        reconcile.summarize_by_movement_type(read_silver(spark, data_dir))
    )


def reconcile_layers(
    spark: SparkSession,
    data_dir: str,
    bank: str | None = None,
    month: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Reconcile bronze, silver and gold, returning totals and a verdict per account and month."""
    raw_df = read_raw(spark, data_dir, bank)
    layers = (tables.SILVER, tables.MONTHLY)
    warehouse = open_or_build(
        spark, data_dir, layers, warehouse_dir, without=DETAIL_COLUMNS
    )
    return cast_decimals_to_double(
        reconcile.reconcile_layers(raw_df, *map(warehouse.read, layers), bank, month)
    )


def flow_audit(
    spark: SparkSession,
    data_dir: str,
    bank: str | None = None,
    month: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compare monthly row counts across the bronze, silver, fact and aggregate tables."""
    raw_df = read_raw(spark, data_dir, bank)
    layers = (tables.SILVER, tables.FACT, tables.MONTHLY)
    warehouse = open_or_build(
        spark, data_dir, layers, warehouse_dir, without=DETAIL_COLUMNS
    )
    layer_dfs = (
        warehouse.read(table, months=build_month_filter(month)) for table in layers
    )
    return reconcile.row_flow(raw_df, *layer_dfs, bank, month)


def validate_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate each stored model against its current source for missing, extra and changed rows."""
    warehouse = open_or_build(spark, data_dir, MODELS, warehouse_dir)
    results = validate.validate(warehouse, read_raw(spark, data_dir))
    if outcome := validate.get_overall_outcome(results):
        logger.error("validation of %s ended in %s", warehouse.root, outcome.name)
    return validate.validation_report(spark, results)


def dq_results(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the 19 declared checks on the silver and gold tables and return their results."""
    checked_tables = {check.table for check in checks.CHECKS}
    warehouse = open_or_build(spark, data_dir, checked_tables, warehouse_dir)
    results = checks.check_warehouse(warehouse)
    for failure in (result for result in results if not result.passed):
        logger.error("check failed: %s", failure)
    return checks.results_to_dataframe(spark, results)
