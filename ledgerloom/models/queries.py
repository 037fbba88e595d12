"""Job entry points that each build one silver or gold table from a directory of raw tables.

Jobs that persist a table write it to ``warehouse_dir``, falling back to the session's default
warehouse or a temporary one, and run the table's declared data quality checks.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.amounts import cast_decimals_to_double
from ledgerloom.inputs import (
    read_account_lines,
    read_canonical,
    read_monthly,
    read_movements,
    read_raw,
    read_silver,
    read_reusable_movement_keys,
)
from ledgerloom.models import balances, gold, silver, tables, transfers
from ledgerloom.models.history import build_type_history
from ledgerloom.plans.build import publish, read_validated_table
from ledgerloom.storage.warehouse import Table, Warehouse


def canonical_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all banks' dated rows in the canonical schema with fingerprints, keeping duplicates."""
    return cast_decimals_to_double(read_canonical(spark, data_dir))


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each movement and its row count before deduplication."""
    return cast_decimals_to_double(
        silver.count_duplicates(read_canonical(spark, data_dir))
    )


def transfer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching debit and credit pairs for all movements classified as transfers."""
    movements_df = read_reusable_movement_keys(spark, data_dir)
    return cast_decimals_to_double(transfers.transfer_pairs(movements_df, movements_df))


def transfer_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matched debit and credit with the bank and date of its earliest matching leg."""
    return cast_decimals_to_double(
        transfers.get_matched_legs(read_movements(spark, data_dir))
    )


def silver_movements(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write deduplicated movements, classified as income, expense or transfer."""
    silver_df = silver.build_silver(read_raw(spark, data_dir))
    return _publish_as_doubles(tables.SILVER, silver_df, warehouse_dir)


def movement_type_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each movement's classification history so that past reports can be reproduced."""
    history_df = build_type_history(read_canonical(spark, data_dir))
    return _publish_as_doubles(tables.TYPE_HISTORY, history_df, warehouse_dir)


def dim_date(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the date dimension, covering the first movement date through the last."""
    dates_df = gold.dim_date(read_movements(spark, data_dir))
    return _publish_as_doubles(tables.DIM_DATE, dates_df, warehouse_dir)


def fact_transactions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the fact table and the two dimensions used to validate its foreign keys."""
    warehouse = Warehouse(spark, warehouse_dir)
    movements_df = read_silver(spark, data_dir, without=())
    facts_df = warehouse.replace(tables.FACT, gold.fact_transactions(movements_df))
    warehouse.replace_all(
        {
            tables.DIM_BANK: gold.dim_bank(spark),
            tables.DIM_DATE: gold.dim_date(facts_df),
        }
    )
    return cast_decimals_to_double(read_validated_table(warehouse, tables.FACT))


def agg_monthly_cashflow(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write income, expense and counts per holder, month and bank."""
    monthly_df = gold.monthly_cashflow(
        read_silver(spark, data_dir, silver.DETAIL_COLUMNS)
    )
    return _publish_as_doubles(tables.MONTHLY, monthly_df, warehouse_dir)


def agg_monthly_cashflow_total(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write income, expense and counts per holder and month, across all banks."""
    totals_df = gold.monthly_total(read_monthly(spark, data_dir))
    return _publish_as_doubles(tables.MONTHLY_TOTAL, totals_df, warehouse_dir)


def agg_quarterly_cashflow(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write income, expense and counts per holder, quarter and bank."""
    quarterly_df = gold.quarterly_cashflow(read_monthly(spark, data_dir))
    return _publish_as_doubles(tables.QUARTERLY, quarterly_df, warehouse_dir)


def agg_semester_cashflow(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write income, expense and counts per holder, half-year and bank."""
    semester_df = gold.semester_cashflow(read_monthly(spark, data_dir))
    return _publish_as_doubles(tables.SEMESTER, semester_df, warehouse_dir)


def agg_yearly_cashflow(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write income, expense and counts per holder, year and bank."""
    yearly_df = gold.yearly_cashflow(read_monthly(spark, data_dir))
    return _publish_as_doubles(tables.YEARLY, yearly_df, warehouse_dir)


def month_end_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's month-end balances, forward-filling months with no statement lines."""
    return cast_decimals_to_double(
        balances.month_end_balances(read_account_lines(spark, data_dir))
    )


def _publish_as_doubles(
    table: Table, df: DataFrame, warehouse_dir: str | None
) -> DataFrame:
    return cast_decimals_to_double(
        publish(Warehouse(df.sparkSession, warehouse_dir), table, df)
    )
