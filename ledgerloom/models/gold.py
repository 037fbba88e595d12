"""Gold layer: the fact table, its dimensions and the cash-flow aggregates.

Only the monthly aggregate reads the facts. Coarser aggregates are rolled up from it, which is exact
because amounts are decimals. Net amounts are never stored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    date_from_unix_date,
    dayofmonth,
    explode,
    lit,
    quarter,
    sequence,
    struct,
    unix_date,
    weekday,
    when,
)

from ledgerloom.banks import ALL_BANKS, BANKS
from ledgerloom.functions import dates
from ledgerloom.models.silver import TRANSFER, expense_amount, income_amount, is_type
from ledgerloom.session import create_local_dataframe

MEASURES = (
    "income_month",
    "expense_month",
    "movements_count",
    "internal_transfer_count",
)


def dim_bank(spark: SparkSession) -> DataFrame:
    """Build the bank dimension with each bank's code and display name."""
    rows = sorted((bank.code, bank.name) for bank in BANKS)
    return create_local_dataframe(spark, rows, "bank_code string, bank_name string")


def dim_date(movements: DataFrame) -> DataFrame:
    """Build the date dimension with one row per day from the first movement to the last."""
    date_range_df = movements.agg(
        F.min("transaction_date").alias("first"),
        F.max("transaction_date").alias("last"),
    )
    days_df = date_range_df.select(
        explode(sequence(unix_date("first"), unix_date("last"))).alias("n")
    )
    day = date_from_unix_date("n")
    return days_df.select(
        dates.date_key(day).alias("date_key"),
        day.alias("date_value"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        dayofmonth(day).alias("day"),
        dates.year_month(day).alias("year_month"),
        quarter(day).alias("quarter"),
        # Ranges from 1 to 12 despite its name; downstream consumers rely on this.
        F.month(day).alias("month_of_semester"),
        dates.semester(day).alias("semester"),
        concat_ws("-S", F.year(day), dates.semester(day)).alias("year_semester"),
        (weekday(day) >= 5).alias("is_weekend"),
    )


def fact_transactions(silver: DataFrame) -> DataFrame:
    """Build the fact table: one row per movement, with its date key, income and expense amounts.

    Detail columns missing from ``silver`` are omitted.
    """

    def existing_columns(*names: str) -> list[str]:
        return [name for name in names if name in silver.columns]

    return silver.select(
        "holder_id",
        col("row_hash").alias("transaction_id"),
        "bank_code",
        dates.date_key("transaction_date").alias("transaction_date_key"),
        "transaction_date",
        *existing_columns("value_date", "description", "reference_number"),
        "debit_amount",
        "credit_amount",
        "movement_type",
        income_amount().alias("income_amount"),
        expense_amount().alias("expense_amount"),
        is_type(TRANSFER).alias("is_internal_transfer"),
        *existing_columns("currency", "source_file", "source_stream", "ingested_at"),
        "row_hash",
    )


def monthly_cashflow(movements: DataFrame) -> DataFrame:
    """Aggregate silver or fact rows into income, expense and counts per holder, month and bank."""
    month = dates.year_month("transaction_date").alias("year_month")
    return movements.groupBy("holder_id", month, "bank_code").agg(
        F.sum(income_amount()).alias("income_month"),
        F.sum(expense_amount()).alias("expense_month"),
        count("*").alias("movements_count"),
        count_if(is_type(TRANSFER)).alias("internal_transfer_count"),
    )


def monthly_total(monthly: DataFrame) -> DataFrame:
    """Roll up ``monthly_cashflow`` across all of a holder's banks."""
    scope = lit(ALL_BANKS).alias("bank_scope")
    return _roll_up(monthly, "month", "year_month", scope)


def quarterly_cashflow(monthly: DataFrame) -> DataFrame:
    """Roll up ``monthly_cashflow`` by calendar quarter."""
    month_start = dates.month_start("year_month")
    return _roll_up(
        monthly,
        "quarter",
        dates.year_label(month_start).alias("year"),
        quarter(month_start).alias("quarter"),
        dates.quarter_label(month_start).alias("year_quarter"),
        "bank_code",
    )


def semester_cashflow(monthly: DataFrame) -> DataFrame:
    """Roll up ``monthly_cashflow`` by half-year."""
    month_start = dates.month_start("year_month")
    return _roll_up(
        monthly,
        "semester",
        dates.year_label(month_start).alias("year"),
        dates.semester(month_start).alias("semester"),
        dates.semester_label(month_start).alias("year_semester"),
        "bank_code",
    )


def yearly_cashflow(monthly: DataFrame) -> DataFrame:
    """Roll up ``monthly_cashflow`` by calendar year."""
    year = dates.year_label(dates.month_start("year_month")).alias("year")
    return _roll_up(monthly, "year", year, "bank_code")


def cashflow_changes(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str], how: str = "full"
) -> DataFrame:
    """Return added, restated and removed monthly rows with their new and ``old_`` measures.

    With ``how="left"``, rows found only in ``old_df`` are ignored rather than reported as removed.
    """
    old_measures = [f"old_{name}" for name in MEASURES]
    change_kind = (
        when(col("old_movements_count").isNull(), "added")
        .when(col("movements_count").isNull(), "removed")
        .otherwise("restated")
    )
    non_key_columns = [name for name in new_df.columns if name not in key]
    return (
        new_df.join(
            old_df.select(*key, *MEASURES).toDF(*key, *old_measures), list(key), how
        )
        .filter(struct(*MEASURES) != struct(*old_measures))
        .select(*key, change_kind.alias("change_kind"), *non_key_columns, *old_measures)
    )


def _roll_up(monthly: DataFrame, period: str, *keys: Column | str) -> DataFrame:
    return monthly.groupBy("holder_id", *keys).agg(
        F.sum("income_month").alias(f"income_{period}"),
        F.sum("expense_month").alias(f"expense_{period}"),
        F.sum("movements_count").alias("movements_count"),
        F.sum("internal_transfer_count").alias("internal_transfer_count"),
    )
