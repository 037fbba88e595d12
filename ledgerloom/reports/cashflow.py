"""Cash flow reports over time. ``net_amount`` is income minus expense.

Movements are aggregated by day or month before any window function is applied, so window partition
size is bounded by the date range rather than by a holder's transaction volume.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    lag,
    lead,
    lit,
    map_from_arrays,
    sequence,
    when,
)

from ledgerloom.banks import ALL_BANKS, BANK_CODES
from ledgerloom.functions import dates
from ledgerloom.functions.amounts import zero_if_null, total
from ledgerloom.models.silver import TRANSFER, expense_amount, income_amount, is_type
from ledgerloom.operators.frames import top_n_per_group
from ledgerloom.storage.scratch import materialize

BALANCED_LIMIT = 1_000
RECENT_MONTHS = 12
TRAILING_DAYS = 30
MIN_RECURRING_MONTHS = 6

_ACCOUNT_KEY = ["holder_id", "bank_code"]
_DAYS_PER_TASK = 500_000


def get_recent_detail(
    monthly_total_df: DataFrame, num_months: int = RECENT_MONTHS
) -> DataFrame:
    """Return each holder's most recent months with movements, including net amount and status."""
    net_amount = col("income_month") - col("expense_month")
    return top_n_per_group(
        monthly_total_df, ["holder_id"], [desc("year_month")], num_months
    ).select(
        "holder_id",
        "year_month",
        "income_month",
        "expense_month",
        net_amount.alias("net_amount"),
        "movements_count",
        "internal_transfer_count",
        _status(net_amount),
    )


def summarize_recent_months(
    monthly_total_df: DataFrame, num_months: int = RECENT_MONTHS
) -> DataFrame:
    """Aggregate the output of ``get_recent_detail`` to one row per holder."""
    return (
        get_recent_detail(monthly_total_df, num_months)
        .groupBy("holder_id")
        .agg(
            count("*").alias("months_included"),
            F.min("year_month").alias("start_month"),
            F.max("year_month").alias("end_month"),
            F.sum("income_month").alias("total_income"),
            F.sum("expense_month").alias("total_expense"),
            F.sum("net_amount").alias("net_amount"),
            F.sum("movements_count").alias("total_movements"),
            F.sum("internal_transfer_count").alias("total_transfers"),
        )
        .select("*", _status(col("net_amount")))
    )


def rollup(monthly_df: DataFrame) -> DataFrame:
    """Roll up monthly cash flow across holders to each period grain, per bank and for all banks."""
    month_start = dates.month_start("year_month")
    labels_by_grain = {
        "month": col("year_month"),
        "quarter": dates.quarter_label(month_start),
        "semester": dates.semester_label(month_start),
        "year": dates.year_label(month_start),
        "all": lit("all"),
    }
    period_map = map_from_arrays(
        lit(list(labels_by_grain)), array(*labels_by_grain.values())
    )
    return (
        monthly_df.select("*", explode(period_map).alias("grain", "period_label"))
        .withColumn("bank_scope", explode(array("bank_code", lit(ALL_BANKS))))
        .groupBy("grain", "period_label", "bank_scope")
        .agg(
            F.sum("income_month").alias("income"),
            F.sum("expense_month").alias("expense"),
            (F.sum("income_month") - F.sum("expense_month")).alias("net_amount"),
            F.sum("movements_count").alias("movements_count"),
            F.sum("internal_transfer_count").alias("internal_transfer_count"),
            count_distinct("holder_id").alias("holders"),
        )
    )


def summarize_by_bank_and_calendar(
    fact_df: DataFrame, dim_bank_df: DataFrame, dim_date_df: DataFrame
) -> DataFrame:
    """Aggregate cash flow by bank, half-year and weekend flag, including days without movements."""
    daily_df = fact_df.groupBy(
        "bank_code", col("transaction_date_key").alias("date_key")
    ).agg(
        count("*").alias("movements"),
        F.sum("income_amount").alias("income"),
        F.sum("expense_amount").alias("expense"),
    )
    return (
        dim_date_df.withColumn("bank_code", explode(lit(list(BANK_CODES))))
        .join(dim_bank_df, "bank_code")
        .join(daily_df, ["bank_code", "date_key"], "left")
        .groupBy("bank_code", "bank_name", "year_semester", "is_weekend")
        .agg(
            count("*").alias("calendar_days"),
            total("movements").alias("movements_count"),
            total("income").alias("income"),
            total("expense").alias("expense"),
        )
        .withColumn(
            "expense_per_day", col("expense").cast("double") / col("calendar_days")
        )
    )


def build_daily_series(silver_df: DataFrame) -> DataFrame:
    """Build a gap-filled daily series with running totals over each holder's date range."""
    holder_window = Window.partitionBy("holder_id").orderBy("date_value")
    daily_df = silver_df.groupBy(
        "holder_id", col("transaction_date").alias("date_value")
    ).agg(
        F.sum(income_amount()).alias("income"), F.sum(expense_amount()).alias("expense")
    )
    cumulative_window = holder_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals_df = _repartition_by_date_span(daily_df).withColumns(
        {
            "running_net": F.sum(col("income") - col("expense")).over(
                cumulative_window
            ),
            "spent": F.sum("expense").over(cumulative_window),
            "quiet_days": zero_if_null(
                datediff(lead("date_value").over(holder_window), "date_value") - 1
            ),
        }
    )
    gap_filled_df = running_totals_df.withColumn(
        "offset", explode(sequence(lit(0), "quiet_days"))
    ).select(
        "holder_id",
        date_add("date_value", "offset").alias("date_value"),
        zero_if_null(when(col("offset") == 0, col("income"))).alias("income"),
        zero_if_null(when(col("offset") == 0, col("expense"))).alias("expense"),
        "running_net",
        "spent",
    )
    # Subtract two running totals to avoid recomputing the 30-day rolling sum for every row.
    trailing_expense = col("spent") - lag("spent", TRAILING_DAYS, 0).over(holder_window)
    return gap_filled_df.withColumn(f"expense_{TRAILING_DAYS}d", trailing_expense).drop(
        "spent"
    )


def get_latest_months(movements_df: DataFrame) -> DataFrame:
    """Return each account's most recent month with a movement of any type, as ``latest``."""
    month = dates.month_number("transaction_date")
    return movements_df.groupBy(_ACCOUNT_KEY).agg(F.max(month).alias("latest"))


def find_recurring_movements(
    silver_df: DataFrame,
    latest_months_df: DataFrame,
    min_months: int = MIN_RECURRING_MONTHS,
) -> DataFrame:
    """Find each account's income or expenses that recur in consecutive months, by description.

    A run of months is current if it ends in the account's latest month, from ``get_latest_months``.
    """
    series_keys = [*_ACCOUNT_KEY, "movement_type", "description"]
    month = dates.month_number("transaction_date")
    monthly_df = (
        silver_df.filter(~is_type(TRANSFER) & col("description").isNotNull())
        .groupBy(*series_keys, month.alias("month"))
        .agg(
            count("*").alias("movements"),
            F.sum(greatest(income_amount(), expense_amount())).alias("amount"),
        )
    )
    row_number = F.row_number().over(Window.partitionBy(series_keys).orderBy("month"))
    runs_df = (
        monthly_df.withColumn("run", col("month") - row_number)
        .groupBy(*series_keys, "run")
        .agg(
            F.min("month").alias("first"),
            F.max("month").alias("last"),
            count("*").cast("int").alias("run_months"),
            F.sum("movements").alias("movements"),
            F.sum("amount").alias("total_amount"),
        )
        .filter(col("run_months") >= min_months)
    )
    return runs_df.join(latest_months_df, _ACCOUNT_KEY).select(
        *series_keys,
        dates.month_number_label(col("first")).alias("first_month"),
        dates.month_number_label(col("last")).alias("last_month"),
        "run_months",
        "movements",
        "total_amount",
        (col("total_amount").cast("double") / col("run_months")).alias("monthly_mean"),
        (col("last") == col("latest")).alias("is_current"),
    )


def _repartition_by_date_span(daily_df: DataFrame) -> DataFrame:
    """Repartition by holder, with enough partitions for the gap-filled daily series.

    Spark would otherwise size partitions by input bytes, before days without movements are added.
    """
    daily_df = materialize(daily_df)
    span_days = datediff(F.max("date_value"), F.min("date_value")) + 1
    total_days = (
        daily_df.groupBy("holder_id")
        .agg(span_days.alias("span"))
        .agg(total("span"))
        .first()[0]
    )
    default_parallelism = daily_df.sparkSession.sparkContext.defaultParallelism
    return daily_df.repartition(
        max(default_parallelism, math.ceil(total_days / _DAYS_PER_TASK)), "holder_id"
    )


def _status(net_amount: Column) -> Column:
    return (
        when(net_amount > BALANCED_LIMIT, "Surplus")
        .when(net_amount < -BALANCED_LIMIT, "Deficit")
        .otherwise("Balanced")
        .alias("status")
    )
