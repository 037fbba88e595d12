"""Read-only reconciliation between layers, by holder, bank and month."""

from enum import IntEnum

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from ledgerloom.functions import dates
from ledgerloom.functions.amounts import CENT, zero_if_null, total
from ledgerloom.models.bronze import bronze_rows
from ledgerloom.models.canonical import parse_raw_rows
from ledgerloom.models.silver import expense_amount, income_amount, filter_movements

REVIEW_LOSS_PERCENT = 10
UNDATED = "undated"

_ACCOUNT_KEY = ["holder_id", "bank_code"]
_MONTH_KEY = [*_ACCOUNT_KEY, "year_month"]


class Outcome(IntEnum):
    """The result of a reconciliation. Values are used as CLI exit codes."""

    NO_SHIFT = 0
    SHIFT = 1
    NO_AGGREGATE = 2
    ERROR = 3


def summarize_by_movement_type(silver: DataFrame) -> DataFrame:
    """Sum silver by account, month and type. Debits equal expense only if transfers are excluded."""
    return _group_by_month(silver, "movement_type").agg(
        count("*").alias("cnt"),
        total("debit_amount").alias("debit_total"),
        total("credit_amount").alias("credit_total"),
    )


def reconcile_silver_to_gold(silver: DataFrame, monthly: DataFrame) -> DataFrame:
    """Compare monthly silver totals with the monthly cash flow table and add a verdict."""
    return _with_verdict(
        _aggregate_silver_by_month(silver).drop("silver_debit", "silver_credit"),
        monthly,
    )


def reconcile_layers(
    raw: DataFrame,
    silver: DataFrame,
    monthly: DataFrame,
    bank: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Reconcile all three layers by month over each account's date range, including empty months.

    Bronze retains duplicates and signed amounts, so its metrics are reported but do not affect the
    verdict.
    """
    bronze_monthly_df = _group_by_month(
        filter_movements(parse_raw_rows(bronze_rows(raw)), bank, month)
    ).agg(
        count("*").alias("bronze_rows"),
        total("signed_debit").alias("bronze_debit"),
        total("signed_credit").alias("bronze_credit"),
    )
    silver_monthly_df = _aggregate_silver_by_month(
        filter_movements(silver, bank, month)
    )
    if month is None:
        account_months_df = _fill_missing_months(silver_monthly_df)
    else:
        account_months_df = _accounts_spanning(filter_movements(silver, bank), month)
        account_months_df = account_months_df.join(
            silver_monthly_df, _MONTH_KEY, "left"
        )
    metric_columns = [
        name
        for df in (bronze_monthly_df, silver_monthly_df)
        for name in df.columns[len(_MONTH_KEY) :]
    ]
    joined_df = account_months_df.join(bronze_monthly_df, _MONTH_KEY, "left")
    zero_filled_df = joined_df.select(
        *_MONTH_KEY, *(zero_if_null(name).alias(name) for name in metric_columns)
    )
    return _with_verdict(zero_filled_df, _filter_months(monthly, bank, month))


def overall_outcome(report_df: DataFrame) -> Outcome:
    """Return the most severe verdict among months that have movements or a gold aggregate."""
    has_data = (col("silver_rows") > 0) | col("gold_rows").isNotNull()
    verdicts = {
        row.verdict
        for row in report_df.filter(has_data).select("verdict").distinct().collect()
    }
    if Outcome.SHIFT.name in verdicts:
        return Outcome.SHIFT
    return (
        Outcome.NO_SHIFT
        if verdicts == {Outcome.NO_SHIFT.name}
        else Outcome.NO_AGGREGATE
    )


def row_flow(
    raw: DataFrame,
    silver: DataFrame,
    fact: DataFrame,
    monthly: DataFrame,
    bank: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Compare monthly row counts across the bronze, silver, fact and aggregate tables."""

    def count_by_month(df: DataFrame, count_column: str) -> DataFrame:
        return _group_by_month(filter_movements(df, bank, month)).agg(
            count("*").alias(count_column)
        )

    def compare_counts(count_column: str, upstream_column: str) -> Column:
        return when(col(count_column) == col(upstream_column), "OK").otherwise("LOSE")

    gold_df = monthly.select(*_MONTH_KEY, col("movements_count").alias("gold_rows"))
    lost_rows = col("bronze_rows") - col("silver_rows")
    lost_pct = lost_rows * 100 / col("bronze_rows")
    silver_status = compare_counts("silver_rows", "bronze_rows")
    fact_status = compare_counts("fact_rows", "silver_rows")
    return (
        count_by_month(parse_raw_rows(bronze_rows(raw)), "bronze_rows")
        .join(count_by_month(silver, "silver_rows"), _MONTH_KEY, "left")
        .join(count_by_month(fact, "fact_rows"), _MONTH_KEY, "left")
        .join(_filter_months(gold_df, bank, month), _MONTH_KEY, "left")
        .fillna(0, ["silver_rows", "fact_rows", "gold_rows"])
        .withColumns(
            {
                "silver_status": silver_status,
                "fact_status": fact_status,
                "lost_rows": lost_rows,
                "lost_pct": lost_pct,
                "loss_warning": (silver_status == "LOSE") | (fact_status == "LOSE"),
                "needs_review": lost_pct > REVIEW_LOSS_PERCENT,
            }
        )
    )


def _group_by_month(df: DataFrame, *columns: str) -> GroupedData:
    month = coalesce(dates.year_month("transaction_date"), lit(UNDATED))
    return df.groupBy(*_ACCOUNT_KEY, month.alias("year_month"), *columns)


def _aggregate_silver_by_month(silver: DataFrame) -> DataFrame:
    return _group_by_month(silver).agg(
        count("*").alias("silver_rows"),
        total("debit_amount").alias("silver_debit"),
        total("credit_amount").alias("silver_credit"),
        total(expense_amount()).alias("silver_expense"),
        total(income_amount()).alias("silver_income"),
    )


def _fill_missing_months(monthly_df: DataFrame) -> DataFrame:
    """Add a row with null metrics for each missing month within an account's date range."""
    month_number = dates.month_number(dates.month_start("year_month"))
    next_month_number = lead(month_number).over(
        Window.partitionBy(_ACCOUNT_KEY).orderBy("year_month")
    )
    metric_columns = monthly_df.columns[len(_MONTH_KEY) :]
    return (
        monthly_df.withColumn("until", coalesce(next_month_number - 1, month_number))
        .withColumn("shown", explode(sequence(month_number, "until")))
        .select(
            *_ACCOUNT_KEY,
            dates.month_number_label(col("shown")).alias("year_month"),
            *(
                when(col("shown") == month_number, col(name)).alias(name)
                for name in metric_columns
            ),
        )
    )


def _accounts_spanning(silver: DataFrame, month: str) -> DataFrame:
    first_month, last_month = (
        dates.year_month(agg_func("transaction_date")) for agg_func in (F.min, F.max)
    )
    accounts_df = silver.groupBy(_ACCOUNT_KEY).agg(
        lit(month).between(first_month, last_month).alias("spans")
    )
    return accounts_df.filter("spans").select(
        *_ACCOUNT_KEY, lit(month).alias("year_month")
    )


def _filter_months(df: DataFrame, bank: str | None, month: str | None) -> DataFrame:
    for column, value in [("bank_code", bank), ("year_month", month)]:
        if value is not None:
            df = df.filter(col(column) == value)
    return df


def _with_verdict(account_months_df: DataFrame, monthly: DataFrame) -> DataFrame:
    gold_df = monthly.select(
        *_MONTH_KEY,
        col("movements_count").alias("gold_rows"),
        col("expense_month").alias("gold_expense"),
        col("income_month").alias("gold_income"),
    )
    totals_match = (
        (col("silver_rows") == col("gold_rows"))
        & (F.abs(col("silver_expense") - col("gold_expense")) < CENT)
        & (F.abs(col("silver_income") - col("gold_income")) < CENT)
    )
    verdict = (
        when(col("gold_rows").isNull(), Outcome.NO_AGGREGATE.name)
        .when(totals_match, Outcome.NO_SHIFT.name)
        .otherwise(Outcome.SHIFT.name)
    )
    return account_months_df.join(gold_df, _MONTH_KEY, "left").withColumn(
        "verdict", verdict
    )
