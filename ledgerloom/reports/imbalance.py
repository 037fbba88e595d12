"""Reports on months with a large imbalance between an account's expense and income.

In this module, ``net_flow`` is expense minus income, so a positive value is a net outflow.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    create_map,
    desc,
    explode,
    lit,
    struct,
    when,
)

from ledgerloom.functions import dates
from ledgerloom.functions.amounts import zero_if_null, total
from ledgerloom.models.silver import TRANSFER, expense_amount, income_amount, is_type
from ledgerloom.operators.frames import top_n_per_group
from ledgerloom.reports.cycles import compute_keyword_totals

IMBALANCE_LIMIT = 10_000
HEAVY_FLOW_LIMIT = 100_000
RECENT_MONTHS = 12
CYCLE_MONTHS = 6

OUTFLOW = "DEBIT"
INFLOW = "CREDIT"
BALANCED = "BALANCED"
INVESTIGATE = "INVESTIGATE"

_ACCOUNT_KEY = ["holder_id", "bank_code"]
_FOCUS_MEASURES = (
    "transactions",
    "total_expense",
    "total_income",
    "net_flow",
    "internal_transfer_amt",
    "total_debit_all",
    "total_credit_all",
)


def aggregate_account_months(
    silver: DataFrame, threshold: int = IMBALANCE_LIMIT
) -> DataFrame:
    """Aggregate by holder, bank and month, flagging absolute net flows above the threshold."""
    expense = total(expense_amount())
    income = total(income_amount())
    gross_amount = zero_if_null("debit_amount") + zero_if_null("credit_amount")
    net_flow = col("net_flow")
    flag = (
        when(net_flow > threshold, OUTFLOW)
        .when(net_flow < -threshold, INFLOW)
        .otherwise(BALANCED)
    )
    return (
        silver.groupBy(
            *_ACCOUNT_KEY, dates.year_month("transaction_date").alias("year_month")
        )
        .agg(
            count("*").alias("transactions"),
            total("debit_amount").alias("total_debit_all"),
            total("credit_amount").alias("total_credit_all"),
            expense.alias("total_expense"),
            income.alias("total_income"),
            F.round(expense - income, 2).alias("net_flow"),
            total(gross_amount, is_type(TRANSFER)).alias("internal_transfer_amt"),
        )
        .withColumn("flag", flag)
    )


def get_recent_months(months: DataFrame, num_months: int = RECENT_MONTHS) -> DataFrame:
    """Return each account's latest monthly totals. Months without movements are not counted."""
    return top_n_per_group(months, _ACCOUNT_KEY, [desc("year_month")], num_months)


def get_focus_month(recent_months: DataFrame, month: str) -> DataFrame:
    """Select one month per holder from a single bank's ``get_recent_months`` output.

    The measures are null if the month is not among the holder's recent months.
    """
    dates.parse_month(month)
    is_focus_month = col("year_month") == month
    return recent_months.groupBy("holder_id").agg(
        lit(month).alias("year_month"),
        bool_or(is_focus_month).alias("in_report"),
        *[
            F.max(when(is_focus_month, col(name))).alias(name)
            for name in _FOCUS_MEASURES
        ],
    )


def find_offsetting_months(
    months: DataFrame, threshold: int = HEAVY_FLOW_LIMIT
) -> DataFrame:
    """Find account months with a large outflow and a large inflow six calendar months later."""
    month_number = col("month_number")
    offset_window = (
        Window.partitionBy(_ACCOUNT_KEY)
        .orderBy(month_number)
        .rangeBetween(CYCLE_MONTHS, CYCLE_MONTHS)
    )
    return (
        months.filter(F.abs("net_flow") > threshold)
        .withColumn("month_number", dates.month_number(dates.month_start("year_month")))
        .select(
            *_ACCOUNT_KEY,
            col("year_month").alias("outflow_month"),
            dates.month_number_label(month_number + CYCLE_MONTHS).alias("inflow_month"),
            col("net_flow").alias("outflow_net"),
            F.max("net_flow").over(offset_window).alias("inflow_net"),
        )
        .filter((col("outflow_net") > 0) & (col("inflow_net") < 0))
        .withColumn("residual", col("outflow_net") + col("inflow_net"))
    )


def find_unexplained_months(silver: DataFrame) -> DataFrame:
    """Find account months, across all banks, that ``conclusions`` would flag for investigation."""
    # Cycles never span banks, so use the account key as the holder ID.
    account_movements = silver.withColumn("holder_id", struct(*_ACCOUNT_KEY))
    date_by_flag = create_map(lit(OUTFLOW), "debit_date", lit(INFLOW), "credit_date")
    explained = (
        compute_keyword_totals(account_movements)
        .filter(col("partners") > 0)
        .select("holder_id.*", explode(date_by_flag).alias("flag", "day"))
        .select(*_ACCOUNT_KEY, dates.year_month("day").alias("year_month"), "flag")
        .distinct()
    )
    flagged = aggregate_account_months(silver).filter(col("flag") != BALANCED)
    return flagged.join(explained, explained.columns, "left_anti")


def conclusions(
    months: DataFrame, cycles: DataFrame, reconciliation: DataFrame, row_flow: DataFrame
) -> DataFrame:
    """Classify a single bank's account months by whether keyword cycles explain the imbalance.

    An outflow is legitimate if a cycle opens in that month, and an inflow if one closes. The
    output also includes the month's reconciliation verdict and lost row count.
    """
    join_key = ["holder_id", "year_month"]
    matched = cycles.filter(col("credit_hash").isNotNull())
    for side, count_column in [("debit", "cycles_opened"), ("credit", "cycles_closed")]:
        cycles_with_month = matched.withColumn(
            "year_month", dates.year_month(f"{side}_date")
        )
        counts = cycles_with_month.groupBy(join_key).agg(
            count_distinct(f"{side}_hash").alias(count_column)
        )
        months = months.join(counts, join_key, "left")
    flag = col("flag")
    cycle_count = when(flag == OUTFLOW, col("cycles_opened")).otherwise(
        col("cycles_closed")
    )
    conclusion = when(flag == BALANCED, BALANCED).when(cycle_count > 0, "LEGITIMATE")
    return (
        months.join(reconciliation.select(*join_key, "verdict"), join_key, "left")
        .join(row_flow.select(*join_key, "lost_rows"), join_key, "left")
        .select(
            *join_key,
            col("verdict").alias("shift_verdict"),
            "lost_rows",
            "net_flow",
            zero_if_null("cycles_opened").alias("cycles_opened"),
            zero_if_null("cycles_closed").alias("cycles_closed"),
            conclusion.otherwise(INVESTIGATE).alias("conclusion"),
        )
    )
