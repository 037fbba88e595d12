"""Report entry points that read from a built warehouse or a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerloom.banks import ITAU
from ledgerloom.functions import keywords
from ledgerloom.functions.amounts import cast_decimals_to_double
from ledgerloom.inputs import (
    read_monthly,
    read_monthly_total,
    read_movements,
    read_silver,
    read_reusable_movements,
    read_reusable_silver,
)
from ledgerloom.models import gold, tables
from ledgerloom.models.canonical import keyword_prefilter
from ledgerloom.models.silver import MOVEMENT_KEY, TRANSFER, is_type, filter_movements
from ledgerloom.plans.build import publish
from ledgerloom.reports import (
    cashflow,
    cycles,
    descriptions,
    imbalance,
    income,
    investments,
    sketches,
    transfers,
)
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse


def investment_descriptions(
    spark: SparkSession, data_dir: str, bank: str = ITAU.code
) -> DataFrame:
    """Return each holder's distinct descriptions that match investment or retention keywords."""
    movements = read_movements(
        spark, data_dir, bank, keyword_prefilter(keywords.CONCEPTS)
    )
    return investments.descriptions(movements)


def investment_frequency(
    spark: SparkSession, data_dir: str, bank: str = ITAU.code
) -> DataFrame:
    """Return counts and totals per investment description, showing which products a holder uses."""
    movements = read_movements(
        spark, data_dir, bank, keyword_prefilter(keywords.FREQUENCY)
    )
    return cast_decimals_to_double(investments.frequency(movements))


def investment_by_month(
    spark: SparkSession, data_dir: str, bank: str | None = None
) -> DataFrame:
    """Aggregate investment movements by month and description to help explain imbalances."""
    movements = read_movements(
        spark, data_dir, bank, keyword_prefilter(keywords.MONTHLY)
    )
    return cast_decimals_to_double(investments.by_month(movements))


def open_investments(
    spark: SparkSession, data_dir: str, bank: str = ITAU.code
) -> DataFrame:
    """Aggregate unrecovered investment debits by age as of the bank's latest transaction date."""
    latest_date = (
        read_movements(spark, data_dir, bank).agg(F.max("transaction_date")).scalar()
    )
    movements = _read_open_ended_movements(spark, data_dir, bank)
    return cast_decimals_to_double(
        investments.find_open_placements(movements, latest_date)
    )


def reinvestment_chains(
    spark: SparkSession, data_dir: str, bank: str = ITAU.code
) -> DataFrame:
    """Trace each placement through its rollovers to the last placement in the chain."""
    return cast_decimals_to_double(
        investments.find_reinvestment_chains(
            _read_cycle_movements(spark, data_dir, bank)
        )
    )


def investment_return_rate(
    spark: SparkSession, data_dir: str, bank: str = ITAU.code
) -> DataFrame:
    """Compute the annualized return implied by each holder's six-month cycles."""
    return cast_decimals_to_double(
        investments.compute_return_rates(_read_cycle_movements(spark, data_dir, bank))
    )


def cycles_exact(
    spark: SparkSession, data_dir: str, bank: str = ITAU.code
) -> DataFrame:
    """Left join debits to equal credits within 180 days, keeping each holder's latest 20 rows."""
    return cast_decimals_to_double(
        cycles.find_exact_cycles(read_reusable_movements(spark, data_dir, bank))
    )


def cycles_exact_tally(
    spark: SparkSession, data_dir: str, bank: str = ITAU.code
) -> DataFrame:
    """Count matched and unmatched ``cycles_exact`` rows, flagging holders if most are unmatched."""
    movements = read_reusable_movements(spark, data_dir, bank)
    return cycles.count_exact_cycles(movements, cycles.find_exact_cycles(movements))


def cycles_keyword(
    spark: SparkSession, data_dir: str, bank: str = ITAU.code
) -> DataFrame:
    """Left join investment debits to investment credits within 15% about six months later."""
    return cast_decimals_to_double(
        cycles.find_keyword_cycles(_read_cycle_movements(spark, data_dir, bank))
    )


def cycle_monthly_impact(
    spark: SparkSession, data_dir: str, bank: str = ITAU.code
) -> DataFrame:
    """Compute the net impact of opening and closing six-month cycles on each month's balance."""
    return cast_decimals_to_double(
        cycles.compute_monthly_impact(_read_cycle_movements(spark, data_dir, bank))
    )


def cycles_six_month(
    spark: SparkSession, data_dir: str, bank: str = ITAU.code
) -> DataFrame:
    """Match all debits to credits within 5% about six months later and compute the commission."""
    return cast_decimals_to_double(
        cycles.six_month_cycles(read_reusable_movements(spark, data_dir, bank))
    )


def cycles_open_ended(
    spark: SparkSession, data_dir: str, bank: str = ITAU.code
) -> DataFrame:
    """Left join investment debits to later credits within 10%; keep the latest 30 per holder."""
    return cast_decimals_to_double(
        cycles.find_open_ended_cycles(_read_open_ended_movements(spark, data_dir, bank))
    )


def deep_cycle_summary(
    spark: SparkSession, data_dir: str, bank: str = ITAU.code
) -> DataFrame:
    """Count keyword matches, six-month cycles, and matched and unmatched placements per holder."""
    movements = read_reusable_movements(spark, data_dir, bank)
    return cycles.summarize_cycles(
        movements,
        investments.frequency(movements),
        cycles.count_six_month_cycles(movements),
        cycles.find_open_ended_cycles(movements),
    )


def recovery_rate_by_month(
    spark: SparkSession, data_dir: str, bank: str = ITAU.code
) -> DataFrame:
    """Compute the percentage of each month's debits matched by an equal credit within 180 days."""
    return cast_decimals_to_double(
        cycles.compute_monthly_recovery(read_movements(spark, data_dir, bank))
    )


def monthly_imbalance(
    spark: SparkSession, data_dir: str, bank: str | None = None
) -> DataFrame:
    """Compare expense and income in each account's latest 12 months and flag large imbalances."""
    months = imbalance.aggregate_account_months(
        filter_movements(read_silver(spark, data_dir), bank)
    )
    return cast_decimals_to_double(imbalance.get_recent_months(months))


def focus_month(
    spark: SparkSession, data_dir: str, bank: str = ITAU.code, month: str = "2024-05"
) -> DataFrame:
    """Return one bank and month of ``monthly_imbalance`` per holder, with nulls if it is absent."""
    return imbalance.get_focus_month(monthly_imbalance(spark, data_dir, bank), month)


def opposite_month_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find large outflows followed by a large inflow six months later, indicating an investment."""
    months = imbalance.aggregate_account_months(read_silver(spark, data_dir))
    return cast_decimals_to_double(imbalance.find_offsetting_months(months))


def last_12_months_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize income, expense and net result over each holder's last 12 months in one row."""
    return cast_decimals_to_double(
        cashflow.summarize_recent_months(read_monthly_total(spark, data_dir))
    )


def last_12_months_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net result and surplus or deficit status for each holder's last 12 months."""
    return cast_decimals_to_double(
        cashflow.get_recent_detail(read_monthly_total(spark, data_dir))
    )


def cashflow_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cash flow across all holders at every period grain into one table for dashboards."""
    return cast_decimals_to_double(cashflow.rollup(read_monthly(spark, data_dir)))


def bank_calendar_cashflow(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the bank dimension and aggregate cash flow by bank, half-year and day type."""
    dim_bank = publish(
        Warehouse(spark, warehouse_dir), tables.DIM_BANK, gold.dim_bank(spark)
    )
    dim_date = gold.dim_date(read_movements(spark, data_dir))
    fact = gold.fact_transactions(read_silver(spark, data_dir, without=()))
    return cast_decimals_to_double(
        cashflow.summarize_by_bank_and_calendar(fact, dim_bank, dim_date)
    )


def daily_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per holder with running net result and 30-day spending."""
    return cast_decimals_to_double(
        cashflow.build_daily_series(read_silver(spark, data_dir))
    )


def recurring_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptions that recur for six or more consecutive months (salaries, rent, bills)."""
    latest_months = cashflow.get_latest_months(read_movements(spark, data_dir))
    return cast_decimals_to_double(
        cashflow.find_recurring_movements(read_silver(spark, data_dir), latest_months)
    )


def income_summary(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Return total monthly income with movement, bank and description counts."""
    return cast_decimals_to_double(
        income.summary(read_silver(spark, data_dir, month=month))
    )


def income_by_bank(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Return monthly income by receiving bank, ranked in descending order."""
    return cast_decimals_to_double(
        income.summarize_by_bank(read_silver(spark, data_dir, month=month))
    )


def income_top_descriptions(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Return the top 10 descriptions by total income for each holder and month."""
    movements = read_silver(spark, data_dir, month=month)
    return cast_decimals_to_double(income.get_top_descriptions(movements))


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum internal transfers by bank pair and month, with the amount in transit at month end."""
    return cast_decimals_to_double(
        transfers.compute_monthly_flows(read_movements(spark, data_dir))
    )


def transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transfer legs connected by shared matches to identify ambiguous cases."""
    transfer_legs = read_silver(spark, data_dir).filter(is_type(TRANSFER))
    return transfers.groups(materialize(transfer_legs.select(MOVEMENT_KEY)))


def transfer_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match transfer legs one to one, keeping unmatched legs, which may be income or expense."""
    return cast_decimals_to_double(
        transfers.match_transfer_legs(read_movements(spark, data_dir))
    )


def missed_transfer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely transfers classified as income because a fee or short delay prevented a match."""
    movements = read_reusable_silver(spark, data_dir)
    return cast_decimals_to_double(transfers.find_near_misses(movements))


def keyword_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the descriptions matched by each of the six keyword sets."""
    movements = read_movements(
        spark, data_dir, only=keyword_prefilter(*keywords.KEYWORD_SETS.values())
    )
    return descriptions.find_keyword_matches(movements)


def description_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster descriptions that are spelling variants of each other."""
    return descriptions.cluster_descriptions(read_movements(spark, data_dir))


def approx_distinct_descriptions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct description and holder counts."""
    monthly_sketches = sketches.build_monthly_sketches(read_movements(spark, data_dir))
    stored_sketches = Warehouse(spark, warehouse_dir).replace(
        tables.MONTHLY_SKETCHES, monthly_sketches
    )
    return sketches.estimate_distinct_counts(stored_sketches)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per bank and month to help detect parsing errors and shifts."""
    return sketches.estimate_amount_quantiles(read_silver(spark, data_dir))


def approx_frequent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each bank's most frequent descriptions as candidates for keyword and filter rules."""
    return sketches.find_frequent_descriptions(read_movements(spark, data_dir))


def _read_cycle_movements(spark: SparkSession, data_dir: str, bank: str) -> DataFrame:
    prefilter = keyword_prefilter(keywords.CYCLE_DEBIT, keywords.CYCLE_CREDIT)
    return materialize(read_movements(spark, data_dir, bank, prefilter))


def _read_open_ended_movements(
    spark: SparkSession, data_dir: str, bank: str
) -> DataFrame:
    prefilter = keyword_prefilter(keywords.OPEN_ENDED) | (col("credit_amount") > 0)
    return read_movements(spark, data_dir, bank, prefilter)
