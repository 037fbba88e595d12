"""Investment cycle reports. A cycle is a debit matched to a later credit of a similar amount.

Every report takes the movements of a single bank and ignores the movement type. A credit can match
any number of debits.
"""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    format_string,
    lit,
    posexplode,
    when,
)

from ledgerloom.functions import keywords
from ledgerloom.functions.amounts import MONEY_TYPE, zero_if_null, total
from ledgerloom.functions.dates import year_month
from ledgerloom.functions.keywords import Keywords
from ledgerloom.operators.band_join import Band, Ratio, Tolerance, band_join, band_pairs
from ledgerloom.operators.band_totals import (
    compute_band_totals,
    aggregate_points,
    get_date_boundary_points,
)
from ledgerloom.operators.frames import top_n_per_group
from ledgerloom.storage.scratch import materialize

# Amount tolerance and date range for matching a credit to a debit, by cycle type.
EXACT = Band(Tolerance(Decimal("0.01")), min_days=0, max_days=180)
KEYWORD = Band(Ratio.percent(85, 115), min_days=150, max_days=210)
SIX_MONTH = Band(Ratio.percent(95, 105), min_days=150, max_days=210)
OPEN_ENDED = Band(Ratio.percent(90, 110), min_days=0)

EXACT_ROW_LIMIT = 20
OPEN_ENDED_ROW_LIMIT = 30
OPEN_WARNING_PERCENT = 30

_DEBIT_COLUMNS = ["debit_hash", "debit_date", "debit_desc", "debit_amt"]
_CREDIT_COLUMNS = ["credit_hash", "credit_date", "credit_desc", "credit_amt"]
_CYCLE_COLUMNS = [*_DEBIT_COLUMNS, *_CREDIT_COLUMNS, "cycle_days"]


def debits(movements: DataFrame, keyword_set: Keywords | None = None) -> DataFrame:
    """Select positive debits, optionally filtered by keyword, as the left side of a band join."""
    return _select_positive_side(movements, "debit", keyword_set)


def credits(movements: DataFrame, keyword_set: Keywords | None = None) -> DataFrame:
    """Select positive credits, optionally filtered by keyword, as the right side of a band join."""
    return _select_positive_side(movements, "credit", keyword_set)


def find_exact_cycles(
    movements: DataFrame, band: Band = EXACT, limit: int = EXACT_ROW_LIMIT
) -> DataFrame:
    """Left join debits to credits of the same amount and return the latest rows per holder.

    A null credit amount is treated as 0, so a debit below the tolerance also matches other debits.
    """
    return _get_latest_cycles(
        debits(movements), _select_side(movements, "credit"), band, limit
    )


def count_exact_cycles(movements: DataFrame, cycles: DataFrame) -> DataFrame:
    """Count the matched and unmatched rows of ``find_exact_cycles`` per holder."""
    counts = _join_holder_counts(movements, _count_matches(cycles))
    return counts.withColumn(
        "needs_review", col("unmatched_count") > col("matched_count")
    )


def find_keyword_cycles(
    movements: DataFrame,
    band: Band = KEYWORD,
    debit_keywords: Keywords = keywords.CYCLE_DEBIT,
    credit_keywords: Keywords = keywords.CYCLE_CREDIT,
) -> DataFrame:
    """Left join investment debits to all investment credits within the band."""
    pairs = band_pairs(
        debits(movements, debit_keywords),
        credits(movements, credit_keywords),
        band,
        "left",
    )
    return pairs.withColumn("cycle_days", band.days()).select(
        "holder_id", *_CYCLE_COLUMNS
    )


def compute_keyword_totals(movements: DataFrame) -> DataFrame:
    """Compute keyword cycle band totals per distinct debit, with nulls for unmatched debits."""
    debit_points = _debit_points(movements, keywords.CYCLE_DEBIT)
    totals = compute_band_totals(
        debit_points, credits(movements, keywords.CYCLE_CREDIT), KEYWORD
    )
    return debit_points.join(totals, debit_points.columns, "left")


def compute_monthly_impact(movements: DataFrame) -> DataFrame:
    """Sum keyword cycle debits by opening month and credits by closing month.

    Amounts are counted once per row of ``find_keyword_cycles``, so a debit that matches three
    credits is counted three times.
    """
    is_opening = col("end") == 0
    debit_rows = col("debit_rows")
    debit_total = total(
        col("debit_amt") * debit_rows * coalesce("partners", lit(1)), is_opening
    )
    credit_total = total(col("partner_amt") * debit_rows, ~is_opening)
    cycle_count = total(col("partners") * debit_rows, is_opening)
    cycle_days = when(is_opening, KEYWORD.days())
    close_date = when(is_opening, col("credit_date"))
    notes = format_string(
        "%d cycle(s) of %d to %d days, closing from %s to %s",
        cycle_count,
        F.min(cycle_days),
        F.max(cycle_days),
        year_month(F.min(close_date)),
        year_month(F.max(close_date)),
    )
    return (
        compute_keyword_totals(movements)
        .select("*", posexplode(array("debit_date", "credit_date")).alias("end", "day"))
        .filter(col("day").isNotNull())
        .groupBy("holder_id", year_month("day").alias("year_month"))
        .agg(
            debit_total.alias("inv_debits"),
            credit_total.alias("inv_credits"),
            (credit_total - debit_total).alias("net_impact"),
            cycle_count.alias("cycle_count"),
            when(cycle_count == 0, "Credit month").otherwise(notes).alias("notes"),
        )
    )


def six_month_cycles(movements: DataFrame, band: Band = SIX_MONTH) -> DataFrame:
    """Return all debit-credit pairs in the band, ignoring keywords, with commission or interest."""
    commission_pct = (
        F.abs(col("credit_amt") - col("debit_amt")) * 100 / col("debit_amt")
    )
    return (
        band_pairs(debits(movements), credits(movements), band)
        .withColumn("cycle_days", band.days())
        .select(
            "holder_id",
            *_CYCLE_COLUMNS,
            F.round(commission_pct, 2).alias("commission_pct"),
        )
    )


def count_six_month_cycles(movements: DataFrame, band: Band = SIX_MONTH) -> DataFrame:
    """Count ``six_month_cycles`` per holder without materializing the pairs."""
    totals = compute_band_totals(_debit_points(movements), credits(movements), band)
    pair_count = col("debit_rows") * col("partners")
    return totals.groupBy("holder_id").agg(F.sum(pair_count).alias("count"))


def find_open_ended_cycles(
    movements: DataFrame,
    band: Band = OPEN_ENDED,
    debit_keywords: Keywords = keywords.OPEN_ENDED,
    limit: int = OPEN_ENDED_ROW_LIMIT,
) -> DataFrame:
    """Left join investment debits to later matching credits and keep each holder's latest rows."""
    return _get_latest_cycles(
        debits(movements, debit_keywords), credits(movements), band, limit
    )


def summarize_cycles(
    movements: DataFrame,
    frequency: DataFrame,
    six_month_counts: DataFrame,
    open_ended_cycles: DataFrame,
) -> DataFrame:
    """Count investment descriptions, six-month cycles and open-ended cycles per holder."""
    counts = _join_holder_counts(
        movements,
        frequency.groupBy("holder_id").agg(count("*").alias("keyword_descriptions")),
        six_month_counts.withColumnRenamed("count", "six_month_cycles"),
        _count_matches(open_ended_cycles),
    )
    unmatched = col("unmatched_count")
    matched = col("matched_count")
    return counts.withColumn(
        "many_open", unmatched * 100 > (matched + unmatched) * OPEN_WARNING_PERCENT
    )


def compute_monthly_recovery(movements: DataFrame, band: Band = EXACT) -> DataFrame:
    """Compute the monthly debit recovery rate, using the matching rule of ``find_exact_cycles``."""
    debit_points = _debit_points(movements)
    boundary_points = get_date_boundary_points(_select_side(movements, "credit"), band)
    recovery_status = (
        band_join(debit_points, boundary_points, band, "left")
        .groupBy(debit_points.columns)
        .agg((count("credit_date") > 0).alias("came_back"))
    )
    debit_rows = col("debit_rows")
    is_recovered = col("came_back")
    amount = col("debit_amt") * debit_rows
    return (
        recovery_status.groupBy(
            "holder_id", year_month("debit_date").alias("year_month")
        )
        .agg(
            total(debit_rows).alias("debits"),
            total(amount).alias("debit_total"),
            total(debit_rows, is_recovered).alias("recovered"),
            total(amount, is_recovered).alias("recovered_total"),
        )
        .withColumn("recovered_pct", col("recovered") * 100 / col("debits"))
    )


def _select_side(movements: DataFrame, side: str) -> DataFrame:
    return movements.select(
        "holder_id",
        col("row_hash").alias(f"{side}_hash"),
        col("transaction_date").alias(f"{side}_date"),
        col("description").alias(f"{side}_desc"),
        zero_if_null(f"{side}_amount").cast(MONEY_TYPE).alias(f"{side}_amt"),
    )


def _select_positive_side(
    movements: DataFrame, side: str, keyword_set: Keywords | None
) -> DataFrame:
    positive = movements.filter(col(f"{side}_amount") > 0)
    return _select_side(
        positive.filter(keyword_set.found_in()) if keyword_set else positive, side
    )


def _debit_points(
    movements: DataFrame, keyword_set: Keywords | None = None
) -> DataFrame:
    return aggregate_points(
        debits(movements, keyword_set), "debit", ["holder_id"]
    ).drop("debit_hash")


def _get_latest_cycles(
    debits_df: DataFrame, credits_df: DataFrame, band: Band, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per holder of the left band join, latest debit first.

    Every debit produces at least one row, so only the latest ``limit`` debits can appear. These
    are inner joined so that Spark can split skewed credit partitions, and a left join then
    restores the unmatched debits.
    """
    holder_key = ["holder_id"]
    debit_key = ["holder_id", "debit_hash"]
    debit_order = [desc("debit_date"), "debit_hash"]
    order = [*debit_order, "credit_date", "credit_hash"]
    latest_debits = materialize(
        top_n_per_group(debits_df, holder_key, debit_order, limit)
    )
    pairs = top_n_per_group(
        band_join(credits_df, latest_debits, band.reversed()), holder_key, order, limit
    )
    joined = latest_debits.join(
        pairs.select(*debit_key, *_CREDIT_COLUMNS), debit_key, "left"
    )
    return (
        top_n_per_group(joined, holder_key, order, limit, rank="row_no")
        .withColumn("cycle_days", band.days())
        .select("holder_id", "row_no", *_CYCLE_COLUMNS)
    )


def _count_matches(cycles: DataFrame) -> DataFrame:
    return cycles.groupBy("holder_id").agg(
        count("credit_hash").alias("matched_count"),
        count_if(col("credit_hash").isNull()).alias("unmatched_count"),
    )


def _join_holder_counts(movements: DataFrame, *count_dfs: DataFrame) -> DataFrame:
    """Left join the counts to every holder in ``movements``, filling missing counts with 0."""
    holders = movements.select("holder_id").distinct()
    for count_df in count_dfs:
        holders = holders.join(count_df, "holder_id", "left")
    return holders.fillna(0)
