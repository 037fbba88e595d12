"""Reports on investment products, open placements, rollovers and rates of return."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    datediff,
    exp,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from ledgerloom.functions import keywords
from ledgerloom.functions.amounts import total
from ledgerloom.functions.dates import year_month
from ledgerloom.functions.keywords import Keywords
from ledgerloom.operators.band_join import Band, Ratio, band_join
from ledgerloom.operators.band_totals import (
    compute_band_totals,
    get_amount_boundary_points,
)
from ledgerloom.operators.chains import find_chain_ends
from ledgerloom.operators.frames import enable_skew_join
from ledgerloom.reports import cycles
from ledgerloom.storage.scratch import materialize

TYPICAL_TERM_DAYS = 180

# A rollover reinvests 95% to 100% of the proceeds within 10 days.
ROLLOVER = Band(
    Ratio.percent(95, 100), min_days=0, max_days=10, left="credit", right="debit"
)

_NEWTON_STEPS = 12
_FACTOR_DECIMALS = 9


def descriptions(
    movements: DataFrame, wording: Keywords = keywords.CONCEPTS
) -> DataFrame:
    """Return each holder's distinct descriptions that match investment or retention keywords."""
    return (
        movements.filter(wording.found_in())
        .select("holder_id", "description")
        .distinct()
    )


def frequency(
    movements: DataFrame, wording: Keywords = keywords.FREQUENCY
) -> DataFrame:
    """Count and sum investment movements by holder and description."""
    return (
        movements.filter(wording.found_in())
        .groupBy("holder_id", "description")
        .agg(
            count("*").alias("freq"),
            total("debit_amount").alias("total_debits"),
            total("credit_amount").alias("total_credits"),
        )
    )


def by_month(movements: DataFrame, wording: Keywords = keywords.MONTHLY) -> DataFrame:
    """Aggregate investment and retention movements by holder, bank, month and description."""
    month = year_month("transaction_date").alias("year_month")
    return (
        movements.filter(wording.found_in())
        .groupBy("holder_id", "bank_code", month, "description")
        .agg(
            count("*").alias("cnt"),
            (total("debit_amount") + total("credit_amount")).alias("total_amt"),
            total("debit_amount").alias("debit_amt"),
            total("credit_amount").alias("credit_amt"),
        )
    )


def find_open_placements(movements: DataFrame, as_of: Column) -> DataFrame:
    """Aggregate investment debits with no later matching credit, bucketed by age at ``as_of``."""
    band = cycles.OPEN_ENDED
    boundary_points = get_amount_boundary_points(cycles.credits(movements), band)
    debits_df = cycles.debits(movements, keywords.OPEN_ENDED)
    min_term_days = cycles.KEYWORD.min_days
    max_term_days = cycles.KEYWORD.max_days
    age_band = (
        when(col("age") < min_term_days, f"0-{min_term_days - 1}")
        .when(col("age") <= max_term_days, f"{min_term_days}-{max_term_days}")
        .otherwise(f"{max_term_days + 1}+")
    )
    return (
        band_join(debits_df, boundary_points, band, "left_anti")
        .withColumn("age", datediff(as_of, "debit_date"))
        .groupBy("holder_id", age_band.alias("age_band"))
        .agg(
            count("*").alias("placements"),
            F.sum("debit_amt").alias("open_amount"),
            F.min("debit_date").alias("oldest_date"),
        )
    )


def get_placement_status(debits_df: DataFrame, credits_df: DataFrame) -> DataFrame:
    """Label ``cycles.debits`` rows as recovered or open, with the first matching credit date."""
    boundary_points = get_amount_boundary_points(credits_df, cycles.OPEN_ENDED)
    first_credit_date = F.min("credit_date")
    return (
        band_join(debits_df, boundary_points, cycles.OPEN_ENDED, "left")
        .groupBy("holder_id", "debit_hash", "debit_date", "debit_amt")
        .agg(
            when(first_credit_date.isNull(), "open")
            .otherwise("recovered")
            .alias("status"),
            first_credit_date.alias("first_credit_date"),
        )
    )


def match_placement_returns(movements: DataFrame) -> DataFrame:
    """Match each keyword cycle debit to the credit closest to the typical term, if any."""
    band = cycles.KEYWORD
    join_key = ["debit_amt", "holder_id", "debit_date"]
    debits_df = cycles.debits(movements, keywords.CYCLE_DEBIT)
    credits_df = cycles.credits(movements, keywords.CYCLE_CREDIT)
    term_deviation = F.abs(band.days() - TYPICAL_TERM_DAYS)
    best_matches = (
        compute_band_totals(
            debits_df.select(join_key).distinct(),
            credits_df,
            band,
            ["credit_hash", "credit_amt"],
        )
        .groupBy(join_key)
        .agg(F.min(struct(term_deviation, "credit_date", "best.*")).alias("best"))
    )
    return debits_df.join(enable_skew_join(best_matches), join_key, "left").select(
        "holder_id",
        "debit_hash",
        "debit_date",
        "debit_amt",
        "best.credit_date",
        "best.credit_amt",
    )


def find_reinvestment_chains(movements: DataFrame) -> DataFrame:
    """Link each placement to the next one funded by its proceeds and to the last in its chain."""
    placements = materialize(match_placement_returns(movements))
    join_key = ["credit_amt", "holder_id", "credit_date"]
    credit_points = placements.select(join_key).dropna().distinct()
    successors = (
        compute_band_totals(credit_points, placements, ROLLOVER, prefer=["debit_hash"])
        .groupBy(join_key)
        .agg(
            F.min(struct("debit_date", "best.debit_hash"))["debit_hash"].alias(
                "next_hash"
            )
        )
    )
    linked = materialize(
        placements.join(enable_skew_join(successors), join_key, "left")
    )

    def build_node_id(hash_column: str) -> Column:
        has_hash = col(hash_column).isNotNull()
        return when(has_hash, struct("holder_id", col(hash_column).alias("row_hash")))

    chain_ends = find_chain_ends(
        linked.select(
            build_node_id("debit_hash").alias("node"),
            build_node_id("next_hash").alias("next"),
        )
    )
    final_placements = linked.filter(col("next_hash").isNull()).select(
        build_node_id("debit_hash").alias("last"),
        col("debit_amt").alias("last_amt"),
        col("credit_date").isNotNull().alias("is_closed"),
    )
    return (
        linked.withColumn("node", build_node_id("debit_hash"))
        .join(chain_ends, "node")
        .join(final_placements, "last")
        .select(
            "holder_id",
            "debit_hash",
            "debit_date",
            "debit_amt",
            "next_hash",
            col("last.row_hash").alias("last_hash"),
            "last_amt",
            col("steps").alias("rollovers"),
            "is_closed",
        )
    )


def compute_return_rates(movements: DataFrame) -> DataFrame:
    """Compute the annual growth factor implied by each holder's closed placements and proceeds.

    Placements are first summed by duration, so each holder's equation has at most 61 terms.
    """
    by_term = (
        match_placement_returns(movements)
        .filter(col("credit_date").isNotNull())
        .groupBy("holder_id", cycles.KEYWORD.days().alias("days"))
        .agg(
            count("*").alias("cycles"),
            F.sum("debit_amt").alias("invested"),
            F.sum("credit_amt").alias("returned"),
        )
    )
    term = struct(
        (col("days") / 365).alias("years"),
        col("invested").cast("double").alias("invested"),
    )
    holder_totals = by_term.groupBy("holder_id").agg(
        *[F.sum(name).alias(name) for name in ("cycles", "invested", "returned")],
        sort_array(collect_list(term)).alias("terms"),
    )
    factor = _solve_annual_growth_factor(col("terms"), col("returned").cast("double"))
    return holder_totals.withColumn(
        "yearly_factor", F.round(factor, _FACTOR_DECIMALS)
    ).drop("terms")


def _solve_annual_growth_factor(terms: Column, proceeds: Column) -> Column:
    """Solve for the annual growth factor using Newton's method.

    Iterates on the continuously compounded rate, in which future value is convex and increasing.
    """

    def apply_newton_step(rate: Column, _: Column) -> Column:
        def future_value(term: Column) -> Column:
            return term["invested"] * exp(rate * term["years"])

        value = aggregate(terms, lit(0.0), lambda acc, term: acc + future_value(term))
        derivative = aggregate(
            terms, lit(0.0), lambda acc, term: acc + future_value(term) * term["years"]
        )
        return rate - (value - proceeds) / derivative

    return exp(
        aggregate(sequence(lit(1), lit(_NEWTON_STEPS)), lit(0.0), apply_newton_step)
    )
