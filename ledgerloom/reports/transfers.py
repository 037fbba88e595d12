"""Reports on transfers between a holder's own banks: flows, ambiguous matches and near misses."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    concat_ws,
    count_distinct,
    count_if,
    datediff,
    explode,
    last_day,
    struct,
)

from ledgerloom.functions.amounts import total
from ledgerloom.functions.dates import year_month
from ledgerloom.models.silver import EXPENSE, INCOME, is_type
from ledgerloom.models.transfers import (
    CREDIT,
    DEBIT,
    MAX_LAG_DAYS,
    SIGNATURE,
    explode_other_banks,
    get_first_matches,
    get_matched_legs,
    with_signature,
)
from ledgerloom.operators.band_join import Band, Ratio
from ledgerloom.operators.band_totals import compute_band_totals
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.frames import enable_skew_join
from ledgerloom.operators.leg_matching import match_one_to_one
from ledgerloom.storage.scratch import materialize

# A transfer that lost up to 2% in fees, or was booked a day early or up to two weeks late.
NEAR_MISS = Band(Ratio.percent(98, 100), min_days=-1, max_days=14)


def compute_monthly_flows(movements: DataFrame) -> DataFrame:
    """Aggregate internal transfers by month and bank pair, using each debit's earliest credit."""
    debits = (
        get_first_matches(movements, col("transaction_date"))
        .filter(col("side") == DEBIT)
        .withColumn("credit", array_min("partners"))
    )
    debit_date = col("transaction_date")
    credit_date = col("credit.rank")
    count = col("movements")
    amount = col("amount") * count
    return debits.groupBy(
        year_month(debit_date).alias("year_month"),
        col("bank_code").alias("debit_bank"),
        col("credit.bank_code").alias("credit_bank"),
    ).agg(
        F.sum(count).alias("transfers"),
        count_distinct("holder_id").alias("holders"),
        F.sum(amount).alias("amount"),
        total(amount, credit_date > last_day(debit_date)).alias("in_transit_amount"),
        (F.sum(datediff(credit_date, debit_date) * count) / F.sum(count)).alias(
            "mean_lag_days"
        ),
    )


def groups(movements: DataFrame) -> DataFrame:
    """Label each transfer with its connected component in the graph of matched movements.

    All legs have equal-length match windows, so linking each to its earliest match at every other
    bank yields the same components as linking all pairs, with at most two edges per leg.
    """
    node = concat_ws(":", "row_hash", "holder_id")
    first_matches = get_first_matches(
        movements, struct("transaction_date", node.alias("node"))
    )
    legs = materialize(
        with_signature(movements)
        .join(first_matches, SIGNATURE)
        .select("holder_id", "row_hash", "side", node.alias("node"), "partners.rank")
    )
    edges = legs.select(col("node").alias("a"), explode("rank.node").alias("b"))
    members = materialize(
        legs.join(connected_components(edges), "node")
        .groupBy("node", "holder_id", "row_hash", "component")
        .agg(*[count_if(col("side") == side).alias(side) for side in (DEBIT, CREDIT)])
    )
    group_stats = members.groupBy("component").agg(
        F.min("row_hash").alias("group_hash"),
        F.count("*").alias("group_size"),
        F.sum(DEBIT).alias("group_debits"),
        F.sum(CREDIT).alias("group_credits"),
        (F.count("*") > 2).alias("is_ambiguous"),
    )
    labelled = members.select("component", "holder_id", "row_hash")
    return labelled.join(enable_skew_join(group_stats), "component").drop("component")


def match_transfer_legs(movements: DataFrame) -> DataFrame:
    """Match transfer legs one-to-one, shortest lag first. Unmatched legs get a null partner."""
    legs = get_matched_legs(movements).drop("partner_bank", "partner_date")
    return match_one_to_one(legs, MAX_LAG_DAYS).drop("bank_code", "transaction_date")


def find_near_misses(silver: DataFrame, band: Band = NEAR_MISS) -> DataFrame:
    """Pair income rows with the closest near-matching expense at another of the holder's banks."""
    income = _select_side(silver, INCOME, CREDIT)
    expense = _select_side(silver, EXPENSE, DEBIT)
    join_keys = ["credit_amt", "holder_id", "credit_date", "credit_bank"]
    sort_key = struct(
        (col("best.debit_amt") - col("credit_amt")).alias("shortfall"),
        F.abs(band.days()),
        "best.debit_hash",
        "debit_bank",
        band.days().alias("lag_days"),
    )
    debit_bank = explode_other_banks("credit_bank").alias("debit_bank")
    probes = income.select(join_keys).distinct().select("*", debit_bank)
    per_bank_band = replace(band.reversed(), within=("holder_id", "debit_bank"))
    candidates = (
        compute_band_totals(
            probes, expense, per_bank_band, prefer=["debit_amt", "debit_hash"]
        )
        .groupBy(join_keys)
        .agg(F.sum("partners").alias("candidates"), F.min(sort_key).alias("best"))
    )
    return income.join(enable_skew_join(candidates), join_keys).select(
        "holder_id",
        "credit_hash",
        "credit_bank",
        "credit_date",
        "credit_amt",
        "candidates",
        "best.debit_hash",
        "best.debit_bank",
        "best.shortfall",
        "best.lag_days",
    )


def _select_side(silver: DataFrame, movement_type: str, side: str) -> DataFrame:
    return silver.filter(is_type(movement_type) & (col(f"{side}_amount") > 0)).select(
        "holder_id",
        col("row_hash").alias(f"{side}_hash"),
        col("bank_code").alias(f"{side}_bank"),
        col("transaction_date").alias(f"{side}_date"),
        col(f"{side}_amount").alias(f"{side}_amt"),
    )
