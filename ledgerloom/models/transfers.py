"""Matching logic for transfers between a holder's own banks.

A positive debit and a positive credit match if they have the same holder, different banks and
equal amounts at two decimals, and the credit is dated 0 to 7 days after the debit. Matching is
many-to-many. A row with both a positive debit and a positive credit has two legs.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    struct,
    when,
)

from ledgerloom.banks import BANK_CODES
from ledgerloom.functions.dates import day_bucket, day_buckets
from ledgerloom.operators.frames import enable_skew_join

MAX_LAG_DAYS = 7
DEBIT, CREDIT = "debit", "credit"

# The only columns used for matching. Rows with the same signature have the same matches.
SIGNATURE = ["holder_id", "transaction_date", "debit_leg", "credit_leg", "bank_code"]

# Sentinel for a non-positive side. Zero can't be used: 0.004 is a valid leg that rounds to zero.
_NO_LEG = -1

# Larger blocks replicate fewer credits to a second block; smaller ones yield fewer candidate pairs.
_BLOCK_DAYS = 16


def with_signature(movements: DataFrame) -> DataFrame:
    """Add the rounded leg amount columns required by ``SIGNATURE``."""
    return movements.withColumns(
        {f"{side}_leg": _leg_amount(side) for side in (DEBIT, CREDIT)}
    )


def explode_other_banks(bank_code: str) -> Column:
    """Explode to one row per bank except the given column's, so other banks can be equi-joined."""
    return explode(array_remove(lit(list(BANK_CODES)), col(bank_code)))


def get_first_matches(movements: DataFrame, rank: Column) -> DataFrame:
    """For each matched leg, return the minimum ``rank`` among its matches at each other bank.

    The result has one row per ``SIGNATURE`` and ``side``, with the leg's ``amount``, the number of
    ``movements`` that share it, and ``partners``, an array of ``rank`` and ``bank_code``. Pairs are
    never enumerated: rows are aggregated by signature before the shuffle, so an amount that a
    holder moves a million times a day contributes only one row per day to the matching window.
    """
    signatures = with_signature(movements).groupBy(SIGNATURE)
    legs = _explode_legs(
        signatures.agg(F.min(rank).alias("rank"), count("*").alias("movements"))
    )
    return legs.filter("matched").select(
        *SIGNATURE, "side", "amount", "movements", _non_null_matches()
    )


def flag_legs(df: DataFrame) -> DataFrame:
    """Return one row per leg with a ``matched`` flag. Rows without a leg appear once.

    All rows with the same holder and amount share a window partition. This avoids a join but is
    only suitable for holders known to be small; ``flag_transfers`` handles any size.
    """
    return _explode_legs(with_signature(df).withColumn("rank", lit(True)))


def flag_transfers(movements: DataFrame) -> DataFrame:
    """Add ``is_transfer``, which is true if either leg has a match. Scans the input twice."""
    matched = get_first_matches(movements, lit(True)).select(SIGNATURE).distinct()
    return (
        with_signature(movements)
        .join(
            enable_skew_join(matched).withColumn("matched", lit(True)),
            SIGNATURE,
            "left",
        )
        .select(*movements.columns, col("matched").isNotNull().alias("is_transfer"))
    )


def get_matched_legs(movements: DataFrame) -> DataFrame:
    """Return one row per matched leg, with the date and bank of its earliest match."""
    earliest = array_min("partners")
    return (
        with_signature(movements)
        .join(get_first_matches(movements, col("transaction_date")), SIGNATURE)
        .select(
            "holder_id",
            "row_hash",
            "side",
            "amount",
            "bank_code",
            "transaction_date",
            earliest["bank_code"].alias("partner_bank"),
            earliest["rank"].alias("partner_date"),
        )
    )


def transfer_pairs(debit_df: DataFrame, credit_df: DataFrame) -> DataFrame:
    """Return all matching debit-credit pairs. The two inputs may be the same DataFrame.

    Only distinct (holder, amount, bank, date) keys are compared, a bounded number per date block.
    Rows are then equi-joined back on those keys, so the cost is linear in input plus output size.
    Both inputs are scanned twice.
    """
    debits = _select_side(debit_df, DEBIT)
    credits = _select_side(credit_df, CREDIT)
    debit_keys, credit_keys = (
        ["holder_id", "amount", f"{side}_bank", f"{side}_date"]
        for side in (DEBIT, CREDIT)
    )
    debit_blocks = debits.select(
        *debit_keys, day_bucket("debit_date", _BLOCK_DAYS).alias("block")
    )
    credit_blocks = (
        credits.select(credit_keys)
        .distinct()
        .withColumn("debit_bank", explode_other_banks("credit_bank"))
        .withColumn(
            "block", explode(day_buckets("credit_date", _BLOCK_DAYS, MAX_LAG_DAYS, 0))
        )
    )
    lag_days = datediff("credit_date", "debit_date")
    return (
        debit_blocks.distinct()
        .join(credit_blocks, ["holder_id", "amount", "debit_bank", "block"])
        .filter(lag_days.between(0, MAX_LAG_DAYS))
        .join(debits, debit_keys)
        .join(credits, credit_keys)
        .select(
            "holder_id",
            "debit_hash",
            "credit_hash",
            "debit_bank",
            "credit_bank",
            "debit_date",
            "credit_date",
            "amount",
            lag_days.alias("lag_days"),
        )
    )


def _explode_legs(signature_df: DataFrame) -> DataFrame:
    legs = signature_df.selectExpr(
        "*",
        "unix_date(transaction_date) AS day",
        f"stack(2, '{DEBIT}', debit_leg, '{CREDIT}', credit_leg) AS (side, amount)",
    ).filter(f"amount != {_NO_LEG} OR side = '{DEBIT}' AND credit_leg = {_NO_LEG}")
    first_matches = {
        f"first_at_{code}": _first_match_at_bank(code) for code in BANK_CODES
    }
    matched = expr(
        f"amount != {_NO_LEG} AND coalesce({', '.join(first_matches)}) IS NOT NULL"
    )
    return legs.withColumns(first_matches).withColumn("matched", matched)


@cache
def _leg_amount(side: str) -> Column:
    amount = col(f"{side}_amount")
    return when(amount > 0, F.round(amount, 2)).otherwise(_NO_LEG)


@cache
def _first_match_at_bank(bank_code: str) -> Column:
    day_window = Window.partitionBy("holder_id", "amount").orderBy("day")
    at_bank = col("bank_code") == bank_code
    is_debit = col("side") == DEBIT
    min_credit_rank = F.min(when(at_bank & ~is_debit, col("rank")))
    min_debit_rank = F.min(when(at_bank & is_debit, col("rank")))
    return (
        when(at_bank, None)
        .when(is_debit, min_credit_rank.over(day_window.rangeBetween(0, MAX_LAG_DAYS)))
        .otherwise(min_debit_rank.over(day_window.rangeBetween(-MAX_LAG_DAYS, 0)))
    )


@cache
def _non_null_matches() -> Column:
    matches = [
        struct(col(f"first_at_{code}").alias("rank"), lit(code).alias("bank_code"))
        for code in BANK_CODES
    ]
    return F.filter(array(*matches), lambda x: x["rank"].isNotNull()).alias("partners")


def _select_side(movements: DataFrame, side: str) -> DataFrame:
    return movements.filter(col(f"{side}_amount") > 0).select(
        "holder_id",
        F.round(f"{side}_amount", 2).alias("amount"),
        col("row_hash").alias(f"{side}_hash"),
        col("bank_code").alias(f"{side}_bank"),
        col("transaction_date").alias(f"{side}_date"),
    )
