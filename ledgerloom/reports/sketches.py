"""Approximate aggregates across all holders, from fixed-size sketches built per task and merged."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    substring,
    when,
    xxhash64,
)

from ledgerloom.banks import ALL_BANKS
from ledgerloom.functions.dates import year_month
from ledgerloom.models.silver import expense_amount, income_amount

# 2^14 registers give a standard error of about 0.8%.
_HLL_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# This many counters limit the count error to about 0.02% of the rows.
_TRACKED_DESCRIPTIONS = 10_000
# Frequency threshold, halfway between 0.5% (must be reported) and 0.4% (may be omitted).
_FREQUENT_SHARE = 0.0045


def build_monthly_sketches(movements: DataFrame) -> DataFrame:
    """Count rows and build HyperLogLog sketches of descriptions and holders per bank and month."""
    # Hash descriptions so that empty strings, which the sketch ignores, are still counted.
    description_hash = when(col("description").isNotNull(), xxhash64("description"))
    return movements.groupBy(
        "bank_code", year_month("transaction_date").alias("year_month")
    ).agg(
        count("*").alias("movements"),
        hll_sketch_agg(description_hash, _HLL_BITS).alias("descriptions"),
        hll_sketch_agg("holder_id", _HLL_BITS).alias("holders"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into monthly, yearly and all-time estimates, per bank and overall."""
    periods = array("year_month", substring("year_month", 1, 4), lit("all"))
    return (
        sketches.withColumn("bank_scope", explode(array("bank_code", lit(ALL_BANKS))))
        .withColumn("period_label", explode(periods))
        .groupBy("bank_scope", "period_label")
        .agg(
            F.sum("movements").alias("movements"),
            hll_sketch_estimate(hll_union_agg("descriptions")).alias(
                "approx_descriptions"
            ),
            hll_sketch_estimate(hll_union_agg("holders")).alias("approx_holders"),
        )
    )


def estimate_amount_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate quantiles, with min and max, of positive income and expense per bank and month."""
    month = year_month("transaction_date").alias("year_month")
    quantiles = percentile_approx(
        "amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        silver.withColumn(
            "amount", greatest(income_amount(), expense_amount()).cast("double")
        )
        .filter(col("amount") > 0)
        .groupBy("bank_code", month, "movement_type")
        .agg(
            count("*").alias("movements"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def find_frequent_descriptions(movements: DataFrame) -> DataFrame:
    """Find descriptions that occur in about 0.5% or more of a bank's movements, ignoring nulls."""
    top_k = call_function(
        "approx_top_k",
        col("description"),
        lit(math.ceil(2 / _FREQUENT_SHARE)),
        lit(_TRACKED_DESCRIPTIONS),
    )
    return (
        movements.filter(col("description").isNotNull())
        .groupBy("bank_code")
        .agg(top_k.alias("top"), count("*").alias("bank_movements"))
        .select(
            "bank_code",
            inline("top").alias("description", "approx_movements"),
            "bank_movements",
        )
        .filter(col("approx_movements") >= col("bank_movements") * _FREQUENT_SHARE)
    )
