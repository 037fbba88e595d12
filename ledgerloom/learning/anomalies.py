"""Rank anomalous movements for review in imbalanced months that no cycle explains.

Each holder's baseline statistics are computed separately for income and expense. Movements are
scored against leave-one-out statistics, so an outlier cannot skew its own baseline.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    cos,
    count,
    dayofmonth,
    format_string,
    greatest,
    hypot,
    last_day,
    least,
    lit,
    log10,
    log1p,
    sin,
    sqrt,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from ledgerloom.functions.dates import year_month
from ledgerloom.functions.text import wording
from ledgerloom.models.silver import EXPENSE, INCOME, expense_amount, income_amount
from ledgerloom.operators.frames import add_row_numbers_by_range, enable_skew_join
from ledgerloom.operators.prefilter import possibly_among
from ledgerloom.storage.scratch import materialize

# Prior variance of log amounts, and its weight as a pseudo-count of movements.
_PRIOR_VARIANCE = 0.25
_PRIOR_MOVEMENTS = 2
_MIN_DESCRIPTION_SAMPLES = 4

_HOLDER_KEY = ["holder_id", "movement_type"]
_DESCRIPTION_KEY = [*_HOLDER_KEY, "wording"]
_MONTH_KEY = ["holder_id", "bank_code", "year_month"]
_MONTH_TYPE_KEY = [*_MONTH_KEY, "movement_type"]
_REASONS = ("amount", "description", "timing")


def rank_anomalies(silver_df: DataFrame, unexplained_df: DataFrame) -> DataFrame:
    """Rank movements of the dominant type for each ``imbalance.find_unexplained_months`` row.

    ``amount_score`` is the z-score of the log amount, floored at 0, relative to movements with the
    same normalised description, or to the holder's baseline if the description is rare.
    ``description_score`` is high for descriptions the holder rarely uses, and ``timing_score`` for
    recurring payments on an unusual day of the month. ``score`` is their sum, and ``priority`` is
    ``score`` times the movement's share of the imbalance, rounded to three significant digits.
    ``review_rank`` orders by descending priority, with ``row_hash`` as the tiebreaker.
    """
    movements_df = _with_features(silver_df)
    description_stats_df = movements_df.groupBy(_DESCRIPTION_KEY).agg(
        _moments().alias("habit"),
        F.sum(cos("angle")).alias("sum_cos"),
        F.sum(sin("angle")).alias("sum_sin"),
    )
    holder_stats_df = movements_df.groupBy(_HOLDER_KEY).agg(_moments().alias("overall"))
    dominant_type = when(col("net_flow") > 0, EXPENSE).otherwise(INCOME)
    months_df = materialize(
        unexplained_df.select(
            *_MONTH_KEY, dominant_type.alias("movement_type"), "net_flow"
        )
    )
    # Recompute features after the join, which is cheaper than shuffling them.
    candidates_df = _with_features(
        possibly_among(movements_df, months_df, _MONTH_TYPE_KEY).join(
            months_df, _MONTH_TYPE_KEY
        )
    )

    scores = [col(f"{reason}_score") for reason in _REASONS]
    top_component = array_max(
        arrays_zip(array(*scores), lit(list(_REASONS)).alias("reason"))
    )
    imbalance_share = least(col("amount").cast("double") / F.abs("net_flow"), lit(1.0))
    scored_df = (
        candidates_df.join(enable_skew_join(description_stats_df), _DESCRIPTION_KEY)
        .join(enable_skew_join(holder_stats_df), _HOLDER_KEY)
        .withColumns({name: F.round(score, 3) for name, score in _scores().items()})
        .select(
            *_MONTH_KEY,
            "net_flow",
            "row_hash",
            "transaction_date",
            "movement_type",
            "description",
            "amount",
            *scores,
            F.round(sum(scores), 3).alias("score"),
            top_component["reason"].alias("main_reason"),
            imbalance_share.alias("share_of_imbalance"),
        )
    )
    priority = format_string("%.2e", col("score") * col("share_of_imbalance"))
    scored_df = materialize(
        scored_df.withColumn("priority", priority.cast("double")), dense=True
    )
    range_key = struct(-col("priority"), substring("row_hash", 1, 2))
    return add_row_numbers_by_range(
        scored_df, _MONTH_KEY, range_key, "row_hash", rank="review_rank"
    )


def _with_features(silver_df: DataFrame) -> DataFrame:
    amount = greatest(income_amount(), expense_amount())
    day = col("transaction_date")
    return silver_df.filter(amount > 0).withColumns(
        {
            "year_month": year_month(day),
            "amount": amount,
            "size": log1p(amount),
            "wording": xxhash64(wording("description")),
            # Encode the day of month cyclically, so the 31st is adjacent to the 1st.
            "angle": dayofmonth(day) / dayofmonth(last_day(day)) * math.tau,
        }
    )


def _moments() -> Column:
    log_amount = col("size")
    return struct(
        count("*").alias("n"),
        F.sum(log_amount).alias("sum"),
        F.sum(log_amount * log_amount).alias("squares"),
    )


def _scores() -> dict[str, Column]:
    log_amount = col("size")
    other_occurrences = col("habit.n") - 1
    baseline = when(
        other_occurrences >= _MIN_DESCRIPTION_SAMPLES, col("habit")
    ).otherwise(col("overall"))
    sample_count = baseline["n"] - 1
    mean = coalesce(try_divide(baseline["sum"] - log_amount, sample_count), log_amount)
    sum_sq_deviations = (
        baseline["squares"] - log_amount * log_amount - sample_count * mean * mean
    )
    variance = (sum_sq_deviations + _PRIOR_VARIANCE * _PRIOR_MOVEMENTS) / (
        sample_count + _PRIOR_MOVEMENTS
    )

    # The resultant vector of the other occurrences is long if they cluster on one day of the month.
    x = col("sum_cos") - cos("angle")
    y = col("sum_sin") - sin("angle")
    timing_deviation = hypot(x, y) - (x * cos("angle") + y * sin("angle"))
    return {
        "amount_score": greatest((log_amount - mean) / sqrt(variance), lit(0.0)),
        "description_score": log10("overall.n") / (other_occurrences + 1),
        "timing_score": timing_deviation / (other_occurrences + _PRIOR_MOVEMENTS),
    }
