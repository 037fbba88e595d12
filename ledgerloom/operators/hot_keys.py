"""Handle data skew by isolating hot keys that have too many rows for one task."""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

MIN_HOT_ROWS_SETTING = "spark.ledgerloom.minHotRows"
_DEFAULT_MIN_HOT_ROWS = "50000"
_ROWS_PER_TASK = 500_000


class Split(NamedTuple):
    """Rows split by whether their key is hot.

    ``ordinary`` is partitioned by the key, so per-key aggregations and windows need no further
    shuffle. ``hot`` is ``None`` if no key is hot, and must never be partitioned by the key alone.
    """

    ordinary: DataFrame
    hot: DataFrame | None

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> "Split":
        """Apply the same transformation to both parts."""
        return Split(
            transform(self.ordinary), None if self.hot is None else transform(self.hot)
        )


def split_hot_keys(
    rows: DataFrame,
    key: str,
    shrink: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> Split:
    """Split off keys whose row count exceeds both half a partition and the configured minimum.

    Detection reads only the key column and finds at most two hot keys per partition. ``shrink``,
    a row-wise transformation that preserves the key, is applied to both parts. It runs before the
    shuffle, unless the table is small enough that a single task may be reading all of it.
    """
    spark = rows.sparkSession
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, _DEFAULT_MIN_HOT_ROWS))
    counts = rows.rollup(key).count().filter(col("count") > min_rows)
    top_counts = (
        counts.orderBy(desc("count")).limit(2 * _max_partitions(spark) + 1).collect()
    )
    if not top_counts:
        return Split(shrink(rows.repartition(key)), None)

    # The rollup's grand total sorts first.
    total_rows = top_counts[0]["count"]
    num_partitions = _estimate_num_partitions(spark, total_rows)
    threshold = total_rows / num_partitions / 2
    hot_keys = [
        value for value, count in top_counts if value is not None and count > threshold
    ]

    def repartition_and_shrink(df: DataFrame) -> DataFrame:
        if total_rows <= _ROWS_PER_TASK:
            return shrink(df.repartition(num_partitions, key))
        return shrink(df).repartition(num_partitions, key)

    if not hot_keys:
        return Split(repartition_and_shrink(rows), None)
    is_hot = col(key).isNotNull() & col(key).isin(hot_keys)
    return Split(
        repartition_and_shrink(rows.filter(~is_hot)), shrink(rows.filter(is_hot))
    )


def _max_partitions(spark: SparkSession) -> int:
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate a partition count from the row count, rounding up to full waves of tasks.

    Spark would size partitions by bytes, which is misleading because these rows compress well.
    """
    cores = spark.sparkContext.defaultParallelism
    return min(
        cores * math.ceil(rows / (cores * _ROWS_PER_TASK)), _max_partitions(spark)
    )
