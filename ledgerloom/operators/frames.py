"""General DataFrame utilities."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def enable_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate so Spark can split hot keys when joining on its grouping key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    An aggregate is already partitioned by its key, so without the hint all rows of a hot key would
    be joined in one task.
    """
    return aggregated.hint("rebalance")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows per group, numbered from 1 in column ``rank`` if given.

    Spark also applies limits of up to 1000 before the shuffle, so each task sends at most ``limit``
    rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    ranked = df.withColumn("_position", row_number).where(col("_position") <= limit)
    return (
        ranked.withColumnRenamed("_position", rank)
        if rank
        else ranked.drop("_position")
    )


def add_row_numbers_by_range(
    df: DataFrame,
    group_cols: Sequence[str],
    range_id: Column,
    order_by: Column | str,
    rank: str,
) -> DataFrame:
    """Add 1-based row numbers within each group, ordered by ``range_id`` and then ``order_by``.

    Each range is sorted independently and offset by the row count of the preceding ranges, so a
    group can be any size as long as its number of ranges is bounded. Scans the input twice.
    """
    df = df.withColumn("_range", range_id)
    partition_cols = [*group_cols, "_range"]
    running_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("_range")
    )
    offsets = (
        df.groupBy(partition_cols)
        .count()
        .select(*partition_cols, (running_count - col("count")).alias("_offset"))
    )
    return (
        df.withColumn(
            rank,
            F.row_number().over(Window.partitionBy(partition_cols).orderBy(order_by)),
        )
        .join(offsets, partition_cols)
        .withColumn(rank, col(rank) + col("_offset"))
        .drop("_range", "_offset")
    )


def deduplicate_stream(stream: DataFrame, key_cols: list[str]) -> DataFrame:
    """Deduplicate a stream by key, emitting a row as soon as its key first appears.

    Streaming deduplication has no partial aggregation, so every duplicate would be shuffled to the
    task that holds the key's state. To reduce that, each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                ~batch.select(key_cols).to_pandas().duplicated().to_numpy()
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_cols
    )
