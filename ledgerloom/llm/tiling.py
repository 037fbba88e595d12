"""Partition the rows of an incidence matrix into tiles: pairs of bounded-size row strips.

A row is assigned to one block per blocking key in ``pivots``. In its home blocks (``homes``) it can
match any row. Elsewhere it is probe-only and can match only smaller rows for which that block is a
home block. A pair is owned by the first block that contains both rows and is a home block of either.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from ledgerloom.storage.scratch import materialize

# A first home block with more strips than this is hot. Each of its rows goes into _TRIALS tiles.
_HOT_BLOCK_STRIPS = 4
_TRIALS = 2

_ALL_ROWS = "everyone"


def all_tiles(df: DataFrame, load: Column) -> DataFrame:
    """Replicate each row to its blocks' tiles. ``load`` is the fraction of a strip a row fills.

    Rows in a block's highest-load exclusion group (``circle``) are paired only with rows outside
    it, so the group's cost is linear in its row count.
    """
    block_rows = df.withColumn("block", explode("pivots"))
    group_stats = (
        block_rows.withColumn(
            "circle", explode(array_append(_exclusion_groups(), _ALL_ROWS))
        )
        .groupBy("block", "circle")
        .agg(count("*").alias("members"), F.sum(load).alias("load"))
    )
    largest_group = F.max(when(col("circle") != _ALL_ROWS, struct("load", "circle")))
    inner_load = coalesce(largest_group["load"], lit(0))
    blocks = group_stats.groupBy("block").agg(
        F.max("members").alias("members"),
        largest_group["circle"].alias("circle"),
        _strip_count(inner_load).alias("inner_strips"),
        _strip_count(F.max("load") - inner_load).alias("outer_strips"),
    )
    blocks = materialize(
        blocks.filter((col("members") > 1) & (col("outer_strips") > 0))
    )

    is_inner = array_contains(_exclusion_groups(), col("circle"))
    row_hash = xxhash64("row")
    outer_strips = col("outer_strips")
    inner_strips = col("inner_strips")
    strip = when(is_inner, outer_strips + pmod(row_hash, inner_strips))
    n_partners = when(is_inner, outer_strips).otherwise(outer_strips + inner_strips)
    paired_rows = (
        block_rows.join(blocks, "block")
        .withColumn("strip", strip.otherwise(pmod(row_hash, outer_strips)))
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
    )
    return _with_tile_keys(paired_rows, df.columns)


def trial_tiles(df: DataFrame, load: Column) -> DataFrame:
    """Hash each row of a hot home block into a few strips, pairing each strip with itself.

    The strips overlap enough to connect almost all rows of a near-duplicate cluster.
    """
    block_rows = df.filter(size("homes") > 0).withColumn("block", get("homes", 0))
    block_sizes = block_rows.groupBy("block").agg(ceil(F.sum(load)).alias("strips"))
    n_strips = col("strips")
    strip_ids = (
        n * n_strips + pmod(xxhash64("row", lit(n)), n_strips) for n in range(_TRIALS)
    )
    paired_rows = (
        block_rows.join(
            materialize(block_sizes.filter(n_strips > _HOT_BLOCK_STRIPS)), "block"
        )
        .withColumn("strip", explode(array(*strip_ids)))
        .withColumn("partner", col("strip"))
    )
    return _with_tile_keys(paired_rows, df.columns)


def _exclusion_groups() -> Column:
    """Return a row's exclusion groups: sets of rows needing no pairwise comparison in ``block``.

    The groups are probe-only rows (``guests``), rows with the same earlier home block, and rows in
    the same known ``component``.
    """
    block = col("block")
    first_home = get("homes", 0)
    probe_only_group = when(~array_contains("homes", block), "guests")
    earlier_home_group = when(first_home < block, concat(lit("home "), first_home))
    component_group = concat(lit("component "), "component")
    return array_compact(array(probe_only_group, earlier_home_group, component_group))


def _strip_count(full_strips: Column) -> Column:
    # Split medium-sized blocks into smaller strips than memory requires to increase parallelism.
    return ceil(greatest(full_strips, 4 * sqrt(full_strips)))


def _with_tile_keys(paired_rows: DataFrame, columns: list[str]) -> DataFrame:
    return paired_rows.select(
        *columns,
        "block",
        "strip",
        least("strip", "partner").alias("first_strip"),
        greatest("strip", "partner").alias("second_strip"),
    )
