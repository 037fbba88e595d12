"""Aggregations and existence checks over band matches, without enumerating all pairs.

Amounts are grouped into buckets narrower than the band, so a band that overlaps a bucket always
covers one of its endpoints. A bucket's minimum and maximum amounts therefore determine whether it
contains a match, and a running total from the covered endpoint gives the match count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    floor,
    lit,
    struct,
    when,
)

from ledgerloom.functions.dates import day_bucket
from ledgerloom.operators.band_join import Band, band_join, to_micros
from ledgerloom.operators.frames import union_all
from ledgerloom.storage.scratch import materialize

# Up to this many distinct amounts per day and bucket, direct comparison is cheaper than sorting.
DENSE_CELL_THRESHOLD = 128


def aggregate_points(df: DataFrame, side: str, group_cols: Sequence[str]) -> DataFrame:
    """Compute the count ``<side>_rows`` and minimum ``<side>_hash`` per group, date and amount."""
    return df.groupBy(f"{side}_amt", *group_cols, f"{side}_date").agg(
        count("*").alias(f"{side}_rows"), F.min(f"{side}_hash").alias(f"{side}_hash")
    )


def compute_band_totals(
    left: DataFrame,
    right: DataFrame,
    band: Band,
    prefer: Sequence[str] = (),
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Return subtotals for each left row that together cover each of its matches exactly once.

    Each subtotal is for one right date and holds the match count ``partners``, their sum
    ``partner_amt``, and ``best``, the minimum struct of the ``prefer`` columns. Dense cells are
    aggregated with running totals, so a left row gets at most a small multiple of
    ``dense_threshold`` subtotals per day, regardless of its match count.
    """
    amount_col = f"{band.right}_amt"
    date_col = f"{band.right}_date"
    row_count = col(f"{band.right}_rows")
    points = aggregate_points(right, band.right, band.within).withColumns(
        {
            "_slice": _amount_bucket(band),
            "partners": row_count,
            "partner_amt": col(amount_col) * row_count,
            "best": struct(*(prefer or [amount_col])),
        }
    )
    cell_keys = [*band.within, date_col, "_slice"]
    dense_cells = (
        points.groupBy(cell_keys)
        .agg(
            count("*").alias("_size"),
            F.min(amount_col).alias("_min"),
            F.max(amount_col).alias("_max"),
        )
        .filter(col("_size") > dense_threshold)
    )
    columns = [*left.columns, date_col, "partners", "partner_amt", "best"]
    if dense_cells.isEmpty():
        return band_join(left, points, band).select(columns)

    points = materialize(points)
    dense_cells = materialize(dense_cells)
    sparse_totals = band_join(
        left, points.join(dense_cells, cell_keys, "left_anti"), band
    )
    dense_totals = _aggregate_dense_cells(
        left,
        points.join(dense_cells, cell_keys, "left_semi"),
        dense_cells,
        cell_keys,
        band,
    )
    return sparse_totals.select(columns).union(dense_totals.select(columns))


def get_amount_boundary_points(right: DataFrame, band: Band) -> DataFrame:
    """Reduce ``right`` to the minimum and maximum amount per group, date and amount bucket.

    Every left row still has a match on the same dates.
    """
    bucketed = right.withColumn("_slice", _amount_bucket(band))
    return _ends(
        bucketed, band, varying=f"{band.right}_amt", fixed=f"{band.right}_date"
    )


def get_date_boundary_points(right: DataFrame, band: Band) -> DataFrame:
    """Reduce ``right`` to the earliest and latest date per group, amount and date bucket.

    Every left row that had a match still has one. Like ``get_amount_boundary_points``, but buckets
    by date, which works best when the same amounts recur often.
    """
    date_col = f"{band.right}_date"
    bucketed = right.withColumn(
        "_slice", day_bucket(date_col, band.max_days - band.min_days + 1)
    )
    return _ends(bucketed, band, varying=date_col, fixed=f"{band.right}_amt")


def _aggregate_dense_cells(
    left: DataFrame,
    points: DataFrame,
    cells: DataFrame,
    cell_keys: list[str],
    band: Band,
) -> DataFrame:
    """Compute one subtotal per left row and dense cell from running totals at the band boundary."""
    amount_col = f"{band.right}_amt"
    endpoints = cells.selectExpr(
        *cell_keys, "_min", f"stack(2, 1, _min, -1, _max) AS (_way, {amount_col})"
    )
    low, high = band.amounts.bounds(col(f"{band.left}_amt"))
    is_ascending = col("_way") == 1
    boundaries = (
        band_join(left, endpoints, band)
        .filter(is_ascending | (to_micros(col("_min")) < low))
        .withColumn("_at", when(is_ascending, high).otherwise(-low))
    )
    directed_points = points.withColumn("_way", explode(lit([1, -1]))).withColumn(
        "_at", col("_way") * to_micros(col(amount_col))
    )
    running_window = Window.partitionBy(*cell_keys, "_way").orderBy("_at")
    totals = {
        "partners": F.sum("partners").over(running_window),
        "partner_amt": F.sum("partner_amt").over(running_window),
        "best": F.min("best").over(running_window),
    }
    return (
        union_all([boundaries, directed_points])
        .withColumns(totals)
        .filter(col("_min").isNotNull())
    )


def _amount_bucket(band: Band) -> Column:
    amount = col(f"{band.right}_amt")
    low, high = band.amounts.offsets()
    width = high - low - 2 * band.amounts.position_error
    return (
        floor(band.amounts.position(amount) / width) if width > 0 else to_micros(amount)
    )


def _ends(bucketed: DataFrame, band: Band, varying: str, fixed: str) -> DataFrame:
    endpoints = array_distinct(array(F.min(varying), F.max(varying)))
    return (
        bucketed.groupBy(*band.within, fixed, "_slice")
        .agg(endpoints.alias("_ends"))
        .select(*band.within, fixed, explode("_ends").alias(varying))
    )
