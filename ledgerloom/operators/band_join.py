"""Range joins on an amount band and a date range.

Spark has no optimised range join: joining on the holder alone would compare all of a holder's
debits with all of their credits in one task. Instead, amounts and dates are bucketed into grid
cells twice as wide as the band. Each right row is replicated to the one to four cells that could
contain a match, the sides are equi-joined on holder and cell, and an exact predicate on integer
micros filters the candidates. Every pair is produced exactly once.

A side named ``debit`` has the columns ``holder_id``, ``debit_amt`` and ``debit_date``.
"""

import math
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    datediff,
    explode,
    expr,
    floor,
    lit,
    log,
    sequence,
    unix_date,
)

_MILLION = 1_000_000


def to_micros(amount: Column) -> Column:
    """Convert an amount to integer micros (millionths), which compare far faster than decimals."""
    return (amount * _MILLION).cast("bigint")


@dataclass(frozen=True)
class Ratio:
    """The right amount is ``low`` to ``high`` times the left one, inclusive; both are positive."""

    low: Fraction
    high: Fraction

    position_error = 1e-9

    @classmethod
    def percent(cls, low: int, high: int) -> "Ratio":
        """Create a ratio from ``low`` and ``high`` percentages."""
        return cls(Fraction(low, 100), Fraction(high, 100))

    def reversed(self) -> "Ratio":
        """Return the equivalent rule with left and right swapped."""
        return Ratio(1 / self.high, 1 / self.low)

    def bounds(self, left: Column) -> tuple[Column, Column]:
        """Return the inclusive lower and upper bounds of the right amount, in micros."""

        def scale(factor: Fraction, rounding_offset: int) -> Column:
            scaled = left * (factor.numerator * _MILLION) + rounding_offset
            return call_function("div", scaled, lit(factor.denominator))

        return scale(self.low, self.low.denominator - 1), scale(self.high, 0)

    def position(self, amount: Column) -> Column:
        """Map the amount to a log scale, where the band width is constant."""
        return log(amount)

    def offsets(self) -> tuple[float, float]:
        """Return the minimum and maximum ``position`` difference (right minus left)."""
        return math.log(self.low), math.log(self.high)


@dataclass(frozen=True)
class Tolerance:
    """The amounts differ by less than ``limit``."""

    limit: Decimal

    position_error = 1e-3

    def reversed(self) -> "Tolerance":
        """Return this rule unchanged, since it is symmetric."""
        return self

    def bounds(self, left: Column) -> tuple[Column, Column]:
        """Return the inclusive lower and upper bounds of the right amount, in micros."""
        max_diff = math.ceil(self.limit * _MILLION) - 1
        return to_micros(left) - max_diff, to_micros(left) + max_diff

    def position(self, amount: Column) -> Column:
        """Cast the amount to a double; the band width is already constant on a linear scale."""
        return amount.cast("double")

    def offsets(self) -> tuple[float, float]:
        """Return the minimum and maximum ``position`` difference (right minus left)."""
        return -float(self.limit), float(self.limit)


@dataclass(frozen=True)
class Band:
    """The match condition for a band join.

    Rows match if their ``within`` columns are equal, their amounts satisfy ``amounts``, and the
    right row is dated ``min_days`` to ``max_days`` after the left row.
    """

    amounts: Ratio | Tolerance
    min_days: int | None = None
    max_days: int | None = None
    left: str = "debit"
    right: str = "credit"
    within: tuple[str, ...] = ("holder_id",)

    def days(self) -> Column:
        """Return the number of days from the left date to the right date."""
        return datediff(f"{self.right}_date", f"{self.left}_date")

    def reversed(self) -> "Band":
        """Return the equivalent band with left and right swapped."""
        days = [
            None if bound is None else -bound
            for bound in (self.max_days, self.min_days)
        ]
        return Band(self.amounts.reversed(), *days, self.right, self.left, self.within)


def band_join(
    left: DataFrame, right: DataFrame, band: Band, how: str = "inner"
) -> DataFrame:
    """Join rows that match under ``band``; ``how`` is inner, left, left_semi or left_anti."""
    low, high = band.amounts.bounds(col(f"{band.left}_amt"))
    left = left.withColumns({"_low": low, "_high": high})
    right = right.withColumn("_amount", to_micros(col(f"{band.right}_amt")))
    condition = expr("_amount >= _low AND _amount <= _high")
    if band.min_days is not None:
        condition &= band.days() >= band.min_days
    if band.max_days is not None:
        condition &= band.days() <= band.max_days

    axes = _get_axis_bounds(band)
    for cell_col, (left_pos, right_pos, min_offset, max_offset) in axes.items():
        width = 2 * (max_offset - min_offset) or 1
        first, last = (
            floor((right_pos - offset) / width) for offset in (max_offset, min_offset)
        )
        left = left.withColumn(cell_col, floor(left_pos / width))
        right = right.withColumn(cell_col, explode(sequence(first, last)))
    right_keys = {key: f"_right_{key}" for key in (*band.within, *axes)}
    condition &= expr(
        " AND ".join(f"{key} = {alias}" for key, alias in right_keys.items())
    )

    joined = left.join(right.withColumnsRenamed(right_keys), condition, how)
    return joined.drop("_low", "_high", "_amount", *axes, *right_keys.values())


def band_pairs(
    left: DataFrame, right: DataFrame, band: Band, how: str = "inner"
) -> DataFrame:
    """Run an inner or left ``band_join`` on inputs with many duplicate (date, amount) keys.

    Distinct keys are compared first and rows are then equi-joined back, so two frequent amounts
    just outside each other's band cost one comparison instead of a Cartesian product.
    """
    left_keys, right_keys = (
        [f"{side}_amt", f"{side}_date", *band.within]
        for side in (band.left, band.right)
    )
    matches = band_join(
        left.select(left_keys).distinct(), right.select(right_keys).distinct(), band
    )
    pairs = left.join(matches, left_keys).join(right, right_keys)
    if how == "inner":
        return pairs
    return pairs.unionByName(
        left.join(matches, left_keys, "left_anti"), allowMissingColumns=True
    )


def _get_axis_bounds(band: Band) -> dict[str, tuple[Column, Column, float, float]]:
    """Return (left position, right position, min offset, max offset) for each grid axis."""
    sides = (band.left, band.right)
    rule = band.amounts
    amounts = [rule.position(col(f"{side}_amt")) for side in sides]
    low, high = rule.offsets()
    axes = {
        "_amount_cell": (
            *amounts,
            low - rule.position_error,
            high + rule.position_error,
        )
    }
    if None not in (band.min_days, band.max_days):
        days = [unix_date(f"{side}_date") for side in sides]
        axes["_day_cell"] = (*days, band.min_days, band.max_days)
    return axes
