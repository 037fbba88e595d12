"""Data quality checks for the silver and gold tables."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, xxhash64

from ledgerloom.banks import BANK_CODES
from ledgerloom.models.silver import MOVEMENT_TYPES
from ledgerloom.models.tables import (
    DIM_BANK,
    DIM_DATE,
    FACT,
    FAILING_VALUES,
    MONTHLY,
    MONTHLY_TOTAL,
    SILVER,
)
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.prefilter import possibly_among
from ledgerloom.session import run_in_parallel, create_local_dataframe
from ledgerloom.storage.warehouse import Table, Warehouse

TableReader = Callable[[Table], DataFrame]


@dataclass(frozen=True)
class Check:
    """Base class for checks that read a single column. Nulls fail only ``NotNull``."""

    table: Table
    column: str

    name: ClassVar[str]
    counts_rows: ClassVar[bool]

    def offenders(self, read_table: TableReader) -> DataFrame:
        """Return each failing value as a string (``bad_value``) with its count (``bad_rows``)."""
        raise NotImplementedError

    def _value_counts(
        self, read_table: TableReader, condition: Column, *within: str
    ) -> DataFrame:
        counts_df = (
            read_table(self.table)
            .filter(condition)
            .groupBy(*within, self.column)
            .count()
        )
        value_text = concat_ws(
            ":", *[col(name).cast("string") for name in (*within, self.column)]
        )
        return counts_df.select(
            self.column, value_text.alias("bad_value"), col("count").alias("bad_rows")
        )


@dataclass(frozen=True)
class NotNull(Check):
    """Check that the column contains no nulls. Counts failing rows."""

    name = "not_null"
    counts_rows = True

    def offenders(self, read_table: TableReader) -> DataFrame:
        return self._value_counts(read_table, col(self.column).isNull())


@dataclass(frozen=True)
class Unique(Check):
    """Check that values are unique in each ``within`` group. Counts distinct failing values.

    Hashes are counted first to reduce shuffle size. Values with a duplicate hash are then counted
    exactly.
    """

    within: tuple[str, ...] = ()

    name = "unique"
    counts_rows = False

    def offenders(self, read_table: TableReader) -> DataFrame:
        is_not_null = col(self.column).isNotNull()
        hashed_df = read_table(self.table).withColumn(
            "_digest", xxhash64(*self.within, self.column)
        )
        duplicate_hashes_df = (
            hashed_df.filter(is_not_null)
            .groupBy("_digest")
            .count()
            .filter(col("count") > 1)
        )
        candidates_df = possibly_among(hashed_df, duplicate_hashes_df, ["_digest"])
        counts_df = self._value_counts(
            lambda _: candidates_df, is_not_null, *self.within
        )
        return counts_df.filter(col("bad_rows") > 1)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that every value is in ``values``. Counts distinct failing values."""

    values: tuple[str, ...]

    name = "accepted_values"
    counts_rows = False

    def offenders(self, read_table: TableReader) -> DataFrame:
        return self._value_counts(read_table, ~col(self.column).isin(*self.values))


@dataclass(frozen=True)
class Relationship(Check):
    """Check referential integrity against a parent table. Counts failing rows."""

    parent: Table
    parent_column: str

    name = "relationships"
    counts_rows = True

    def offenders(self, read_table: TableReader) -> DataFrame:
        parent_keys_df = read_table(self.parent).select(
            col(self.parent_column).alias(self.column)
        )
        counts_df = self._value_counts(read_table, col(self.column).isNotNull())
        # An anti join would be pushed below the aggregation and run per row instead of per value.
        joined_df = counts_df.join(
            parent_keys_df.withColumn("found", lit(True)), self.column, "left"
        )
        return joined_df.filter(col("found").isNull())


CHECKS = (
    NotNull(SILVER, "bank_code"),
    AcceptedValues(SILVER, "bank_code", BANK_CODES),
    NotNull(SILVER, "transaction_date"),
    NotNull(SILVER, "row_hash"),
    NotNull(DIM_BANK, "bank_code"),
    Unique(DIM_BANK, "bank_code"),
    NotNull(DIM_DATE, "date_key"),
    Unique(DIM_DATE, "date_key"),
    NotNull(FACT, "transaction_id"),
    Unique(FACT, "transaction_id", within=("holder_id",)),
    NotNull(FACT, "bank_code"),
    Relationship(FACT, "bank_code", DIM_BANK, "bank_code"),
    NotNull(FACT, "transaction_date_key"),
    Relationship(FACT, "transaction_date_key", DIM_DATE, "date_key"),
    NotNull(FACT, "movement_type"),
    AcceptedValues(FACT, "movement_type", MOVEMENT_TYPES),
    NotNull(MONTHLY, "year_month"),
    NotNull(MONTHLY, "bank_code"),
    NotNull(MONTHLY_TOTAL, "year_month"),
)


class CheckResult(NamedTuple):
    """The result of a single data quality check."""

    model: str
    column_name: str
    check_name: str
    checked_rows: int
    failing_rows: int
    passed: bool


class QualityError(Exception):
    """Raised when a table fails its data quality checks."""


def get_table_checks(table: Table) -> list[Check]:
    """Return the checks declared for a table."""
    return [check for check in CHECKS if check.table == table]


def find_failing_values(read_table: TableReader, checks: Iterable[Check]) -> DataFrame:
    """Return the values that fail the checks, with a row count for each."""
    return union_all(
        check.offenders(read_table).select(
            lit(check.table.name).alias("model"),
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
            "bad_value",
            "bad_rows",
        )
        for check in checks
    )


def store_failing_values(
    warehouse: Warehouse, read_table: TableReader, checks: Iterable[Check] = CHECKS
) -> DataFrame:
    """Keep ``offending_values`` in ``quality.failing_values`` for inspection."""
    return warehouse.replace(FAILING_VALUES, find_failing_values(read_table, checks))


def check_table(read_table: TableReader, table: Table) -> tuple[int, list[CheckResult]]:
    """Return a table's row count and check results, computed in a single Spark action."""
    checks = get_table_checks(table)
    table_df = read_table(table)

    def read_or_reuse(requested_table: Table) -> DataFrame:
        return table_df if requested_table == table else read_table(requested_table)

    count_dfs = [table_df.selectExpr("-1 AS position", "1L AS n")] + [
        check.offenders(read_or_reuse).selectExpr(
            f"{position} AS position",
            f"{'bad_rows' if check.counts_rows else '1L'} AS n",
        )
        for position, check in enumerate(checks)
    ]
    counts = dict(union_all(count_dfs).groupBy("position").sum("n").collect())
    row_count = counts.pop(-1, 0)
    return row_count, [
        CheckResult(
            table.name,
            check.column,
            check.name,
            row_count,
            failure_count,
            failure_count == 0,
        )
        for check, failure_count in zip(
            checks, (counts.get(i, 0) for i in range(len(checks)))
        )
    ]


def check_warehouse(warehouse: Warehouse) -> list[CheckResult]:
    """Run all declared checks on the stored tables without stopping at a failed check."""
    tables = dict.fromkeys(check.table for check in CHECKS)
    table_results = run_in_parallel(
        warehouse.spark, lambda t: check_table(warehouse.read, t), tables
    )
    return [result for _, results in table_results for result in results]


def require_passed(results: Iterable[CheckResult]) -> None:
    """Raise ``QualityError`` listing the failed checks, if there are any."""
    failed_checks = [
        f"{result.check_name} on {result.model}.{result.column_name} ({result.failing_rows})"
        for result in results
        if not result.passed
    ]
    if failed_checks:
        raise QualityError(f"checks failed: {', '.join(failed_checks)}")


def results_to_dataframe(
    spark: SparkSession, results: Sequence[CheckResult]
) -> DataFrame:
    """Convert check results to a DataFrame."""
    return create_local_dataframe(
        spark,
        results,
        "model string, column_name string, check_name string, "
        "checked_rows bigint, failing_rows bigint, passed boolean",
    )
