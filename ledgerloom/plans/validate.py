"""Validate each model in a warehouse without modifying it.

Each model is recomputed from its stored source, so a discrepancy is reported at the step that
introduced it rather than in every downstream model.
"""

import logging
from collections.abc import Sequence
from functools import cache, reduce
from operator import or_
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    least,
    lit,
    shiftright,
    trunc,
    when,
    xxhash64,
)

from ledgerloom.functions.amounts import CENT, total
from ledgerloom.models import gold, silver, tables
from ledgerloom.operators.frames import union_all
from ledgerloom.operators.prefilter import possibly_among
from ledgerloom.plans.build import MODELS, Model
from ledgerloom.quality import checks
from ledgerloom.quality.reconcile import Outcome
from ledgerloom.session import run_in_parallel, create_local_dataframe
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_EXCLUDED_COLUMNS = [name for name in silver.DETAIL_COLUMNS if name != "ingested_at"]


class ValidationResult(NamedTuple):
    """The comparison of a stored model with its recomputed output. Counts are null on ``ERROR``."""

    model: str
    stored_rows: int | None = None
    expected_rows: int | None = None
    missing_rows: int | None = None
    extra_rows: int | None = None
    changed_rows: int | None = None
    checks_failed: int | None = None
    verdict: str = Outcome.ERROR.name


def validate(warehouse: Warehouse, raw_df: DataFrame) -> list[ValidationResult]:
    """Validate every model independently, continuing if one fails or cannot be read."""
    monthly_cashflow_lock = Lock()

    @cache
    def get_monthly_cashflow() -> DataFrame:
        return materialize(gold.monthly_cashflow(warehouse.read(tables.FACT)))

    def compute_expected(model: Model) -> DataFrame:
        # Detail columns are packed into one struct, so Spark cannot prune the unused ones.
        if model.table == tables.SILVER:
            return silver.build_silver(raw_df, without=_EXCLUDED_COLUMNS)
        # These models are defined on the fact table. The build rolls some of them up from the
        # monthly table only as an optimization.
        if model.table in (
            tables.MONTHLY,
            tables.QUARTERLY,
            tables.SEMESTER,
            tables.YEARLY,
        ):
            with monthly_cashflow_lock:
                monthly_df = get_monthly_cashflow()
            return (
                monthly_df
                if model.table == tables.MONTHLY
                else model.compute(monthly_df)
            )
        return model.compute(warehouse.read(model.source) if model.source else raw_df)

    def validate_model(model: Model) -> ValidationResult:
        table = model.table
        try:
            row_counts = _compare(
                warehouse.read(table), compute_expected(model), model.key
            )
            _, check_results = checks.check_table(warehouse.read, table)
        except Exception:
            logger.exception("%s could not be validated", table)
            return ValidationResult(table.name)
        failed_count = sum(not result.passed for result in check_results)
        outcome = (
            Outcome.SHIFT if failed_count or any(row_counts[2:]) else Outcome.NO_SHIFT
        )
        return ValidationResult(table.name, *row_counts, failed_count, outcome.name)

    return run_in_parallel(warehouse.spark, validate_model, MODELS.values())


def get_overall_outcome(results: Sequence[ValidationResult]) -> Outcome:
    """Return the most severe outcome across all results."""
    return max(Outcome[result.verdict] for result in results)


def validation_report(
    spark: SparkSession, results: Sequence[ValidationResult]
) -> DataFrame:
    """Return the validation results as a DataFrame."""
    return create_local_dataframe(
        spark,
        results,
        "model string, stored_rows bigint, expected_rows bigint, missing_rows bigint, "
        "extra_rows bigint, changed_rows bigint, checks_failed int, verdict string",
    )


def _compare(
    stored_df: DataFrame, expected_df: DataFrame, key_columns: Sequence[str]
) -> tuple[int, ...]:
    """Count stored, expected, missing, extra and changed rows. Stored duplicates count as extra.

    Checksums are compared first, per holder, or per holder and quarter if the rows are dated. Only
    rows in mismatched groups are then shuffled and compared by key.
    """
    amount_columns = [
        name for name in expected_df.columns if name.startswith(("income_", "expense_"))
    ]
    exact_columns = [
        name
        for name in expected_df.columns
        if name.endswith(("_count", "movement_type", "ingested_at"))
    ]
    compared_columns = [*key_columns, *amount_columns, *exact_columns]
    group_exprs = {
        "owner": col("holder_id" if "holder_id" in key_columns else key_columns[0])
    }
    if all("transaction_date" in df.columns for df in (stored_df, expected_df)):
        group_exprs["period"] = trunc("transaction_date", "quarter")
    combined_df = union_all(
        df.withColumns(group_exprs).select(
            *compared_columns, *group_exprs, lit(is_stored).alias("is_stored")
        )
        for df, is_stored in ((stored_df, True), (expected_df, False))
    )
    checksums_df = materialize(
        _compute_checksums(combined_df, compared_columns, list(group_exprs))
    )
    stored_count, expected_count, mismatched_group_count = checksums_df.agg(
        total("stored"), total("expected"), count_if(~col("agrees"))
    ).first()
    if not mismatched_group_count:
        return stored_count, expected_count, 0, 0, 0
    candidates_df = possibly_among(
        combined_df, checksums_df.filter(~col("agrees")), list(group_exprs)
    )
    return (
        stored_count,
        expected_count,
        *_count_differences(candidates_df, key_columns, amount_columns, exact_columns),
    )


def _compute_checksums(
    combined_df: DataFrame,
    compared_columns: Sequence[str],
    group_columns: Sequence[str],
) -> DataFrame:
    """Count stored and expected rows per group and set ``agrees`` if counts and checksums match."""
    is_stored = col("is_stored")
    # xxhash64 skips nulls, so hash the null flags too. Sum the 32-bit halves to avoid overflow.
    row_hash = xxhash64(*compared_columns, *map(isnull, compared_columns))
    hash_halves = shiftright(row_hash, 32), row_hash.bitwiseAND(2**32 - 1)
    high_diff, low_diff = (
        F.sum(when(is_stored, half).otherwise(-half)) for half in hash_halves
    )
    stored_count = count_if(is_stored)
    expected_count = count_if(~is_stored)
    return combined_df.groupBy(*group_columns).agg(
        stored_count.alias("stored"),
        expected_count.alias("expected"),
        ((stored_count == expected_count) & (high_diff == 0) & (low_diff == 0)).alias(
            "agrees"
        ),
    )


def _count_differences(
    combined_df: DataFrame,
    key_columns: Sequence[str],
    amount_columns: Sequence[str],
    exact_columns: Sequence[str],
) -> tuple[int, ...]:
    """Count missing, extra and changed rows."""
    is_stored = col("is_stored")

    def get_stored_and_expected(name: str) -> tuple[Column, Column]:
        return F.max(when(is_stored, col(name))), F.max(when(~is_stored, col(name)))

    mismatch_conditions = [
        ~stored.eqNullSafe(expected)
        for stored, expected in map(get_stored_and_expected, exact_columns)
    ]
    mismatch_conditions += [
        coalesce(F.abs(stored - expected) >= CENT, ~stored.eqNullSafe(expected))
        for stored, expected in map(get_stored_and_expected, amount_columns)
    ]
    comparison_df = combined_df.groupBy(*key_columns).agg(
        count_if(is_stored).alias("stored"),
        count_if(~is_stored).alias("expected"),
        reduce(or_, mismatch_conditions, lit(False)).alias("differs"),
    )
    count_diff = col("stored") - col("expected")
    return comparison_df.agg(
        total(-count_diff, count_diff < 0),
        total(count_diff, count_diff > 0),
        count_if(col("differs") & (least("stored", "expected") > 0)),
    ).first()
