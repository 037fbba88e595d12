"""Rebuild the silver and gold tables from bronze, running data quality checks on each."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.inputs import read_raw
from ledgerloom.models import gold, silver, tables
from ledgerloom.quality import checks
from ledgerloom.session import run_in_parallel, create_local_dataframe
from ledgerloom.storage.warehouse import WAREHOUSE_SETTING, Table, Warehouse

logger = logging.getLogger(__name__)

BUILT = "built"
FAILED = "failed"
SKIPPED = "skipped"


@dataclass(frozen=True)
class Model:
    """A table with one row per ``key``, computed from ``source`` (or the raw data if None)."""

    table: Table
    key: tuple[str, ...]
    source: Table | None
    compute: Callable[[DataFrame], DataFrame]
    checked_against: tuple[Table, ...] = ()


def _make_rollup_model(
    table: Table, period: str, compute: Callable[[DataFrame], DataFrame]
) -> Model:
    return Model(table, ("holder_id", period, "bank_code"), tables.MONTHLY, compute)


# Models within a stage are independent of each other and are built in parallel.
STAGES = (
    (
        Model(tables.SILVER, ("row_hash", "holder_id"), None, silver.build_silver),
        Model(
            tables.DIM_BANK,
            ("bank_code",),
            None,
            lambda raw_df: gold.dim_bank(raw_df.sparkSession),
        ),
    ),
    (Model(tables.DIM_DATE, ("date_key",), tables.SILVER, gold.dim_date),),
    (
        Model(
            tables.FACT,
            ("transaction_id", "holder_id"),
            tables.SILVER,
            gold.fact_transactions,
            checked_against=(tables.DIM_BANK, tables.DIM_DATE),
        ),
    ),
    (Model(tables.MONTHLY, tables.MONTHLY.key, tables.FACT, gold.monthly_cashflow),),
    (
        Model(
            tables.MONTHLY_TOTAL,
            tables.MONTHLY_TOTAL.key,
            tables.MONTHLY,
            gold.monthly_total,
        ),
        _make_rollup_model(tables.QUARTERLY, "year_quarter", gold.quarterly_cashflow),
        _make_rollup_model(tables.SEMESTER, "year_semester", gold.semester_cashflow),
        _make_rollup_model(tables.YEARLY, "year", gold.yearly_cashflow),
    ),
)
MODELS = {model.table: model for stage in STAGES for model in stage}
LAYERS = ("silver", "gold")
SELECTORS = (*LAYERS, *[table.name for table in MODELS])


class ModelResult(NamedTuple):
    """The build status, row count and check counts for one model."""

    model: str
    layer: str
    row_count: int | None
    checks_run: int
    checks_failed: int
    status: str


def build(
    warehouse: Warehouse,
    raw_df: DataFrame,
    select: Collection[str] = LAYERS,
    test: bool = True,
) -> list[ModelResult]:
    """Rebuild and test the models selected by name or layer, in dependency order.

    Unselected sources are read from the warehouse, or computed on the fly if they do not exist.
    A model that fails a check is kept for inspection, and its downstream models are skipped.
    """
    if unknown_selectors := set(select) - set(SELECTORS):
        raise ValueError(f"unknown models: {', '.join(sorted(unknown_selectors))}")
    invalid_tables: set[Table] = set()

    def compute_model(model: Model) -> DataFrame:
        return model.compute(read_or_compute(model.source) if model.source else raw_df)

    def read_or_compute(table: Table) -> DataFrame:
        return (
            warehouse.read(table)
            if warehouse.exists(table)
            else compute_model(MODELS[table])
        )

    def build_model(model: Model) -> ModelResult | None:
        table = model.table
        if invalid_tables.intersection([model.source, *model.checked_against]):
            invalid_tables.add(table)
        if table.name not in select and table.layer not in select:
            return None
        if table in invalid_tables:
            return ModelResult(table.name, table.layer, None, 0, 0, SKIPPED)
        warehouse.replace(table, compute_model(model))
        row_count, check_results = (
            checks.check_table(read_or_compute, table) if test else (None, [])
        )
        if failed_count := sum(not result.passed for result in check_results):
            invalid_tables.add(table)
        status = FAILED if failed_count else BUILT
        logger.log(
            logging.ERROR if failed_count else logging.INFO, "%s %s", table, status
        )
        return ModelResult(
            table.name, table.layer, row_count, len(check_results), failed_count, status
        )

    model_results = [
        result
        for stage in STAGES
        for result in run_in_parallel(warehouse.spark, build_model, stage)
    ]
    return [result for result in model_results if result]


def open_or_build(
    spark: SparkSession,
    data_dir: str,
    required_tables: Collection[Table],
    warehouse_dir: str | None = None,
    without: Sequence[str] = (),
) -> Warehouse:
    """Open a warehouse for inspection without modifying it, or build a temporary one.

    Tries ``warehouse_dir``, then ``data_dir`` itself, then the session default. If none applies,
    builds a temporary warehouse from the raw tables in ``data_dir``. ``without`` lists the silver
    detail columns to omit from that build because the caller does not need them.
    """
    if not warehouse_dir and Warehouse(spark, data_dir).exists(tables.SILVER):
        return Warehouse(spark, data_dir)
    if warehouse_dir or spark.conf.get(WAREHOUSE_SETTING, None):
        return Warehouse(spark, warehouse_dir)
    logger.warning(
        "no warehouse is named, so fresh layers are built from %s and inspected",
        data_dir,
    )
    warehouse = Warehouse.temporary(spark)
    raw_df = read_raw(spark, data_dir)
    warehouse.replace(tables.SILVER, silver.build_silver(raw_df, without))
    build(
        warehouse,
        raw_df,
        [table.name for table in required_tables if table != tables.SILVER],
        test=False,
    )
    return warehouse


def require_built(results: Sequence[ModelResult]) -> None:
    """Raise ``QualityError`` unless every model was built and passed its checks."""
    if failures := [f"{r.model} {r.status}" for r in results if r.status != BUILT]:
        raise checks.QualityError(f"build incomplete: {', '.join(failures)}")


def publish(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite a single table and read it back, raising if it fails a declared check."""
    warehouse.replace(table, df)
    return read_validated_table(warehouse, table)


def read_validated_table(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read a stored table, raising if it fails a declared check."""
    if checks.get_table_checks(table):
        _, check_results = checks.check_table(warehouse.read, table)
        checks.require_passed(check_results)
    return warehouse.read(table)


def build_report(spark: SparkSession, results: Sequence[ModelResult]) -> DataFrame:
    """Return the build results as a DataFrame."""
    return create_local_dataframe(
        spark,
        results,
        "model string, layer string, row_count bigint, "
        "checks_run int, checks_failed int, status string",
    )
