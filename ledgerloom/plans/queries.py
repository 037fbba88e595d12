"""Entry points for load, build and update jobs on a directory of input tables or landed files.

Tables are written to ``warehouse_dir``, falling back to the session's default warehouse or a
temporary one.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.banks import BBVA, ITAU, SCOTIA, Bank, bank_by_code
from ledgerloom.functions.amounts import cast_decimals_to_double
from ledgerloom.inputs import (
    read_conversion_log,
    read_landed,
    read_raw,
    read_statement_files,
    read_workbooks,
    require_raw_tables,
)
from ledgerloom.models import gold, silver, tables
from ledgerloom.models.bronze import loaded_before
from ledgerloom.models.canonical import canonicalize
from ledgerloom.plans import (
    audit,
    build,
    convert,
    dry_run,
    end_to_end,
    export,
    incremental,
    load,
)
from ledgerloom.sources import workbooks
from ledgerloom.storage.scratch import materialize, generate_scratch_path
from ledgerloom.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Fixed default timestamps keep runs reproducible. A scheduler should pass its own.
RUN_TIME = datetime(2025, 7, 1)
LAST_REBUILD = datetime(2025, 1, 1)


def load_scotia_statements(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Overwrite Scotiabank's bronze table with its CSV statement lines."""
    files_df = read_statement_files(spark, data_dir)
    return load.load_csv(Warehouse(spark, warehouse_dir), files_df, SCOTIA, run_time)


def load_bbva_statements(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Overwrite BBVA's bronze table with its CSV statements, dropping preambles and blank lines."""
    files_df = read_statement_files(spark, data_dir)
    return load.load_csv(Warehouse(spark, warehouse_dir), files_df, BBVA, run_time)


def load_itau_statements(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Overwrite Itaú's bronze table with its statement sheets, dropping balance rows."""
    workbooks_df = read_workbooks(spark, data_dir)
    return load.load_workbooks(Warehouse(spark, warehouse_dir), workbooks_df, run_time)


def pending_workbooks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report which workbooks need converting, based on modification and last conversion times."""
    log_df = convert.current_log(
        Warehouse(spark, warehouse_dir), read_conversion_log(spark, data_dir)
    )
    return workbooks.get_conversion_status(read_workbooks(spark, data_dir), log_df)


def convert_itau_workbooks(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Convert new and modified workbooks, and return the cells of all stored conversions."""
    warehouse = Warehouse(spark, warehouse_dir)
    workbooks_df = read_workbooks(spark, data_dir)
    log_df = read_conversion_log(spark, data_dir)
    convert.convert_pending(warehouse, workbooks_df, run_time, log_df)
    return workbooks.explode_cells(warehouse.read(convert.CONVERTED))


def export_statements_jsonl(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    out_dir: str | None = None,
    bank: str | None = None,
) -> DataFrame:
    """Export records for one or all banks as JSON Lines and return populated field counts."""
    return _export_and_validate(spark, data_dir, run_time, out_dir, bank)[1]


def bank_load_dry_run(
    spark: SparkSession,
    data_dir: str,
    bank: str = SCOTIA.code,
    run_time: datetime = RUN_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Export one bank's landed statements, and list the months that loading them would change."""
    selected_bank = bank_by_code(bank)
    exported_by_bank, _ = _export_and_validate(spark, data_dir, run_time, out_dir, bank)
    return cast_decimals_to_double(
        dry_run.compute_cashflow_impact(
            read_raw(spark, data_dir), selected_bank, exported_by_bank[selected_bank]
        )
    )


def unloadable_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files that a load would fully or partly quarantine, so they can be requested again."""
    return load.find_unloadable_files(*read_landed(spark, data_dir))


def statements_to_cashflow(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load, build and validate all tables from the landed files; return the monthly cash flow."""
    warehouse = Warehouse(spark, warehouse_dir)
    end_to_end.run_all(warehouse, *read_landed(spark, data_dir), run_time)
    return cast_decimals_to_double(warehouse.read(tables.MONTHLY))


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    select: tuple[str, ...] = build.LAYERS,
    warehouse_dir: str | None = None,
    test: bool = True,
) -> DataFrame:
    """Rebuild silver and gold, run checks if ``test`` is set, and return a per-table report."""
    require_raw_tables(spark, data_dir)
    results = build.build(
        Warehouse(spark, warehouse_dir), read_raw(spark, data_dir), select, test
    )
    return build.build_report(spark, results).drop("status")


def full_period_audit(
    spark: SparkSession,
    data_dir: str,
    bank: str = ITAU.code,
    out_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run the six audit reports and return whether cycles explain each month's imbalance."""
    raw_df = read_raw(spark, data_dir, bank)
    required_tables = (tables.SILVER, tables.FACT, tables.MONTHLY)
    warehouse = build.open_or_build(spark, data_dir, required_tables, warehouse_dir)
    return cast_decimals_to_double(
        audit.run_audit(
            warehouse, raw_df, out_dir or generate_scratch_path(spark, "audit"), bank
        )
    )


def incremental_silver_merge(
    spark: SparkSession,
    data_dir: str,
    since: datetime = LAST_REBUILD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Merge rows loaded at or after ``since`` into silver and return each movement's change kind.

    If silver does not exist, it is first built from the earlier loads. Changes are relative to
    silver before the first of these batches, so a resumed or repeated call returns the same result
    as an uninterrupted one, until the table is compacted.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw_df = read_raw(spark, data_dir)
    if not warehouse.exists(tables.SILVER):
        warehouse.replace(
            tables.SILVER, silver.build_silver(raw_df.filter(loaded_before(since)))
        )
    merge_result = incremental.merge_by_load_month(
        warehouse, canonicalize(raw_df.filter(~loaded_before(since)))
    )
    return incremental.diff_silver_since(warehouse, merge_result.batches)


def refresh_monthly_cashflow(
    spark: SparkSession,
    data_dir: str,
    since: datetime = LAST_REBUILD,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Update published monthly totals with rows loaded at or after ``since``; return the changes.

    The rows are merged into silver, and only the affected months are re-aggregated.
    Earlier loads are parsed once, and only if silver or the monthly totals table is missing.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    raw_df = read_raw(spark, data_dir)
    if not (warehouse.exists(tables.SILVER) and warehouse.exists(tables.MONTHLY_TOTAL)):
        baseline_df = silver.build_silver(raw_df.filter(loaded_before(since)))
        if not warehouse.exists(tables.SILVER):
            baseline_df = warehouse.replace(tables.SILVER, baseline_df)
        if not warehouse.exists(tables.MONTHLY_TOTAL):
            totals_df = gold.monthly_total(gold.monthly_cashflow(baseline_df))
            warehouse.replace(tables.MONTHLY_TOTAL, totals_df)
    changes_df = incremental.restate_totals(
        warehouse, canonicalize(raw_df.filter(~loaded_before(since)))
    )
    for table in (tables.SILVER, tables.MONTHLY_TOTAL):
        warehouse.compact_if_due(table)
    return cast_decimals_to_double(changes_df)


def _export_and_validate(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime,
    out_dir: str | None,
    bank: str | None,
) -> tuple[dict[Bank, DataFrame], DataFrame]:
    """Export records, log missing fields, and return the re-read records and their field counts."""
    records_by_bank = export.extract_records(spark, data_dir, run_time, bank)
    exported_by_bank = export.export(
        records_by_bank, out_dir or generate_scratch_path(spark, "export"), run_time
    )
    counts_df = materialize(export.count_populated_fields(exported_by_bank))
    if missing_fields := export.find_missing_fields(counts_df):
        logger.error("no exported record has %s", ", ".join(missing_fields))
    return exported_by_bank, counts_df
