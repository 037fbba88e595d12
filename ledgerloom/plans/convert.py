"""Incrementally convert new and modified workbooks."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, greatest

from ledgerloom.functions.dates import timestamp_ntz_literal
from ledgerloom.models.tables import CONVERSION_LOG, CONVERTED
from ledgerloom.session import create_local_dataframe
from ledgerloom.sources.tables import SCHEMAS
from ledgerloom.sources.workbooks import (
    UP_TO_DATE,
    WORKBOOK_FOLDER,
    get_conversion_status,
    convert,
    filter_pending,
)
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


class ConversionResult(NamedTuple):
    """Counts of workbooks converted and skipped as up to date in one run."""

    converted: int
    skipped: int

    @property
    def failed(self) -> bool:
        """True if no workbooks were found, which suggests an incorrect landing directory."""
        return self.converted + self.skipped == 0


def convert_pending(
    warehouse: Warehouse,
    workbooks_df: DataFrame,
    run_time: datetime,
    initial_log_df: DataFrame | None = None,
) -> ConversionResult:
    """Convert and upsert each pending workbook, and record it in the conversion log.

    A missing log is initialized from ``initial_log_df``. Conversions that an interrupted run wrote
    but did not log are backfilled first, so they are not reprocessed.
    """
    if not warehouse.exists(CONVERSION_LOG):
        warehouse.replace(CONVERSION_LOG, current_log(warehouse, initial_log_df))
    _backfill_conversion_log(warehouse, run_time)

    status_df = materialize(
        get_conversion_status(workbooks_df, warehouse.read(CONVERSION_LOG))
    )
    is_pending = col("status") != UP_TO_DATE
    result = ConversionResult(
        *status_df.agg(count_if(is_pending), count_if(~is_pending)).first()
    )
    if result.converted or not warehouse.exists(CONVERTED):
        batch = f"run{len(warehouse.applied_batches(CONVERTED)) + 1}"
        warehouse.apply(
            CONVERTED, convert(filter_pending(workbooks_df, status_df)), batch
        )
        _backfill_conversion_log(warehouse, run_time)

    if result.failed:
        logger.error("no workbook found in %s", WORKBOOK_FOLDER)
    logger.info("workbooks converted: %d, already up to date: %d", *result)
    return result


def current_log(warehouse: Warehouse, initial_log_df: DataFrame | None) -> DataFrame:
    """Return the stored conversion log, falling back to ``initial_log_df`` or an empty log."""
    if warehouse.exists(CONVERSION_LOG):
        return warehouse.read(CONVERSION_LOG)
    if initial_log_df is None:
        return create_local_dataframe(warehouse.spark, [], SCHEMAS["conversion_log"])
    return initial_log_df


def _backfill_conversion_log(warehouse: Warehouse, run_time: datetime) -> None:
    logged_batches = set(warehouse.applied_batches(CONVERSION_LOG))
    # Guard against clock skew: a file with a future timestamp would otherwise stay pending.
    written_at = greatest(timestamp_ntz_literal(run_time), "modified_at").alias(
        "written_at"
    )
    for batch in warehouse.applied_batches(CONVERTED):
        if batch not in logged_batches:
            entries_df = warehouse.read_batch(CONVERTED, batch).select(
                "file_id", written_at
            )
            warehouse.apply(CONVERSION_LOG, entries_df, batch)
