"""Run the resumable pipeline from landed statements to validated gold tables."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from ledgerloom.models import tables
from ledgerloom.models.tables import RECONCILIATION
from ledgerloom.plans import build, load
from ledgerloom.quality import reconcile
from ledgerloom.quality.checks import QualityError
from ledgerloom.storage.files import children, exists, touch
from ledgerloom.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_LAST_STAGE = "validate"


def run_all(
    warehouse: Warehouse,
    files_df: DataFrame,
    workbooks_df: DataFrame,
    run_time: datetime,
) -> list[str]:
    """Load, build with all declared checks, and reconcile; return the executed stage names.

    If the latest run is incomplete and has the same run time and input files, it resumes from its
    first incomplete stage. Otherwise a new run starts. Raises ``QualityError`` if a check fails or
    the layers do not reconcile.
    """
    stages = {
        "load": lambda: load.load_all(warehouse, files_df, workbooks_df, run_time),
        "build": lambda: build.require_built(
            build.build(warehouse, load.read_bronze(warehouse))
        ),
        _LAST_STAGE: lambda: _validate(warehouse),
    }
    run_dir = _run_folder(
        warehouse, f"{run_time:%Y%m%dT%H%M%S}-{_listing_digest(files_df, workbooks_df)}"
    )
    executed_stages = []
    for name, stage in stages.items():
        if not exists(warehouse.spark, f"{run_dir}/{name}.done"):
            logger.info("run %s: %s", run_time.isoformat(), name)
            stage()
            touch(warehouse.spark, f"{run_dir}/{name}.done")
            executed_stages.append(name)
    return executed_stages


def _listing_digest(files_df: DataFrame, workbooks_df: DataFrame) -> str:
    """Hash the input file listing and modification times without reading file contents."""
    file_hash = xxhash64("file_id", "holder_id", "file_path", "modified_at").cast(
        "decimal(38,0)"
    )
    hashes_df = files_df.select(file_hash.alias("entry")).union(
        workbooks_df.select(file_hash)
    )
    return hashes_df.agg(F.hex(xxhash64(F.sum("entry")))).first()[0]


def _run_folder(warehouse: Warehouse, run_key: str) -> str:
    spark = warehouse.spark
    runs_root = warehouse.path("runs")
    runs = [name for name in children(spark, runs_root) if name.startswith("run-")]
    if runs and runs[-1].endswith(run_key):
        if not exists(spark, f"{runs_root}/{runs[-1]}/{_LAST_STAGE}.done"):
            return f"{runs_root}/{runs[-1]}"
    run_number = int(runs[-1].split("-")[1]) + 1 if runs else 1
    run_dir = f"{runs_root}/run-{run_number:09}-{run_key}"
    touch(spark, f"{run_dir}/started")
    return run_dir


def _validate(warehouse: Warehouse) -> None:
    reconciliation_df = reconcile.reconcile_layers(
        load.read_bronze(warehouse),
        warehouse.read(tables.SILVER),
        warehouse.read(tables.MONTHLY),
    )
    report_df = warehouse.replace(RECONCILIATION, reconciliation_df)
    outcome = reconcile.overall_outcome(report_df)
    if outcome != reconcile.Outcome.NO_SHIFT and not report_df.isEmpty():
        raise QualityError(
            f"the layers disagree ({outcome.name}); see {RECONCILIATION}"
        )
