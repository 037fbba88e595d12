"""Store versioned models and their evaluation metrics in the warehouse."""

import logging

from pyspark.ml import PipelineModel

from ledgerloom.models.tables import MODEL_QUALITY
from ledgerloom.session import create_local_dataframe
from ledgerloom.storage import files
from ledgerloom.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> str:
    """Save the model as a new version under ``name`` and return its path."""
    version = len(files.children(warehouse.spark, warehouse.path("models", name))) + 1
    path = warehouse.path("models", name, f"{version:06}")
    model.save(path)
    files.mark_committed(warehouse.spark, path)
    return path


def load_model(warehouse: Warehouse, name: str) -> PipelineModel | None:
    """Load the latest committed version of a model, or return ``None`` if there is none."""
    for version in reversed(
        files.children(warehouse.spark, warehouse.path("models", name))
    ):
        path = warehouse.path("models", name, version)
        if files.is_committed(warehouse.spark, path):
            return PipelineModel.load(path)
    return None


def record_quality(
    warehouse: Warehouse, name: str, metric: str, value: float | None, row_count: int
) -> None:
    """Record an evaluation metric computed on ``row_count`` held-out rows."""
    logger.info("%s: %s is %s on %d held-out rows", name, metric, value, row_count)
    metric_df = create_local_dataframe(
        warehouse.spark,
        [(name, metric, value, row_count)],
        "model string, metric string, value double, held_out_rows bigint",
    )
    warehouse.apply(
        MODEL_QUALITY,
        metric_df,
        f"run{len(warehouse.applied_batches(MODEL_QUALITY)) + 1}",
    )
