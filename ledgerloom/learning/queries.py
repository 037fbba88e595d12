"""End-to-end jobs that train and apply models on a directory of input tables.

Models and their evaluation metrics are written to ``warehouse_dir``, falling back to the session's
default warehouse or a temporary one.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.functions.amounts import cast_decimals_to_double
from ledgerloom.functions.dates import timestamp_ntz_literal
from ledgerloom.inputs import (
    read_monthly_total,
    read_movements,
    read_silver,
    read_reusable_silver,
)
from ledgerloom.learning import (
    anomalies,
    categories,
    forecast,
    registry,
    segments,
    transfer_scores,
)
from ledgerloom.models.silver import TRANSFER, is_type
from ledgerloom.models.tables import SEGMENT_CENTRES
from ledgerloom.reports import imbalance
from ledgerloom.sources.tables import read_table
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse

HELD_OUT_FROM = datetime(2025, 1, 1)


def description_category_model(
    spark: SparkSession,
    data_dir: str,
    held_out_from: datetime = HELD_OUT_FROM,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Train on labels reviewed before ``held_out_from`` and classify every known description."""
    warehouse = Warehouse(spark, warehouse_dir)
    labels = read_table(spark, data_dir, "description_labels")
    is_training = col("reviewed_at") < timestamp_ntz_literal(held_out_from)
    if model := categories.train(labels.filter(is_training)):
        registry.save_model(warehouse, categories.MODEL_NAME, model)
    accuracy, row_count = categories.accuracy(model, labels.filter(~is_training))
    registry.record_quality(
        warehouse, categories.MODEL_NAME, "accuracy", accuracy, row_count
    )
    descriptions = categories.known_descriptions(
        read_movements(spark, data_dir), labels
    )
    return categories.predict(model, descriptions)


def spending_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly expense by holder and category, training on all labels if no model is saved."""
    model = registry.load_model(Warehouse(spark, data_dir), categories.MODEL_NAME)
    model = model or categories.train(read_table(spark, data_dir, "description_labels"))
    return cast_decimals_to_double(
        categories.aggregate_spending(model, read_silver(spark, data_dir))
    )


def transfer_likelihood_model(
    spark: SparkSession,
    data_dir: str,
    held_out_from: datetime = HELD_OUT_FROM,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Train a transfer classifier on movements before ``held_out_from`` and score the rest."""
    warehouse = Warehouse(spark, warehouse_dir)
    silver = read_reusable_silver(spark, data_dir, "description")
    is_training = col("transaction_date") < timestamp_ntz_literal(held_out_from)
    if model := transfer_scores.train(silver.filter(is_training)):
        registry.save_model(warehouse, transfer_scores.MODEL_NAME, model)
    predictions = materialize(
        transfer_scores.score(model, silver.filter(~is_training)).select(
            "holder_id", "row_hash", is_type(TRANSFER).alias("is_transfer"), "score"
        )
    )
    auc, row_count = transfer_scores.evaluate_auc(predictions)
    registry.record_quality(
        warehouse, transfer_scores.MODEL_NAME, "area_under_roc", auc, row_count
    )
    return predictions


def expense_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each holder's forecast and actual expense for the latest month."""
    return cast_decimals_to_double(
        forecast.forecast_expense(materialize(read_monthly_total(spark, data_dir)))
    )


def holder_segments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster holders into four segments by income, expense and transfers; save the centroids."""
    features = segments.build_holder_features(read_monthly_total(spark, data_dir))
    assignments = segments.assign_segments(features)
    Warehouse(spark, warehouse_dir).replace(
        SEGMENT_CENTRES, segments.compute_centroids(assignments)
    )
    return assignments


def unusual_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movements, most anomalous first, in months whose imbalance no cycle explains."""
    silver = read_reusable_silver(spark, data_dir, "description")
    return cast_decimals_to_double(
        anomalies.rank_anomalies(silver, imbalance.find_unexplained_months(silver))
    )
