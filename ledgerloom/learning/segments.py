"""Cluster holders by cash flow so that alert thresholds can be set per segment."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log1p, stddev_pop, struct

from ledgerloom.session import run_in_parallel
from ledgerloom.storage.scratch import materialize

NUM_SEGMENTS = 4
FEATURE_COLUMNS = ("log_income", "log_expense", "transfer_share")


def build_holder_features(monthly_total: DataFrame) -> DataFrame:
    """Compute each holder's log-scaled mean monthly income and expense, and transfer share."""
    return monthly_total.groupBy("holder_id").agg(
        *[
            log1p(F.sum(f"{flow}_month").cast("double") / count("*")).alias(
                f"log_{flow}"
            )
            for flow in ("income", "expense")
        ],
        (F.sum("internal_transfer_count") / F.sum("movements_count")).alias(
            "transfer_share"
        ),
    )


def assign_segments(
    features: DataFrame, num_segments: int = NUM_SEGMENTS, num_runs: int = 3
) -> DataFrame:
    """Add a ``segment`` to ``build_holder_features`` output using k-means on standardised features.

    A single run can converge to a poor local optimum, so the lowest-cost of several runs is used.
    """
    features = materialize(features)
    if features.isEmpty():
        return features.withColumn("segment", lit(0))
    scaled_df = features.withColumn("features", _standardise_features(features))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, maxIter=100, predictionCol="segment"
        ).fit(scaled_df)

    models = run_in_parallel(features.sparkSession, fit, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).drop("features")


def compute_centroids(assignments: DataFrame) -> DataFrame:
    """Compute each segment's holder count and unstandardised feature means."""
    means = [avg(name).alias(name) for name in FEATURE_COLUMNS]
    return assignments.groupBy("segment").agg(count("*").alias("holders"), *means)


def _standardise_features(features: DataFrame) -> Column:
    stats = [
        struct(avg(name), stddev_pop(name), F.min(name) < F.max(name))
        for name in FEATURE_COLUMNS
    ]
    scaled_columns = [
        (col(name) - mean) / stddev if has_variance else lit(0.0)
        for name, (mean, stddev, has_variance) in zip(
            FEATURE_COLUMNS, features.agg(*stats).first()
        )
    ]
    return array_to_vector(array(*scaled_columns))
