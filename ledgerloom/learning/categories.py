"""Classify movements by description, using a model trained on manually labelled examples."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, count, lit, when

from ledgerloom.functions.amounts import total
from ledgerloom.functions.dates import year_month
from ledgerloom.functions.text import words
from ledgerloom.models.silver import EXPENSE, is_type

MODEL_NAME = "description_category"

_NUM_FEATURES = 2**16
_SMOOTHING = 0.01


def train(labels_df: DataFrame) -> PipelineModel | None:
    """Fit Naive Bayes on hashed tokens in one pass; return ``None`` if no labels are usable."""
    training_df = labels_df.dropna(subset=["description", "category"])
    categories = sorted(
        row.category for row in training_df.select("category").distinct().collect()
    )
    if not categories:
        return None
    label_index = array_position(lit(categories), col("category")) - 1
    stages = [
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=_SMOOTHING, rawPredictionCol="", probabilityCol=""),
        IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=categories
        ),
    ]
    return Pipeline(stages=stages).fit(
        training_df.select(_tokens(), label_index.alias("label"))
    )


def predict(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add ``predicted_category`` based on ``description``; it is null if there is no model."""
    if model is None:
        return df.withColumn("predicted_category", lit(None).cast("string"))
    return model.transform(df.select("*", _tokens())).select(
        *df.columns, "predicted_category"
    )


def accuracy(
    model: PipelineModel | None, labels_df: DataFrame
) -> tuple[float | None, int]:
    """Return the model's accuracy on the usable labels and the number of labels evaluated."""
    predictions_df = predict(
        model, labels_df.dropna(subset=["description", "category"])
    )
    is_correct = col("predicted_category") == col("category")
    return tuple(predictions_df.agg(avg(is_correct.cast("double")), count("*")).first())


def known_descriptions(movements_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return each distinct description in the movements or labels, with its movement count."""
    descriptions_df = movements_df.select("description", lit(1).alias("movement"))
    return (
        descriptions_df.union(labels_df.select("description", lit(0)))
        .filter(col("description").isNotNull())
        .groupBy("description")
        .agg(F.sum("movement").alias("movements"))
    )


def aggregate_spending(model: PipelineModel | None, silver_df: DataFrame) -> DataFrame:
    """Aggregate expenses by holder, month and predicted category (null for null descriptions)."""
    category = when(col("description").isNotNull(), col("predicted_category"))
    month = year_month("transaction_date").alias("year_month")
    return (
        predict(model, silver_df.filter(is_type(EXPENSE)))
        .groupBy("holder_id", month, category.alias("category"))
        .agg(count("*").alias("movements"), total("debit_amount").alias("expense"))
    )


def _tokens() -> Column:
    return words("description").alias("tokens")
