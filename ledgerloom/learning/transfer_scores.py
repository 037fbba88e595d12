"""Estimate transfer probability from a single movement, for use when the other leg is missing."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    greatest,
    lit,
    log2,
    when,
)

from ledgerloom.functions.amounts import zero_if_null
from ledgerloom.functions.text import words
from ledgerloom.models.silver import TRANSFER, is_type
from ledgerloom.storage.scratch import materialize

MODEL_NAME = "transfer_likelihood"

_NUM_FEATURES = 2**15
_NEUTRAL_SCORE = 0.5


def train(silver: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression, or return ``None`` if either class is missing.

    Features are the description words, bank, debit/credit side, and amount magnitude and roundness.
    Identical examples are aggregated into one weighted row, so each iteration reads far fewer rows.
    """
    label = is_type(TRANSFER).cast("double").alias("label")
    examples = materialize(
        silver.groupBy(_tokens(), label).agg(count("*").alias("weight"))
    )
    if examples.select("label").distinct().count() < 2:
        return None
    stages = [
        HashingTF(
            inputCol="tokens",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        LogisticRegression(weightCol="weight", regParam=0.01, maxIter=20),
    ]
    return Pipeline(stages=stages).fit(examples)


def score(model: PipelineModel | None, movements: DataFrame) -> DataFrame:
    """Add a ``score`` column with each movement's transfer probability, from 0 to 1."""
    if model is None:
        return movements.withColumn("score", lit(_NEUTRAL_SCORE))
    predictions = model.transform(movements.select("*", _tokens()))
    return predictions.select(
        *movements.columns, vector_to_array("probability")[1].alias("score")
    )


def evaluate_auc(predictions: DataFrame) -> tuple[float | None, int]:
    """Return the ROC AUC of ``score`` against ``is_transfer``, and the row count."""
    row_count, transfer_count = predictions.agg(
        count("*"), count_if("is_transfer")
    ).first()
    if transfer_count in (0, row_count):
        return None, row_count
    labelled_df = predictions.select(
        "score", col("is_transfer").cast("double").alias("label")
    )
    return (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled_df),
        row_count,
    )


def _tokens() -> Column:
    debit = zero_if_null("debit_amount")
    credit = zero_if_null("credit_amount")
    amount = greatest(debit, credit).cast("double")
    side = concat_ws("", debit > 0, credit > 0)
    roundness = coalesce(
        *[when(amount % unit == 0, unit) for unit in (1000, 100, 10, 1)]
    )
    features = {
        "bank": col("bank_code"),
        "size": floor(log2(amount + 1)),
        "unit": roundness,
    }
    tokens = [
        concat_ws(":", lit(name), side, value) for name, value in features.items()
    ]
    return concat(array(*tokens), array_distinct(words("description"))).alias("tokens")
