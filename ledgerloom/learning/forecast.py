"""Forecast the latest month's expense as a baseline for imbalance checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, median, when

MIN_HISTORY_MONTHS = 6


def forecast_expense(monthly_total: DataFrame) -> DataFrame:
    """Forecast each holder's expense for the latest month in the dataset.

    The forecast is the median of the holder's earlier months. Unlike the mean, the median is robust
    to outliers such as a month with an investment placement or a missing statement.
    """
    month = col("year_month")
    expense = col("expense_month")
    is_past = month < col("target")
    return (
        monthly_total.withColumn("target", monthly_total.agg(F.max(month)).scalar())
        .groupBy("holder_id", "target")
        .agg(
            count_if(is_past).alias("history_months"),
            max_by(expense, when(is_past, month)).alias("last_expense"),
            F.max(when(~is_past, expense)).alias("actual_expense"),
            median(when(is_past, expense)).alias("forecast_expense"),
        )
        .filter(col("history_months") >= MIN_HISTORY_MONTHS)
        .withColumnRenamed("target", "year_month")
    )
