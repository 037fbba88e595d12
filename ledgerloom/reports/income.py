"""Monthly income by source, excluding transfers between a holder's own bank accounts."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    desc,
    row_number,
)

from ledgerloom.banks import BANK_CODES
from ledgerloom.functions.dates import year_month
from ledgerloom.models.silver import INCOME, is_type
from ledgerloom.operators.frames import top_n_per_group

TOP_DESCRIPTIONS = 10

_MONTH_KEY = ["holder_id", "year_month"]


def summary(silver: DataFrame) -> DataFrame:
    """Aggregate income by holder and month, with distinct counts of banks and descriptions."""
    # A second distinct aggregate would make Spark duplicate every row. Bank codes are a small
    # fixed set, so sum one flag per bank instead.
    bank_count = sum(
        bool_or(col("bank_code") == code).cast("bigint") for code in BANK_CODES
    )
    return _group_income_by(silver).agg(
        count("*").alias("income_rows"),
        F.sum("credit_amount").alias("total_income"),
        bank_count.alias("banks"),
        count_distinct("description").alias("descriptions"),
    )


def summarize_by_bank(silver: DataFrame) -> DataFrame:
    """Aggregate income by holder, month and bank, ranking banks by descending income."""
    rank_window = Window.partitionBy(_MONTH_KEY).orderBy(
        desc("total_income"), "bank_code"
    )
    return _aggregate_income(silver, "bank_code").withColumn(
        "bank_rank", row_number().over(rank_window)
    )


def get_top_descriptions(silver: DataFrame, limit: int = TOP_DESCRIPTIONS) -> DataFrame:
    """Return the top descriptions by total income for each holder and month."""
    order = [desc("total_income"), asc_nulls_last("description")]
    ranked = top_n_per_group(
        _aggregate_income(silver, "description"),
        _MONTH_KEY,
        order,
        limit,
        rank="income_rank",
    )
    return ranked.select(
        *_MONTH_KEY, "income_rank", "description", "rows_count", "total_income"
    )


def _group_income_by(silver: DataFrame, *columns: str) -> GroupedData:
    month = year_month("transaction_date").alias("year_month")
    # The income type implies a positive credit, but only the credit predicate can be pushed down
    # ahead of deduplication.
    income = silver.filter(is_type(INCOME) & (col("credit_amount") > 0))
    return income.groupBy("holder_id", month, *columns)


def _aggregate_income(silver: DataFrame, column: str) -> DataFrame:
    return _group_income_by(silver, column).agg(
        count("*").alias("rows_count"), F.sum("credit_amount").alias("total_income")
    )
