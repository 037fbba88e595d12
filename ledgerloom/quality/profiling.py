"""Profiling of raw values and parser results. Covers all rows, with no filters applied."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, length, lit, struct, trim, when

from ledgerloom.banks import Bank
from ledgerloom.functions.amounts import (
    zero_if_null,
    parse_amount,
    parse_amount_strictly,
    total,
)
from ledgerloom.functions.dates import parse_date
from ledgerloom.operators.frames import union_all
from ledgerloom.session import create_local_dataframe

# A comma after a period, or before three final digits, suggests an unexpected number format.
_SUSPECT_AMOUNT_PATTERN = r"(?s)\..*,|,[0-9]{3} *\z"


def profile_amount_parsing(raw_df: DataFrame) -> DataFrame:
    """Return each distinct amount string per bank with its parsed value and occurrence count."""
    amount_text = explode(array("debit_text", "credit_text", "balance_text"))
    values_df = raw_df.select("bank_code", amount_text.alias("raw_text")).filter(
        col("raw_text").isNotNull()
    )
    return values_df.groupBy("bank_code", "raw_text").agg(
        parse_amount(col("raw_text"), col("bank_code")).alias("amount"),
        F.count("*").alias("occurrences"),
    )


def profile_date_parsing(raw_df: DataFrame) -> DataFrame:
    """Return each distinct date string with its parsed date and occurrence count."""
    date_text = explode(array("date_text", "value_date_text"))
    values_df = raw_df.select(date_text.alias("raw_text")).filter(
        col("raw_text").isNotNull()
    )
    return values_df.groupBy("raw_text").agg(
        parse_date(col("raw_text")).alias("parsed_date"),
        F.count("*").alias("occurrences"),
    )


def profile_amount_formats(raw_df: DataFrame) -> DataFrame:
    """Classify and count debit and credit values by comparing the standard and strict parsers."""
    text = col("text")
    standard_parse_failed = parse_amount(text, col("bank_code")).isNull()
    strict_parse_failed = parse_amount_strictly(text).isNull()
    outcome = (
        when(text.isNull() | (trim(text) == ""), "blank")
        .when(
            standard_parse_failed,
            when(strict_parse_failed, "unreadable").otherwise("strict_only"),
        )
        .when(text.rlike(_SUSPECT_AMOUNT_PATTERN), "suspect")
        .when(strict_parse_failed, "standard_only")
        .otherwise("clean")
    )
    unpivoted_df = raw_df.unpivot(
        ["holder_id", "bank_code"],
        [col("debit_text").alias("debito"), col("credit_text").alias("credito")],
        "column_name",
        "text",
    )
    group_keys = ["bank_code", "column_name", "outcome"]
    return (
        unpivoted_df.withColumn("outcome", outcome)
        .groupBy("holder_id", *group_keys)
        .agg(F.count("*").alias("cells"), F.min(text).alias("text"))
        .groupBy(group_keys)
        .agg(
            F.sum("cells").alias("cells"),
            F.count("*").alias("holders"),
            when(col("outcome") != "blank", F.min(text)).alias("example"),
        )
    )


def profile_columns(raw_tables: Mapping[Bank, DataFrame]) -> DataFrame:
    """Compute null, blank and distinct counts, max length and mode for each business column."""
    group_keys = ["table_name", "column_name"]
    value_counts_df = union_all(
        df.unpivot([], list(bank.columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .withColumn("table_name", lit(bank.table))
        for bank, df in raw_tables.items()
    )
    # Add a zero count for every column so that empty tables still appear in the profile.
    zero_counts_df = create_local_dataframe(
        value_counts_df.sparkSession,
        [(bank.table, name, 0) for bank in raw_tables for name in bank.columns],
        "table_name string, column_name string, count bigint",
    )
    value, count = col("value"), col("count")
    most_frequent = F.min(when(value.isNotNull(), struct(-count, value, count)))
    return (
        union_all([value_counts_df, zero_counts_df])
        .groupBy(group_keys)
        .agg(
            total(count).alias("total_rows"),
            total(count, value.isNull()).alias("null_rows"),
            total(count, trim(value) == "").alias("blank_rows"),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            zero_if_null(most_frequent["count"]).alias("top_rows"),
        )
    )
