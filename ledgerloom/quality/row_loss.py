"""Identify and count the raw rows excluded from silver."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from ledgerloom.functions.amounts import zero_if_null, total
from ledgerloom.models.bronze import filter_cause
from ledgerloom.models.canonical import with_fingerprint, parse_raw_rows
from ledgerloom.models.silver import dedup_order_struct
from ledgerloom.operators.frames import enable_skew_join, union_all
from ledgerloom.operators.prefilter import possibly_among
from ledgerloom.storage.scratch import materialize

CAUSES = ("balance", "blank", "undated", "repeated")


def rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the unified raw rows excluded from silver, each with its first matching ``cause``.

    Each output row represents ``copies`` identical rows. Full rows are shuffled only for movements
    that a count over the key columns flags as duplicates. The record retained in silver is found
    with an aggregation and a join rather than a window, so that Spark can split skewed keys.
    """
    cause = coalesce(filter_cause(), when(col("transaction_date").isNull(), "undated"))
    parsed_df = with_fingerprint(parse_raw_rows(raw_df)).withColumn("cause", cause)
    invalid_df = parsed_df.filter(col("cause").isNotNull()).withColumn("copies", lit(1))

    dedup_keys = ["row_hash", "holder_id"]
    valid_df = parsed_df.filter(col("cause").isNull())
    text_columns = [name for name in raw_df.columns if name.endswith("_text")]
    variants_df = materialize(
        possibly_among(
            valid_df,
            valid_df.groupBy(dedup_keys).count().filter("count > 1"),
            dedup_keys,
        )
        .groupBy(
            "row_hash",
            *raw_df.columns,
            struct(dedup_order_struct(parsed_df), *text_columns).alias("copy"),
        )
        .count()
    )
    duplicate_count = col("count") - (col("copy") == col("kept")).cast("int")
    duplicates_df = (
        variants_df.join(
            enable_skew_join(
                variants_df.groupBy(dedup_keys).agg(F.max("copy").alias("kept"))
            ),
            dedup_keys,
        )
        .withColumns({"cause": lit("repeated"), "copies": duplicate_count})
        .filter(col("copies") > 0)
    )
    return union_all(
        df.select(*raw_df.columns, "cause", "copies")
        for df in (invalid_df, duplicates_df)
    )


def count_loss_by_cause(raw_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Count raw rows, rejected rows by cause, and retained rows for each holder and bank."""
    cause, copies = col("cause"), col("copies")
    row_count_delta = when(cause.isNull(), 1).otherwise(-copies)
    return (
        parse_raw_rows(union_all([raw_df, rejected_df]))
        .groupBy("holder_id", "bank_code")
        .agg(
            count_if(cause.isNull()).alias("raw_rows"),
            *[total(copies, cause == name).alias(f"{name}_rows") for name in CAUSES],
            total(row_count_delta).alias("kept_rows"),
            total(row_count_delta, _has_no_amount()).alias("kept_without_amount"),
        )
    )


def _has_no_amount() -> Column:
    return (zero_if_null("signed_debit") == 0) & (zero_if_null("signed_credit") == 0)
