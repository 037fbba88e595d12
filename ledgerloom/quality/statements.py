"""Checks for incomplete, missing and duplicate bank statements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    dense_rank,
    explode,
    lead,
    least,
    lit,
    posexplode,
    sort_array,
    when,
)

from ledgerloom.functions import dates
from ledgerloom.functions.amounts import CENT, zero_if_null, total
from ledgerloom.functions.text import tidy
from ledgerloom.models.bronze import CLOSING_BALANCE, OPENING_BALANCE, filter_cause
from ledgerloom.models.canonical import parse_raw_rows
from ledgerloom.storage.scratch import materialize

_ACCOUNT_KEY = ["holder_id", "bank_code"]


def check_balances(itau_raw_df: DataFrame) -> DataFrame:
    """Check that opening balance + credits - debits = closing balance per ingested statement."""

    def get_reported_balance(description_suffix: str) -> Column:
        balance = when(
            col("description").endswith(description_suffix), col("balance_amount")
        )
        return when(F.min(balance) == F.max(balance), F.min(balance))

    is_movement = filter_cause().isNull()
    expected_balance = col("opening_balance") + col("credits") - col("debits")
    difference = col("closing_balance") - expected_balance
    status = when(difference.isNull(), "INCOMPLETE").when(
        F.abs(difference) < CENT, "OK"
    )
    return (
        parse_raw_rows(itau_raw_df)
        .filter(col("source_file").isNotNull() & col("ingested_at").isNotNull())
        .groupBy("holder_id", "source_file", "ingested_at")
        .agg(
            get_reported_balance(OPENING_BALANCE).alias("opening_balance"),
            get_reported_balance(CLOSING_BALANCE).alias("closing_balance"),
            count_if(is_movement).alias("movement_rows"),
            total(F.abs("signed_debit"), is_movement).alias("debits"),
            total(F.abs("signed_credit"), is_movement).alias("credits"),
        )
        .withColumns({"difference": difference, "status": status.otherwise("MISMATCH")})
    )


def find_balance_breaks(canonical_df: DataFrame) -> DataFrame:
    """Find ingested statements with running balance breaks from missing or misparsed lines.

    Lines are unordered, so each is treated as a directed edge from its previous balance to its new
    balance. In a complete statement, only the opening balance can have more outgoing than incoming
    edges. Each excess outgoing edge beyond the first counts as a break.
    """
    statement_keys = [*_ACCOUNT_KEY, "source_file", "ingested_at"]
    balance_after = col("balance_amount")
    balance_before = (
        balance_after + zero_if_null("debit_amount") - zero_if_null("credit_amount")
    )
    edge_endpoints = create_map(lit(1), balance_before, lit(-1), balance_after)
    balances_df = (
        canonical_df.dropna(subset=[*statement_keys, "balance_amount"])
        .select(
            *statement_keys,
            "row_hash",
            "balance_amount",
            "debit_amount",
            "credit_amount",
        )
        .distinct()
        .select(*statement_keys, explode(edge_endpoints).alias("leaves", "balance"))
        .groupBy(*statement_keys, "balance")
        .agg(
            count_if(col("leaves") > 0).alias("lines"), F.sum("leaves").alias("starts")
        )
    )
    segment_count = total("starts", col("starts") > 0)
    return (
        balances_df.groupBy(statement_keys)
        .agg(F.sum("lines").alias("lines"), (segment_count - 1).alias("breaks"))
        .filter(col("breaks") > 0)
    )


def missing_months(movements_df: DataFrame) -> DataFrame:
    """Find gaps of one or more months without movements within each account's date range."""
    month = col("month")
    account_window = Window.partitionBy(_ACCOUNT_KEY).orderBy(month)

    def get_gap_size(column: str) -> Column:
        return lead(column).over(account_window) - col(column) - 1

    return (
        movements_df.select(
            *_ACCOUNT_KEY, dates.month_number("transaction_date").alias("month")
        )
        .distinct()
        .withColumn(
            "active", dense_rank().over(Window.partitionBy("holder_id").orderBy(month))
        )
        .withColumns(
            {
                "missing_months": get_gap_size("month"),
                "other_bank_months": get_gap_size("active"),
            }
        )
        .filter(col("missing_months") > 0)
        .select(
            *_ACCOUNT_KEY,
            dates.month_number_label(month + 1).alias("gap_start"),
            dates.month_number_label(month + col("missing_months")).alias("gap_end"),
            "missing_months",
            "other_bank_months",
        )
    )


def find_overlapping_files(canonical_df: DataFrame) -> DataFrame:
    """Find pairs of source files for the same account that have movements in common.

    Movements are pre-aggregated by the set of files they appear in, so pairs are generated once per
    file set rather than once per movement. A set of k files is much smaller than the k(k-1)/2
    output rows it expands to.
    """
    file_sets_df = materialize(
        canonical_df.filter(col("source_file").isNotNull())
        .groupBy("row_hash", *_ACCOUNT_KEY, "transaction_date")
        .agg(sort_array(collect_set("source_file")).alias("files"))
        .groupBy(*_ACCOUNT_KEY, "files")
        .agg(
            count("*").alias("movements"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    exploded_df = file_sets_df.select("*", posexplode("files").alias("index", "file_a"))
    movement_counts_df = exploded_df.groupBy(*_ACCOUNT_KEY, "file_a").agg(
        F.sum("movements")
    )
    remaining_files = F.slice("files", col("index") + 2, array_size("files"))
    pairs_df = (
        exploded_df.filter(col("index") + 1 < array_size("files"))
        .repartition(*_ACCOUNT_KEY, "file_a")
        .withColumn("file_b", explode(remaining_files))
        .groupBy(*_ACCOUNT_KEY, "file_a", "file_b")
        .agg(
            F.sum("movements").alias("shared_movements"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
    )
    for suffix in "ab":
        join_keys = [*_ACCOUNT_KEY, f"file_{suffix}"]
        pairs_df = pairs_df.join(
            movement_counts_df.toDF(*join_keys, f"movements_{suffix}"), join_keys
        )
    return pairs_df.select(
        *_ACCOUNT_KEY,
        "file_a",
        "file_b",
        "shared_movements",
        "movements_a",
        "movements_b",
        "first_date",
        "last_date",
        (col("shared_movements") == least("movements_a", "movements_b")).alias(
            "is_contained"
        ),
    )


def find_suspected_duplicates(movements_df: DataFrame) -> DataFrame:
    """Find movements that differ only in case, whitespace, or empty versus zero or null values."""
    duplicate_count = col("movements") - 1
    return (
        movements_df.groupBy(
            *_ACCOUNT_KEY,
            "transaction_date",
            zero_if_null("debit_amount").alias("debit"),
            zero_if_null("credit_amount").alias("credit"),
            tidy("description").alias("clean_description"),
            tidy("reference_number"),
        )
        .agg(F.min("row_hash").alias("first_hash"), count("*").alias("movements"))
        .filter(duplicate_count > 0)
        .select(
            "holder_id",
            "first_hash",
            "bank_code",
            "transaction_date",
            "clean_description",
            "movements",
            (col("debit") * duplicate_count).alias("excess_debit"),
            (col("credit") * duplicate_count).alias("excess_credit"),
        )
    )
