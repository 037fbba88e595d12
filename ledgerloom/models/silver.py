"""Silver layer: deduplicated movements, classified as income, expense or transfer."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, struct, when

from ledgerloom.banks import bank_by_code
from ledgerloom.functions.amounts import zero_if_null
from ledgerloom.functions.dates import in_month
from ledgerloom.models import transfers
from ledgerloom.models.canonical import CANONICAL_COLUMNS, as_canonical, dated_rows
from ledgerloom.operators.hot_keys import Split, split_hot_keys
from ledgerloom.storage.scratch import materialize

INCOME = "income"
EXPENSE = "expense"
TRANSFER = "internal_transfer"
MOVEMENT_TYPES = (INCOME, EXPENSE, TRANSFER)

SILVER_COLUMNS = [*CANONICAL_COLUMNS[:-1], "movement_type", "row_hash"]

# Deduplication key. Hash and holder determine the other columns, but grouping by all six allows
# predicate pushdown on bank, date and amount. The hash comes first to speed up sorting.
MOVEMENT_KEY = [
    "row_hash",
    "holder_id",
    "bank_code",
    "transaction_date",
    "debit_amount",
    "credit_amount",
]

# The same key, reordered to cluster a statement's rows so that its lineage columns compress well.
_STATEMENT_ORDER_KEY = [*MOVEMENT_KEY[1:], MOVEMENT_KEY[0]]

# Pass-through columns: written to the table but not used by any rule or report.
OPTIONAL_COLUMNS = (
    "source_file",
    "source_stream",
    "account_id_raw",
    "value_date",
    "balance_amount",
    "currency",
)

# All columns that may differ between duplicates of a movement. None are needed for cash flow.
DETAIL_COLUMNS = ("ingested_at", "reference_number", "description", *OPTIONAL_COLUMNS)


def dedup_order_struct(df: DataFrame) -> Column:
    """Build a struct of the detail columns whose maximum identifies the duplicate to keep.

    Orders by ingestion time, treating null as oldest. Other fields break ties deterministically.
    """
    return expr(f"struct({', '.join(_existing_columns(df, DETAIL_COLUMNS))})")


def deduplicate_movements(df: DataFrame) -> DataFrame:
    """Keep the latest canonical row per holder and fingerprint. ``OPTIONAL_COLUMNS`` may be absent.

    Uses an aggregate instead of a window so that duplicates are combined before the shuffle, and
    selecting only ``MOVEMENT_KEY`` reduces to a plain distinct with the detail columns pruned.
    """
    latest_df = df.groupBy(MOVEMENT_KEY).agg(
        F.max(dedup_order_struct(df)).alias("copy")
    )
    return latest_df.selectExpr("*", "copy.*").selectExpr(
        *_existing_columns(df, CANONICAL_COLUMNS)
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each movement's canonical row count and its first and latest ingestion times."""
    counts_df = df.groupBy(MOVEMENT_KEY).agg(
        F.max(struct("ingested_at", "source_file")).alias("newest"),
        F.min("ingested_at").alias("first_ingested_at"),
        count("*").alias("copies"),
    )
    return counts_df.select(
        "holder_id",
        "row_hash",
        "bank_code",
        "transaction_date",
        "debit_amount",
        "credit_amount",
        "newest.source_file",
        "newest.ingested_at",
        "first_ingested_at",
        "copies",
    )


def movement_type(is_transfer: Column) -> Column:
    """Classify as transfer if matched, income if only the credit is positive, otherwise expense."""
    is_credit_only = (col("credit_amount") > 0) & (zero_if_null("debit_amount") == 0)
    return when(is_transfer, TRANSFER).when(is_credit_only, INCOME).otherwise(EXPENSE)


def deduplicate_and_match(split: Split, *aggregates: Column) -> DataFrame:
    """Return one row per ``MOVEMENT_KEY`` with aggregates over its duplicates and ``is_transfer``.

    ``split`` holds canonical rows split by holder. Ordinary holders are matched and deduplicated
    within their partitions. Hot holders are parsed and deduplicated once, then matched on keys
    that distribute their rows to avoid skew.
    """
    is_transfer = bool_or("matched").alias("is_transfer")
    movements_df = (
        transfers.flag_legs(split.ordinary)
        .groupBy(_STATEMENT_ORDER_KEY)
        .agg(*aggregates, is_transfer)
    )
    if split.hot is None:
        return movements_df
    deduped_hot_df = split.hot.groupBy(MOVEMENT_KEY).agg(
        *aggregates, count("*").alias("copies")
    )
    deduped_hot_df = materialize(deduped_hot_df, dense=True)
    return movements_df.unionByName(
        transfers.flag_transfers(deduped_hot_df.drop("copies"))
    )


def classify_movements(split: Split) -> DataFrame:
    """Deduplicate and classify canonical rows, split by holder, into silver rows."""
    if _existing_columns(split.ordinary, DETAIL_COLUMNS):
        latest_details = F.max(dedup_order_struct(split.ordinary)).alias("copy")
        movements_df = deduplicate_and_match(split, latest_details).select(
            "*", "copy.*"
        )
    else:
        movements_df = deduplicate_and_match(split)
    movements_df = movements_df.withColumn(
        "movement_type", movement_type(col("is_transfer"))
    )
    return movements_df.selectExpr(*_existing_columns(movements_df, SILVER_COLUMNS))


def build_silver(raw: DataFrame, without: Sequence[str] = ()) -> DataFrame:
    """Build silver from unified raw rows, dropping the ``DETAIL_COLUMNS`` listed in ``without``."""
    split = split_hot_keys(raw, "holder_id", shrink=dated_rows)
    return classify_movements(split.map(lambda df: as_canonical(df).drop(*without)))


def split_hot_holders(df: DataFrame) -> Split:
    """Split rows into ordinary and hot (skewed) holders. Eagerly runs a count."""
    return split_hot_keys(df, "holder_id")


@cache
def is_type(kind: str) -> Column:
    """Return whether a silver row has the given movement type."""
    return col("movement_type") == kind


@cache
def income_amount() -> Column:
    """Return a silver row's credit amount if it is income, otherwise 0."""
    return zero_if_null(when(is_type(INCOME), col("credit_amount")))


@cache
def expense_amount() -> Column:
    """Return a silver row's debit amount if it is an expense, otherwise 0."""
    return zero_if_null(when(is_type(EXPENSE), col("debit_amount")))


def filter_movements(
    df: DataFrame, bank: str | None = None, month: str | None = None
) -> DataFrame:
    """Filter movements by bank, ``YYYY-MM`` month, or both. Invalid arguments raise an error."""
    if bank is not None:
        df = df.filter(col("bank_code") == bank_by_code(bank).code)
    if month is not None:
        df = df.filter(in_month(col("transaction_date"), month))
    return df


def _existing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    columns = set(df.columns)
    return [name for name in names if name in columns]
