"""Derive statement periods and balances from raw rows with account and line numbers.

A statement is the latest load of one source file for an account. Within it, exact duplicates count
once and conflicting rows with the same line number are ignored. A line's balance is its reported
balance if present, otherwise the previous balance plus its net amount.

Running totals are computed within blocks of lines and then carried across blocks, so no single
task has to process all the lines of a large account or statement.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lag,
    last,
    lead,
    max_by,
    min_by,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from ledgerloom.functions import dates
from ledgerloom.functions.amounts import zero_if_null
from ledgerloom.models.canonical import parse_raw_rows

ACCOUNT_KEY = ["holder_id", "bank_code", "account_no"]
BLOCK_LINES = 4096

_STATEMENT_KEY = [*ACCOUNT_KEY, "source_file"]
_BLOCK_KEY = [*_STATEMENT_KEY, "ingested_at", "block"]
_CONTENT_COLUMNS = (
    "date_text",
    "description",
    "reference_number",
    "debit_text",
    "credit_text",
    "balance_text",
    "source_stream",
)


def statement_spans(lines_df: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Return the date range and opening and closing balances of each statement that has a date."""
    block_with_balance = when(col("first_implied").isNotNull(), col("block"))
    return (
        _aggregate_blocks(lines_df, block_lines)
        .groupBy(_STATEMENT_KEY)
        .agg(
            F.min(array_min("days.day")).alias("first_date"),
            F.max(array_max("days.day")).alias("last_date"),
            min_by("first_implied", block_with_balance).alias("opening_balance"),
            (max_by("last_implied", block_with_balance) + F.sum("net")).alias(
                "closing_balance"
            ),
        )
        .filter(col("first_date").isNotNull())
    )


def month_end_balances(
    lines_df: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Return month-end balances from each account's first month to its last, forward-filling gaps.

    A month's last line is selected by date, then ingestion time, file name and line number.
    """
    preceding_window = Window.partitionBy(_STATEMENT_KEY).orderBy("block")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    block_opening = last("last_implied", ignorenulls=True).over(preceding_window) + col(
        "net_before"
    )
    last_line = F.max(struct("day", "ingested_at", "source_file", "line_no", "balance"))
    monthly_df = (
        _aggregate_blocks(lines_df, block_lines)
        .withColumn("entering", block_opening)
        .select("*", inline("days"))
        .withColumn("balance", coalesce("base", "entering") + col("running"))
        .dropna(subset=["day", "balance"])
        .groupBy(*ACCOUNT_KEY, dates.month_number("day").alias("month"))
        .agg(
            last_line["day"].alias("balance_date"),
            last_line["balance"].alias("balance"),
        )
    )
    account_window = Window.partitionBy(ACCOUNT_KEY).orderBy("month")
    fill_end_month = coalesce(lead("month").over(account_window) - 1, "month")
    change = col("balance") - lag("balance").over(account_window)
    is_carried = col("shown") > col("month")
    return (
        monthly_df.withColumns({"until": fill_end_month, "change": change})
        .withColumn("shown", explode(sequence("month", "until")))
        .select(
            *ACCOUNT_KEY,
            dates.month_number_label(col("shown")).alias("year_month"),
            "balance",
            "balance_date",
            is_carried.alias("is_carried"),
            when(is_carried, 0).otherwise(col("change")).alias("balance_change"),
        )
    )


def _deduplicate_lines(lines_df: DataFrame) -> DataFrame:
    """Return one row per statement line and load.

    Conflicting lines are kept as blank rows so that their load can still be selected as the latest.
    """
    content_hash = xxhash64(to_json(struct(*_CONTENT_COLUMNS)))
    net = zero_if_null(F.abs("signed_credit")) - zero_if_null(F.abs("signed_debit"))
    is_consistent = F.min("content") == F.max("content")
    return (
        parse_raw_rows(lines_df)
        .withColumn("content", content_hash)
        .groupBy(*_STATEMENT_KEY, "ingested_at", "line_no")
        .agg(
            when(is_consistent, F.max("transaction_date")).alias("day"),
            when(is_consistent, F.max("balance_amount")).alias("stated"),
            zero_if_null(when(is_consistent, F.max(net))).alias("net"),
        )
    )


def _aggregate_blocks(lines_df: DataFrame, block_lines: int) -> DataFrame:
    """Aggregate statements by block, with its ``net`` total and prior blocks' ``net_before``.

    ``first_implied`` and ``last_implied`` are the statement opening balances implied by the block's
    first and last reported balances. ``days`` holds each day's last line, with the block's
    ``running`` total and the ``base`` balance to add it to (null until a balance is reported).
    """
    running_window = (
        Window.partitionBy(_BLOCK_KEY)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    base_balance = last(col("stated") - col("running"), ignorenulls=True).over(
        running_window
    )
    line_with_base = when(col("base").isNotNull(), struct("line_no", "base"))
    blocks_df = (
        _deduplicate_lines(lines_df)
        .withColumn("block", floor(col("line_no") / block_lines))
        .withColumn("running", F.sum("net").over(running_window))
        .withColumn("base", base_balance)
        .groupBy(*_BLOCK_KEY, "day")
        .agg(
            F.sum("net").alias("net"),
            F.min(line_with_base).alias("first"),
            F.max(struct("line_no", "day", "base", "running")).alias("last"),
        )
        .groupBy(_BLOCK_KEY)
        .agg(
            F.sum("net").alias("net"),
            F.min("first")["base"].alias("first_base"),
            F.max("last")["base"].alias("last_base"),
            collect_list("last").alias("days"),
        )
    )
    statement_window = Window.partitionBy(_STATEMENT_KEY)
    return (
        blocks_df.withColumn("latest_load", F.max("ingested_at").over(statement_window))
        .filter(col("ingested_at").eqNullSafe(col("latest_load")))
        .withColumn(
            "net_before",
            F.sum("net").over(statement_window.orderBy("block")) - col("net"),
        )
        .withColumn("first_implied", col("first_base") - col("net_before"))
        .withColumn("last_implied", col("last_base") - col("net_before"))
    )
