"""Greedy one-to-one matching of debit and credit legs, without enumerating candidate pairs.

Pairs at different banks are accepted in order of lag, debit day, debit hash and credit hash. Two
properties allow this sequential algorithm to be partitioned without changing its result:

- A pair can only lose a leg to a pair whose date range lies within its own. A leg's match therefore
  depends only on legs within the maximum lag, so dates can be split into overlapping blocks.
- Only the order of banks within a day matters, not the hashes. Consecutive legs from the same bank
  are run-length encoded, so a billion equal payments on one day reduce to a few thousand rows.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import attrgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    conv,
    count,
    date_from_unix_date,
    explode,
    inline,
    lead,
    lit,
    row_number,
    sequence,
    shiftleft,
    struct,
    substring,
    unix_date,
)

from ledgerloom.functions.dates import day_buckets
from ledgerloom.session import register_pickle_by_value
from ledgerloom.storage.scratch import materialize

register_pickle_by_value(__name__)

_BLOCK_DAYS = 16
_SHARD_DIGITS = 3
_ROWS_PER_BATCH = 10_000
_QUEUE_KEY = ["cents", "holder_id", "day", "side"]
_BLOCK_KEY = ["cents", "holder_id", "block"]
_MATCHED_RANGE_SCHEMA = (
    "cents bigint, holder_id bigint, day int, lag_days int, "
    "debit_place bigint, credit_place bigint, legs int"
)


@dataclass
class _UnmatchedRun:
    """Consecutive unmatched legs from one bank, starting at ``place`` in their day's queue."""

    bank_code: str
    place: int
    legs: int

    def take(self, num_legs: int) -> int:
        self.place += num_legs
        self.legs -= num_legs
        return self.place - num_legs


def match_one_to_one(legs: DataFrame, max_lag: int) -> DataFrame:
    """Match legs one-to-one, adding ``partner_hash`` and ``lag_days`` (null if unmatched).

    Requires the columns ``holder_id``, ``row_hash``, ``side``, ``amount`` (at two decimals),
    ``bank_code`` and ``transaction_date``.
    """
    queued = materialize(_assign_queue_positions(legs))
    matched_positions = _explode_matched_ranges(
        _match_runs(_group_into_runs(queued), max_lag)
    )
    # Give each unmatched leg its own pair key to avoid skew from null keys in the window.
    pair_key = coalesce("pair", struct("day", "place", "side"))
    pair_window = Window.partitionBy("cents", "holder_id", pair_key).orderBy("side")
    partner_hash = coalesce(
        F.lag("row_hash").over(pair_window), lead("row_hash").over(pair_window)
    )
    return queued.join(matched_positions, [*_QUEUE_KEY, "place"], "left").select(
        *legs.columns, partner_hash.alias("partner_hash"), "lag_days"
    )


def _assign_queue_positions(legs: DataFrame) -> DataFrame:
    """Add a position column, ``place``, that orders each day's queue by hash.

    Positions are sharded by hash prefix, so no task has to sort an entire queue.
    """
    shard_position = row_number().over(
        Window.partitionBy(*_QUEUE_KEY, "shard").orderBy("row_hash")
    )
    return legs.withColumns(
        {
            "cents": (col("amount") * 100).cast("bigint"),
            "day": unix_date("transaction_date"),
            "shard": conv(substring("row_hash", 1, _SHARD_DIGITS), 16, 10).cast(
                "bigint"
            ),
        }
    ).withColumn("place", shiftleft("shard", 32) + shard_position)


def _group_into_runs(queued: DataFrame) -> DataFrame:
    bank_window = Window.partitionBy(*_QUEUE_KEY, "shard", "bank_code").orderBy("place")
    return (
        queued.withColumn("run", col("place") - row_number().over(bank_window))
        .groupBy(*_QUEUE_KEY, "shard", "bank_code", "run")
        .agg(F.min("place").alias("place"), count("*").alias("legs"))
    )


def _match_runs(runs: DataFrame, max_lag: int) -> DataFrame:
    def match_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(batch.itertuples(index=False) for batch in batches)
        matched_ranges = (
            (cents, holder_id, day, *rest)
            for (cents, holder_id, block), block_runs in groupby(
                rows, attrgetter(*_BLOCK_KEY)
            )
            for day, *rest in _match_greedily(block_runs, max_lag)
            if day // _BLOCK_DAYS == block
        )
        while batch := list(islice(matched_ranges, _ROWS_PER_BATCH)):
            yield pd.DataFrame(batch)

    blocks = day_buckets(
        date_from_unix_date("day"), _BLOCK_DAYS, before=max_lag, after=0
    )
    return (
        runs.withColumn("block", explode(blocks))
        .repartition(*_BLOCK_KEY)
        .sortWithinPartitions(*_BLOCK_KEY, "day", "place")
        .mapInPandas(match_blocks, _MATCHED_RANGE_SCHEMA)
    )


def _match_greedily(
    runs: Iterable, max_lag: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield (debit day, lag, debit start, credit start, length) for each matched position range."""
    debits: dict[int, list[_UnmatchedRun]] = defaultdict(list)
    credits: dict[int, dict[str, deque[_UnmatchedRun]]] = defaultdict(
        lambda: defaultdict(deque)
    )
    for row in runs:
        queue = (
            debits[row.day] if row.side == "debit" else credits[row.day][row.bank_code]
        )
        queue.append(_UnmatchedRun(row.bank_code, row.place, row.legs))

    candidates = sorted(
        (credit_day - day, day)
        for day in debits
        for credit_day in credits
        if 0 <= credit_day - day <= max_lag
    )
    for lag, day in candidates:
        for debit in debits[day]:
            queues = [
                q for bank, q in credits[day + lag].items() if bank != debit.bank_code
            ]
            while debit.legs and any(queues):
                queue = min(filter(None, queues), key=lambda q: q[0].place)
                num_legs = min(debit.legs, queue[0].legs)
                yield day, lag, debit.take(num_legs), queue[0].take(num_legs), num_legs
                if not queue[0].legs:
                    queue.popleft()


def _explode_matched_ranges(matched_ranges: DataFrame) -> DataFrame:
    """Explode ranges into two queue positions per pair, using the debit's as the pair key."""
    offset = col("step")
    debit, credit = (
        struct(
            day.alias("day"),
            (col(f"{side}_place") + offset).alias("place"),
            lit(side).alias("side"),
        )
        for side, day in [
            ("debit", col("day")),
            ("credit", col("day") + col("lag_days")),
        ]
    )
    return matched_ranges.withColumn(
        "step", explode(sequence(lit(0), col("legs") - 1))
    ).select(
        "cents",
        "holder_id",
        "lag_days",
        debit.alias("pair"),
        inline(array(debit, credit)),
    )
