"""Count keys extracted from text, such as words or byte n-grams, and sum lookup values over them."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from ledgerloom.llm.batches import hash_strings, iter_slices
from ledgerloom.storage.scratch import materialize

KeyExtractor = Callable[[pa.Array], pa.ListArray]

HEAD_KEYS = 2**19
_HEAD_KEY_BYTES = 32
_BUFFERED_KEYS = 2**19


def count_keys(df: DataFrame, key_extractor: KeyExtractor, key_type: str) -> DataFrame:
    """Count each ``key`` in ``text`` across all rows (``seen``) and ``chosen`` rows (``counted``)."""
    return (
        partial_key_counts(df, key_extractor, key_type)
        .groupBy("key")
        .agg(F.sum("seen").alias("seen"), F.sum("counted").alias("counted"))
    )


def partial_key_counts(
    df: DataFrame, key_extractor: KeyExtractor, key_type: str
) -> DataFrame:
    """Return partial counts for ``count_keys``, pre-aggregated per task in a bounded buffer."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by("key", use_threads=False)
        sums = groups.aggregate([("seen", "sum"), ("counted", "sum")])
        return sums.rename_columns(["key", "seen", "counted"]).to_batches(2**16)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in batches:
            is_chosen = batch["chosen"].to_numpy(zero_copy_only=False).view(np.int8)
            for slice_start, texts in iter_slices(batch["text"]):
                keys = key_extractor(texts)
                weights = np.repeat(
                    is_chosen[slice_start : slice_start + len(texts)],
                    np.diff(keys.offsets),
                )
                table = pa.table({"key": keys.values, "weight": weights})
                groups = table.group_by("key", use_threads=False)
                counts = groups.aggregate([("weight", "count"), ("weight", "sum")])
                buffer.append(counts.rename_columns(["key", "seen", "counted"]))
                if sum(map(len, buffer)) >= _BUFFERED_KEYS:
                    yield from merge_counts(buffer)
                    buffer = []
        if buffer:
            yield from merge_counts(buffer)

    schema = f"key {key_type}, seen long, counted long"
    return df.select("text", "chosen").mapInArrow(count_partition, schema)


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table of every ``key`` in the texts, its ``seen`` count and its values."""

    keys_of: KeyExtractor
    table: DataFrame
    values: tuple[str, ...]


def sum_lookups(
    df: DataFrame, lookups: list[Lookup], max_head_keys: int = HEAD_KEYS
) -> DataFrame:
    """Replace ``text`` with the sum of each lookup value over all keys in the text.

    Up to ``max_head_keys`` of each table's most frequent keys (the head) are broadcast and summed
    map-side, so hot keys are never shuffled. The remaining keys (the tail) are resolved by a join.
    """
    passthrough_cols = [column for column in df.columns if column != "text"]
    head_cols = {
        f"head_{n}": _head_sums(lookup, max_head_keys)
        for n, lookup in enumerate(lookups)
    }
    df = df.withColumns(head_cols).drop("text")
    df = materialize(df.withColumn("row", monotonically_increasing_id()))
    result, totals = df, []
    for head_col, lookup in zip(head_cols, lookups):
        tail_sums = (
            df.select("row", explode(f"{head_col}.tail").alias("key"))
            .join(lookup.table, "key")
            .groupBy("row")
            .agg(*(F.sum(value_col).alias(value_col) for value_col in lookup.values))
        )
        result = result.join(tail_sums, "row", "left")
        totals += [
            (col(f"{head_col}.{v}") + coalesce(v, lit(0))).alias(v)
            for v in lookup.values
        ]
    return result.select(*passthrough_cols, *totals)


def _collect_head_keys(lookup: Lookup, limit: int) -> pa.Table:
    """Collect up to ``limit`` short keys, taking whole frequency buckets from the highest down."""
    frequency_bucket = floor(4 * log2("seen"))
    short_keys = lookup.table.where(
        octet_length(col("key").cast("string")) <= _HEAD_KEY_BYTES
    )
    selected_buckets = []
    for bucket_id, n_keys in sorted(
        short_keys.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (limit := limit - n_keys) < 0:
            break
        selected_buckets.append(bucket_id)
    return (
        short_keys.where(frequency_bucket.isin(selected_buckets))
        .select("key", *lookup.values)
        .toArrow()
    )


def _fingerprints(keys: pa.Array) -> np.ndarray:
    return hash_strings(keys) if pa.types.is_string(keys.type) else keys.to_numpy()


class _HeadSums:
    """Sums broadcast lookup values per text and returns the unmatched keys as ``tail``."""

    def __init__(self, key_extractor: KeyExtractor, head: Broadcast):
        self.keys_of = key_extractor
        self.head = head
        self.index = None

    def of(self, texts: pa.Array) -> pa.StructArray:
        fingerprints, values = self.head.value
        if self.index is None:
            self.index = pd.Index(fingerprints)
        keys = self.keys_of(texts)
        offsets = keys.offsets.to_numpy()
        head_idx = self.index.get_indexer(_fingerprints(keys.values))
        sums = np.zeros((len(values), len(texts)))
        has_keys = np.diff(offsets) > 0
        for column_sums, column in zip(sums, values.values()):
            column_sums[has_keys] = np.add.reduceat(
                column[head_idx], offsets[:-1][has_keys]
            )
        missing_idx = np.flatnonzero(head_idx < 0)
        tail = pa.ListArray.from_arrays(
            missing_idx.searchsorted(offsets), keys.values.take(missing_idx)
        )
        return pa.StructArray.from_arrays([*sums, tail], [*values, "tail"])


def _head_sums(lookup: Lookup, limit: int) -> Column:
    head = _collect_head_keys(lookup, limit)
    sc = lookup.table.sparkSession.sparkContext
    # Append a zero so that missing keys, which get index -1, add nothing to the sum.
    values = {name: np.append(head[name].to_numpy(), 0.0) for name in lookup.values}
    broadcast_head = sc.broadcast((_fingerprints(head["key"].combine_chunks()), values))
    aggregator = _HeadSums(lookup.keys_of, broadcast_head)

    def sum_head(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [aggregator.of(text_slice) for _, text_slice in iter_slices(texts)]
        )

    key_type = lookup.table.schema["key"].dataType.simpleString()
    fields = [*(f"{name} double" for name in values), f"tail array<{key_type}>"]
    return arrow_udf(sum_head, ", ".join(fields))("text")
