"""Build the sparse document-by-shingle incidence matrix, transposed in size-bounded column blocks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, pmod, shiftright, xxhash64

from ledgerloom.llm.batches import (
    expand_ranges,
    find_words,
    mix64,
    ngram_hashes,
    sizes_to_offsets,
    offsets_to_run_ids,
    release_memory,
    run_offsets,
    iter_slices,
)
from ledgerloom.operators.prefilter import FILTER_WORDS

# Skew detection samples about this many entries (probes) per block. A column is hot if it gets at
# least a sixteenth of that number. The choice of hot columns does not affect the matrix product.
_PROBES_PER_BLOCK = 256
_HOT_COLUMN_PROBES = 16
_HOT_COLUMN_FREQUENCY = 2**62

_ENTRY_COLUMNS = ["row", "column", "frequency", "pivot", "weight"]


def size_and_probes(shingle_size: int, block_entries: int) -> Column:
    """The ``n_shingles`` of ``text``, and a few of them as ``probes`` for crowded columns."""
    sample_interval = np.uint64(max(block_entries // _PROBES_PER_BLOCK, 1))

    def sample_slice(texts: pa.Array, seeds: np.ndarray) -> pa.StructArray:
        shingles, offsets = _shingle_sets(texts, shingle_size)
        sizes = np.diff(offsets)
        sample_hashes = mix64(shingles + np.repeat(seeds[: len(texts)], sizes))
        sampled_idx = np.flatnonzero(sample_hashes % sample_interval == 0)
        probes = pa.ListArray.from_arrays(
            sampled_idx.searchsorted(offsets), shingles[sampled_idx].view("i8")
        )
        return pa.StructArray.from_arrays([sizes, probes], ["n_shingles", "probes"])

    def sample_batch(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        seeds = hashes.to_numpy().view(np.uint64)
        return pa.concat_arrays(
            [
                sample_slice(text_slice, seeds[start:])
                for start, text_slice in iter_slices(texts)
            ]
        )

    return arrow_udf(sample_batch, "n_shingles long, probes array<long>")(
        "text", xxhash64("text")
    )


def shared_entries(
    rows: DataFrame, probes: DataFrame, shingle_size: int, n_blocks: int
) -> DataFrame:
    """Build matrix entries from ``row`` and ``text``, dropping columns known to have one entry.

    Each entry has a ``row``, a ``column``, the column's ``frequency`` and ``pivot``, and a
    ``weight``: columns with identical row sets share an id and are merged within each block. Hot
    columns are salted by row across all blocks, left unmerged and ranked as the most frequent.
    """
    hot_bitset = _broadcast_hot_columns(probes, n_blocks)

    def is_hot(shingles: np.ndarray) -> np.ndarray:
        return (
            hot_bitset.value[(shingles >> 6) % len(hot_bitset.value)] >> (shingles & 63)
            & 1
            == 1
        )

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slice_start, texts in iter_slices(batch["text"]):
                hashes, offsets = _shingle_sets(texts, shingle_size)
                shingles = hashes.view(np.int64)
                row_ids = batch["row"].to_numpy()[
                    slice_start + offsets_to_run_ids(offsets)
                ]
                salted_hashes = mix64(
                    hashes + row_ids.view(np.uint64) * is_hot(shingles)
                )
                block_ids = (salted_hashes % np.uint64(n_blocks)).astype(
                    np.min_scalar_type(n_blocks)
                )
                order = np.argsort(block_ids, kind="stable")
                block_offsets = run_offsets(block_ids[order])
                yield pa.record_batch(
                    {
                        "block": block_ids[order[block_offsets[:-1]]].astype(np.int32),
                        "rows": pa.ListArray.from_arrays(block_offsets, row_ids[order]),
                        "shingles": pa.ListArray.from_arrays(
                            block_offsets, shingles[order]
                        ),
                    }
                )

    def transpose_block(block: pa.Table) -> pa.Table:
        row_ids, shingles = (
            lists.combine_chunks().flatten().to_numpy() for lists in block.columns[1:]
        )
        hot_mask = is_hot(shingles)
        hot_shingles = shingles[hot_mask]
        ones = np.ones(np.count_nonzero(hot_mask), np.int64)
        unmerged = pa.table(
            [
                row_ids[hot_mask],
                hot_shingles,
                ones * _HOT_COLUMN_FREQUENCY,
                hot_shingles,
                ones,
            ],
            _ENTRY_COLUMNS,
        )
        merged = _merged_columns(row_ids[~hot_mask], shingles[~hot_mask])
        release_memory()
        return pa.concat_tables([merged, unmerged])

    # Blocks are evenly sized, so round-robin assignment balances better than hash partitioning.
    max_partitions = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.mapInArrow(
            assign_blocks, "block int, rows array<long>, shingles array<long>"
        )
        .repartitionById(min(n_blocks, max_partitions), "block")
        .groupBy("block")
        .applyInArrow(
            transpose_block, ", ".join(f"{name} long" for name in _ENTRY_COLUMNS)
        )
    )


def _shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array with per-text offsets."""
    words = find_words(texts)
    hashes = words.hashes()
    starts = words.offsets[:-1]
    ends = words.offsets[1:]
    shingle_by_position = np.zeros(len(hashes), np.uint64)
    full_shingles = ngram_hashes(hashes, shingle_size)
    shingle_by_position[: len(full_shingles)] = full_shingles
    for size in range(1, shingle_size):
        short_text_starts = starts[ends - starts == size]
        short_text_words = hashes[short_text_starts[:, None] + np.arange(size)].ravel()
        shingle_by_position[short_text_starts] = ngram_hashes(short_text_words, size)[
            ::size
        ]
    counts = np.where(ends > starts, np.maximum(ends - starts - shingle_size + 1, 1), 0)
    text_ids, positions = expand_ranges(starts, starts + counts)
    shingles = shingle_by_position[positions]
    for text_shingles in np.split(shingles, sizes_to_offsets(counts)[1:-1]):
        text_shingles.sort()
    distinct_idx = run_offsets(text_ids, shingles)[:-1]
    return shingles[distinct_idx], distinct_idx.searchsorted(sizes_to_offsets(counts))


def _broadcast_hot_columns(probes: DataFrame, n_blocks: int) -> Broadcast:
    """Broadcast a bitset of frequently sampled shingles, capped at ``FILTER_WORDS`` 64-bit words."""
    bitset = np.zeros(min(n_blocks * _PROBES_PER_BLOCK, FILTER_WORDS), np.int64)
    nonzero_words = (
        probes.groupBy("shingle")
        .count()
        .filter(col("count") >= _HOT_COLUMN_PROBES)
        .groupBy(pmod(shiftright("shingle", 6), len(bitset)))
        .agg(expr("bit_or(shiftleft(1L, int(shingle & 63)))"))
        .toArrow()
    )
    bitset[nonzero_words.column(0).to_numpy()] = nonzero_words.column(1).to_numpy()
    return probes.sparkSession.sparkContext.broadcast(bitset)


def _merged_columns(row_ids: np.ndarray, shingles: np.ndarray) -> pa.Table:
    order = np.argsort(shingles)
    frequency = np.diff(run_offsets(shingles[order]))
    row_ids = row_ids[order[np.repeat(frequency > 1, frequency)]]
    frequency = frequency[frequency > 1]
    offsets = sizes_to_offsets(frequency)
    # Identify each column by a hash of its row set, so identical columns match across blocks.
    col_hashes = np.add.reduceat(mix64(row_ids.view(np.uint64)), offsets[:-1]).view(
        np.int64
    )
    pivots = np.minimum.reduceat(row_ids, offsets[:-1])
    col_idx = offsets_to_run_ids(offsets)
    order = np.lexsort((col_hashes[col_idx], row_ids))
    row_ids, col_idx = row_ids[order], col_idx[order]
    group_offsets = run_offsets(row_ids, col_hashes[col_idx])
    row_ids = row_ids[group_offsets[:-1]]
    col_idx = col_idx[group_offsets[:-1]]
    return pa.table(
        [
            row_ids,
            col_hashes[col_idx],
            frequency[col_idx],
            pivots[col_idx],
            np.diff(group_offsets),
        ],
        _ENTRY_COLUMNS,
    )
