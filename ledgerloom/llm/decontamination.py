"""Benchmark decontamination: BM25 candidate retrieval followed by n-gram overlap verification."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract,
    substr,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgerloom.llm.batches import (
    find_terms,
    ngram_hashes,
    sizes_to_offsets,
    offsets_to_run_ids,
    iter_slices,
)
from ledgerloom.llm.columns import sanitize_utf8, text_digest
from ledgerloom.llm.wand import Bm25Index
from ledgerloom.operators.frames import union_all, unique_column_name
from ledgerloom.operators.prefilter import split_by_keys
from ledgerloom.storage.scratch import materialize

_LEAK_SCHEMA = (
    "item_id long, bm25_share double, question_overlap double, answer_overlap double"
)
_ITEM_BUCKETS = 2**14
_ITEM_OVERHEAD_BYTES = 32
_STANDALONE_TERMS = 16


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds and size limits for leak detection.

    Documents are split into overlapping passages of ``2 * stride`` terms, one every ``stride``
    terms. Items are indexed in chunks of at most ``stride`` terms, so a quoted chunk always fits
    in one passage. A chunk is retrieved if the passage reaches ``min_share`` of the chunk's BM25
    self-score. A question or answer is then verified if matching n-grams of ``run_terms`` terms
    cover at least ``min_overlap`` of it. An item has leaked if its verified parts total at least
    ``min_terms`` terms or make up the whole item. ``index_bytes`` limits the item text in one
    broadcast index; larger item sets require multiple passes.
    """

    stride: int = 64
    min_share: float = 0.5
    run_terms: int = 3
    min_overlap: float = 0.6
    min_terms: int = 8
    index_bytes: int = 16 * 2**20


def find_leaks(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document and leaked test item (``item_id``, ``question``, ``answer``).

    The output has ``doc_id``, ``item_id``, the best passage's ``bm25_share``, and the coverage
    ratios ``question_overlap`` and ``answer_overlap`` (null if the item lacks that part). Matching
    ignores case, punctuation and whitespace, and texts are never truncated. Invalid UTF-8 bytes
    are replaced with U+FFFD.

    Null or empty texts and items never match. Null ids are preserved. Duplicate documents are each
    reported, duplicate items are reported once, and all tied items are returned. Other columns are
    ignored. The result is empty if either input is empty.
    """
    return _search(docs, col("doc_id"), items, config).withColumnRenamed(
        "key", "doc_id"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all input columns."""
    digest_col = unique_column_name(docs, "digest")
    leaks = _search(docs, text_digest("text"), items, config).select(
        col("key").alias(digest_col)
    )
    leaks = materialize(leaks.distinct())
    candidates, clean_docs = split_by_keys(
        docs.withColumn(digest_col, text_digest("text")), leaks, [digest_col]
    )
    return clean_docs.unionByName(candidates.join(leaks, digest_col, "left_anti")).drop(
        digest_col
    )


def as_completion_items(passages: DataFrame) -> DataFrame:
    """Split ``text`` into test items: the last sentence is the answer and the rest the question."""
    question = regexp_extract(sanitize_utf8("text"), r"(?s)^.*[.!?](?=\s+\S)|^.*", 0)
    answer = substr(make_valid_utf8("text"), length(question) + 1)
    return passages.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _search(
    docs: DataFrame, key: Column, items: DataFrame, config: LeakSearchConfig
) -> DataFrame:
    text_cols = [sanitize_utf8(name).alias(name) for name in ("question", "answer")]
    items = materialize(
        items.select(col("item_id").cast("long"), *text_cols).distinct()
    )
    texts = docs.select(key.alias("key"), sanitize_utf8("text").alias("text"))
    return union_all(
        _search_shard(texts, shard, config) for shard in _shards(items, config)
    )


def _shards(items: DataFrame, config: LeakSearchConfig) -> Iterator[pa.Table]:
    """Yield item shards by hash bucket range. Only a single bucket can exceed ``index_bytes``."""
    bucket = pmod(xxhash64(*items.columns), _ITEM_BUCKETS)
    item_bytes = (
        octet_length("question") + octet_length("answer") + _ITEM_OVERHEAD_BYTES
    )
    boundaries, shard_bytes = [0], 0
    for bucket_id, bucket_bytes in sorted(
        items.groupBy(bucket).agg(F.sum(item_bytes)).collect()
    ):
        if shard_bytes and shard_bytes + bucket_bytes > config.index_bytes:
            boundaries = [*boundaries, bucket_id]
            shard_bytes = 0
        shard_bytes += bucket_bytes
    for start, end in pairwise([*boundaries, _ITEM_BUCKETS]):
        yield items.filter(bucket.between(start, end - 1)).toArrow()


def _search_shard(
    texts: DataFrame, items: pa.Table, config: LeakSearchConfig
) -> DataFrame:
    spark = texts.sparkSession
    schema = StructType([texts.schema["key"], *StructType.fromDDL(_LEAK_SCHEMA)])
    # Interleave the parts so that item n has its question at 2n and its answer at 2n + 1.
    qa_pairs = zip(items["question"].to_pylist(), items["answer"].to_pylist())
    terms = find_terms(pa.array([part for pair in qa_pairs for part in pair] or [""]))
    if not len(terms.starts):
        return spark.createDataFrame([], schema)
    hashes = terms.hashes()
    chunk_offsets = _unit_offsets(terms.offsets, config.stride)
    index = Bm25Index.build(hashes, chunk_offsets, config.min_share)
    chunk_to_item = (
        terms.offsets[::2].searchsorted(chunk_offsets[:-1], side="right") - 1
    )
    broadcast_index = spark.sparkContext.broadcast(
        (vars(index), chunk_to_item, hashes, terms.offsets, items.column(0).to_pylist())
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_fields, *item_arrays = broadcast_index.value
        finder = _LeakFinder(config, Bm25Index(**index_fields), *item_arrays)
        for batch in batches:
            for slice_start, text_slice in iter_slices(batch["text"]):
                if leaks := list(finder.leaks(text_slice)):
                    rows, item_ids, *metrics = zip(*leaks)
                    columns = [
                        batch["key"].take(np.add(rows, slice_start)),
                        pa.array(item_ids, pa.int64()),
                        *(pa.array(values, pa.float64()) for values in metrics),
                    ]
                    yield pa.record_batch(columns, schema.names)

    shard_leaks = materialize(texts.mapInArrow(scan_partition, schema))
    broadcast_index.destroy()
    return shard_leaks


def _unit_offsets(part_offsets: np.ndarray, max_terms: int) -> np.ndarray:
    """Return offsets of evenly sized item chunks, separating question and answer if both are long."""
    boundaries = {0}
    for start, answer_start, end in zip(
        part_offsets[:-1:2], part_offsets[1::2], part_offsets[2::2]
    ):
        chunk_separately = (
            min(answer_start - start, end - answer_start) >= _STANDALONE_TERMS
        )
        for low, high in (
            [(start, answer_start), (answer_start, end)]
            if chunk_separately
            else [(start, end)]
        ):
            n_chunks = -(-(high - low) // max_terms)
            boundaries.update(
                low + (high - low) * (n + 1) // n_chunks for n in range(n_chunks)
            )
    return np.array(sorted(boundaries))


@dataclass(frozen=True)
class _LeakFinder:
    search: LeakSearchConfig
    index: Bm25Index
    unit_items: np.ndarray
    item_terms: np.ndarray
    part_offsets: np.ndarray
    item_ids: list

    def leaks(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield (row index, item id, score, question overlap, answer overlap) for each leak."""
        terms = find_terms(texts)
        stride = self.search.stride
        hashes = terms.hashes()
        for (row, item), scores in self._retrieve(hashes, terms.offsets).items():
            doc_hashes = hashes[terms.offsets[row] : terms.offsets[row + 1]]
            padded_passages = [
                doc_hashes[max(n - 1, 0) * stride : (n + 3) * stride] for n in scores
            ]
            start, answer_start, end = self.part_offsets[2 * item : 2 * item + 3]
            parts = (
                self.item_terms[start:answer_start],
                self.item_terms[answer_start:end],
            )
            overlaps = [
                self._overlap(part, padded_passages) if len(part) else None
                for part in parts
            ]
            n_verified_terms = sum(
                len(part)
                for part, overlap in zip(parts, overlaps)
                if len(part) and overlap >= self.search.min_overlap
            )
            if n_verified_terms >= min(self.search.min_terms, end - start):
                yield row, self.item_ids[item], min(
                    max(scores.values()), 1.0
                ), *overlaps

    def _retrieve(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple, dict[int, float]]:
        """Return the BM25 candidates as ``{(row, item): {passage index: score}}``."""
        stride = self.search.stride
        term_ids = (
            pc.index_in(hashes, value_set=pa.array(self.index.terms))
            .fill_null(-1)
            .to_numpy()
        )
        in_vocab_idx = np.flatnonzero(term_ids >= 0)
        term_ids = term_ids[in_vocab_idx]
        rows = offsets_to_run_ids(offsets)[in_vocab_idx]
        n_passages = np.maximum((np.diff(offsets) - 1) // stride, 1)
        passage_offsets = sizes_to_offsets(n_passages)
        step = (in_vocab_idx - offsets[rows]) // stride
        in_first_half = step < n_passages[rows]
        in_second_half = step > 0
        passage_ids = passage_offsets[rows] + step
        hits = self.index.search(
            np.concatenate(
                [passage_ids[in_first_half], passage_ids[in_second_half] - 1]
            ),
            np.concatenate([term_ids[in_first_half], term_ids[in_second_half]]),
        )
        candidates = defaultdict(dict)
        passage_to_row = offsets_to_run_ids(passage_offsets)
        for passage_id, chunk_id, score in hits:
            scores = candidates[passage_to_row[passage_id], self.unit_items[chunk_id]]
            idx_in_doc = passage_id - passage_offsets[passage_to_row[passage_id]]
            scores[idx_in_doc] = max(score, scores.get(idx_in_doc, 0))
        return candidates

    def _overlap(self, part: np.ndarray, passages: list[np.ndarray]) -> float:
        ngram_size = min(self.search.run_terms, len(part))
        passage_ngrams = np.concatenate(
            [ngram_hashes(passage, ngram_size) for passage in passages]
        )
        matched = np.isin(ngram_hashes(part, ngram_size), passage_ngrams)
        return np.count_nonzero(np.convolve(matched, np.ones(ngram_size))) / len(part)
