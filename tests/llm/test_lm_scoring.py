import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, median

from ledgerloom.llm.lm_scoring import score_documents
from ledgerloom.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    to_sorted_tuples,
    split_words,
)

ROWS = [(n, generate_text(n % 7, 25)) for n in range(12)] + EDGE_CASE_ROWS


class ReferenceContextTree:
    """Naive context-tree weighting that scores a bit by the root probability with and without it."""

    def __init__(self, texts, depth):
        self.counts = defaultdict(lambda: [0, 0])
        self.children = defaultdict(set)
        self.depth, self.settled = depth, {}
        for text in texts:
            for prefix, context, bit in self.decisions(text):
                for size in range(depth + 1):
                    self.counts[prefix, context[:size]][bit] += 1
                    self.children[prefix, context[:size]].add(context[: size + 1])

    def decisions(self, text):
        data = b"\xff" * self.depth + (text or "").encode() + b"\xff"
        for offset in range(self.depth, len(data)):
            bits, context = (
                f"{data[offset]:08b}",
                data[offset - self.depth : offset][::-1],
            )
            yield from ((bits[:size], context, int(bits[size])) for size in range(8))

    def weighted(self, prefix, node, context=None, bit=None):
        if context is None or not context.startswith(node):
            context = bit = None
        if (cache_key := (prefix, node, context, bit)) in self.settled:
            return self.settled[cache_key]
        n_zeros, n_ones = (
            count + (bit == symbol)
            for symbol, count in enumerate(self.counts[prefix, node])
        )
        log_prob = (
            math.lgamma(n_zeros + 0.5)
            + math.lgamma(n_ones + 0.5)
            - math.lgamma(n_zeros + n_ones + 1)
        )
        log_prob -= math.log(math.pi)
        if len(node) < self.depth:
            child_nodes = self.children[prefix, node] | (
                {context[: len(node) + 1]} if context else set()
            )
            children_log_prob = sum(
                self.weighted(prefix, child, context, bit) for child in child_nodes
            )
            log_prob = np.logaddexp(log_prob, children_log_prob) - math.log(2)
        return self.settled.setdefault(cache_key, log_prob)

    def score(self, text):
        return sum(
            self.weighted(prefix, b"", context, bit) - self.weighted(prefix, b"")
            for prefix, context, bit in self.decisions(text)
        ) / math.log(10)


@pytest.mark.parametrize(("depth", "head_keys"), [(4, 10**6), (2, 20), (6, 0)])
def test_scores_match_reference_for_any_broadcast_size(spark, depth, head_keys):
    def is_training_doc(doc_id):
        return doc_id is not None and doc_id % 4 != 0

    training_texts = [text for doc_id, text in ROWS if is_training_doc(doc_id)]
    tree = ReferenceContextTree(training_texts, depth)
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), " "]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)

    def compute_expected_row(doc_id, text):
        tokens = [*split_words(text), " "]
        n_known = sum(token in counts for token in tokens)
        unigram_log_prob = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        token_stats = len(tokens), n_known, counts.total()
        return (
            doc_id,
            not is_training_doc(doc_id),
            *token_stats,
            unigram_log_prob,
            tree.score(text),
        )

    scored_df = score_documents(
        documents(spark, ROWS), col("doc_id") % 4 != 0, depth, head_keys
    )
    actual = to_sorted_tuples(scored_df, *scored_df.columns[:7])
    expected = to_sorted_tuples([compute_expected_row(*row) for row in ROWS])
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5:] for row in actual] == [
        pytest.approx(row[5:], rel=1e-7) for row in expected
    ]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored_df = score_documents(documents(spark, [(1, "añb"), (2, None)]), lit(False))
    actual = to_sorted_tuples(scored_df, "n_known", "train_tokens", "bits_per_byte")
    assert actual == [pytest.approx((0, 0, 8))] * 2


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, []), lit(True)).count() == 0


def test_held_out_bits_per_byte_is_low_but_above_training(spark, small_dir):
    scored_df = language_model_scores(spark, small_dir)
    median_bits_per_byte = dict(
        scored_df.groupBy("held_out").agg(median("bits_per_byte")).collect()
    )
    assert median_bits_per_byte[False] < median_bits_per_byte[True] < 2.8
