"""Score documents with language models trained on the corpus itself."""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log10, octet_length

from ledgerloom.llm.batches import find_words
from ledgerloom.llm.columns import or_empty
from ledgerloom.llm.context_tree import DEPTHS, byte_grams, compute_gram_log_probs
from ledgerloom.llm.key_counts import HEAD_KEYS, Lookup, count_keys, sum_lookups
from ledgerloom.storage.scratch import materialize

SMOOTHING = 0.1


def score_documents(
    docs: DataFrame, training: Column, depth: int = 4, head_keys: int = HEAD_KEYS
) -> DataFrame:
    """Score each ``text`` with models trained on the rows where ``training`` is true.

    ``score`` is the log10 probability of the text's bytes and end marker under context-tree
    weighting with up to ``depth`` bytes of context. ``bits_per_byte`` is the implied code length.
    ``base_score`` is a unigram baseline with add-0.1 smoothing over ``n_tokens`` tokens: the words
    (ASCII case-folded) plus one end token. ``n_known`` of them occur among the ``train_tokens``.

    Returns one row per input row, even if ``doc_id`` is null or duplicated; each duplicate counts
    toward training. Null text is treated as empty, so only its end marker is scored. Long texts are
    not truncated. Rows with a null ``training`` value are held out. With no training rows, each
    byte costs eight bits. Other columns are ignored, and empty input produces empty output.
    """
    if depth not in DEPTHS:
        raise ValueError(f"depth must be from {DEPTHS[0]} to {DEPTHS[-1]} bytes")
    prepared_docs = docs.select(
        "doc_id",
        or_empty("text").alias("text"),
        coalesce(training, lit(False)).alias("chosen"),
    ).withColumn("n_bytes", octet_length("text").cast("long"))

    extract_ngrams = partial(byte_grams, depth=depth)
    ngrams = materialize(count_keys(prepared_docs, extract_ngrams, "long"))
    ngram_lookup = Lookup(
        extract_ngrams,
        materialize(compute_gram_log_probs(ngrams, depth)),
        ("log_prob",),
    )

    word_counts = materialize(count_keys(prepared_docs, _word_lists, "string"))
    n_words, vocab_size = word_counts.agg(
        F.sum("counted"), count_if(col("counted") > 0)
    ).first()
    n_end_tokens = prepared_docs.filter("chosen").count()
    n_train_tokens = (n_words or 0) + n_end_tokens
    end_in_vocab = int(n_end_tokens > 0)

    def unigram_log_prob(count: Column) -> Column:
        return log10(
            (count + SMOOTHING)
            / (n_train_tokens + SMOOTHING * (vocab_size + end_in_vocab + 1))
        )

    word_metrics = {
        "n_words": lit(1),
        "known_words": (col("counted") > 0).cast("int"),
        "word_score": unigram_log_prob(col("counted")),
    }
    unigram_lookup = Lookup(
        _word_lists, word_counts.withColumns(word_metrics), tuple(word_metrics)
    )
    return sum_lookups(prepared_docs, [ngram_lookup, unigram_lookup], head_keys).select(
        "doc_id",
        (~col("chosen")).alias("held_out"),
        (col("n_words").cast("long") + 1).alias("n_tokens"),
        (col("known_words").cast("long") + end_in_vocab).alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        (col("word_score") + unigram_log_prob(lit(n_end_tokens))).alias("base_score"),
        col("log_prob").alias("score"),
        "n_bytes",
        (-col("log_prob") * math.log2(10) / (col("n_bytes") + 1)).alias(
            "bits_per_byte"
        ),
    )


def _word_lists(texts: pa.Array) -> pa.ListArray:
    return find_words(texts).lists()
