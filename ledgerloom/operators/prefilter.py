"""Prefilter a large table by key without shuffling it, using a broadcast Bloom filter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from ledgerloom.operators.frames import unique_column_name

# 2^21 64-bit words: at most 2 million rows of two integers, regardless of the number of keys.
FILTER_WORDS = 2**21


def possibly_among(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], words: int = FILTER_WORDS
) -> DataFrame:
    """Return all rows whose key occurs in ``keys``, plus all rows of any false-positive keys.

    The keys are hashed into a fixed-size bitset that can always be broadcast, whereas an exact semi
    join would have to shuffle the table. The false-positive rate is under 1% for a million keys.
    """
    return rows.join(*_build_membership_filter(rows, keys, on, words), "left_semi")


def split_by_keys(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], words: int = FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that pass ``possibly_among`` and the rest, which can skip a join."""
    join_args = _build_membership_filter(rows, keys, on, words)
    return rows.join(*join_args, "left_semi"), rows.join(*join_args, "left_anti")


def might_contain(key: str, keys: DataFrame, words: int = FILTER_WORDS) -> Column:
    """Return ``possibly_among`` as a predicate Spark can push down below costly projections."""
    word_index, mask = _position(xxhash64(col(key).outer()), words)
    bitset = _build_bitset(keys, [key], words, "_word", "_bits")
    return bitset.filter(
        (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    ).exists()


def _build_membership_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], words: int
) -> tuple[DataFrame, Column]:
    word_index, mask = _position(xxhash64(*on), words)
    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "bits")
    is_set = (word_index == col(word_col)) & (mask.bitwiseAND(col(bits_col)) != 0)
    return _build_bitset(keys, on, words, word_col, bits_col), is_set


def _build_bitset(
    keys: DataFrame, on: Sequence[str], words: int, word_col: str, bits_col: str
) -> DataFrame:
    word_index, mask = _position(xxhash64(*on), words)
    return broadcast(
        keys.groupBy(word_index.alias(word_col)).agg(bit_or(mask).alias(bits_col))
    )


def _position(key_hash: Column, words: int) -> tuple[Column, Column]:
    mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return pmod(shiftright(key_hash, 6), words), mask
