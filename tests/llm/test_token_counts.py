import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, trim
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerloom.llm.columns import text_digest
from ledgerloom.llm.token_counts import TokenCountCache, count_tokens
from ledgerloom.llm.tokenizer import load_tokenizer, pack_ids
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    get_tokenizer_path,
    to_sorted_tuples,
)

ROWS = [(n, generate_text(n % 5, 40)) for n in range(15)] + [
    (20, "a <|endoftext|> b </s>"),
    *EDGE_CASE_ROWS,
]
FRAGMENTS = [
    *"  \n\t\r\xa0\x1c\x85\u2028.,!'1aZßſ×語🙂",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


def make_reference_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture
def cache(spark, tmp_path):
    return TokenCountCache(spark, str(tmp_path / "cache"))


def test_rank_based_encoder_matches_reference_token_ids(spark):
    tokenizer = load_tokenizer(spark)
    encode = tokenizer.encoder()
    reference_encode = make_reference_encoder("byte_bpe_50k.json")
    assert tokenizer.ranked.value

    @settings(deadline=None, database=None, max_examples=1000)
    @given(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.just(" ") | st.characters(codec="utf-8")
        )
    )
    def assert_matches_reference(parts):
        assert encode("".join(parts)) == pack_ids(reference_encode("".join(parts)))

    assert_matches_reference()
    latin_text = " ".join(f"a{chr(code_point)}," for code_point in range(0x20, 0x250))
    for text in (latin_text, "ab" * 50_000, " " * 1_100_000 + "a"):
        assert encode(text) == pack_ids(reference_encode(text))


def test_shared_cache_keeps_counts_separate_per_tokenizer(spark, cache):
    rows = [*ROWS, (30, generate_text(1, 50_000))]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"):
        encode, tokenizer = make_reference_encoder(name), load_tokenizer(
            spark, get_tokenizer_path(name)
        )
        expected = [
            (doc_id, len((text or "").encode()), len(encode(text or "")))
            for doc_id, text in rows
        ]
        assert to_sorted_tuples(
            count_tokens(documents(spark, rows), tokenizer, cache)
        ) == to_sorted_tuples(expected)


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, cache):
    tokenizer = load_tokenizer(spark)
    distinct_count = len({text or "" for _, text in ROWS})
    initial_counts = to_sorted_tuples(
        count_tokens(documents(spark, ROWS), tokenizer, cache)
    )
    assert (
        to_sorted_tuples(count_tokens(documents(spark, ROWS), tokenizer, cache))
        == initial_counts
    )
    assert cache.entries().count() == distinct_count
    count_tokens(
        documents(spark, [*ROWS, (40, "new"), (41, "new"), (42, "too")]),
        tokenizer,
        cache,
    )
    assert cache.entries().count() == distinct_count + 2


def test_cache_lookup_filters_out_unrequested_digests(spark, cache):
    tokenizer = load_tokenizer(spark)
    docs_df = documents(spark, ROWS)
    count_tokens(docs_df, tokenizer, cache)
    digests_df = docs_df.filter("text = 'one'").select(
        text_digest("text").alias("digest")
    )
    assert to_sorted_tuples(cache.counts(tokenizer, digests_df), "n_tokens") == [(1,)]


def test_incomplete_cache_append_is_ignored(spark, cache):
    tokenizer = load_tokenizer(spark)
    docs_df = documents(spark, [(1, "two words")])
    count_tokens(docs_df, tokenizer, cache)
    invalid_df = cache.entries().withColumn("n_tokens", lit(-1).cast("long"))
    invalid_df.write.parquet(f"{cache.folder}/counts-stopped")
    assert to_sorted_tuples(count_tokens(docs_df, tokenizer, cache)) == [(1, 9, 2)]


def test_texts_equal_after_normalisation_share_cache_entry(spark, cache):
    docs_df = documents(spark, [(1, " two words"), (2, "two words  ")])
    counts_df = count_tokens(docs_df, load_tokenizer(spark), cache, trim)
    assert to_sorted_tuples(counts_df, "n_tokens") == [(2,)] * 2
    assert cache.entries().count() == 1


def test_empty_input_returns_no_rows(spark, cache):
    assert count_tokens(documents(spark, []), load_tokenizer(spark), cache).count() == 0
