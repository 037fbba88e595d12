"""Tests for deliberately malformed UTF-8 input. The texts and email address are synthetic."""

import pytest
from pyspark.sql.functions import col

from ledgerloom.llm.decontamination import as_completion_items, drop_contaminated
from ledgerloom.llm.jaccard import drop_near_duplicates
from ledgerloom.llm.packing import tokenize_and_split
from ledgerloom.llm.quality_rules import filter_accepted
from ledgerloom.llm.token_counts import TokenCountCache, count_tokens
from ledgerloom.llm.tokenizer import ID_BYTES, load_tokenizer, pack_ids
from ledgerloom.session import create_local_dataframe
from tests.llm.corpus import generate_text, to_sorted_tuples

BENCHMARK_ITEM = (
    f"{generate_text('question', 60)}? {generate_text('answer', 5)}.".encode()
)
MALFORMED_TEXTS = {
    1: b"stray \xff byte, write to someone@mail.test",
    2: b"cut off \xe2\x80",
    3: b"\xc3 " + BENCHMARK_ITEM,
    4: b"\xfe " + BENCHMARK_ITEM,
}
REPAIRED_TEXTS = {
    doc_id: text.decode(errors="replace") for doc_id, text in MALFORMED_TEXTS.items()
}


def make_text_df(spark, rows, id_column):
    df = create_local_dataframe(spark, rows, f"{id_column} long, text binary")
    return df.repartition(2).withColumn("text", col("text").cast("string"))


def collect_text_bytes(docs_df):
    return dict(to_sorted_tuples(docs_df, "doc_id", col("text").cast("binary")))


@pytest.fixture
def docs(spark):
    return make_text_df(spark, list(MALFORMED_TEXTS.items()), "doc_id")


def test_tokenization_matches_repaired_text(spark, docs, tmp_path):
    tokenizer = load_tokenizer(spark)
    encode = tokenizer.encoder()
    expected_ids = {doc_id: encode(text) for doc_id, text in REPAIRED_TEXTS.items()}
    chunks = dict(
        to_sorted_tuples(tokenize_and_split(docs, tokenizer), "doc_id", "ids")
    )
    assert chunks == {
        doc_id: token_ids + pack_ids([0]) for doc_id, token_ids in expected_ids.items()
    }
    counts_df = count_tokens(docs, tokenizer, TokenCountCache(spark, str(tmp_path)))
    assert to_sorted_tuples(counts_df) == [
        (doc_id, len(MALFORMED_TEXTS[doc_id]), len(token_ids) // ID_BYTES)
        for doc_id, token_ids in expected_ids.items()
    ]


def test_decontamination_matches_malformed_item_in_malformed_text(spark, docs):
    items_df = as_completion_items(
        make_text_df(spark, [(0, b"\x80 " + BENCHMARK_ITEM)], "item_id")
    )
    assert collect_text_bytes(drop_contaminated(docs, items_df)) == {
        1: MALFORMED_TEXTS[1],
        2: MALFORMED_TEXTS[2],
    }


def test_filters_evaluate_valid_words_in_malformed_text(docs):
    assert collect_text_bytes(filter_accepted(docs)) == {
        3: MALFORMED_TEXTS[3],
        4: MALFORMED_TEXTS[4],
    }
    assert collect_text_bytes(drop_near_duplicates(docs)).keys() == {1, 2, 3}
