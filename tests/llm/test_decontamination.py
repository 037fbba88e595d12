import math
import random
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import wand
from ledgerloom.llm.batches import sizes_to_offsets
from ledgerloom.llm.decontamination import (
    LeakSearchConfig,
    as_completion_items,
    drop_contaminated,
    find_leaks,
)
from ledgerloom.llm.queries import benchmark_leaks, read_table
from ledgerloom.session import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    to_sorted_tuples,
    add_conflicting_columns,
)

BENCHMARK_ITEMS = [
    (n, generate_text(f"q{n}", 14 + 9 * n), generate_text(f"a{n}", 1 + 2 * n))
    for n in range(20)
]
EDGE_CASE_ITEMS = [
    BENCHMARK_ITEMS[1],
    (None, "Who keeps the nameless lighthouse?", None),
    (50, None, None),
]


def make_benchmark_df(spark, rows):
    return add_conflicting_columns(
        create_local_dataframe(
            spark, rows, "item_id long, question string, answer string"
        )
    )


def make_text_with_passage(passage, words_before=100):
    return f"{generate_text(words_before, words_before)} {passage} {generate_text('after', 70)}"


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.9])
def test_wand_matches_exhaustive_scoring(monkeypatch, threshold):
    monkeypatch.setattr(wand, "_MOST_CURSORS", 500)
    rng = np.random.default_rng(0)
    docs = [rng.zipf(1.3, rng.integers(1, 30)) % 400 for _ in range(90)]
    doc_freq = Counter(term for doc in docs for term in set(doc))
    queries = [{*rng.zipf(1.3, 60) % 400, *docs[n % 90][n % 4 :]} for n in range(200)]
    queries = [query & doc_freq.keys() for query in queries]
    avg_doc_length = np.mean([len(doc) for doc in docs])

    def compute_bm25_weights(doc):
        length_norm = wand.K1 * (1 - wand.B + wand.B * len(doc) / avg_doc_length)
        return {
            term: math.log(1 + (90.5 - doc_freq[term]) / (doc_freq[term] + 0.5))
            * tf
            / (tf + length_norm)
            for term, tf in Counter(doc).items()
        }

    normalized_scores = {
        (query_id, doc_id): sum(
            weight for term, weight in weights.items() if term in query
        )
        / sum(weights.values())
        for doc_id, weights in enumerate(map(compute_bm25_weights, docs))
        for query_id, query in enumerate(queries)
    }
    index = wand.Bm25Index.build(
        np.concatenate(docs), sizes_to_offsets([*map(len, docs)]), threshold
    )
    query_ids, terms = np.array(
        [(query_id, term) for query_id, query in enumerate(queries) for term in query]
    ).T
    actual = sorted(index.search(query_ids, index.terms.searchsorted(terms)))
    expected = sorted(
        (*pair, score)
        for pair, score in normalized_scores.items()
        if score >= threshold - 1e-14
    )
    assert actual == [pytest.approx(hit) for hit in expected]


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(index_bytes=6000)]
)
def test_detects_exact_and_fuzzy_leaks_at_any_offset(spark, search):
    def get_item_text(n):
        return f"{BENCHMARK_ITEMS[n][1]} {BENCHMARK_ITEMS[n][2]}"

    shuffled = get_item_text(4).split()
    random.Random(0).shuffle(shuffled)
    contaminated_texts = {
        **{
            (n, n % 20): make_text_with_passage(get_item_text(n % 20), n)
            for n in range(140)
        },
        (200, 2): make_text_with_passage(
            get_item_text(2).upper().replace(" ", "!! —\n")
        ),
        (201, 5): make_text_with_passage(apply_random_edits(get_item_text(5), 0, 6)),
        (202, 12): make_text_with_passage(BENCHMARK_ITEMS[12][1]),
        (203, 12): make_text_with_passage(BENCHMARK_ITEMS[12][2]),
        (204, 3): make_text_with_passage(get_item_text(3), 60_000),
        (None, None): "who keeps the nameless lighthouse",
    }
    clean_rows = [
        (300, make_text_with_passage(" ".join(shuffled))),
        (301, make_text_with_passage(get_item_text(6)[:60])),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(
        spark,
        [
            *((doc_id, text) for (doc_id, _), text in contaminated_texts.items()),
            *clean_rows,
        ],
    )
    items_df = make_benchmark_df(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)

    leaks_df = find_leaks(docs_df, items_df, search)
    assert to_sorted_tuples(leaks_df, "doc_id", "item_id") == to_sorted_tuples(
        list(contaminated_texts)
    )
    overlaps = {
        row.doc_id: (row.question_overlap, row.answer_overlap)
        for row in leaks_df.collect()
    }
    assert (overlaps[200], overlaps[None]) == ((1, 1), (1, None))
    assert overlaps[202][0] == overlaps[203][1] == 1
    assert max(overlaps[202][1], overlaps[203][0]) < 0.2
    clean_df = drop_contaminated(docs_df, items_df, search)
    assert clean_df.columns == docs_df.columns and to_sorted_tuples(
        clean_df, "doc_id", "text"
    ) == to_sorted_tuples(clean_rows)


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], BENCHMARK_ITEMS), (EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS, [(1, "", "?")])],
)
def test_drops_nothing_when_corpus_or_benchmark_is_empty(spark, rows, items):
    clean_df = drop_contaminated(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert to_sorted_tuples(clean_df, "doc_id", "text") == to_sorted_tuples(rows)


def test_completion_items_use_last_sentence_as_answer(spark):
    rows = [(1, "One. Two?\nThree. "), (2, "Only this."), (3, None)]
    items_df = as_completion_items(
        create_local_dataframe(spark, rows, "item_id long, text string")
    )
    assert to_sorted_tuples(items_df) == [
        (1, "One. Two?", "\nThree. "),
        (2, "Only this.", ""),
        (3, "", None),
    ]


def test_detects_all_verbatim_leaks_in_sample_corpus(spark, medium_dir):
    docs = to_sorted_tuples(
        read_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    items = to_sorted_tuples(read_table(spark, medium_dir, "benchmark"))
    verbatim = {
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, passage in items
        if passage in text
    }
    detected = set(
        to_sorted_tuples(benchmark_leaks(spark, medium_dir), "doc_id", "item_id")
    )
    assert verbatim and verbatim <= detected and len(detected) <= 1.1 * len(verbatim)
