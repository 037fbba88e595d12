import random

import duckdb
import pytest
from pyspark.sql.functions import explode, spark_partition_id

from ledgerloom.crosscheck import crosscheck_sql
from ledgerloom.llm import jaccard
from ledgerloom.llm.incidence import shared_entries, size_and_probes
from ledgerloom.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    similarity_classes,
)
from ledgerloom.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    to_sorted_tuples,
    split_words,
)


def make_near_duplicate_rows():
    long_text = generate_text("long", 30_000)
    chain_words = generate_text("chain", 200).split()
    texts = [
        *(apply_random_edits(generate_text("hot", 100), n, n % 5) for n in range(90)),
        *(apply_random_edits(generate_text(n % 6, 60), n, n % 3) for n in range(30)),
        *(" ".join(chain_words[start : start + 60]) for start in range(0, 140, 5)),
        *(
            f"{generate_text('footer', 80)} {generate_text(n, 4 + n)}"
            for n in range(20)
        ),
        *(
            f"{generate_text('form', 50)} number{n % 25} {'more ' * (n % 2)}"
            for n in range(60)
        ),
        *(
            "p q r s t u v",
            "p q r s t u v w",
            "P  Q\tR S T U V",
            "a b",
            "A B",
            "b a",
            "É",
            "é",
        ),
        *(
            long_text,
            apply_random_edits(long_text, 0, 500),
            long_text[: len(long_text) // 2],
        ),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, "a b"), (905, "p q r s t u v")]


def compute_brute_force_clusters(rows, similarity):
    shingle_size, shingle_sets = similarity.words, []
    for _, text in rows:
        words = split_words(text)
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[n : n + shingle_size]) for n in starts})

    def is_similar(a, b):
        overlap = len(a & b)
        return a and 100 * overlap >= similarity.percent * (len(a) + len(b) - overlap)

    neighbors = [
        {j for j, b in enumerate(shingle_sets) if i != j and is_similar(a, b)}
        for i, a in enumerate(shingle_sets)
    ]
    for i, (doc_id, _) in enumerate(rows):
        visited = {i}
        while frontier := set().union(*(neighbors[j] for j in visited)) - visited:
            visited |= frontier
        component_id = min({rows[j][0] for j in visited} - {None}, default=None)
        yield doc_id, len(shingle_sets[i]), component_id, len(neighbors[i])


@pytest.mark.parametrize(
    "similarity",
    [
        pytest.param(SimilarityConfig(), id="default"),
        pytest.param(
            SimilarityConfig(block_entries=3000, strip_rows=7), id="small tiles"
        ),
        pytest.param(SimilarityConfig(block_entries=1000), id="crowded columns"),
        pytest.param(SimilarityConfig(2, 40, strip_rows=16), id="loose"),
    ],
)
def test_clusters_and_link_counts_match_brute_force(spark, similarity):
    rows = make_near_duplicate_rows()
    clusters_df = similarity_classes(documents(spark, rows), similarity)
    assert to_sorted_tuples(clusters_df) == to_sorted_tuples(
        list(compute_brute_force_clusters(rows, similarity))
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(strip_rows=3), SimilarityConfig(2, 40, strip_rows=5)],
)
def test_clusters_match_brute_force_without_link_counts(spark, similarity):
    rows = make_near_duplicate_rows()
    clusters_df = similarity_classes(
        documents(spark, rows), similarity, count_links=False
    )
    assert to_sorted_tuples(clusters_df) == to_sorted_tuples(
        [row[:3] for row in compute_brute_force_clusters(rows, similarity)]
    )


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the row count of each DataFrame returned by `trial_tiles` or `all_tiles`."""
    row_counts = []

    def make_spy(build_tiles):
        def wrapper(*args):
            row_counts.append((tiles_df := build_tiles(*args)).count())
            return tiles_df

        return wrapper

    for name in ("trial_tiles", "all_tiles"):
        monkeypatch.setattr(jaccard, name, make_spy(getattr(jaccard, name)))
    return row_counts


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, tile_rows):
    rows = [
        (n, apply_random_edits(generate_text("hot", 200), n, 2)) for n in range(3000)
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows), SimilarityConfig(strip_rows=32)
    )
    assert to_sorted_tuples(deduplicated_df, "doc_id") == [(0,)]
    assert len(rows) < sum(tile_rows) < 3 * len(rows)


def test_low_overlap_documents_are_compared_only_with_smaller_ones(spark, tile_rows):
    passage = generate_text("passage", 84)
    rows = [
        (0, passage),
        *((n, f"{passage} number{n} {generate_text(n, 19)}") for n in range(1, 2000)),
    ]
    clusters_df = similarity_classes(
        documents(spark, rows), SimilarityConfig(strip_rows=32)
    )
    assert to_sorted_tuples(clusters_df, "component_id", "n_links") == to_sorted_tuples(
        [(0, 1999), *[(0, 1)] * 1999]
    )
    assert sum(tile_rows) < 2 * len(rows)


def test_hot_shingle_does_not_skew_partitions(spark):
    docs_df = spark.range(8000).selectExpr(
        "id AS row", "concat('a b c d e ', id) AS text"
    )
    probes_df = docs_df.select(
        explode(size_and_probes(5, 2000)["probes"]).alias("shingle")
    )
    partition_counts_df = (
        shared_entries(docs_df, probes_df, 5, n_blocks=8)
        .groupBy(spark_partition_id())
        .count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == 8000 and max(sizes) < 1200


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(0, 100)
    duplicates = [
        (3, text),
        (2, apply_random_edits(text, 0, 1)),
        (None, text),
        (2, apply_random_edits(text, 1, 1)),
    ]
    docs_df = documents(spark, [*duplicates, *EDGE_CASE_ROWS])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id") == to_sorted_tuples(
        [(2,), *((doc_id,) for doc_id, _ in set(EDGE_CASE_ROWS))]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_is_unchanged(spark, rows):
    assert (
        to_sorted_tuples(drop_near_duplicates(documents(spark, rows)), "doc_id", "text")
        == rows
    )


def test_query_matches_reference_sql(spark, small_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(crosscheck_sql("near_duplicate_classes")).fetchall()
    assert to_sorted_tuples(
        near_duplicate_classes(spark, small_dir)
    ) == to_sorted_tuples(expected)
