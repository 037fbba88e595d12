"""Tests that compare the custom operators with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import count, count_distinct

from ledgerloom.crosscheck import crosscheck_sql
from ledgerloom.operators.chains import find_chain_ends
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.hot_keys import split_hot_keys
from ledgerloom.operators.near_texts import find_single_edit_edges
from ledgerloom.operators.prefilter import FILTER_WORDS, possibly_among
from ledgerloom.reports import queries
from ledgerloom.session import create_local_dataframe
from tests.support import make_raw_row, collect_sorted_rows, run_sql, write_raw


def find_connected_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return {frozenset(nodes) for nodes in component_by_node.values()}


def is_one_edit_apart(a, b):
    a, b = sorted([a, b], key=len)
    prefix_len = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[prefix_len + (len(a) == len(b)) :] == b[prefix_len + 1 :]


def test_hot_keys_must_meet_share_and_row_count_thresholds(spark, skewed_spark):
    keys = [(7,)] * 300 + [(None,)] * 100 + [(n,) for n in range(100, 200)] * 5
    assert (
        split_hot_keys(create_local_dataframe(spark, keys, "key int"), "key").hot
        is None
    )
    non_hot_df, hot_df = split_hot_keys(
        create_local_dataframe(skewed_spark, keys, "key int"), "key"
    )
    assert collect_sorted_rows(hot_df) == [(7,)] * 300 and non_hot_df.count() == 600


@pytest.mark.parametrize(("words", "most_kept"), [(1, 5000), (FILTER_WORDS, 510)])
def test_prefilter_has_no_false_negatives(spark, words, most_kept):
    keys_df = spark.range(-2500, 2500, 10)
    candidates = collect_sorted_rows(
        possibly_among(spark.range(-2500, 2500), keys_df, ["id"], words)
    )
    assert (
        set(collect_sorted_rows(keys_df)) <= set(candidates)
        and len(set(candidates)) == len(candidates) <= most_kept
    )


@pytest.mark.parametrize("finishing_edges", [0, 1000])
def test_connected_components_on_path_star_and_random_graphs(spark, finishing_edges):
    rng = random.Random(3)
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(500, n) for n in range(501, 600)]
        + [(-1, -1)]
    )
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(100)
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), finishing_edges
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_rows(components_df):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, find_connected_components(edges))
    )


def test_find_chain_ends_handles_long_and_merging_chains(spark):
    edges = [(n, n + 1) for n in range(20)] + [(20, None), (30, 18), (40, None)]
    chain_ends = collect_sorted_rows(
        find_chain_ends(create_local_dataframe(spark, edges, "node int, next int"))
    )
    assert chain_ends == [(n, 20, 20 - n) for n in range(21)] + [
        (30, 20, 3),
        (40, 40, 0),
    ]


def test_find_chain_ends_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="loop"):
        find_chain_ends(
            create_local_dataframe(spark, [(1, 2), (2, 1)], "node int, next int")
        )


def test_single_edit_edges_yield_same_components_as_brute_force(spark):
    rng, texts = random.Random(5), set()
    for length in [1, 5, 63, 64, 65, 127, 128, 129, 3000]:
        base = "".join(rng.choices("ab🙂é", k=length))
        for position in {0, 1, 62, 63, 64, 65, 127, 128, length - 1, length}:
            prefix, suffix = base[:position], base[position:]
            variants = [
                base,
                prefix + "x" + suffix,
                prefix + "y" + suffix,
                prefix + suffix[1:],
            ]
            texts.update(rng.sample([*variants, prefix + "z" + suffix[1:]], 2))
    indexed_texts = list(enumerate(sorted(texts)))
    edges = collect_sorted_rows(
        find_single_edit_edges(
            create_local_dataframe(spark, indexed_texts, "id int, text string")
        )
    )
    reference_edges = [
        (a, b)
        for (a, x), (b, y) in combinations(indexed_texts, 2)
        if is_one_edit_apart(x, y)
    ]
    assert {tuple(sorted(edge)) for edge in edges} <= set(reference_edges)
    assert find_connected_components(edges) == find_connected_components(
        reference_edges
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir", "empty_dir"])
def test_description_families_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    translation_table = str.maketrans(
        dict.fromkeys("0123456789\N{NO-BREAK SPACE}", " ")
    )
    lowercase_texts = (
        run_sql(crosscheck_sql("movements"), data_dir)["lowered"]
        .drop_null()
        .to_pylist()
    )
    counts = Counter(
        " ".join(filter(None, t.translate(translation_table).split(" ")))
        for t in lowercase_texts
    )
    del counts[""]
    eligible_texts = [text for text in counts if len(text) >= 12]
    edges = [
        pair for pair in combinations(eligible_texts, 2) if is_one_edit_apart(*pair)
    ]
    expected = [
        (
            text,
            counts[text],
            min(component, key=lambda t: (-counts[t], t)),
            len(component),
        )
        for component in find_connected_components([*edges, *zip(counts, counts)])
        for text in component
    ]
    assert collect_sorted_rows(queries.description_families(spark, data_dir)) == sorted(
        expected
    )


@pytest.fixture
def crowded_transfers_dir(tmp_path):
    rng = random.Random(11)
    debit_credit_amounts = [(100, None), (None, 100), (None, 100), (100, 100)]
    banks = ["itau", "itau", "itau", "scotia", "bbva"]
    rows = [
        make_raw_row(
            rng.choice(banks),
            int(rng.gauss(0, 20)),
            *rng.choice(debit_credit_amounts),
            ref=str(n),
        )
        for n in range(600)
    ]
    return write_raw(tmp_path, *rows)


@pytest.mark.parametrize(
    "tables", ["awkward_dir", "crowded_transfers_dir", "empty_dir"]
)
def test_one_to_one_matching_equals_greedy_reference(
    spark, request, monkeypatch, tables
):
    # Reduce the shard count so these small queues form runs of legs, as large queues do.
    monkeypatch.setattr("ledgerloom.operators.leg_matching._SHARD_DIGITS", 1)
    data_dir = request.getfixturevalue(tables)
    sort_columns = [
        "lag_days",
        "debit_date",
        "debit_hash",
        "credit_hash",
        "holder_id",
        "amount",
    ]
    match_by_leg = {}
    for lag_days, _, debit_hash, credit_hash, holder_id, amount in collect_sorted_rows(
        run_sql(crosscheck_sql("pairs"), data_dir), *sort_columns
    ):
        debit_match = match_by_leg.setdefault(
            (holder_id, debit_hash, "debit", amount), [None, None]
        )
        credit_match = match_by_leg.setdefault(
            (holder_id, credit_hash, "credit", amount), [None, None]
        )
        if debit_match[0] is None and credit_match[0] is None:
            debit_match[:], credit_match[:] = [credit_hash, lag_days], [
                debit_hash,
                lag_days,
            ]
    expected = sorted((*leg, *partner) for leg, partner in match_by_leg.items())
    assert collect_sorted_rows(queries.transfer_one_to_one(spark, data_dir)) == expected


def test_transfer_queries_handle_millions_of_candidate_pairs_without_enumeration(
    spark, tmp_path
):
    num_debits = 8_000
    rows = [make_raw_row("itau", 0, 490, ref=str(n)) for n in range(num_debits)]
    rows += [
        make_raw_row("bbva", 2, None, 490, ref=str(n)) for n in range(num_debits + 1)
    ]
    data_dir = write_raw(tmp_path, *rows)
    matches_df = queries.transfer_one_to_one(spark, data_dir)
    assert matches_df.agg(count("*"), count_distinct("partner_hash")).first() == (
        16_001,
        16_000,
    )
    assert set(
        collect_sorted_rows(queries.transfer_groups(spark, data_dir), "group_size")
    ) == {(16_001,)}
    assert collect_sorted_rows(
        queries.transfer_flows(spark, data_dir), "transfers"
    ) == [(num_debits,)]
