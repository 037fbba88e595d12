"""Tests that compare sketch-based estimates with exact results."""

import math
from collections import Counter, defaultdict

import pytest

from ledgerloom.crosscheck import crosscheck_sql
from ledgerloom.reports import queries
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(scope="module", params=["awkward_dir", "medium_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def silver(folder):
    return run_sql(crosscheck_sql("silver"), folder)


def test_distinct_counts_are_within_five_percent(spark, folder, silver):
    records_by_group = defaultdict(list)
    columns = ["bank_code", "year_month", "description", "holder_id"]
    for bank, month, *record in collect_sorted_rows(silver, *columns):
        for scope in (bank, "all_banks"):
            for period in (month, month[:4], "all"):
                records_by_group[scope, period].append(record)
    estimates = collect_sorted_rows(queries.approx_distinct_descriptions(spark, folder))
    assert [row[:2] for row in estimates] == sorted(records_by_group)
    for scope, period, movement_count, *distinct_counts in estimates:
        assert movement_count == len(records_by_group[scope, period])
        for estimate, values in zip(
            distinct_counts, zip(*records_by_group[scope, period])
        ):
            assert estimate == pytest.approx(len(set(values) - {None}), rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, folder, silver):
    amounts_by_group = defaultdict(list)
    group_columns = ["bank_code", "year_month", "movement_type"]
    for *group_key, earned, spent in collect_sorted_rows(
        silver, *group_columns, "earned", "spent"
    ):
        if earned or spent:
            amounts_by_group[tuple(group_key)].append(earned or spent)
    estimates = collect_sorted_rows(queries.approx_amount_quantiles(spark, folder))
    assert [row[:3] for row in estimates] == sorted(amounts_by_group)
    for row in estimates:
        values = sorted(amounts_by_group[row[:3]])
        count = len(values)
        assert row[3:6] == (count, values[0], values[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[6:]):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_frequent_descriptions_have_no_false_negatives_and_bounded_count_error(
    spark, folder, silver
):
    exact_counts = Counter(
        r
        for r in collect_sorted_rows(silver, "bank_code", "description")
        if r[1] is not None
    )
    totals_by_bank = Counter(bank for bank, _ in exact_counts.elements())
    estimates = collect_sorted_rows(queries.approx_frequent_descriptions(spark, folder))
    frequent_keys = {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * totals_by_bank[key[0]]
    }
    assert frequent_keys <= {row[:2] for row in estimates}
    for bank, description, estimate, total in estimates:
        assert total == totals_by_bank[bank]
        assert exact_counts[bank, description] >= 0.004 * total
        assert abs(estimate - exact_counts[bank, description]) <= math.ceil(
            0.001 * total
        )
