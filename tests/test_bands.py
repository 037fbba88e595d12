"""Tests comparing band joins and their totals with brute-force results on boundary amounts and dates."""

import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, explode, lit, sequence

from ledgerloom.operators.band_join import Band, Ratio, Tolerance, band_join, band_pairs
from ledgerloom.operators.band_totals import (
    compute_band_totals,
    get_amount_boundary_points,
    get_date_boundary_points,
)
from ledgerloom.reports import cycles, queries, transfers
from ledgerloom.session import create_local_dataframe
from tests.support import BASE_DATE, make_raw_row, collect_sorted_rows, write_raw

SIX_MONTHS_LATER = BASE_DATE + timedelta(180)
SCHEMA = "{0}_hash int, holder_id bigint, {0}_date date, {0}_amt decimal(18,6)"
BANDS = {
    "exact": cycles.EXACT,
    "six month": cycles.SIX_MONTH,
    "open ended": cycles.OPEN_ENDED,
    "near miss": transfers.NEAR_MISS,
    "same day and amount": Band(Ratio.percent(100, 100), 0, 0),
}


def generate_random_points(seed):
    rng = random.Random(seed)
    base_amounts = ["0.0001", "1", "490", "900000000000"]
    factors = ["0.9", "0.95", "0.98", "1", "1", "1.05", "1.1"]
    offsets = ["0", "0", "0.000001", "-0.000001", "0.009999", "0.01"]
    return [
        (
            row_id,
            rng.choice([1, 2]),
            BASE_DATE
            + timedelta(rng.choice([0, 14, 150, 180, 210]) + rng.randrange(-1, 2)),
            Decimal(rng.choice(base_amounts)) * Decimal(rng.choice(factors))
            + Decimal(rng.choice(offsets)),
        )
        for row_id in range(400)
    ]


LEFT = generate_random_points(1)
RIGHT = generate_random_points(2)


@pytest.fixture(scope="module")
def debits(spark):
    return create_local_dataframe(spark, LEFT, SCHEMA.format("debit"))


@pytest.fixture(scope="module")
def credits(spark):
    return create_local_dataframe(spark, RIGHT, SCHEMA.format("credit"))


def partners(band):
    def amounts_match(debit, credit):
        if isinstance(band.amounts, Tolerance):
            return abs(credit - debit) < band.amounts.limit
        return (
            band.amounts.low <= Fraction(credit) / Fraction(debit) <= band.amounts.high
        )

    max_days = 10**6 if band.max_days is None else band.max_days
    return [
        (left, right)
        for left in LEFT
        for right in RIGHT
        if left[1] == right[1]
        and band.min_days <= (right[2] - left[2]).days <= max_days
        if amounts_match(left[3], right[3])
    ]


@pytest.mark.parametrize("band", BANDS.values(), ids=BANDS)
def test_band_join_returns_each_pair_once_in_both_directions(debits, credits, band):
    expected = [(debit[0], credit[0]) for debit, credit in partners(band)]
    assert expected
    for joined_df in (
        band_join(debits, credits, band),
        band_join(credits, debits, band.reversed()),
    ):
        assert collect_sorted_rows(joined_df, "debit_hash", "credit_hash") == expected


@pytest.mark.parametrize("join", [band_join, band_pairs])
def test_left_join_returns_each_unmatched_row_once(debits, credits, join):
    joined_df = join(debits, credits, cycles.SIX_MONTH, "left")
    matched = {debit for debit, _ in partners(cycles.SIX_MONTH)}
    unmatched = [(point[0],) for point in LEFT if point not in matched]
    assert (
        collect_sorted_rows(joined_df.filter("credit_hash IS NULL"), "debit_hash")
        == unmatched
    )
    assert joined_df.count() == len(unmatched) + len(partners(cycles.SIX_MONTH))


@pytest.mark.parametrize("band", BANDS.values(), ids=BANDS)
def test_amount_boundary_points_preserve_all_matched_dates(debits, credits, band):
    joined_df = band_join(debits, get_amount_boundary_points(credits, band), band)
    actual = set(collect_sorted_rows(joined_df, "debit_hash", "credit_date"))
    assert actual == {(debit[0], credit[2]) for debit, credit in partners(band)}


@pytest.mark.parametrize("name", ["exact", "six month", "near miss"])
def test_date_boundary_points_preserve_semi_join_result(debits, credits, name):
    band = BANDS[name]
    joined_df = band_join(
        debits, get_date_boundary_points(credits, band), band, "left_semi"
    )
    assert collect_sorted_rows(joined_df, "debit_hash") == sorted(
        {(debit[0],) for debit, _ in partners(band)}
    )


@pytest.mark.parametrize(
    ("name", "crowd"),
    [("exact", 0), ("near miss", 2), ("six month", 0), ("six month", 1000)],
)
def test_pairwise_and_sweep_totals_match_brute_force(debits, credits, name, crowd):
    matched_credits = defaultdict(list)
    for debit, credit in partners(BANDS[name]):
        matched_credits[debit[0], credit[2]].append(credit)
    expected = [
        (*key, len(group), float(sum(credit[3] for credit in group)), min(group)[0])
        for key, group in sorted(matched_credits.items())
    ]
    totals_df = compute_band_totals(
        debits, credits, BANDS[name], ["credit_hash"], crowd
    )
    daily_totals_df = totals_df.groupBy("debit_hash", "credit_date").agg(
        F.sum("partners"), F.sum("partner_amt"), F.min("best.credit_hash")
    )
    assert collect_sorted_rows(daily_totals_df) == expected


def test_skewed_amounts_just_outside_band_avoid_pairwise_comparison(spark):
    def make_skewed_df(side, day, amount):
        point_df = create_local_dataframe(
            spark, [(0, 1, day, Decimal(amount))], SCHEMA.format(side)
        )
        return point_df.withColumn(
            f"{side}_hash", explode(sequence(lit(1), lit(10**6)))
        )

    debits_df = make_skewed_df("debit", BASE_DATE, 466)
    credits_df = make_skewed_df("credit", SIX_MONTHS_LATER, 490)
    assert band_pairs(debits_df, credits_df, cycles.SIX_MONTH).count() == 0


def test_counts_billion_distinct_amount_pairs_without_materialising_them(
    spark, tmp_path
):
    rows_per_side = 32_000
    rows = [
        make_raw_row("itau", 0, Decimal(10_000_000 + n) / 100)
        for n in range(rows_per_side)
    ]
    rows += [
        make_raw_row("bbva", 9, None, Decimal(9_999_999 - n) / 100)
        for n in range(rows_per_side)
    ]
    candidates_df = queries.missed_transfer_candidates(
        spark, write_raw(tmp_path, *rows)
    )
    assert candidates_df.agg(
        F.sum("candidates"), count_distinct("debit_hash")
    ).first() == (rows_per_side**2, 1)
