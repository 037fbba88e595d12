import time
from datetime import timedelta
from hashlib import md5

import pytest

from ledgerloom.inputs import read_canonical
from ledgerloom.models import queries, silver, transfers
from ledgerloom.operators.hot_keys import Split
from tests import awkward
from tests.support import (
    LOAD_TIME,
    assert_results_equal,
    make_raw_row,
    rebuild_silver,
    collect_sorted_rows,
    write_raw,
)

IN = silver.INCOME
OUT = silver.EXPENSE
OWN = silver.TRANSFER
DEBIT_ROW = ("itau", 0, 100, None)

# Each case pairs one holder's (bank, day, debit, credit) rows with their expected movement types.
CASES = {
    "lone credit": [(("itau", 0, 0, 100), IN)],
    "lone negative debit": [(("itau", 0, -100, None), OUT)],
    "no amount": [(("itau", 0, None, None), OUT)],
    "both sides": [(("itau", 0, 100, 40), OUT)],
    "same day": [(DEBIT_ROW, OWN), (("bbva", 0, None, 100), OWN)],
    "seventh day": [(DEBIT_ROW, OWN), (("bbva", 7, None, 100), OWN)],
    "eighth day": [(DEBIT_ROW, OUT), (("bbva", 8, None, 100), IN)],
    "day before": [(DEBIT_ROW, OUT), (("bbva", -1, None, 100), IN)],
    "same bank": [(DEBIT_ROW, OUT), (("itau", 1, None, 100), IN)],
    "equal at two decimals": [(DEBIT_ROW, OWN), (("bbva", 1, None, 100.004), OWN)],
    "half a cent more": [(DEBIT_ROW, OUT), (("bbva", 1, None, 100.005), IN)],
    "both below a cent": [
        (("itau", 0, 0.004, None), OWN),
        (("bbva", 0, None, 0.001), OWN),
    ],
    "zero is no leg": [(("itau", 0, 0.004, None), OUT), (("bbva", 0, None, 0), OUT)],
    "two credits": [
        (DEBIT_ROW, OWN),
        (("bbva", 1, None, 100), OWN),
        (("scotia", 2, None, 100), OWN),
    ],
    "second side matches": [
        (DEBIT_ROW, OWN),
        (("bbva", 1, 5, 100), OWN),
        (("bbva", 1, 5, None), OUT),
    ],
}


@pytest.fixture(scope="module", params=["ordinary", "hot"])
def classified(spark, tmp_path_factory, request):
    rows = [
        make_raw_row(*row, text=case, ref=str(position), holder_id=holder_id)
        for holder_id, (case, case_rows) in enumerate(CASES.items())
        for position, (row, _) in enumerate(case_rows)
    ]
    canonical_df = read_canonical(
        spark, write_raw(tmp_path_factory.mktemp("cases"), *rows)
    )
    split = (
        Split(canonical_df.limit(0), canonical_df)
        if request.param == "hot"
        else Split(canonical_df, None)
    )
    return collect_sorted_rows(
        silver.classify_movements(split),
        "description",
        "reference_number",
        "movement_type",
    )


@pytest.mark.parametrize("case", CASES)
def test_classification(classified, case):
    actual = [
        movement_type
        for description, _, movement_type in classified
        if description == case
    ]
    assert actual == [movement_type for _, movement_type in CASES[case]]


def test_row_hash_is_md5_of_six_fields(spark, tmp_path):
    data_dir = write_raw(
        tmp_path, make_raw_row("scotia", "03/05/2024", "-0,5", "", "Ñandú")
    )
    expected = md5("scotia|2024-05-03||Ñandú|0.500000|".encode()).hexdigest()
    assert collect_sorted_rows(rebuild_silver(spark, data_dir), "row_hash") == [
        (expected,)
    ]


def test_deduplication_keeps_entire_latest_row_and_ranks_null_load_time_last(
    spark, tmp_path
):
    latest_load_time = LOAD_TIME + timedelta(days=1)
    data_dir = write_raw(
        tmp_path,
        make_raw_row("itau", 0, 5, saldo="9", loaded=None),
        make_raw_row(
            "itau", 0, 5, saldo=None, loaded=latest_load_time, _sdc_filename="again"
        ),
        make_raw_row("itau", 0, "5.0", saldo="7"),
    )
    actual = collect_sorted_rows(
        rebuild_silver(spark, data_dir), "ingested_at", "source_file", "balance_amount"
    )
    assert actual == [(latest_load_time, "again", None)]


def test_silver_is_invariant_to_row_order_duplicates_and_skew(
    spark, skewed_spark, awkward_dir, tmp_path
):
    duplicated_dir = write_raw(tmp_path, *reversed(awkward.raw_rows() * 2))
    assert_results_equal(
        rebuild_silver(skewed_spark, duplicated_dir), rebuild_silver(spark, awkward_dir)
    )


def test_rows_classified_as_transfers_match_transfer_pairs(spark, awkward_dir):
    pairs = queries.transfer_pairs(spark, awkward_dir).collect()
    paired_keys = {
        (p.holder_id, row_hash)
        for p in pairs
        for row_hash in (p.debit_hash, p.credit_hash)
    }
    transfers_df = rebuild_silver(spark, awkward_dir).filter(silver.is_type(OWN))
    assert paired_keys and paired_keys == set(
        collect_sorted_rows(transfers_df, "holder_id", "row_hash")
    )


def test_min_and_max_dates_can_be_stored(spark, tmp_path):
    boundary_dates = ["0001-01-01", "9999-12-31"]
    rows = [
        make_raw_row(bank, day, 1, 1)
        for day in boundary_dates
        for bank in ("itau", "bbva")
    ]
    silver_df = queries.silver_movements(
        spark, write_raw(tmp_path, *rows), str(tmp_path / "named")
    )
    actual = {
        (str(day), movement_type)
        for day, movement_type in collect_sorted_rows(
            silver_df, "transaction_date", "movement_type"
        )
    }
    assert actual == {(day, OWN) for day in boundary_dates}
    assert spark.table("silver.stg_movimientos").count() == 4


def test_equal_amount_legs_just_outside_date_window_avoid_quadratic_join(spark):
    legs_df = spark.range(2_000_000).selectExpr(
        "1L AS holder_id",
        "string(id) AS row_hash",
        "if(id % 2 = 0, 'itau', 'bbva') AS bank_code",
        "date_from_unix_date(int(19728 + 9 * (id % 2))) AS transaction_date",
        "if(id % 2 = 0, 100.00, NULL) AS debit_amount",
        "if(id % 2 = 1, 100.00, NULL) AS credit_amount",
    )
    start_time = time.monotonic()
    assert transfers.transfer_pairs(legs_df, legs_df).count() == 0
    assert time.monotonic() - start_time < 60
