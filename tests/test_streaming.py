"""Test that streaming jobs match batch results despite out-of-order input and mid-batch failures."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.banks import ITAU, SCOTIA
from ledgerloom.crosscheck import crosscheck_sql
from ledgerloom.models.tables import (
    BRONZE,
    FIRST_SEEN,
    INVESTMENT_STATUS,
    LOAD_QUALITY,
    MONTHLY,
    PLACEMENT_CANDIDATES,
    RECOVERING_CREDITS,
    SILVER,
    TRANSFER_CANDIDATES,
    TRANSFER_PAIRS,
    UPLOAD_SESSIONS,
)
from ledgerloom.sources.streams import stream_raw, stream_statement_files
from ledgerloom.storage.warehouse import MAX_BATCHES_SETTING
from ledgerloom.streaming import ingest, investments, loads, movements
from tests import awkward
from tests.support import (
    LOAD_TIME,
    Stopped,
    assert_results_equal,
    make_raw_row,
    collect_sorted_rows,
    run_sql,
    corrupt_data_files,
    write_raw,
    write_tables,
)


@pytest.fixture
def run_in_parts(warehouse, tmp_path, monkeypatch):
    """Return a runner that streams the edge-case tables in two parts.

    The job fails right after the second part is written to the given table, then is restarted.
    """
    input_dir = tmp_path / "in"
    shuffled_tables = {
        name: random.Random(1).sample(rows, len(rows))
        for name, rows in awkward.tables().items()
    }

    def write_part(part_index):
        return write_tables(
            input_dir,
            {name: rows[part_index::2] for name, rows in shuffled_tables.items()},
        )

    def run(job, read_stream, fail_after_table):
        job(warehouse, read_stream(write_part(0)))
        original_write = warehouse._write

        def write_then_fail(table, *args):
            result = original_write(table, *args)
            if table == fail_after_table:
                raise Stopped
            return result

        monkeypatch.setattr(warehouse, "_write", write_then_fail)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(warehouse, read_stream(write_part(1)))
        monkeypatch.undo()
        return job(warehouse, read_stream(str(input_dir)))

    return run


@pytest.fixture
def expected(awkward_dir):
    return lambda query_name: run_sql(crosscheck_sql(query_name), awkward_dir)


@pytest.mark.parametrize(
    ("name", "job", "table"),
    [
        ("stream_transfer_pairs", movements.publish_transfers, TRANSFER_PAIRS),
        ("stream_transfer_pairs", movements.publish_transfers, TRANSFER_CANDIDATES),
        ("stream_load_quality", loads.watch_quality, LOAD_QUALITY),
        ("stream_upload_sessions", loads.track_sessions, UPLOAD_SESSIONS),
    ],
)
def test_raw_stream_matches_batch_result_after_restart(
    spark, run_in_parts, expected, name, job, table
):
    assert_results_equal(
        run_in_parts(job, lambda input_dir: stream_raw(spark, input_dir), table),
        expected(name),
    )


def test_first_seen_deduplicates_movements_and_keeps_valid_source_file(
    spark, run_in_parts, expected
):
    published_df = run_in_parts(
        movements.publish_first_seen,
        lambda input_dir: stream_raw(spark, input_dir),
        FIRST_SEEN,
    )
    comparable_df = published_df.drop("source_file")
    assert_results_equal(
        comparable_df, expected("dedup_latest").select(comparable_df.columns)
    )
    lineage_cols = ["holder_id", "row_hash", "source_file"]
    assert set(collect_sorted_rows(published_df, *lineage_cols)) <= set(
        collect_sorted_rows(expected("canonical_union"), *lineage_cols)
    )


def test_silver_and_gold_recover_from_failure_between_writes(
    spark, warehouse, run_in_parts, expected
):
    run_in_parts(
        movements.maintain_cashflow,
        lambda input_dir: stream_raw(spark, input_dir),
        SILVER,
    )
    assert_results_equal(warehouse.read(SILVER), expected("silver_movements"))
    assert_results_equal(warehouse.read(MONTHLY), expected("agg_monthly_cashflow"))


def test_placements_match_credits_regardless_of_arrival_order(
    spark, run_in_parts, expected
):
    status_df = run_in_parts(
        investments.track_placements,
        lambda input_dir: stream_raw(spark, input_dir, [ITAU]),
        INVESTMENT_STATUS,
    )
    assert_results_equal(status_df, expected("stream_investment_status"))


def test_placement_is_retracted_when_latest_duplicate_lacks_keyword(
    spark, warehouse, tmp_path
):
    def process_row(description, ref):
        input_dir = write_raw(
            tmp_path / "in", make_raw_row("itau", 0, 70, None, description, ref)
        )
        return investments.track_placements(
            warehouse, stream_raw(spark, input_dir, [ITAU])
        ).count()

    assert (process_row("FONDO|x", "a"), process_row("x", "a|FONDO")) == (1, 0)


def test_files_are_ingested_into_bronze_exactly_once(
    spark, warehouse, run_in_parts, expected
):
    receipts_df = run_in_parts(
        ingest.ingest_files,
        lambda input_dir: stream_statement_files(spark, input_dir),
        BRONZE[SCOTIA],
    )
    assert_results_equal(receipts_df, expected("stream_statement_ingest"))
    bronze_df = warehouse.read(BRONZE[SCOTIA]).drop("_sdc_batched_at")
    assert_results_equal(
        bronze_df, expected("load_scotia_statements").select(bronze_df.columns)
    )


def test_landing_files_are_ingested_regardless_of_modification_time(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    statements_dir = landing_dir / "42" / SCOTIA.landing_folder
    statements_dir.mkdir(parents=True)

    def run_ingestion():
        file_stream = stream_statement_files(spark, str(landing_dir))
        return collect_sorted_rows(
            ingest.ingest_files(warehouse, file_stream), "holder_id", "loaded_rows"
        )

    (statements_dir / "new.csv").write_text("Fecha\n01/01/2024")
    assert run_ingestion() == [(42, 1)]
    (statements_dir / "old.csv").write_text("Fecha\n01/01/2020\n02/01/2020")
    os.utime(statements_dir / "old.csv", (1e9, 1e9))
    assert run_ingestion() == [(42, 1), (42, 2)]


def test_late_row_merges_two_sessions(spark, warehouse, tmp_path):
    def process_rows(*gap_multiples):
        rows = [
            make_raw_row("itau", loaded=LOAD_TIME + loads.SESSION_GAP * n)
            for n in gap_multiples
        ]
        raw_stream = stream_raw(
            spark, write_raw(tmp_path / "in", *rows), files_per_batch=1
        )
        return collect_sorted_rows(
            loads.track_sessions(warehouse, raw_stream), "raw_rows"
        )

    assert process_rows(0, 2) == [(1,), (1,)]
    assert process_rows(1) == [(3,)]


def test_stream_with_trigger_interval_runs_until_stopped(spark, warehouse, tmp_path):
    def wait_for_rows(min_count):
        deadline = time.monotonic() + 120
        while (
            not warehouse.exists(FIRST_SEEN)
            or warehouse.read(FIRST_SEEN).count() < min_count
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    raw_stream = stream_raw(
        spark, write_raw(tmp_path / "in", make_raw_row("itau", 0, 1)), [ITAU]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            movements.publish_first_seen, warehouse, raw_stream, "1 second"
        )
        try:
            wait_for_rows(1)
            write_raw(
                tmp_path / "in", make_raw_row("itau", 0, 1), make_raw_row("itau", 0, 2)
            )
            wait_for_rows(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result(), "debit_amount") == [(1.0,), (2.0,)]


def test_empty_source_returns_empty_table_and_leaves_spark_conf_unchanged(
    spark, warehouse, tmp_path
):
    (tmp_path / "itau_debito.parquet").mkdir()
    original_conf = spark.conf.getAll
    assert loads.watch_quality(
        warehouse, stream_raw(spark, str(tmp_path), [ITAU])
    ).isEmpty()
    assert spark.conf.getAll == original_conf


def test_stream_rejects_table_written_with_different_checkpoint(
    spark, warehouse, tmp_path, monkeypatch
):
    def process_row(day):
        input_dir = write_raw(tmp_path / "in", make_raw_row("itau", day, 1))
        return loads.track_sessions(warehouse, stream_raw(spark, input_dir, [ITAU]))

    process_row(0)
    original_path = warehouse.path
    monkeypatch.setattr(
        warehouse,
        "path",
        lambda *parts: original_path(*parts).replace("/streams/", "/new/"),
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        process_row(1)


def test_placements_are_compacted_and_batch_prunes_unaffected_month_partitions(
    spark, warehouse, tmp_path
):
    def process_rows(*rows):
        raw_stream = stream_raw(spark, write_raw(tmp_path / "in", *rows), [ITAU])
        status_df = investments.track_placements(warehouse, raw_stream)
        return collect_sorted_rows(
            status_df.selectExpr("debit_amt", "string(first_credit_date)")
        )

    def make_placement(day, amount):
        return make_raw_row("itau", day, amount, None, "FONDO")

    spark.conf.set(MAX_BATCHES_SETTING, "1")
    try:
        process_rows(
            make_placement(4, 100),
            make_placement(5, 500),
            make_raw_row("itau", 40, None, 100),
        )
    finally:
        spark.conf.unset(MAX_BATCHES_SETTING)
    for table in (PLACEMENT_CANDIDATES, RECOVERING_CREDITS):
        corrupt_data_files(
            warehouse.path(table.layer, table.name), "*-compact/*/*.parquet"
        )
    credits = [
        make_raw_row("itau", "2024-01-20", None, 101),
        make_raw_row("itau", "2024-07-01", None, 510),
    ]
    assert process_rows(make_placement("2024-06-01", 9), *credits) == [
        (9, None),
        (100, "2024-01-20"),
        (500, "2024-07-01"),
    ]
