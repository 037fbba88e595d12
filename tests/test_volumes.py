"""Test the shuffle and write volumes of Spark jobs. All test data is synthetic."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from urllib.parse import urlparse
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from ledgerloom.inputs import read_reusable_silver
from ledgerloom.learning.anomalies import rank_anomalies
from ledgerloom.models import queries as models
from ledgerloom.models.tables import SILVER
from ledgerloom.operators import hot_keys
from ledgerloom.plans import incremental, validate
from ledgerloom.plans import queries as plans
from ledgerloom.quality.checks import Unique
from ledgerloom.reports import investments
from ledgerloom.reports.queries import daily_cashflow
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse
from tests.support import assert_results_equal, make_raw_row, rebuild_silver, write_raw


@contextmanager
def shuffled(spark):
    """Measure the shuffle writes of jobs run inside the block.

    Yield a counter whose ``rows`` and ``bytes`` totals are populated on exit.
    """
    spark_context = spark.sparkContext
    job_group_id = uuid4().hex
    shuffle_metrics = Counter()
    spark_context.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield shuffle_metrics
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)
    spark_context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark_context.statusTracker()
    status_store = spark_context._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        stage_attempt = status_store.lastStageAttempt(stage_id)
        shuffle_metrics.update(
            rows=stage_attempt.shuffleWriteRecords(),
            bytes=stage_attempt.shuffleWriteBytes(),
        )


def make_typed_movements(spark):
    return spark.range(0, 7300, 1, 2).selectExpr(
        "id",
        "id div 730 AS holder_id",
        "md5(string(id)) AS row_hash",
        "date_add(DATE '2023-01-01', int(id % 730)) AS transaction_date",
        "'expense' AS movement_type",
    )


def test_validation_shuffles_only_mismatched_quarters(spark):
    expected_df = make_typed_movements(spark)
    corrupted_cols = {
        "movement_type": expr("if(id = 2, NULL, movement_type)"),
        "transaction_date": expr("if(id = 3, NULL, transaction_date)"),
    }
    stored_df = (
        expected_df.filter("id > 1")
        .withColumns(corrupted_cols)
        .union(expected_df.filter("id IN (4, 5, 6)"))
    )
    with shuffled(spark) as shuffle_metrics:
        comparison_counts = validate._compare(
            stored_df, expected_df, ["row_hash", "holder_id"]
        )
    assert tuple(comparison_counts) == (7301, 7300, 2, 3, 1)
    assert 0 < shuffle_metrics["rows"] < 1000


@pytest.fixture(scope="module")
def history():
    return [
        make_raw_row(
            "itau",
            day,
            f"{day * 37 + holder_id}.25",
            ref=str(day * 7919),
            holder_id=holder_id,
        )
        for holder_id in range(10)
        for day in range(300)
    ]


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory, history):
    return write_raw(tmp_path_factory.mktemp("history"), *history)


def test_large_table_is_parsed_before_shuffle(
    spark, skewed_spark, awkward_dir, monkeypatch, capsys
):
    monkeypatch.setattr(hot_keys, "_ROWS_PER_TASK", 10)
    silver_df = rebuild_silver(skewed_spark, awkward_dir)
    silver_df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\n(.*)", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "_text" in columns for columns in exchange_inputs
    )
    assert_results_equal(silver_df, rebuild_silver(spark, awkward_dir))


def test_audit_prefilters_rows_for_keyword_reports(spark, tmp_path, monkeypatch):
    descriptions = ["COMPRA", "PAGO", "mi Fondo", "DEB. VARIOS 1", "x VTO de LETRA"]
    captured_inputs = []
    original_frequency = investments.frequency
    monkeypatch.setattr(
        investments,
        "frequency",
        lambda df: captured_inputs.append(df) or original_frequency(df),
    )
    input_dir = write_raw(
        tmp_path, *[make_raw_row("itau", 0, 5, text=text) for text in descriptions]
    )
    plans.full_period_audit(spark, input_dir)
    assert {row.description for row in captured_inputs[0].collect()} == set(
        descriptions[2:]
    )


def test_merge_report_does_not_shuffle_unaffected_months(spark, history, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    late_row = make_raw_row("bbva", 1, None, "1.25", loaded=datetime(2025, 1, 5))
    report_df = plans.incremental_silver_merge(
        session, write_raw(tmp_path, *history, late_row)
    )
    with shuffled(spark) as shuffle_metrics:
        change_counts = Counter(row.change_kind for row in report_df.collect())
    assert change_counts == {"unchanged": 2999, "reclassified": 1, "inserted": 1}
    assert shuffle_metrics["rows"] < 300


def bytes_per_fingerprint(df):
    file_metadata = [pq.read_metadata(urlparse(path).path) for path in df.inputFiles()]
    column_chunks = [
        meta.row_group(0).column(meta.schema.names.index("row_hash"))
        for meta in file_metadata
        if meta.num_rows
    ]
    return sum(chunk.total_compressed_size for chunk in column_chunks) / df.count()


def test_stored_row_hash_compresses_to_about_16_bytes(spark):
    stored_df = Warehouse.temporary(spark).replace(SILVER, make_typed_movements(spark))
    assert 16 <= bytes_per_fingerprint(stored_df) < 20


def test_silver_is_partitioned_by_month_with_single_shuffle(spark, history_dir):
    with shuffled(spark) as shuffle_metrics:
        silver_df = models.silver_movements(spark, history_dir)
    assert len({path.split("/")[-2] for path in silver_df.inputFiles()}) == 10
    assert silver_df.count() == 3000 <= shuffle_metrics["rows"] < 3300


def test_refresh_compresses_row_hashes_in_staged_batch(spark, history_dir, monkeypatch):
    hash_sizes = []
    original_merge_batch = incremental.merge_batch

    def measure_and_merge(warehouse, staged_df, batch_id):
        hash_sizes.append(bytes_per_fingerprint(staged_df))
        return original_merge_batch(warehouse, staged_df, batch_id)

    monkeypatch.setattr(incremental, "merge_batch", measure_and_merge)
    assert (
        plans.refresh_monthly_cashflow(spark, history_dir, datetime(2024, 1, 1)).count()
        == 100
    )
    assert 16 <= hash_sizes[0] < 20


def test_anomaly_ranking_shuffles_only_movements_in_unexplained_months(
    spark, history_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    movements_df = read_reusable_silver(session, history_dir, "description")
    unexplained_month_df = session.range(1).selectExpr(
        "id AS holder_id",
        "'itau' AS bank_code",
        "'2024-02' AS year_month",
        "5e4 AS net_flow",
    )
    with shuffled(spark) as shuffle_metrics:
        assert (
            len(
                rank_anomalies(
                    movements_df, materialize(unexplained_month_df)
                ).collect()
            )
            == 29
        )
    assert shuffle_metrics["rows"] < 1000


def test_uniqueness_is_checked_without_shuffling_every_value(spark):
    movements_df = make_typed_movements(spark)
    other_holder_df = movements_df.filter("id = 9").withColumn("holder_id", lit(99))
    movements_df = movements_df.union(movements_df.filter("id < 2")).union(
        other_holder_df
    )
    with shuffled(spark) as shuffle_metrics:
        violations = (
            Unique(SILVER, "row_hash", ("holder_id",))
            .offenders(lambda _: movements_df)
            .collect()
        )
    assert [row.bad_rows for row in violations] == [2, 2]
    assert shuffle_metrics["bytes"] < 24 * 7300


def test_date_dimension_adds_no_shuffle_to_fact_build(spark, history_dir):
    with shuffled(spark) as shuffle_metrics:
        facts_df = models.fact_transactions(spark, history_dir)
    # Expect two shuffles: one of the rows for matching and one of their IDs for validation.
    assert 2 <= shuffle_metrics["rows"] / facts_df.count() < 3


def test_daily_series_partition_sizing_includes_gap_filled_days(spark, tmp_path):
    rows = [
        make_raw_row("itau", day, 1, holder_id=n)
        for n in range(400)
        for day in (0, 14_999)
    ]
    daily_df = daily_cashflow(spark, write_raw(tmp_path, *rows))
    partition_sizes = [
        row["count"] for row in daily_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6_000_000 and max(partition_sizes) < 1_000_000
