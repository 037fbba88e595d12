"""Tests for the physical plan properties that determine job scalability."""

import re
from datetime import datetime

import pytest

from ledgerloom.banks import bank_by_code
from ledgerloom.inputs import (
    read_monthly,
    read_raw,
    read_statement_files,
    read_workbooks,
)
from ledgerloom.models import queries as models
from ledgerloom.models import silver
from ledgerloom.models.canonical import canonicalize
from ledgerloom.models.tables import SILVER
from ledgerloom.models.transfers import flag_transfers
from ledgerloom.operators.hot_keys import Split
from ledgerloom.plans import build, load
from ledgerloom.plans import queries as plans
from ledgerloom.reports import queries as reports
from ledgerloom.sources.excel import read_workbook_folder
from ledgerloom.sources.workbooks import filter_pending
from ledgerloom.storage.scratch import materialize
from ledgerloom.storage.warehouse import Warehouse

MATCHING_QUERIES = [
    models.transfer_pairs,
    models.transfer_legs,
    reports.cycles_exact,
    reports.cycles_keyword,
    reports.cycles_six_month,
    reports.cycles_open_ended,
    reports.recovery_rate_by_month,
    reports.missed_transfer_candidates,
    reports.investment_return_rate,
]


@pytest.fixture(scope="module")
def stored(spark, small_dir):
    warehouse = Warehouse(spark, private=True)
    build.build(warehouse, read_raw(spark, small_dir), [SILVER.name], test=False)
    return warehouse.root


@pytest.fixture
def plan_of(spark, capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield get_formatted_plan
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def attach_row_counter(df):
    """Return the DataFrame and an accumulator incremented by its row count on each evaluation."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


@pytest.mark.parametrize("query", MATCHING_QUERIES)
def test_matching_avoids_cross_joins_broadcasts_single_partitions_and_udfs(
    spark, stored, plan_of, query
):
    plan = plan_of(query(spark, stored))
    assert not re.search("Cartesian|Broadcast|SinglePartition|Python", plan)


def test_band_join_keys_include_holder_and_amount_and_day_buckets(
    spark, stored, plan_of
):
    plan = plan_of(reports.cycles_six_month(spark, stored))
    assert re.search(r"Left keys \[3\]: \[holder_id.*_amount_cell.*_day_cell", plan)


def test_cash_flow_from_raw_prunes_lineage_columns_and_avoids_sort_aggregate(
    spark, small_dir, plan_of
):
    assert not re.search(
        "_sdc_|saldo#|SortAggregate", plan_of(read_monthly(spark, small_dir))
    )


def test_cash_flow_without_hot_keys_uses_one_shuffle(spark, small_dir, plan_of):
    assert plan_of(read_monthly(spark, small_dir)).count("hashpartitioning") == 1


def test_hot_key_rows_are_parsed_once(spark, small_dir):
    parsed_df = canonicalize(read_raw(spark, small_dir))
    hot_df, row_counter = attach_row_counter(parsed_df)
    silver.classify_movements(Split(parsed_df.limit(0), hot_df)).collect()
    assert row_counter.value == parsed_df.count()


def test_statement_files_are_read_once_for_bronze_and_quarantine(
    spark, warehouse, small_dir
):
    files_df = read_statement_files(spark, small_dir)
    instrumented_df, row_counter = attach_row_counter(files_df)
    load.load_csv(
        warehouse, instrumented_df, bank_by_code("scotia"), datetime(2025, 7, 1)
    ).collect()
    assert row_counter.value == files_df.count()


def test_single_bank_report_scans_only_its_table(spark, small_dir, plan_of):
    assert not re.search(
        "scotia|bbva", plan_of(reports.cycles_keyword(spark, small_dir))
    )


def test_month_filter_is_pushed_down_to_silver_scan(spark, stored, plan_of):
    plan = plan_of(reports.income_by_bank(spark, stored, month="2024-02"))
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(transaction_date,2024-02-29\)", plan
    )


def test_month_filter_prunes_silver_partitions_after_merge(
    spark, warehouse, small_dir, plan_of
):
    plans.incremental_silver_merge(
        spark, small_dir, datetime(2025, 5, 1), warehouse.root
    )
    plan = plan_of(reports.income_by_bank(spark, warehouse.root, month="2024-02"))
    assert re.search(r"PartitionFilters: .*stored_month#\d+ = 2024-02", plan)
    base_filters, batch_key_filters, batch_filters = re.findall(
        "PushedFilters: .*", plan
    )
    assert all(
        "LessThanOrEqual(transaction_date,2024-02-29)" in filters
        for filters in (base_filters, batch_filters)
    )
    assert "EqualTo(stored_month,2024-02)" in batch_key_filters
    assert "SortMergeJoin" not in plan


def test_pending_workbook_filter_runs_before_cells_are_decoded_or_shuffled(
    spark, small_dir, tmp_path, plan_of
):
    status_df = materialize(plans.pending_workbooks(spark, small_dir))

    def get_plan_before(workbooks_df, operator_pattern):
        plan = plan_of(filter_pending(workbooks_df, status_df)).split(
            "===== Subqueries"
        )[0]
        return plan[plan.index("\n(1) ") : re.search(operator_pattern, plan).start()]

    assert "LeftSemi" in get_plan_before(
        read_workbooks(spark, small_dir), r"\) Exchange\n.*sheets"
    )
    landed_df = read_workbook_folder(spark, str(tmp_path))
    assert get_plan_before(landed_df, r"\) ArrowEvalPython").count("LeftSemi") == 2


def test_listing_landed_workbooks_skips_decoding(spark, tmp_path, plan_of):
    listing_df = read_workbook_folder(spark, str(tmp_path)).select(
        "file_id", "modified_at"
    )
    assert not re.search("Python|content", plan_of(listing_df))


def test_listing_pending_workbooks_reads_no_cells(spark, small_dir, plan_of):
    assert "sheets" not in plan_of(plans.pending_workbooks(spark, small_dir))


def test_flag_transfers_uses_aqe_skew_join_for_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k"
    )
    movements_df = session.range(0, 20_000, 1, 4).selectExpr(
        "id",
        "id div 19000 AS holder_id",
        "if(id = 0, 'bbva', 'itau') AS bank_code",
        "date_add(DATE '2024-01-01', int(id div 19500)) AS transaction_date",
        "decimal(if(id = 0, 5, 0)) AS debit_amount",
        "decimal(if(id = 0, 0, 5)) AS credit_amount",
    )
    flagged_df = flag_transfers(movements_df)
    assert sum(row.is_transfer for row in flagged_df.collect()) == 19_000
    assert "skew=true" in flagged_df._jdf.queryExecution().executedPlan().toString()
