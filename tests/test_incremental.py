from datetime import datetime

import pytest

from ledgerloom.inputs import read_canonical, read_monthly_total
from ledgerloom.models.tables import MONTHLY_TOTAL, SILVER
from ledgerloom.plans import incremental, queries
from ledgerloom.storage.warehouse import Warehouse
from tests import awkward
from tests.support import (
    Stopped,
    assert_results_equal,
    make_raw_row,
    rebuild_silver,
    collect_sorted_rows,
    corrupt_data_files,
    inject_write_failure,
    write_raw,
)

JANUARY = datetime(2025, 1, 5)
FEBRUARY = datetime(2025, 2, 5)


def test_out_of_order_batches_match_full_rebuild(
    spark, warehouse, awkward_dir, tmp_path
):
    rows = awkward.raw_rows()[::-1]
    for batch_index in range(3):
        incoming_df = read_canonical(
            spark, write_raw(tmp_path / str(batch_index), *rows[batch_index::3])
        )
        incremental.merge_batch(warehouse, incoming_df, f"part{batch_index}")
    assert_results_equal(warehouse.read(SILVER), rebuild_silver(spark, awkward_dir))
    assert incremental.merge_batch(warehouse, incoming_df, "sent-again").isEmpty()


def test_merge_resumes_after_failure_and_reprocesses_month_with_new_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    def merge(*rows):
        incoming_df = read_canonical(spark, write_raw(tmp_path / "in", *rows))
        return [
            batch_id[:7]
            for batch_id in incremental.merge_by_load_month(
                warehouse, incoming_df
            ).merged
        ]

    inject_write_failure(monkeypatch, warehouse, SILVER, after_writes=1)
    with pytest.raises(Stopped):
        merge(
            make_raw_row("itau", 0, 100, loaded=JANUARY),
            make_raw_row("itau", 50, 1, loaded=FEBRUARY),
        )
    assert merge() == ["2025-02"]
    assert merge() == []
    assert merge(make_raw_row("bbva", 7, None, 100, loaded=FEBRUARY)) == ["2025-02"]
    latest_batch_df = warehouse.read_batch(
        SILVER, warehouse.applied_batches(SILVER)[-1]
    )
    assert collect_sorted_rows(latest_batch_df, "bank_code", "movement_type") == [
        ("bbva", "internal_transfer"),
        ("itau", "internal_transfer"),
    ]


def test_initial_refresh_includes_unchanged_months(spark, warehouse, tmp_path):
    raw_dir = write_raw(
        tmp_path / "in", make_raw_row("itau", 0, 1), make_raw_row("itau", 100, 2)
    )
    silver_df = warehouse.replace(SILVER, rebuild_silver(spark, raw_dir))
    refreshed_df = incremental.refresh_monthly(
        warehouse, silver_df.filter("debit_amount = 2"), "first"
    )
    assert collect_sorted_rows(refreshed_df, "year_month") == [
        ("2024-01",),
        ("2024-04",),
    ]


def test_late_arriving_transfer_leg_restates_previous_month_and_reload_is_noop(
    spark, warehouse, tmp_path
):
    raw_dir = write_raw(
        tmp_path / "in",
        make_raw_row("itau", "2024-01-31", 100),
        make_raw_row("bbva", "2024-02-02", None, 100, loaded=JANUARY),
        make_raw_row("itau", "2024-06-15", 7),
        make_raw_row("itau", "2024-06-15", 7, loaded=JANUARY),
    )
    changes_df = queries.refresh_monthly_cashflow(
        spark, raw_dir, warehouse_dir=warehouse.root
    )
    assert collect_sorted_rows(
        changes_df, "year_month", "change_kind", "old_expense_month", "expense_month"
    ) == [
        ("2024-01", "restated", 100.0, 0.0),
        ("2024-02", "added", None, 0.0),
    ]
    assert queries.refresh_monthly_cashflow(
        spark, raw_dir, warehouse_dir=warehouse.root
    ).isEmpty()
    assert_results_equal(
        warehouse.read(MONTHLY_TOTAL), read_monthly_total(spark, raw_dir)
    )


def test_resumed_merge_reports_same_changes_as_uninterrupted_merge(
    spark, tmp_path, monkeypatch
):
    raw_dir = write_raw(
        tmp_path / "in",
        make_raw_row("itau", 0, 100),
        make_raw_row("bbva", 2, None, 100, loaded=JANUARY),
        make_raw_row("itau", 50, 1, loaded=FEBRUARY),
    )
    original_write = Warehouse._write
    warehouse_dir = str(tmp_path / "warehouse")

    def fail_on_february_batch(self, table, rows, kind, batch=""):
        if batch.startswith("2025-02"):
            raise Stopped
        return original_write(self, table, rows, kind, batch)

    monkeypatch.setattr(Warehouse, "_write", fail_on_february_batch)
    with pytest.raises(Stopped):
        queries.incremental_silver_merge(spark, raw_dir, warehouse_dir=warehouse_dir)
    monkeypatch.undo()
    resumed_df = queries.incremental_silver_merge(
        spark, raw_dir, warehouse_dir=warehouse_dir
    )
    assert_results_equal(resumed_df, queries.incremental_silver_merge(spark, raw_dir))
    assert collect_sorted_rows(resumed_df, "change_kind") == [
        ("inserted",),
        ("inserted",),
        ("reclassified",),
    ]


def test_refresh_skips_previous_loads_and_prunes_unaffected_partitions(
    spark, warehouse, tmp_path
):
    historical_rows = [
        make_raw_row("itau", f"2024-{month:02}-28", 100) for month in range(1, 10)
    ]
    queries.refresh_monthly_cashflow(
        spark,
        write_raw(tmp_path / "old", *historical_rows),
        warehouse_dir=warehouse.root,
    )
    corrupt_data_files(
        warehouse.path(SILVER.layer, SILVER.name),
        "*/stored_month=2024-0[!34]/*.parquet",
    )
    late_data_dir = write_raw(
        tmp_path / "late", make_raw_row("bbva", "2024-04-02", None, 100, loaded=JANUARY)
    )
    changes_df = queries.refresh_monthly_cashflow(
        spark, late_data_dir, warehouse_dir=warehouse.root
    )
    assert collect_sorted_rows(
        changes_df, "year_month", "expense_month", "internal_transfer_count"
    ) == [
        ("2024-03", 0, 1),
        ("2024-04", 100, 1),
    ]
