import pytest
from pyspark.sql.functions import lit

from ledgerloom.cli import main
from ledgerloom.inputs import read_monthly, read_silver
from ledgerloom.models import tables
from ledgerloom.quality.queries import flow_audit
from ledgerloom.storage.warehouse import Warehouse
from tests.support import (
    assert_results_equal,
    list_files,
    make_raw_row,
    collect_sorted_rows,
    write_raw,
)


@pytest.fixture(scope="module")
def root(spark, small_dir, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    assert main(["run", small_dir, warehouse_dir]) == 0
    return warehouse_dir


def test_read_only_commands_do_not_modify_warehouse(root, tmp_path):
    files_before = list_files(root)
    assert main(["test", root]) == 0
    assert main(["reconcile", root, "--bank", "scotia"]) == 0
    assert main(["query", "flow_audit", root]) == 0
    assert main(["audit", root, str(tmp_path)]) == 0
    assert len(list(tmp_path.glob("*/[1-6]_*"))) == 6
    assert list_files(root) == files_before


def test_query_filters_and_writes_report(spark, root, tmp_path):
    output_dir = str(tmp_path / "report")
    holder_id, bank = collect_sorted_rows(
        read_monthly(spark, root), "holder_id", "bank_code"
    )[0]
    options = ["--bank", bank, "--holder", str(holder_id), "--out", output_dir]
    assert main(["query", "monthly_imbalance", root, *options]) == 0
    assert set(
        collect_sorted_rows(spark.read.parquet(output_dir), "holder_id", "bank_code")
    ) == {(holder_id, bank)}


def test_missing_monthly_aggregate_and_errors_have_distinct_exit_codes(root, tmp_path):
    assert main(["reconcile", root, "--month", "1999-01"]) == 2
    assert main(["reconcile", root, "--bank", "other"]) == 3
    assert main(["reconcile", str(tmp_path)]) == 3
    assert main(["query", "daily_cashflow", root, "--month", "2024-01"]) == 3


def test_corrupted_tables_fail_quality_checks_and_reconciliation(
    spark, awkward_dir, tmp_path
):
    warehouse_dir = str(tmp_path)
    assert main(["load", awkward_dir, warehouse_dir]) == 0
    assert main(["build", warehouse_dir, warehouse_dir]) == 0
    warehouse = Warehouse(spark, warehouse_dir)
    corrupted_df = warehouse.read(tables.MONTHLY).withColumn("movements_count", lit(99))
    warehouse.replace(tables.MONTHLY, corrupted_df)
    warehouse.replace(tables.DIM_BANK, warehouse.read(tables.DIM_BANK).limit(1))
    assert main(["reconcile", warehouse_dir]) == 1
    assert main(["test", warehouse_dir, "--store-failures"]) == 1
    assert spark.table("quality.failing_values").count() == 2


def test_audits_use_stored_tables_of_warehouse_built_from_raw(
    spark, awkward_dir, tmp_path
):
    warehouse_dir = str(tmp_path / "warehouse")
    assert main(["build", awkward_dir, warehouse_dir, "--no-test"]) == 0
    assert main(["validate", awkward_dir, warehouse_dir]) == 0
    assert main(["query", "dq_results", awkward_dir, "--warehouse", warehouse_dir]) == 0
    warehouse = Warehouse(spark, warehouse_dir)
    corrupted_df = warehouse.read(tables.MONTHLY).withColumn("movements_count", lit(-1))
    warehouse.replace(tables.MONTHLY, corrupted_df)
    warehouse.replace(tables.DIM_BANK, warehouse.read(tables.DIM_BANK).limit(1))

    files_before = list_files(warehouse_dir)
    assert main(["reconcile", awkward_dir, "--warehouse", warehouse_dir]) == 1
    assert main(["query", "dq_results", awkward_dir, "--warehouse", warehouse_dir]) == 1
    assert (
        main(["query", "validate_warehouse", awkward_dir, "--warehouse", warehouse_dir])
        == 1
    )
    assert (-1,) in collect_sorted_rows(
        flow_audit(spark, awkward_dir, warehouse_dir=warehouse_dir), "gold_rows"
    )
    assert (
        main(
            [
                "audit",
                awkward_dir,
                str(tmp_path / "audit"),
                "--warehouse",
                warehouse_dir,
            ]
        )
        == 0
    )
    layers_df = spark.read.parquet(str(tmp_path / "audit/*/1_reconciliation/layers"))
    assert ("SHIFT",) in collect_sorted_rows(layers_df, "verdict")
    assert list_files(warehouse_dir) == files_before


def test_convert_and_export_return_expected_exit_codes(
    spark, small_dir, empty_dir, tmp_path
):
    assert main(["convert", small_dir, str(tmp_path / "a")]) == 0
    assert main(["convert", empty_dir, str(tmp_path / "b")]) == 1
    assert main(["export", small_dir, str(tmp_path / "c")]) == 0
    assert main(["export", small_dir, str(tmp_path / "d"), "--bank", "scotia"]) == 0
    assert [path.name[:6] for path in (tmp_path / "d").iterdir()] == ["scotia"]


def test_stream_merge_and_compact_share_one_warehouse(spark, tmp_path):
    raw_dir = write_raw(tmp_path / "raw", make_raw_row("itau", 0, 100))
    warehouse_dir = str(tmp_path / "warehouse")
    assert main(["stream", "cashflow", raw_dir, warehouse_dir]) == 0
    assert_results_equal(
        read_monthly(spark, warehouse_dir), read_monthly(spark, raw_dir)
    )
    write_raw(tmp_path / "raw", make_raw_row("bbva", 1, None, 100))
    assert main(["merge", raw_dir, warehouse_dir, "2024-01-01"]) == 0
    assert main(["compact", warehouse_dir]) == 0
    assert_results_equal(read_silver(spark, warehouse_dir), read_silver(spark, raw_dir))


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "income_summary: Each month's income" in capsys.readouterr().out
