import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from ledgerloom.inputs import read_raw, require_raw_tables
from ledgerloom.models import gold, tables
from ledgerloom.plans import build, validate
from ledgerloom.quality import checks, reconcile, row_loss
from ledgerloom.quality.reconcile import Outcome
from ledgerloom.sources.tables import MissingInputError
from ledgerloom.storage.warehouse import MissingTableError, Warehouse
from tests.support import (
    assert_results_equal,
    make_raw_row,
    collect_sorted_rows,
    write_raw,
)


@pytest.fixture(scope="module")
def raw(spark, awkward_dir):
    return read_raw(spark, awkward_dir)


@pytest.fixture(scope="module")
def built(spark, raw, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("built")), private=True)
    build.require_built(build.build(warehouse, raw))
    return warehouse


@pytest.mark.parametrize(
    "check", checks.CHECKS, ids=lambda c: f"{c.table}.{c.column}-{c.name}"
)
def test_each_check_detects_injected_violation(built, check):
    valid_df = built.read(check.table)
    data_type = valid_df.schema[check.column].dataType
    invalid_value = {"not_null": lit(None), "unique": col(check.column)}.get(
        check.name, lit(7)
    )
    invalid_row_df = (
        valid_df.orderBy(valid_df.columns)
        .limit(1)
        .withColumn(check.column, invalid_value.cast(data_type))
    )
    corrupted_df = valid_df.union(invalid_row_df).union(invalid_row_df)

    def read_table(table):
        return corrupted_df if table == check.table else built.read(table)

    ((value, bad_row_count),) = collect_sorted_rows(
        check.offenders(read_table), "bad_value", "bad_rows"
    )
    assert bad_row_count == (3 if check.name == "unique" else 2)
    assert (value == "") == (check.name == "not_null")


def test_all_checks_run_and_count_failing_rows_or_values_by_check_type(built):
    invalid_columns = {"bank_code": lit("x"), "row_hash": lit(None).cast("string")}
    corrupted_tables = {
        tables.SILVER: built.read(tables.SILVER).withColumns(invalid_columns)
    }
    row_count, results = checks.check_table(corrupted_tables.get, tables.SILVER)
    assert [result.failing_rows for result in results] == [0, 1, 0, row_count]
    with pytest.raises(checks.QualityError, match="accepted_values.*not_null"):
        checks.require_passed(results)


def test_model_failure_skips_only_downstream_models(spark, warehouse, raw, monkeypatch):
    banks_df = gold.dim_bank(spark)
    monkeypatch.setattr(gold, "dim_bank", lambda _: banks_df.union(banks_df))
    results = build.build(warehouse, raw)
    assert [result.status for result in results] == ["built", "failed", "built"] + [
        "skipped"
    ] * 6
    assert not warehouse.exists(tables.FACT)
    with pytest.raises(checks.QualityError, match="dim_bank failed"):
        build.require_built(results)


def test_only_selected_models_are_built(warehouse, built, raw):
    results = build.build(
        warehouse, raw, select=["agg_yearly_cashflow", "fact_transactions"]
    )
    assert [(r.model, r.checks_run) for r in results] == [
        ("fact_transactions", 8),
        ("agg_yearly_cashflow", 0),
    ]
    assert not warehouse.exists(tables.SILVER)
    assert_results_equal(warehouse.read(tables.YEARLY), built.read(tables.YEARLY))
    with pytest.raises(ValueError, match="unknown models"):
        build.build(warehouse, raw, select=["agg_weekly"])


def test_missing_table_or_column_fails_fast(spark, tmp_path):
    with pytest.raises(MissingTableError, match="itau_debito"):
        require_raw_tables(spark, str(tmp_path))
    write_raw(tmp_path)
    parquet_path = tmp_path / "bbva_debito.parquet" / "part-0.parquet"
    pq.write_table(pq.read_table(parquet_path).drop_columns("saldo"), parquet_path)
    with pytest.raises(MissingInputError, match="bbva_debito lacks saldo"):
        require_raw_tables(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("column", "change", "outcome"),
    [
        ("expense_month", "0.009999", Outcome.NO_SHIFT),
        ("income_month", "0.01", Outcome.SHIFT),
        ("movements_count", "1", Outcome.SHIFT),
        ("holder_id", "1000", Outcome.NO_AGGREGATE),
    ],
)
def test_reconciliation_outcomes(built, raw, column, change, outcome):
    monthly_df = built.read(tables.MONTHLY).withColumn(
        column, expr(f"{column} + {change}")
    )
    report_df = reconcile.reconcile_layers(raw, built.read(tables.SILVER), monthly_df)
    assert reconcile.overall_outcome(report_df) == outcome


@pytest.mark.parametrize("month", ["2024-02", "2024-04"])
def test_scoped_reports_match_filtered_full_reports(built, raw, month):
    silver_df, fact_df, monthly_df = map(
        built.read, (tables.SILVER, tables.FACT, tables.MONTHLY)
    )
    predicate = f"bank_code = 'bbva' AND year_month = '{month}'"
    for build_report, layers in [
        (reconcile.reconcile_layers, (raw, silver_df, monthly_df)),
        (reconcile.row_flow, (raw, silver_df, fact_df, monthly_df)),
    ]:
        assert_results_equal(
            build_report(*layers, "bbva", month),
            build_report(*layers).filter(predicate),
        )
        with pytest.raises(ValueError, match="unknown bank"):
            build_report(*layers, "other")


def test_rejected_rows_include_raw_text_cause_and_count(spark, tmp_path):
    data_dir = write_raw(
        tmp_path,
        make_raw_row("itau", None, text="SALDO FINAL"),
        make_raw_row("bbva", None),
        make_raw_row("scotia", "31/02/2024"),
        make_raw_row("itau", "01/01/2024", 5, loaded=None),
        *[make_raw_row("itau", "2024-01-01", 5)] * 3,
        make_raw_row("itau", "2024-01-02", 5),
    )
    rejected_df = row_loss.rejected_rows(read_raw(spark, data_dir))
    assert collect_sorted_rows(rejected_df, "cause", "date_text", "copies") == [
        ("balance", None, 1),
        ("blank", None, 1),
        ("repeated", "01/01/2024", 1),
        ("repeated", "2024-01-01", 2),
        ("undated", "31/02/2024", 1),
    ]


def test_validation_reports_mismatches_per_model_and_continues_after_error(
    warehouse, built, raw
):
    monthly_df = built.read(tables.MONTHLY)
    yearly_df = built.read(tables.YEARLY)
    df_by_table = {
        table: built.read(table) for table in build.MODELS if table != tables.SEMESTER
    }
    df_by_table[tables.MONTHLY] = monthly_df.withColumn(
        "income_month", expr("income_month + 0.01")
    )
    df_by_table[tables.YEARLY] = yearly_df.union(yearly_df.limit(2))
    warehouse.replace_all(df_by_table)
    results = validate.validate(warehouse, raw)
    assert {
        r.model: (*r[3:6], r.verdict) for r in results if r.verdict != "NO_SHIFT"
    } == {
        "agg_monthly_cashflow": (0, 0, monthly_df.count(), "SHIFT"),
        "agg_monthly_cashflow_total": (
            0,
            0,
            built.read(tables.MONTHLY_TOTAL).count(),
            "SHIFT",
        ),
        "agg_semester_cashflow": (None, None, None, "ERROR"),
        "agg_yearly_cashflow": (0, 2, 0, "SHIFT"),
    }
    assert validate.get_overall_outcome(results) == Outcome.ERROR
