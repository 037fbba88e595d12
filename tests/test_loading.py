"""Conversion, export and load tests. All statements are synthetic, some deliberately malformed."""

import json
import sys
from datetime import timedelta
from types import SimpleNamespace

import pytest

from ledgerloom import inputs
from ledgerloom.banks import ITAU, SCOTIA
from ledgerloom.models import tables
from ledgerloom.plans import convert, end_to_end, export, load, queries
from ledgerloom.sources.excel import decode_xls, read_workbook_folder
from ledgerloom.sources.tables import MissingInputError
from ledgerloom.sources.workbooks import explode_cells
from tests.support import (
    LOAD_TIME,
    RUN_TIME,
    Stopped,
    assert_results_equal,
    group_by_table,
    cell,
    make_landed_file_row,
    make_raw_row,
    collect_sorted_rows,
    make_statement_sheet,
    inject_write_failure,
    make_workbook_row,
    write_tables,
)


def write_landing_file(landing_dir, path, content):
    (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
    (landing_dir / path).write_bytes(content)
    return str(landing_dir)


def make_single_cell_workbook(file_id, text, **columns):
    return make_workbook_row(
        file_id, {"sheet_name": "s", "grid": [[cell(text)]]}, **columns
    )


def test_loads_landing_dir_with_holder_id_and_lineage(spark, tmp_path):
    path = "data/scotia/debito/enero 2024.csv"
    write_landing_file(
        tmp_path,
        f"42/{path}",
        b"\xef\xbb\xbfFecha,Descripcion\r\n01/01/2024,CAF\xc9\r\n",
    )
    landing_dir = write_landing_file(
        tmp_path, f"not-a-holder/{path}", b"Fecha\n02/01/2024"
    )
    loaded_df = queries.load_scotia_statements(spark, landing_dir, LOAD_TIME)
    columns = [
        "holder_id",
        "line_no",
        "fecha",
        "descripcion",
        "_sdc_filename",
        "_sdc_batched_at",
    ]
    assert collect_sorted_rows(loaded_df, *columns) == [
        (42, 2, "01/01/2024", "CAF\N{REPLACEMENT CHARACTER}", path, LOAD_TIME)
    ]


def test_load_raises_when_directory_has_no_statements(spark, tmp_path):
    with pytest.raises(MissingInputError):
        queries.load_scotia_statements(spark, str(tmp_path))


def test_itau_sheet_saved_as_csv_loads_like_workbook(spark, warehouse, tmp_path):
    content = b"\n" * 6 + b"Fecha,Concepto\n,SALDO ANTERIOR\n01/01/2024,COMPRA\n"
    landing_dir = write_landing_file(
        tmp_path / "landing", "1/data/itau/debito/estado.csv", content
    )
    loaded_df = load.load_csv(
        warehouse, inputs.read_statement_files(spark, landing_dir), ITAU, RUN_TIME
    )
    assert collect_sorted_rows(loaded_df, "line_no", "concepto") == [(9, "COMPRA")]


def test_landed_workbooks_are_decoded_on_executors(spark, warehouse, tmp_path):
    workbook = {
        "date_mode": 1,
        "sheets": [make_statement_sheet([cell(1.0, "date"), "COMPRA", 2.5])],
    }
    path = "7/data/itau/debito/debito_xls/a.xls"
    landing_dir = write_landing_file(
        tmp_path / "landing", path, json.dumps(workbook).encode()
    )
    decoded_df = read_workbook_folder(spark, landing_dir, json.loads)
    loaded_df = load.load_workbooks(warehouse, decoded_df, RUN_TIME)
    assert collect_sorted_rows(loaded_df, "holder_id", "fecha", "debito") == [
        (7, "1904-01-02", "2.5")
    ]


def test_decode_xls_maps_cell_types(monkeypatch):
    row = [
        SimpleNamespace(ctype=n, value=v)
        for n, v in enumerate(["", "a", 2.0, 3.0, 1, 7, ""])
    ]
    sheet = SimpleNamespace(name="s", get_rows=lambda: [row])
    workbook = SimpleNamespace(datemode=1, sheets=lambda: [sheet])
    monkeypatch.setitem(
        sys.modules, "xlrd", SimpleNamespace(open_workbook=lambda **_: workbook)
    )
    expected_cells = [
        cell(None),
        cell("a"),
        cell(2.0),
        cell(3.0, "date"),
        cell(1.0, "boolean"),
    ]
    expected_cells += [cell(7.0, "error"), cell(None)]
    assert decode_xls(b"") == {
        "date_mode": 1,
        "sheets": [{"sheet_name": "s", "grid": [expected_cells]}],
    }


def test_load_quarantines_malformed_lines_and_overwrites_previous_load(
    spark, warehouse, awkward_dir
):
    files_df = inputs.read_statement_files(spark, awkward_dir)
    first_load_df = load.load_csv(warehouse, files_df, SCOTIA, RUN_TIME)
    load.load_csv(warehouse, files_df, SCOTIA, RUN_TIME)
    assert_results_equal(warehouse.read(tables.BRONZE[SCOTIA]), first_load_df)
    assert collect_sorted_rows(
        warehouse.read(load.QUARANTINE[SCOTIA]), "file_id", "line_no", "defect"
    ) == [
        *[(2, line_no, "wrong_field_count") for line_no in (2, 3)],
        *[(2, line_no, "bad_quoting") for line_no in (4, 5, 6)],
        *[(3, line_no, "broken_header") for line_no in (2, 3, 4)],
        (5, 3, "wrong_field_count"),
    ]


def test_unloadable_files_are_listed_by_defect(spark, awkward_dir):
    unloadable_df = queries.unloadable_statements(spark, awkward_dir)
    assert collect_sorted_rows(
        unloadable_df, "defect", "file_id", "lines", "first_line_no"
    ) == [
        ("bad_quoting", 2, 3, 4),
        ("broken_header", 3, 3, 2),
        ("missing_header", 5, None, None),
        ("missing_sheet", 4, None, None),
        ("missing_sheet", 6, None, None),
        ("wrong_field_count", 2, 2, 2),
        ("wrong_field_count", 5, 1, 3),
        ("wrong_field_count", 9, 1, 11),
    ]


def test_conversion_skips_unchanged_and_replaces_modified_workbooks(
    spark, warehouse, tmp_path
):
    def run_conversion(data_dir, *workbooks):
        workbooks = inputs.read_workbooks(
            spark, write_tables(data_dir, {"itau_workbooks": workbooks})
        )
        return convert.convert_pending(warehouse, workbooks, RUN_TIME)

    unchanged_workbook = make_single_cell_workbook(1, "kept")
    next_day = RUN_TIME + timedelta(days=1)
    assert run_conversion(
        tmp_path / "a",
        unchanged_workbook,
        make_single_cell_workbook(2, "old"),
        make_single_cell_workbook(3, "gone"),
    ) == (3, 0)
    updated_batch = [
        unchanged_workbook,
        make_single_cell_workbook(2, "new", modified_at=next_day),
        make_workbook_row(3, modified_at=next_day),
    ]
    assert run_conversion(tmp_path / "b", *updated_batch) == (2, 1)
    assert run_conversion(tmp_path / "c", *updated_batch) == (0, 3)
    cells_df = explode_cells(warehouse.read(tables.CONVERTED))
    assert collect_sorted_rows(cells_df, "file_id", "cell_text") == [
        (1, "kept"),
        (2, "new"),
    ]
    assert run_conversion(tmp_path / "d").failed


def test_conversion_interrupted_before_logging_is_not_repeated(
    spark, warehouse, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "in", {"itau_workbooks": [make_single_cell_workbook(1, "a")]}
    )
    inject_write_failure(monkeypatch, warehouse, tables.CONVERSION_LOG, after_writes=1)
    with pytest.raises(Stopped):
        convert.convert_pending(
            warehouse, inputs.read_workbooks(spark, data_dir), RUN_TIME
        )
    write_tables(
        tmp_path / "in", {"itau_workbooks": [make_single_cell_workbook(2, "b")]}
    )
    workbooks_df = inputs.read_workbooks(spark, data_dir)
    assert convert.convert_pending(warehouse, workbooks_df, RUN_TIME) == (1, 1)


def test_export_round_trips_values_and_preserves_previous_exports(
    spark, awkward_dir, tmp_path
):
    records_by_bank = export.extract_records(spark, awkward_dir, RUN_TIME)
    export.export(records_by_bank, str(tmp_path), RUN_TIME)
    for bank, exported_df in export.export(
        records_by_bank, str(tmp_path), RUN_TIME
    ).items():
        assert_results_equal(exported_df, records_by_bank[bank])
    export_names = sorted(path.name for path in tmp_path.glob("itau*"))
    assert export_names == [
        "itau_debito-20250701T000000",
        "itau_debito-20250701T000000-2",
    ]


def test_reports_field_missing_from_all_records(spark, tmp_path):
    file_row = make_landed_file_row(
        1, "data/scotia/debito/a.csv", content="Fecha,Detalle,Debito\n01/01/2024,x,1"
    )
    data_dir = write_tables(tmp_path, {"statement_files": [file_row]})
    counts = export.count_populated_fields(
        export.extract_records(spark, data_dir, RUN_TIME)
    )
    assert export.find_missing_fields(counts) == ["scotia_debito.description"]


def test_interrupted_run_resumes_from_incomplete_stage(
    spark, warehouse, awkward_dir, monkeypatch
):
    landed_dfs = inputs.read_landed(spark, awkward_dir)
    inject_write_failure(monkeypatch, warehouse, tables.FACT)
    with pytest.raises(Stopped):
        end_to_end.run_all(warehouse, *landed_dfs, RUN_TIME)
    assert end_to_end.run_all(warehouse, *landed_dfs, RUN_TIME) == ["build", "validate"]
    assert end_to_end.run_all(warehouse, *landed_dfs, RUN_TIME) == [
        "load",
        "build",
        "validate",
    ]
    january_df = warehouse.read(tables.MONTHLY_TOTAL).filter(
        "holder_id = 1 AND year_month = '2024-01'"
    )
    assert collect_sorted_rows(
        january_df, "expense_month", "internal_transfer_count"
    ) == [(20.0, 3)]


def test_newly_landed_file_starts_new_run_even_after_interruption(
    spark, warehouse, tmp_path, monkeypatch
):
    def land_statement(month):
        content = f"Fecha,Debito\n01/{month:02}/2024,1"
        file_row = make_landed_file_row(
            month, f"data/scotia/debito/{month}.csv", content=content
        )
        return write_tables(tmp_path / "in", {"statement_files": [file_row]})

    inject_write_failure(monkeypatch, warehouse, tables.SILVER)
    with pytest.raises(Stopped):
        end_to_end.run_all(
            warehouse, *inputs.read_landed(spark, land_statement(1)), queries.RUN_TIME
        )
    for month in (2, 3):
        cashflow_df = queries.statements_to_cashflow(
            spark, land_statement(month), warehouse_dir=warehouse.root
        )
        assert cashflow_df.count() == month


def test_landed_workbooks_are_pending_until_converted_and_decoded_once(
    spark, warehouse, tmp_path
):
    def land_and_convert(name):
        path = f"7/data/itau/debito/debito_xls/{name}.xls"
        landing_dir = write_landing_file(tmp_path / "landing", path, name.encode())
        statuses_before = collect_sorted_rows(
            queries.pending_workbooks(spark, landing_dir, warehouse.root), "status"
        )
        workbook_by_content = {name.encode(): {"date_mode": 0, "sheets": []}}
        workbooks_df = read_workbook_folder(
            spark, landing_dir, workbook_by_content.__getitem__
        )
        convert.convert_pending(warehouse, workbooks_df, RUN_TIME)
        return statuses_before, collect_sorted_rows(
            queries.pending_workbooks(spark, landing_dir, warehouse.root), "status"
        )

    assert land_and_convert("a") == ([("new",)], [("up_to_date",)])
    assert land_and_convert("b") == ([("new",), ("up_to_date",)], [("up_to_date",)] * 2)


@pytest.mark.parametrize("bank", ["itau", "scotia", "bbva"])
def test_dry_run_exports_only_selected_bank(spark, awkward_dir, tmp_path, bank):
    changes_df = queries.bank_load_dry_run(
        spark, awkward_dir, bank, out_dir=str(tmp_path)
    )
    assert [path.name for path in tmp_path.iterdir()] == [
        f"{bank}_debito-20250701T000000"
    ]
    other_banks_df = changes_df.filter(changes_df["bank_code"] != bank)
    assert set(collect_sorted_rows(other_banks_df, "change_kind")) == {("restated",)}


def test_dry_run_reports_restatement_when_load_would_unmatch_transfer(spark, tmp_path):
    raw_tables = group_by_table(
        [make_raw_row("itau", 0, 100), make_raw_row("scotia", 1, None, 100)]
    )
    file_row = make_landed_file_row(
        1, "data/scotia/debito/a.csv", content="Fecha,Debito\n01/02/2024,5"
    )
    data_dir = write_tables(tmp_path, {**raw_tables, "statement_files": [file_row]})
    changes_df = queries.bank_load_dry_run(spark, data_dir)
    assert collect_sorted_rows(
        changes_df, "bank_code", "year_month", "change_kind", "expense_month"
    ) == [
        ("itau", "2024-01", "restated", 100),
        ("scotia", "2024-01", "removed", None),
        ("scotia", "2024-02", "added", 5),
    ]
    with pytest.raises(ValueError, match="unknown bank"):
        queries.bank_load_dry_run(spark, data_dir, "other")
