"""Helpers for building small input tables and comparing results. All generated rows are synthetic."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.banks import BANKS, bank_by_code
from ledgerloom.inputs import read_raw
from ledgerloom.models.silver import build_silver
from ledgerloom.sources.tables import ACCOUNT_LINES

BASE_DATE = date(2024, 1, 1)
LOAD_TIME = datetime(2024, 12, 1)
RUN_TIME = datetime(2025, 7, 1)

_TEXT = pa.string()
_ID = pa.int64()
_TIME = pa.timestamp("us")
_FILE_FIELDS = {
    "file_id": _ID,
    "holder_id": _ID,
    "file_path": _TEXT,
    "modified_at": _TIME,
}
_CELL_TYPE = pa.struct({"kind": _TEXT, "txt": _TEXT, "num": pa.float64()})
_SHEET_TYPE = pa.struct({"sheet_name": _TEXT, "grid": pa.list_(pa.list_(_CELL_TYPE))})
_LINEAGE_FIELDS = {
    "_sdc_filename": _TEXT,
    "_sdc_stream": _TEXT,
    "_sdc_batched_at": _TIME,
}
_RAW_SCHEMAS = {
    b: {"holder_id": _ID, **dict.fromkeys(b.columns, _TEXT), **_LINEAGE_FIELDS}
    for b in BANKS
}
_LINE_FIELDS = {"account_no": _ID, "line_no": pa.int32()}
SCHEMAS = {
    **{bank.table: _RAW_SCHEMAS[bank] for bank in BANKS},
    **{name: _RAW_SCHEMAS[bank] | _LINE_FIELDS for bank, name in ACCOUNT_LINES.items()},
    "statement_files": {**_FILE_FIELDS, "content": _TEXT},
    "itau_workbooks": {
        **_FILE_FIELDS,
        "date_mode": pa.int32(),
        "sheets": pa.list_(_SHEET_TYPE),
    },
    "conversion_log": {"file_id": _ID, "written_at": _TIME},
    "description_labels": {
        "label_id": _ID,
        "description": _TEXT,
        "category": _TEXT,
        "reviewed_at": _TIME,
    },
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def start_session(catalog_dir: Path) -> SparkSession:
    """Start a local session tuned for many short jobs. Its non-UTC time zone must not affect results."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Santiago")
        .config("spark.sql.warehouse.dir", str(catalog_dir))
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def make_raw_row(
    bank, day=0, debit=None, credit=None, text="COMPRA", ref=None, **overrides
) -> dict:
    """Build a raw row for the bank; ``day`` is a date string or an offset in days from ``BASE_DATE``."""
    return {
        "table": bank_by_code(bank).table,
        "holder_id": 1,
        "fecha": str(BASE_DATE + timedelta(day)) if isinstance(day, int) else day,
        "concepto": text,
        "descripcion": text,
        "referencia": ref,
        "comprobante": ref,
        "debito": None if debit is None else str(debit),
        "credito": None if credit is None else str(credit),
        "_sdc_filename": "statement",
        "_sdc_stream": bank_by_code(bank).table,
        "_sdc_batched_at": overrides.pop("loaded", LOAD_TIME),
    } | overrides


def group_by_table(raw_rows) -> dict[str, list[dict]]:
    return {
        bank.table: [row for row in raw_rows if row["table"] == bank.table]
        for bank in BANKS
    }


def make_landed_file_row(file_id, file_path, **columns) -> dict:
    """Build a row for ``statement_files`` or ``itau_workbooks``."""
    metadata = {
        "file_id": file_id,
        "holder_id": 1,
        "file_path": file_path,
        "modified_at": LOAD_TIME,
    }
    return metadata | columns


def cell(value, kind=None) -> dict:
    if isinstance(value, str):
        return {"kind": kind or "text", "txt": value}
    return {"kind": kind or ("empty" if value is None else "number"), "num": value}


def make_statement_sheet(
    *rows, header=("Fecha", "Concepto", "Debito", "Credito", "Saldo")
) -> dict:
    """Build a statement sheet with a six-row preamble, converting plain values to typed cells."""
    grid = [[cell("Resumen")], [], None, [], [], []]
    grid += [
        [v if isinstance(v, dict) else cell(v) for v in row] for row in (header, *rows)
    ]
    return {"sheet_name": "Estado de Cuenta", "grid": grid}


def make_workbook_row(file_id, *sheets, **columns) -> dict:
    path = f"data/itau/debito/debito_xls/estado_{file_id}.xls"
    return (
        make_landed_file_row(file_id, path, date_mode=0, sheets=list(sheets)) | columns
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Append one Parquet file to each input table; tables not in ``tables`` get a file with no rows."""
    for name, fields in SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(tables.get(name, []), pa.schema(fields))
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        # Write to a hidden file, then rename atomically so a running stream never reads a partial file.
        pq.write_table(arrow_table, table_dir / ".arriving")
        (table_dir / ".arriving").rename(part_file)
    return str(data_dir)


def write_raw(data_dir: Path, *raw_rows: dict) -> str:
    return write_tables(data_dir, group_by_table(raw_rows))


def list_files(directory: Path | str) -> list[Path]:
    return sorted(Path(urlparse(str(directory)).path).rglob("*"))


def corrupt_data_files(directory: Path | str, pattern: str = "*.parquet") -> None:
    """Overwrite the matching data files with invalid bytes so that reading them fails."""
    files = list(Path(urlparse(str(directory)).path).glob(pattern))
    assert files
    for file in files:
        file.write_bytes(b"expired")


def rebuild_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_silver(read_raw(spark, data_dir))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, converting decimals to floats."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    rows = [
        tuple(float(v) if isinstance(v, Decimal) else v for v in row)
        for row in zip(*values)
    ]
    return sorted(rows, key=_sort_key)


def assert_results_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding error."""
    assert actual.columns == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_is_close, row, expected_row)), f"{row} is not {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the result of a DuckDB query on the same tables."""
    expected = run_sql(sql, data_dir)
    spark_types = {
        "int64": "bigint",
        "int32": "int",
        "bool": "boolean",
        "date32[day]": "date",
    }
    spark_types["timestamp[us]"] = "timestamp_ntz"
    assert actual.dtypes == [
        (f.name, spark_types.get(str(f.type), str(f.type))) for f in expected.schema
    ]
    assert_results_equal(actual, expected)


def inject_write_failure(monkeypatch, warehouse, table, after_writes=0) -> None:
    """Make a single write to the table raise ``Stopped`` after ``after_writes`` successful writes."""
    original_write = warehouse._write
    countdown = iter(range(after_writes, -1, -1))

    def write_or_fail(target_table, *args):
        if target_table == table and next(countdown, None) == 0:
            raise Stopped
        return original_write(target_table, *args)

    monkeypatch.setattr(warehouse, "_write", write_or_fail)


def _sort_key(row: tuple) -> list:
    return [(v is not None, round(v, 7) if isinstance(v, float) else v) for v in row]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12)
    return a == b
