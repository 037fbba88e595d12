"""Read input tables from ``<folder>/<name>.parquet`` with explicit schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerloom.banks import BANKS, BBVA, ITAU, Bank
from ledgerloom.operators.frames import union_all
from ledgerloom.storage import files

LINEAGE_SCHEMA = (
    "_sdc_filename string, _sdc_stream string, _sdc_batched_at timestamp_ntz"
)
_FILE_SCHEMA = (
    "file_id bigint, holder_id bigint, file_path string, modified_at timestamp_ntz"
)
_CELL_TYPE = "struct<kind: string, txt: string, num: double>"

# Maps raw column names to common names. Dates and amounts are still strings at this stage.
_COMMON_NAMES = {
    "suc": "account_id_raw",
    "fecha": "date_text",
    "fecha_valor": "value_date_text",
    "concepto": "description",
    "descripcion": "description",
    "referencia": "reference_number",
    "comprobante": "reference_number",
    "debito": "debit_text",
    "credito": "credit_text",
    "saldo": "balance_text",
}


class MissingInputError(Exception):
    """Raised when an input table or one of its columns is missing."""


def raw_schema(bank: Bank) -> str:
    """Return a bank's raw table schema: holder ID, statement columns as strings, and lineage."""
    statement_schema = ", ".join(f"{name} string" for name in bank.columns)
    return f"holder_id bigint, {statement_schema}, {LINEAGE_SCHEMA}"


# Raw tables that also include the account number and the source line number.
ACCOUNT_LINES = {bank: f"{bank.code}_account_lines" for bank in (ITAU, BBVA)}

SCHEMAS = {
    **{bank.table: raw_schema(bank) for bank in BANKS},
    **{
        name: f"{raw_schema(bank)}, account_no bigint, line_no int"
        for bank, name in ACCOUNT_LINES.items()
    },
    "statement_files": f"{_FILE_SCHEMA}, content string",
    "itau_workbooks": (
        f"{_FILE_SCHEMA}, date_mode int, "
        f"sheets array<struct<sheet_name: string, grid: array<array<{_CELL_TYPE}>>>>"
    ),
    "conversion_log": "file_id bigint, written_at timestamp_ntz",
    "description_labels": (
        "label_id bigint, description string, category string, reviewed_at timestamp_ntz"
    ),
}


def table_path(folder: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{folder}/{name}.parquet"


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    """Check whether the input table exists in the folder."""
    return files.exists(spark, table_path(folder, name))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def union_raw_tables(
    tables: Mapping[Bank, DataFrame], *extra_columns: str
) -> DataFrame:
    """Union the raw tables with ``bank_code`` and common column names, without parsing values."""
    return union_all(
        _with_common_names(df, bank, extra_columns) for bank, df in tables.items()
    )


def require_columns(name: str, df: DataFrame) -> None:
    """Raise if ``df`` lacks a declared column, which an explicit schema would read as nulls."""
    if missing := set(StructType.fromDDL(SCHEMAS[name]).names) - set(df.columns):
        raise MissingInputError(f"table {name} lacks {', '.join(sorted(missing))}")


def _with_common_names(
    df: DataFrame, bank: Bank, extra_columns: tuple[str, ...]
) -> DataFrame:
    source_exprs = dict.fromkeys(_COMMON_NAMES.values(), "CAST(NULL AS string)")
    source_exprs.update({_COMMON_NAMES[name]: name for name in bank.columns})
    return df.selectExpr(
        "holder_id",
        f"'{bank.code}' AS bank_code",
        *[f"{expr} AS {name}" for name, expr in source_exprs.items()],
        "_sdc_filename AS source_file",
        "_sdc_stream AS source_stream",
        "_sdc_batched_at AS ingested_at",
        *extra_columns,
    )
