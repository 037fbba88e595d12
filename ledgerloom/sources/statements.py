"""Extract records from CSV statement files without a shuffle."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    lit,
    nullif,
    posexplode_outer,
    regexp_replace,
    split,
    transform,
    when,
)

from ledgerloom.banks import Bank
from ledgerloom.functions.delimited import (
    column_positions,
    split_fields,
    unquote,
    value_at,
)
from ledgerloom.sources.landing import is_statement_of, with_lineage

_LINE_END_PATTERN = r"\r?\n"
_BOM_OR_TRAILING_NEWLINE_PATTERN = r"\A\x{FEFF}|\r?\n\z"


def parse_statement_lines(files: DataFrame, bank: Bank) -> DataFrame:
    """Parse the bank's statement files into one row per line after the header.

    For a malformed line, ``line`` holds the raw text and ``defect`` the rejection reason. For a
    valid line both are null, and the bank's columns hold its values as untrimmed strings, with
    empty fields as null.
    """
    body = regexp_replace("content", _BOM_OR_TRAILING_NEWLINE_PATTERN, "")
    headers = transform("header", unquote)
    values = {
        name: nullif(
            unquote(value_at(col("fields"), col(f"positions.{name}"))), lit("")
        )
        for name in bank.columns
    }
    file_cols = ["file_id", "holder_id", "file_path"]
    return (
        files.filter(is_statement_of(bank))
        .withColumn("lines", split(body, _LINE_END_PATTERN))
        .withColumn("header", split_fields(get("lines", bank.preamble_rows)))
        .withColumns(
            {
                "width": array_size("header"),
                "positions": column_positions(headers, bank.columns),
            }
        )
        .select(
            *file_cols,
            "width",
            "positions",
            posexplode_outer("lines").alias("index", "line"),
        )
        .filter(col("index") > bank.preamble_rows)
        .withColumn("fields", split_fields(col("line")))
        .withColumns(
            {"line_no": col("index") + 1, "defect": _classify_defect(), **values}
        )
        .withColumn("line", when(col("defect").isNotNull(), col("line")))
        .select(*file_cols, "line_no", "line", "defect", *bank.columns)
    )


def extract_statement_records(
    lines: DataFrame, bank: Bank, run_time: datetime
) -> DataFrame:
    """Return the valid rows from ``parse_statement_lines``, with lineage columns."""
    return with_lineage(lines.filter(col("defect").isNull()), bank, run_time)


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return malformed ``parse_statement_lines`` rows with file, line number, text and defect."""
    return lines.filter(col("defect").isNotNull()).select(
        "file_id", "line_no", "holder_id", "file_path", "defect", "line"
    )


def _classify_defect() -> Column:
    return (
        when(col("width").isNull(), "broken_header")
        .when(col("line") == "", None)
        .when(col("fields").isNull(), "bad_quoting")
        .when(array_size("fields") != col("width"), "wrong_field_count")
    )
