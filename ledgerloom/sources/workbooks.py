"""Convert Itaú workbooks to plain values and extract records from their statement sheet."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat,
    get,
    lit,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_extract,
    struct,
    transform,
    when,
)

from ledgerloom.banks import ITAU
from ledgerloom.functions.cells import normalize_cells
from ledgerloom.functions.delimited import column_names, column_positions, value_at
from ledgerloom.operators.prefilter import might_contain
from ledgerloom.sources.landing import is_in_folder, with_lineage

# Landing folder, folder recorded in lineage for converted copies, and statement sheet name.
WORKBOOK_FOLDER = "data/itau/debito/debito_xls"
CONVERTED_FOLDER = "data/itau/debito/debito_xlsx"
STATEMENT_SHEET = "Estado de Cuenta"

UP_TO_DATE = "up_to_date"
_MAX_SHEET_NAME = 31


def get_conversion_status(workbooks: DataFrame, conversion_log: DataFrame) -> DataFrame:
    """Return each landed workbook's metadata and status: ``new``, ``changed`` or ``up_to_date``."""
    last_write = conversion_log.groupBy("file_id").agg(
        F.max("written_at").alias("last_written_at")
    )
    status = (
        when(col("last_written_at").isNull(), "new")
        .when(col("modified_at") > col("last_written_at"), "changed")
        .otherwise(UP_TO_DATE)
    )
    metadata = _filter_landed(workbooks).drop("date_mode", "sheets")
    return metadata.join(last_write, "file_id", "left").withColumn("status", status)


def filter_pending(workbooks: DataFrame, status: DataFrame) -> DataFrame:
    """Filter to workbooks that need conversion, before any cells are decoded or shuffled."""
    pending = status.filter(col("status") != UP_TO_DATE)
    return workbooks.filter(
        (col("modified_at") >= pending.agg(F.min("modified_at")).scalar())
        & might_contain("file_id", pending)
        & col("file_id").isin(pending.select("file_id"))
    )


def convert(workbooks: DataFrame) -> DataFrame:
    """Convert typed cells to plain values, returning one row per landed workbook."""

    def normalize_sheet(sheet: Column) -> Column:
        grid = transform(
            sheet["grid"], lambda cells: normalize_cells(cells, col("date_mode"))
        )
        name = sheet["sheet_name"].substr(1, _MAX_SHEET_NAME)
        return struct(name.alias("sheet_name"), grid.alias("grid"))

    stem = regexp_extract("file_path", r"/([^/]+)\.xls\z", 1)
    return _filter_landed(workbooks).select(
        "file_id",
        "holder_id",
        concat(lit(f"{CONVERTED_FOLDER}/"), stem, lit(".xlsx")).alias("file_path"),
        "modified_at",
        transform("sheets", normalize_sheet).alias("sheets"),
    )


def explode_cells(converted: DataFrame) -> DataFrame:
    """Explode converted workbooks into one row per cell, with 1-based positions."""
    return (
        converted.select("file_id", posexplode("sheets").alias("sheet_no", "sheet"))
        .select("file_id", "sheet_no", "sheet.sheet_name", "sheet.grid")
        .select("*", posexplode("grid").alias("row_no", "cells"))
        .select("*", posexplode("cells").alias("col_no", "cell"))
        .select(
            "file_id",
            *[(col(name) + 1).alias(name) for name in ("sheet_no", "row_no", "col_no")],
            "sheet_name",
            "cell.*",
        )
    )


def extract_workbook_records(converted: DataFrame, run_time: datetime) -> DataFrame:
    """Extract one record per row below each statement sheet's header, with lineage columns."""
    headers = get("grid", ITAU.preamble_rows)["cell_text"]
    values = {
        name: nullif(
            value_at(col("cells"), col(f"positions.{name}"))["cell_text"], lit("")
        )
        for name in ITAU.columns
    }
    records = (
        converted.withColumn("grid", _statement_sheet()["grid"])
        .withColumn("positions", column_positions(headers, ITAU.columns))
        .select("*", posexplode_outer("grid").alias("index", "cells"))
        .filter(col("index") > ITAU.preamble_rows)
        .withColumns({"line_no": col("index") + 1, **values})
    )
    return with_lineage(records, ITAU, run_time)


def find_unreadable_workbooks(workbooks: DataFrame) -> DataFrame:
    """Find landed workbooks with no statement sheet or no known column in the header."""
    sheet = _statement_sheet()
    header = normalize_cells(get(sheet["grid"], ITAU.preamble_rows), col("date_mode"))
    has_known_col = arrays_overlap(
        column_names(header["cell_text"]), lit(list(ITAU.columns))
    )
    defect = when(sheet.isNull(), "missing_sheet").otherwise("missing_header")
    unreadable = _filter_landed(workbooks).filter(~has_known_col.eqNullSafe(True))
    return unreadable.select(
        "file_id", "holder_id", "file_path", defect.alias("defect")
    )


def _filter_landed(workbooks: DataFrame) -> DataFrame:
    return workbooks.filter(is_in_folder(WORKBOOK_FOLDER, "xls"))


def _statement_sheet() -> Column:
    return get(
        F.filter("sheets", lambda sheet: sheet["sheet_name"] == STATEMENT_SHEET), 0
    )
