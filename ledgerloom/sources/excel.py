"""Decode landed ``.xls`` files into typed cells. Requires the optional ``xlrd`` on executors."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerloom.session import register_pickle_by_value
from ledgerloom.sources.landing import read_landed_files
from ledgerloom.sources.tables import SCHEMAS

register_pickle_by_value(__name__)

Decoder = Callable[[bytes], dict]

# Cell kinds indexed by xlrd cell type code; the last is a formatted blank.
_CELL_KINDS = ("empty", "text", "number", "date", "boolean", "error", "empty")


def decode_xls(content: bytes) -> dict:
    """Decode a workbook into its ``date_mode`` and ``sheets``.

    A corrupt file yields an empty dict and is quarantined downstream.
    """
    try:
        import xlrd
    except ImportError as error:
        raise ImportError(
            "reading .xls files needs xlrd: install ledgerloom[xls]"
        ) from error
    try:
        workbook = xlrd.open_workbook(file_contents=content, ragged_rows=True)
    except (xlrd.XLRDError, xlrd.compdoc.CompDocError):
        return {}
    sheets = [
        {
            "sheet_name": sheet.name,
            "grid": [list(map(_decode_cell, row)) for row in sheet.get_rows()],
        }
        for sheet in workbook.sheets()
    ]
    return {"date_mode": workbook.datemode, "sheets": sheets}


def read_workbook_folder(
    spark: SparkSession, folder: str, decoder: Decoder = decode_xls
) -> DataFrame:
    """Read the workbooks in a landing folder into the ``itau_workbooks`` schema."""
    schema = StructType.fromDDL(SCHEMAS["itau_workbooks"])
    workbook_type = StructType([schema["date_mode"], schema["sheets"]])
    arrow_type = to_arrow_type(workbook_type)

    @arrow_udf(workbook_type)
    def decode_udf(contents: pa.Array) -> pa.Array:
        return pa.array([decoder(content.as_py()) for content in contents], arrow_type)

    files = read_landed_files(spark.read, folder, "*.xls").withColumn(
        "book", decode_udf("content")
    )
    return files.select("*", "book.*").select(schema.names)


def _decode_cell(cell) -> dict:
    kind = _CELL_KINDS[cell.ctype]
    if kind == "text":
        return {"kind": kind, "txt": cell.value}
    return {"kind": kind, "num": None if kind == "empty" else float(cell.value)}
