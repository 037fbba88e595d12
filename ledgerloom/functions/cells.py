"""Turning typed spreadsheet cells (``kind``, ``txt``, ``num``) into plain text values."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    replace,
    rtrim,
    struct,
    timestamp_add,
    transform,
    when,
    year,
    zip_with,
)

from ledgerloom.functions.dates import timestamp_ntz_literal

# Day zero of the two spreadsheet date systems.
_EPOCH_1900 = datetime(1899, 12, 30)
_EPOCH_1904 = datetime(1904, 1, 1)

_NUMBER_LIMIT = 1e15
_DAYS_IN_TEN_MILLENNIA = 3_652_425
_SECONDS_PER_DAY = 86_400


def normalize_cells(cells: Column, date_mode: Column) -> Column:
    """A row of typed cells as an array of ``value_type`` and ``cell_text``.

    Empty cells, error cells and values out of range have the type ``null`` and no text.
    """
    return zip_with(
        cells,
        transform(cells, lambda cell: _cell_text(cell, date_mode)),
        lambda cell, text: struct(
            _value_type(cell["kind"], text).alias("value_type"), text.alias("cell_text")
        ),
    )


def _cell_text(cell: Column, date_mode: Column) -> Column:
    kind, number = cell["kind"], cell["num"]
    from_number = (
        when(kind == "number", _number_text(number))
        .when(kind == "date", _date_text(number, date_mode))
        .when(kind == "boolean", (number != 0).cast("string"))
    )
    # NaN sorts above every number, so the limit excludes it as well.
    return when(kind == "text", cell["txt"]).when(
        F.abs(number) < _NUMBER_LIMIT, from_number
    )


def _number_text(number: Column) -> Column:
    six_decimals = number.cast("decimal(22,6)").cast("string")
    return rtrim(rtrim(six_decimals, lit("0")), lit("."))


def _date_text(days: Column, date_mode: Column) -> Column:
    epoch = when(date_mode == 1, timestamp_ntz_literal(_EPOCH_1904)).otherwise(
        timestamp_ntz_literal(_EPOCH_1900)
    )
    moment = timestamp_add(
        "SECOND", F.round(days * _SECONDS_PER_DAY).cast("bigint"), epoch
    )
    in_range = (F.abs(days) < _DAYS_IN_TEN_MILLENNIA) & year(moment).between(1, 9999)
    return when(in_range, replace(moment.cast("string"), lit(" 00:00:00")))


def _value_type(kind: Column, text: Column) -> Column:
    return (
        when(text.isNull(), "null")
        .when(
            kind == "number", when(text.contains("."), "decimal").otherwise("integer")
        )
        .when((kind == "date") & text.contains(":"), "datetime")
        .otherwise(kind)
    )
