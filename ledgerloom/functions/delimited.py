"""Strict parsing of CSV lines and headers.

Spark's CSV reader tolerates unescaped quotes and assumes one column order per directory. For bank
statements, column order varies by file and malformed lines must be detected.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    struct,
    transform,
    translate,
    trim,
    when,
)

from ledgerloom.functions.text import ascii_lower

# A field is either fully quoted with inner quotes doubled, or has no quotes. Possessive
# quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'((?:"[^"]*+")++|[^",]*+)'


def is_well_formed(line: Column) -> Column:
    """Check that every field in the line is either correctly quoted or has no quotes."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def split_fields(line: Column) -> Column:
    """Split the line into fields, preserving quotes; return null if the line is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(rf"\G{_FIELD_PATTERN},"), 1)
    return when(is_well_formed(line), fields)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from ``split_fields``."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def column_names(headers: Column) -> Column:
    """Normalise headers by trimming, lowercasing and replacing spaces with underscores."""
    return transform(
        headers, lambda header: translate(ascii_lower(trim(header)), " ", "_")
    )


def column_positions(headers: Column, columns: Sequence[str]) -> Column:
    """Return a struct of each column's first 1-based position in the headers, or 0 if missing."""
    names = column_names(headers)
    return struct(
        *[array_position(names, name).cast("int").alias(name) for name in columns]
    )


def value_at(values: Column, position: Column) -> Column:
    """Return the element at a 1-based position, or null if the position is 0 or out of bounds."""
    return get(values, position - 1)
