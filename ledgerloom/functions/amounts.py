"""Amount parsing and aggregation. Monetary values stay exact decimals until final output."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, replace, when
from pyspark.sql.types import DecimalType

from ledgerloom.banks import BANKS

MONEY_TYPE = "decimal(18,6)"
CENT = Decimal("0.01")

_MANTISSA_PATTERN = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_DECIMAL_PATTERN = _MANTISSA_PATTERN + r" *+\z"
_SCIENTIFIC_PATTERN = _MANTISSA_PATTERN + r"[eE][+-]?+[0-9]++ *+\z"


def parse_number(text: Column) -> Column:
    """Parse a dot-decimal number to six places; null if invalid or its magnitude is >= 1e12."""
    decimal_value = text.try_cast(MONEY_TYPE)
    # Check extreme exponents as doubles: rescaling 1e-999999999 exactly would stall a task.
    magnitude = F.abs(text.try_cast("double"))
    scientific_value = when(magnitude < 1e-7, lit(0).cast(MONEY_TYPE)).when(
        magnitude <= 1e12, decimal_value
    )
    return when(text.rlike(_DECIMAL_PATTERN), decimal_value).when(
        text.rlike(_SCIENTIFIC_PATTERN), scientific_value
    )


def parse_amount(text: Column, bank_code: Column) -> Column:
    """Parse a signed amount using the bank's number format.

    For banks that use commas, a comma is a thousands separator if the text also contains a dot and
    a decimal separator otherwise: ``1,234.56`` and ``1234,56`` are equal, and ``1,234`` is 1.234.
    """
    has_commas = bank_code.isin(
        [bank.code for bank in BANKS if bank.amounts_have_commas]
    )
    without_commas = replace(
        text, lit(","), when(text.contains("."), "").otherwise(".")
    )
    return parse_number(when(has_commas, without_commas).otherwise(text))


def parse_amount_strictly(text: Column) -> Column:
    """Parse an amount for cross-checks, ignoring spaces and treating commas as decimal points."""
    return parse_number(replace(replace(text, lit(" ")), lit(","), lit(".")))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str, condition: Column | None = None) -> Column:
    """Sum the rows matching ``condition``, treating nulls and an empty sum as 0."""
    value = col(value) if isinstance(value, str) else value
    return zero_if_null(F.sum(value if condition is None else when(condition, value)))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for final output."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
