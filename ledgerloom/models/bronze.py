"""Filters that exclude non-movement statement lines from the bronze layer."""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from ledgerloom.banks import BBVA, ITAU, Bank
from ledgerloom.functions.dates import timestamp_ntz_literal

# Description suffixes that identify Itaú's opening and closing balance lines.
OPENING_BALANCE = "SALDO ANTERIOR"
CLOSING_BALANCE = "SALDO FINAL"


@cache
def filter_cause() -> Column:
    """Return a unified raw row's exclusion reason: ``balance``, ``blank``, or null if retained."""
    return _filter_reason(col("bank_code"), col("description"), col("date_text"))


def is_filtered_record(bank: Bank) -> Column:
    """Return whether a record in the bank's source schema is excluded from bronze."""
    description = col("concepto" if "concepto" in bank.columns else "descripcion")
    return _filter_reason(lit(bank.code), description, col("fecha")).isNotNull()


def bronze_rows(raw_df: DataFrame) -> DataFrame:
    """Filter balance lines and blank lines out of unified raw rows."""
    return raw_df.filter(filter_cause().isNull())


def loaded_before(cutoff: datetime) -> Column:
    """Return whether a row was ingested before ``cutoff``, treating null timestamps as oldest."""
    return col("ingested_at").isNull() | (
        col("ingested_at") < timestamp_ntz_literal(cutoff)
    )


def _filter_reason(bank_code: Column, description: Column, date_text: Column) -> Column:
    is_balance = description.endswith(OPENING_BALANCE) | description.endswith(
        CLOSING_BALANCE
    )
    is_blank = date_text.isNull()
    return when((bank_code == ITAU.code) & is_balance, "balance").when(
        (bank_code == BBVA.code) & is_blank, "blank"
    )
