"""Normalize all banks' rows to one typed schema with fingerprints, as the input to silver.

Column expressions are cached because every job and micro-batch needs them, and each step of
building one requires a JVM call.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat_ws, explode, lit, md5

from ledgerloom.banks import CURRENCY
from ledgerloom.functions.amounts import parse_amount
from ledgerloom.functions.dates import parse_date
from ledgerloom.functions.keywords import Keywords, union_keywords
from ledgerloom.models.bronze import bronze_rows

CANONICAL_COLUMNS = [
    "holder_id",
    "bank_code",
    "account_id_raw",
    "transaction_date",
    "value_date",
    "description",
    "reference_number",
    "debit_amount",
    "credit_amount",
    "balance_amount",
    "currency",
    "source_file",
    "source_stream",
    "ingested_at",
    "row_hash",
]

# Fields hashed into a movement's fingerprint, in concatenation order.
_FINGERPRINT_FIELDS = (
    "bank_code",
    "transaction_date",
    "reference_number",
    "description",
    "debit_amount",
    "credit_amount",
)

# Columns that are constant within a statement come first, so they compress as one run in a shuffle.
_DATED_COLUMNS = (
    "holder_id",
    "ingested_at",
    "bank_code",
    "source_stream",
    "source_file",
    "account_id_raw",
    "reference_number",
    "description",
    "value_date",
    "transaction_date",
    "signed_credit",
    "signed_debit",
    "balance_amount",
)


def parse_raw_rows(raw: DataFrame) -> DataFrame:
    """Parse dates and signed amounts in unified raw rows. Unparseable values become null."""
    return raw.withColumn("transaction_date", _booking_date()).withColumns(
        _parsed_columns()
    )


def with_fingerprint(parsed_df: DataFrame) -> DataFrame:
    """Add absolute amounts, currency and ``row_hash`` to the output of ``parse_raw_rows``.

    Duplicates of a movement have the same hash.
    """
    return parsed_df.selectExpr(
        "*",
        "abs(signed_debit) AS debit_amount",
        "abs(signed_credit) AS credit_amount",
        f"'{CURRENCY}' AS currency",
    ).withColumn("row_hash", _fingerprint())


def dated_rows(raw: DataFrame) -> DataFrame:
    """Return parsed bronze rows with a valid date, with minimal columns and no fingerprint yet."""
    dated_df = parse_raw_rows(bronze_rows(raw)).filter(
        col("transaction_date").isNotNull()
    )
    return dated_df.selectExpr(*_DATED_COLUMNS)


def as_canonical(dated_df: DataFrame) -> DataFrame:
    """Convert the output of ``dated_rows`` to the canonical schema."""
    return with_fingerprint(dated_df).selectExpr(*CANONICAL_COLUMNS)


def canonicalize(raw: DataFrame) -> DataFrame:
    """Return bronze rows with a valid date in the canonical schema, including duplicates."""
    return as_canonical(dated_rows(raw))


def keyword_prefilter(*keyword_sets: Keywords) -> Column:
    """Build a canonical row filter that keeps all duplicates of any movement matching the keywords.

    Duplicates may split the same text differently across reference and description, so both are
    searched.
    """
    keywords = union_keywords(*keyword_sets)
    search_text = concat_ws("|", "reference_number", "description")
    return Keywords(keywords.words + keywords.prefixes).found_in(search_text)


@cache
def _booking_date() -> Column:
    # The explode blocks predicate pushdown, which would otherwise parse the date a second time.
    # It also keeps parsing above the union in the plan, so it is compiled once for all banks.
    return explode(array(parse_date(col("date_text"))))


@cache
def _parsed_columns() -> dict[str, Column]:
    bank_code = col("bank_code")
    return {
        "value_date": parse_date(col("value_date_text")),
        "signed_debit": parse_amount(col("debit_text"), bank_code),
        "signed_credit": parse_amount(col("credit_text"), bank_code),
        "balance_amount": parse_amount(col("balance_text"), bank_code),
    }


@cache
def _fingerprint() -> Column:
    fields = [
        coalesce(col(name).cast("string"), lit("")) for name in _FINGERPRINT_FIELDS
    ]
    return md5(concat_ws("|", *fields))
