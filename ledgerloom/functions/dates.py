"""Date parsing and period labels, all independent of the session time zone."""

import re
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    date_sub,
    dayofmonth,
    floor,
    last_day,
    lit,
    make_date,
    quarter,
    sequence,
    to_date,
    unix_date,
    when,
    year,
)

# The two date formats that banks use: YYYY-MM-DD and DD/MM/YYYY.
_YEAR_FIRST_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"


def parse_date(text: Column) -> Column:
    """Parse text that is exactly a valid YYYY-MM-DD or DD/MM/YYYY date; otherwise return null."""
    reordered = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    iso_text = when(text.rlike(_DAY_FIRST_PATTERN), reordered).when(
        text.rlike(_YEAR_FIRST_PATTERN), text
    )
    return iso_text.try_cast("date")


def utc_now() -> datetime:
    """Return the current UTC time in whole seconds, timezone-naive like all table timestamps."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_key(day: Column | str) -> Column:
    """Convert the date to an integer yyyymmdd key."""
    return (year(day) * 10000 + F.month(day) * 100 + dayofmonth(day)).cast("bigint")


def year_month(day: Column | str) -> Column:
    """Format the date as ``YYYY-MM``."""
    return to_date(day).cast("string").substr(1, 7)


def year_label(day: Column | str) -> Column:
    """Format the date as a four-digit year."""
    return year_month(day).substr(1, 4)


def quarter_label(day: Column | str) -> Column:
    """Format the date as a quarter label, e.g. ``2024-Q2``."""
    return concat(year_label(day), lit("-Q"), quarter(day))


def semester(day: Column | str) -> Column:
    """Return 1 for January through June, otherwise 2."""
    return when(F.month(day) <= 6, 1).otherwise(2)


def semester_label(day: Column | str) -> Column:
    """Format the date as a half-year label, e.g. ``2024-S1``."""
    return concat(year_label(day), lit("-S"), semester(day))


def month_start(month_label: Column | str) -> Column:
    """Return the first day of a ``YYYY-MM`` month."""
    return concat(month_label, lit("-01")).cast("date")


def month_number(day: Column | str) -> Column:
    """Return the date's month index, where consecutive months differ by one."""
    return year(day) * 12 + F.month(day) - 1


def month_number_label(month_index: Column) -> Column:
    """Format a ``month_number`` index as ``YYYY-MM``."""
    return year_month(make_date(floor(month_index / 12), month_index % 12 + 1, lit(1)))


def day_bucket(day: Column | str, bucket_days: int) -> Column:
    """Return the date's bucket index, using fixed-width buckets of ``bucket_days`` days."""
    return floor(unix_date(day) / bucket_days)


def day_buckets(day: Column | str, bucket_days: int, before: int, after: int) -> Column:
    """Return every ``day_bucket`` overlapping the date range ``[day - before, day + after]``."""
    return sequence(
        day_bucket(date_sub(day, before), bucket_days),
        day_bucket(date_add(day, after), bucket_days),
    )


def parse_month(month: str) -> date:
    """Parse ``YYYY-MM`` as the first day of the month, raising ``ValueError`` if invalid."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}", month):
        raise ValueError(f"month must be YYYY-MM, not {month!r}")
    return date.fromisoformat(f"{month}-01")


def in_month(day: Column, month: str) -> Column:
    """Check whether the date is in the month, using a range for Parquet predicate pushdown."""
    start = lit(parse_month(month).isoformat()).cast("date")
    return day.between(start, last_day(start))
