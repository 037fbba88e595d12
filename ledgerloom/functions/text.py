"""Description normalisation. Only ASCII case is folded, so comparisons are accent-sensitive."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def tidy(text: Column | str) -> Column:
    """Normalise case and spacing and replace null with an empty string, so re-exports match."""
    return ascii_lower(trim(regexp_replace(coalesce(text, lit("")), r"[ \xA0]+", " ")))


def wording(text: Column | str) -> Column:
    """Normalise case and spacing and strip digits, so voucher numbers don't affect grouping."""
    return ascii_lower(trim(regexp_replace(text, r"[0-9 \xA0]+", " ")))


def words(text: Column | str) -> Column:
    """Tokenise text into ASCII-lowercased letter sequences; return an empty array for null."""
    lowercased = ascii_lower(coalesce(text, lit("")))
    return regexp_extract_all(lowercased, lit(r"[\p{L}\p{M}]+"), 0)
