"""Allow or block URLs with pattern rules, indexed by token so each URL is tested against few.

Patterns use ad-blocking filter syntax: ``*`` matches any text, ``^`` a separator or the end, a
leading ``||`` the start of the host or of a parent domain, and a trailing ``|`` the end. They are
matched against the address: the URL after the first ``://``, with the host lowercased.

An alphanumeric sequence delimited on both sides in a pattern must appear as a token in every
matching address. Each rule is indexed by whichever of its tokens occurs in the fewest addresses.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    when,
)

from ledgerloom.llm.columns import (
    BROADCAST_BYTES,
    ascii_lower,
    broadcast_if_small,
    or_empty,
)
from ledgerloom.operators.frames import unique_column_name
from ledgerloom.operators.prefilter import possibly_among
from ledgerloom.session import create_local_dataframe
from ledgerloom.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = (
    "rule string, pattern string, action string, priority long, match_case boolean"
)

# Keywords that identify advertising, gambling, pharmacy spam or pornography hosts.
_SPAM_HOST_WORDS = (
    "ads adult bets betting casino pills poker porn spam viagra xxx".split()
)

# Block patterns for pages that rarely contain useful training text, plus allowed exceptions.
LOW_VALUE_PATTERNS = {
    **{
        form.format(word): BLOCK
        for word in _SPAM_HOST_WORDS
        for form in ("||{}.", "||{}-", "-{}.*/")
    },
    "/adserver/": BLOCK,
    "^casino^": BLOCK,
    "^porn^": BLOCK,
    "/login^": BLOCK,
    "/checkout^": BLOCK,
    "/wp-admin/": BLOCK,
    "/search?*q=": BLOCK,
    "^sessionid=": BLOCK,
    "^page=*&ref=": BLOCK,
    "/tag/*/page/": BLOCK,
    ".exe|": BLOCK,
    "/wiki/": ALLOW,
}

_TOKEN_PATTERN = "[a-z0-9]+"
# Added to every address's tokens. Used as the index key for rules with no literal token.
_WILDCARD_TOKEN = ""
_SEPARATOR_PATTERN = r"(?:[^A-Za-z0-9_.%-]|\z)"
_DOMAIN_START_PATTERN = r"\A(?:[^/?#]*\.)?"

# Filter list lines that are not address patterns: comments, headers, element-hiding rules,
# rules with request options, regular expressions, and scheme-anchored rules.
_UNSUPPORTED_LINE_PATTERN = r"\A[!\[]|#[@?$]?#|\$|\A/.*[\\(\[{].*/\z|\A\|(?!\|)|://"


def pattern_rules(spark: SparkSession, actions: Mapping[str, str]) -> DataFrame:
    """Build case-insensitive rules. Allow overrides block, and site rules override both."""
    return _as_rules(
        create_local_dataframe(
            spark, list(actions.items()), "pattern string, action string"
        )
    )


def read_filter_list(spark: SparkSession, path: str) -> DataFrame:
    """Read ad-blocking filter lists of any size into rules, as in ``pattern_rules``.

    Each line holds one pattern, and a ``@@`` prefix marks an allow rule. Lines that cannot be
    evaluated from the address alone, such as those with ``$`` options, are skipped.
    """
    line = btrim("value", lit(" \t\r"))
    patterns_df = spark.read.text(path).select(
        regexp_replace(line, r"\A@@", "").alias("pattern"),
        when(line.startswith("@@"), ALLOW).otherwise(BLOCK).alias("action"),
    )
    pattern = col("pattern")
    return _as_rules(
        patterns_df.filter((pattern != "") & ~pattern.rlike(_UNSUPPORTED_LINE_PATTERN))
    )


def site_rules(spark: SparkSession, actions: Mapping[str, str]) -> DataFrame:
    """Build rules that match a host, its subdomains and a path prefix, e.g. ``example.org/en/``.

    The longest matching rule takes precedence.
    """
    rows = [
        (site, f"||{site}", action, len(site), True) for site, action in actions.items()
    ]
    return create_local_dataframe(spark, rows, RULE_SCHEMA)


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = ALLOW,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns derived from each row's ``url``.

    The highest-priority matching rule (see ``RULE_SCHEMA``) sets the verdict. Ties go to block
    rules, then to the rule name that sorts last. Unmatched URLs get ``default``. A URL that is null
    or has nothing after a ``://`` gets an empty host and path and is blocked. Rules with no pattern
    or an unknown action are ignored, and a null priority ranks lowest.

    URLs are never truncated and duplicates are matched only once, but every row is returned. Input
    columns are preserved unless overwritten by the four new ones. They all pass through a join, so
    select only the columns you need.
    """
    after_scheme = regexp_extract(or_empty("url"), "(?s)://(.*)", 1)
    host = ascii_lower(regexp_extract(after_scheme, "^[^/?#]*", 0))
    after_host = regexp_extract(after_scheme, "(?s)[/?#].*", 0)
    address_col = unique_column_name(pages_df, "address")
    match_col = unique_column_name(pages_df, "winner")
    pages_df = pages_df.withColumns(
        {
            address_col: concat(host, after_host),
            "host": host,
            "path": regexp_extract(after_host, "^[^?#]*", 0),
        }
    )
    addresses_df = pages_df.select(col(address_col).alias("address")).filter(
        col("address") != ""
    )
    addresses_df = materialize(addresses_df.distinct())
    index_df = materialize(index_rules(rules_df, addresses_df))
    best_matches_df = (
        possibly_among(_tokens(addresses_df), index_df, ["token"])
        .join(broadcast_if_small(index_df, broadcast_bytes), "token")
        .filter(regexp_like("address", "regex"))
        .groupBy(col("address").alias(address_col))
        .agg(F.max(struct("priority", "action", "rule")).alias(match_col))
    )
    fallback_verdict = when(col(address_col) == "", BLOCK).otherwise(default)
    verdict = coalesce(col(match_col)["action"], fallback_verdict)
    return (
        pages_df.join(materialize(best_matches_df), address_col, "left")
        .withColumns({"rule": col(match_col)["rule"], "verdict": verdict})
        .drop(address_col, match_col)
    )


def index_rules(rules_df: DataFrame, addresses_df: DataFrame) -> DataFrame:
    """Return each valid rule with its ``regex``, keyed by its rarest ``token`` in the addresses."""
    token_regex = lit(f"(?<=[^a-z0-9*]){_TOKEN_PATTERN}(?=[^a-z0-9*])")
    literal_tokens = regexp_extract_all(ascii_lower("pattern"), token_regex, 0)
    valid_df = rules_df.filter(
        (col("pattern") != "") & col("action").isin(ALLOW, BLOCK)
    )
    candidates_df = valid_df.select(
        "rule",
        "action",
        "priority",
        _regex(col("pattern"), col("match_case")).alias("regex"),
        explode_outer(literal_tokens).alias("token"),
    ).fillna({"token": _WILDCARD_TOKEN})
    token_counts_df = (
        possibly_among(_tokens(addresses_df), candidates_df, ["token"])
        .groupBy("token")
        .count()
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return (
        candidates_df.join(token_counts_df, "token", "left")
        .groupBy("rule", "action", "priority", "regex")
        .agg(F.min(sort_key)["token"].alias("token"))
    )


def _as_rules(patterns_df: DataFrame) -> DataFrame:
    return patterns_df.select(
        col("pattern").alias("rule"),
        "pattern",
        "action",
        when(col("action") == ALLOW, -1).otherwise(-2).cast("long").alias("priority"),
        lit(False).alias("match_case"),
    )


def _tokens(addresses_df: DataFrame) -> DataFrame:
    tokens = regexp_extract_all(ascii_lower("address"), lit(_TOKEN_PATTERN), 0)
    return addresses_df.withColumn(
        "token", explode(array_union(tokens, lit([_WILDCARD_TOKEN])))
    )


def _regex(pattern: Column, match_case: Column) -> Column:
    body = regexp_replace(pattern, r"\A\|\||\|\z", "")
    body = regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    body = replace(
        regexp_replace(body, r"\*+", ".*"), lit("^"), lit(_SEPARATOR_PATTERN)
    )
    return concat(
        when(match_case, "(?s)").otherwise("(?si)"),
        when(pattern.startswith("||"), _DOMAIN_START_PATTERN).otherwise(""),
        body,
        when(pattern.endswith("|"), r"\z").otherwise(""),
    )
