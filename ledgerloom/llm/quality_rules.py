"""Compute text quality metrics once into a ledger, then apply policies as failure bitmasks.

Uses only built-in column expressions. Once the ledger is stored, any policy or ablation can be
evaluated from it without rereading the text.
"""

import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bitwise_not,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ledgerloom.llm.columns import bind, or_empty

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WORD_WITHOUT_LETTER_PATTERN = r"\s[^\s\p{L}]++(?!\S)"
_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
_ELLIPSIS_LINE_PATTERN = r"(\.\.\.|…)\s*\z"

# Default blocklist for the ``blocked_words`` rule: common English insults.
DEFAULT_BLOCKED_WORDS = """
    clown cretin disgusting dumb filthy fool garbage hate idiot imbecile jerk liar loser moron
    pathetic scum stupid trash ugly useless vile worthless
""".split()


def _exceeds_percent(
    percent: int, numerator: str, denominator: str
) -> Callable[[Column], Column]:
    return lambda measured: 100 * measured[numerator] > percent * measured[denominator]


# Failure predicates. A rule's position is its bit in stored ledgers, so add new rules at the end.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda measured: measured["n_words"] < 50,
    "repeated_phrases": _exceeds_percent(50, "n_repeat_words", "n_words"),
    "symbols": _exceeds_percent(10, "n_symbols", "n_words"),
    "repeated_lines": _exceeds_percent(50, "n_dup_lines", "n_lines"),
    "short_words": lambda measured: measured["word_chars"] < 3 * measured["n_words"],
    "long_words": lambda measured: measured["word_chars"] > 12 * measured["n_words"],
    "capitals": _exceeds_percent(50, "n_capitals", "word_chars"),
    "letterless_words": _exceeds_percent(30, "n_letterless_words", "n_words"),
    "bullet_lines": _exceeds_percent(90, "n_bullet_lines", "n_lines"),
    "cut_lines": _exceeds_percent(30, "n_cut_lines", "n_lines"),
    "some_repeated_phrases": _exceeds_percent(20, "n_repeat_words", "n_words"),
    "some_repeated_lines": _exceeds_percent(30, "n_dup_lines", "n_lines"),
    "blocked_words": lambda measured: (
        measured["n_blocked_words"] > greatest(measured["n_words"] / 200, lit(1))
    ),
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is kept unless it fails one of them."""

    version: str
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := set(self.rules) - RULES.keys():
            raise ValueError(f"unknown rules: {', '.join(sorted(unknown))}")

    def violations(self, failure_bits: Column) -> Column:
        """Mask ``failure_bits`` to the rules this policy enforces."""
        return failure_bits.bitwiseAND(sum(RULE_BITS[name] for name in set(self.rules)))


BASE = Policy("v1", ("few_words", "repeated_phrases"))
STANDARD = Policy(
    "v2",
    (
        *BASE.rules,
        "symbols",
        "repeated_lines",
        "short_words",
        "long_words",
        "capitals",
        "letterless_words",
        "bullet_lines",
        "cut_lines",
    ),
)
STRICT = Policy("v3", (*STANDARD.rules, "some_repeated_phrases", "some_repeated_lines"))
CIVIL = Policy("v4", (*STANDARD.rules, "blocked_words"))
POLICIES = {policy.version: policy for policy in (BASE, STANDARD, STRICT, CIVIL)}


def get_policy(version: str | None) -> Policy:
    """Return the policy for ``version``, or the standard policy if no version is given."""
    if version and version not in POLICIES:
        raise ValueError(f"no policy {version}; there are {', '.join(POLICIES)}")
    return POLICIES.get(version, STANDARD)


def build_ledger(
    docs: DataFrame, blocked_words: Collection[str] = DEFAULT_BLOCKED_WORDS
) -> DataFrame:
    """Return each ``doc_id`` with metrics for its full ``text`` and ``failure_bits`` for all rules.

    Returns one row per input row, including null ids and duplicates. Null or blank text has
    all-zero metrics and fails only ``few_words``. A value exactly at a threshold passes. Other
    columns are ignored, and empty input produces empty output. ``blocked_words`` are matched as
    whole words, case-insensitively, with an optional trailing "s".
    """
    # A generator blocks predicate pushdown, which would otherwise recompute the metrics.
    metrics = explode(array(_compute_metrics("text", blocked_words)))
    metrics_df = docs.select("doc_id", metrics.alias("measured"))
    failure_bits = _failure_bits(col("measured")).alias("failure_bits")
    return metrics_df.select("doc_id", "measured.*", failure_bits)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``kept``, ``failed_rules`` and ``policy_version`` columns to the ledger."""
    violations = policy.violations(col("failure_bits"))
    failed_rules = [
        when(violations.bitwiseAND(bit) != 0, name) for name, bit in RULE_BITS.items()
    ]
    return ledger.withColumns(
        {
            "kept": violations == 0,
            "failed_rules": concat_ws(",", *failed_rules),
            "policy_version": lit(policy.version),
        }
    )


def filter_accepted(
    docs: DataFrame,
    policy: Policy = STANDARD,
    blocked_words: Collection[str] = DEFAULT_BLOCKED_WORDS,
) -> DataFrame:
    """Return the rows that pass the policy. Preserves all columns and does not shuffle."""
    metrics = _compute_metrics(
        "text", blocked_words if "blocked_words" in policy.rules else ()
    )
    return docs.filter(policy.violations(bind(metrics, _failure_bits)) == 0)


def compute_ablations(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Count, per rule, the documents that fail it and those whose outcome depends only on it.

    For an ``enforced`` rule, ``docs_decided`` and ``words_decided`` count what removing it would
    recover. For any other rule, they count what enforcing it would drop. An empty ledger produces
    no rows.
    """
    failure_counts = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = array(
        *(struct(lit(name), lit(bit).cast("long")) for name, bit in RULE_BITS.items())
    )
    failure_bits = col("failure_bits")
    bit = col("bit")
    fails_rule = failure_bits.bitwiseAND(bit) != 0
    is_sole_failure = fails_rule & (
        policy.violations(failure_bits).bitwiseAND(bitwise_not(bit)) == 0
    )

    def sum_if(condition: Column, column: str) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        failure_counts.select("*", inline(rules).alias("rule", "bit"))
        .groupBy("rule", (policy.violations(bit) != 0).alias("enforced"))
        .agg(
            sum_if(fails_rule, "docs").alias("docs_failing"),
            sum_if(is_sole_failure, "docs").alias("docs_decided"),
            sum_if(is_sole_failure, "words").alias("words_decided"),
            sum_if(policy.violations(failure_bits) == 0, "docs").alias("docs_kept"),
        )
    )


def _failure_bits(measured: Column) -> Column:
    bits = (
        when(fails(measured), RULE_BITS[name]).otherwise(0)
        for name, fails in RULES.items()
    )
    return reduce(Column.bitwiseOR, bits).cast("long")


def _compute_metrics(column: str, blocked_words: Collection[str]) -> Column:
    text = or_empty(column)
    padded_text = concat(lit(" "), text)

    def build_metrics(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_letterless_words": regexp_count(
                padded_text, lit(_WORD_WITHOUT_LETTER_PATTERN)
            ),
            "n_bullet_lines": count_matching_lines(_BULLET_LINE_PATTERN),
            "n_cut_lines": count_matching_lines(_ELLIPSIS_LINE_PATTERN),
            "n_blocked_words": _count_occurrences(text, blocked_words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return bind(
        all_words, lambda w: bind(nonblank_lines, lambda lines: build_metrics(w, lines))
    )


def _count_occurrences(text: Column, words: Collection[str]) -> Column:
    if not (alternation := "|".join(re.escape(word) for word in words if word)):
        return lit(0)
    return regexp_count(text, lit(rf"(?<!\p{{L}})(?iu:(?:{alternation})s?)(?!\p{{L}})"))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Sorting makes duplicate trigrams adjacent."""

    def count_covered_words(trigrams: Column) -> Column:
        duplicate_indices = F.filter(
            sequence(lit(1), size(trigrams) - 1),
            lambda i: trigrams[i]["phrase"] == trigrams[i - 1]["phrase"],
        )
        positions = transform(
            duplicate_indices,
            lambda i: array(
                *(trigrams[j]["start"] + k for j in (i - 1, i) for k in range(3))
            ),
        )
        return size(array_distinct(flatten(positions)))

    def build_trigram(start: Column) -> Column:
        phrase = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(phrase.alias("phrase"), start.alias("start"))

    trigrams = sort_array(transform(sequence(lit(0), size(words) - 3), build_trigram))
    return when(size(words) > 3, bind(trigrams, count_covered_words)).otherwise(0)
