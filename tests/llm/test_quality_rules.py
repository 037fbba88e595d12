"""Tests for the quality rules. The low-quality texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from ledgerloom.llm import quality_rules as rules
from ledgerloom.llm.queries import quality_rule_ablations, quality_verdicts, read_table
from ledgerloom.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    generate_text,
    to_sorted_tuples,
    split_words,
)

LINES = [generate_text(n, 12) for n in range(10)]
CLEAN_TEXT = "\n".join(LINES)
LOW_QUALITY_TEXTS = {
    "few_words": generate_text(0, 49),
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT.replace('\n', ' ')}",
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "repeated_lines": "".join(f"{line}\nmenu\nhome\n" for line in LINES),
    "short_words": " ".join(a + b for a in "abcdefgh" for b in "abcdefgh"),
    "long_words": " ".join(word * 4 for word in CLEAN_TEXT.split()),
    "capitals": CLEAN_TEXT.upper(),
    "letterless_words": f"{CLEAN_TEXT} {' '.join(map(str, range(1000, 1100)))}",
    "bullet_lines": "\n".join(f"- {line}" for line in LINES),
    "cut_lines": "...\n".join(LINES),
}
ROWS = [
    *enumerate(
        [
            *LOW_QUALITY_TEXTS.values(),
            CLEAN_TEXT,
            generate_text(0, 50),
            f"{CLEAN_TEXT}\n{CLEAN_TEXT[:250]}",
        ]
    ),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def ledger(spark):
    return materialize(rules.build_ledger(documents(spark, ROWS)))


def compute_reference_metrics(text):
    words = split_words(text, fold=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(
            {
                n + k
                for n, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for k in range(3)
            }
        ),
        sum(not any(map(str.isalpha, word)) for word in words),
    )


def test_metrics_match_reference_without_python_udfs_or_shuffle(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "🙂",
        "#",
        "1 ",
        "<",
    ]
    rows = [(n, "".join(rng.choices(fragments, k=n % 40))) for n in range(400)]
    rows += [(500, generate_text(0, 100_000)), (501, "a " * 100_000), *EDGE_CASE_ROWS]
    metrics_df = rules.build_ledger(materialize(documents(spark, rows)))
    assert not re.search("Python|Pandas|Arrow|Exchange", get_executed_plan(metrics_df))
    actual = to_sorted_tuples(metrics_df, *metrics_df.columns[:6], "n_letterless_words")
    assert actual == to_sorted_tuples(
        [(doc_id, *compute_reference_metrics(text)) for doc_id, text in rows]
    )


def test_each_rule_sets_its_own_bit(ledger):
    failed_rules = dict(
        to_sorted_tuples(rules.apply_policy(ledger), "doc_id", "failed_rules")
    )
    assert [failed_rules[n] for n in range(13)] == [*LOW_QUALITY_TEXTS, "", "", ""]
    assert failed_rules[900] == failed_rules[902] == "few_words"


@pytest.mark.parametrize(
    ("policy", "n_kept"), [(rules.BASE, 11), (rules.STANDARD, 3), (rules.STRICT, 2)]
)
def test_filter_accepted_matches_apply_policy(spark, ledger, policy, n_kept):
    docs_df = documents(spark, ROWS)
    accepted_df = rules.filter_accepted(docs_df, policy)
    expected_ids = to_sorted_tuples(
        rules.apply_policy(ledger, policy).where("kept"), "doc_id"
    )
    assert accepted_df.columns == docs_df.columns
    assert (
        to_sorted_tuples(accepted_df, "doc_id") == expected_ids
        and len(expected_ids) == n_kept
    )


def test_ablations_match_toggling_each_rule(ledger):
    failure_masks = [mask for (mask,) in to_sorted_tuples(ledger, "failure_bits")]

    def count_accepted(rule_names):
        return sum(
            not any(mask & rules.RULE_BITS[name] for name in rule_names)
            for mask in failure_masks
        )

    ablations = rules.compute_ablations(ledger).collect()
    enforced_rules = set(rules.STANDARD.rules)
    assert {row.rule for row in ablations} == rules.RULES.keys()
    for row in ablations:
        assert (row.enforced, row.docs_kept) == (
            row.rule in enforced_rules,
            count_accepted(enforced_rules),
        )
        assert row.docs_decided == abs(
            count_accepted(enforced_rules ^ {row.rule}) - row.docs_kept
        )


def test_blocklist_matches_whole_words_and_rejects_only_when_enforced(spark):
    rows = [
        (1, f"{CLEAN_TEXT} You IDIOTS, such a fool."),
        (2, f"{CLEAN_TEXT} One fool, and foolish trashcans in a décloWn."),
        (3, f"{generate_text(0, 398)} fool fool"),
        (4, None),
    ]
    docs_df = documents(spark, rows)
    counts = to_sorted_tuples(rules.build_ledger(docs_df), "doc_id", "n_blocked_words")
    assert counts == [(1, 2), (2, 1), (3, 2), (4, 0)]
    assert to_sorted_tuples(rules.filter_accepted(docs_df), "doc_id") == [
        (1,),
        (2,),
        (3,),
    ]
    assert to_sorted_tuples(rules.filter_accepted(docs_df, rules.CIVIL), "doc_id") == [
        (2,),
        (3,),
    ]
    custom_filtered_df = rules.filter_accepted(
        docs_df, rules.CIVIL, ["trashcan", "DÉCLOWN", "", "(a"]
    )
    assert to_sorted_tuples(custom_filtered_df, "doc_id") == [(1,), (3,)]


def test_stored_ledger_is_evaluated_without_reading_corpus(spark, ledger, tmp_path):
    ledger_dir = str(tmp_path / "ledger")
    missing_corpus_dir = str(tmp_path / "absent")
    ledger.write.parquet(ledger_dir)
    assert (
        quality_verdicts(spark, missing_corpus_dir, "v1", ledger_dir)
        .where("kept")
        .count()
        == 11
    )
    assert (
        quality_rule_ablations(spark, missing_corpus_dir, "v3", ledger_dir)
        .first()
        .docs_kept
        == 2
    )
    with pytest.raises(ValueError, match="no policy"):
        quality_verdicts(spark, missing_corpus_dir, "v0", ledger_dir)


def test_empty_input_returns_no_rows(spark):
    assert (
        rules.compute_ablations(rules.build_ledger(documents(spark, []))).count() == 0
    )


def test_verdicts_agree_with_manual_labels(spark, medium_dir):
    verdicts_df = quality_verdicts(spark, medium_dir).where("n_words >= 50")
    labelled_df = verdicts_df.join(read_table(spark, medium_dir, "labels"), "doc_id")
    confusion_matrix = Counter(to_sorted_tuples(labelled_df, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False]
