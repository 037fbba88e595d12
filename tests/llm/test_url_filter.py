"""Tests for URL filtering. All URLs are synthetic."""

import random
import re

import pytest

from ledgerloom.llm import url_filter
from ledgerloom.llm.queries import SITE_RULES, url_verdicts
from ledgerloom.session import create_local_dataframe
from tests.llm.corpus import to_sorted_tuples, add_conflicting_columns

HOSTS = [
    "",
    *"org Example.ORG a.example.org badexample.org x.com x.com:80 ads.y.net".split(),
]
URL_SUFFIXES = [
    "",
    "/login\n",
    *"/ /es/ /ES/ /en/1 /en/12 /fr/ /de/x ?a=x.com/de/ #.org/ /a.exe".split(),
]
URL_SUFFIXES += [
    "/wiki/casino",
    "/Casino-1",
    "/search?x=1&q=2",
    "/tag/a/page/2",
    "/(a+b)\\é",
]
URLS = [f"https://{host}{suffix}" for host in HOSTS for suffix in URL_SUFFIXES]
URLS += [None, "", "example.org/es/", "a://x.com/b://org/", URLS[-1]]
URLS += [f"http://x.net/{'a' * 10**5}.exe"]


def pages(spark, urls):
    return add_conflicting_columns(
        create_local_dataframe(spark, list(enumerate(urls)), "page_id long, url string")
    )


def split_host_and_suffix(url):
    host, suffix = re.match(
        "(?s)([^/?#]*)(.*)", (url or "").partition("://")[2]
    ).groups()
    return host.lower(), suffix


def matches_pattern(pattern, address):
    wildcard_regexes = {"*": ".*", "^": r"([^A-Za-z0-9_.%-]|\Z)"}
    unanchored_pattern = pattern.removeprefix("||").removesuffix("|")
    regex = "".join(
        wildcard_regexes.get(char) or re.escape(char) for char in unanchored_pattern
    )
    regex = (
        r"\A([^/?#]*\.)?" * pattern.startswith("||")
        + regex
        + r"\Z" * pattern.endswith("|")
    )
    return re.search(regex, address, re.IGNORECASE | re.DOTALL)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_indexed_rule_lookup_matches_brute_force(spark, broadcast_bytes):
    rng = random.Random(0)
    actions = dict(url_filter.LOW_VALUE_PATTERNS)
    for address in rng.sample(
        [host.lower() + suffix for host in HOSTS[2:5] for suffix in URL_SUFFIXES], 25
    ):
        start = rng.randrange(4, len(address) - 2)
        actions[address[start:] + rng.choice(["|", "^", "*/"])] = rng.choice(
            ["allow", "block"]
        )

    def compute_expected_row(page_id, url):
        address = "".join(split_host_and_suffix(url))
        matching_rules = [
            (a == "allow", p, a)
            for p, a in actions.items()
            if matches_pattern(p, address)
        ]
        return (
            page_id,
            *max(matching_rules, default=(0, None, "allow" if address else "block"))[
                1:
            ],
        )

    invalid_rules = [("none", None, "block", 9, None), ("odd", "org", None, None, None)]
    rules_df = url_filter.pattern_rules(spark, actions)
    rules_df = rules_df.union(rules_df).union(
        create_local_dataframe(spark, invalid_rules, url_filter.RULE_SCHEMA)
    )
    verdicts_df = url_filter.apply_url_rules(
        pages(spark, URLS), rules_df, broadcast_bytes=broadcast_bytes
    )
    expected = [compute_expected_row(*page) for page in enumerate(URLS)]
    assert to_sorted_tuples(
        verdicts_df, "page_id", "rule", "verdict"
    ) == to_sorted_tuples(expected)


def test_rule_is_indexed_by_least_frequent_complete_token(spark):
    addresses = [("shop.com/a",), ("com/ads",), ("com/ads/2",)]
    rules_df = url_filter.pattern_rules(
        spark, {"||shop.com/ads/ban*": "block", "banner": "block"}
    )
    index_df = url_filter.index_rules(
        rules_df, create_local_dataframe(spark, addresses, "address string")
    )
    assert to_sorted_tuples(index_df, "rule", "token") == [
        ("banner", ""),
        ("||shop.com/ads/ban*", "shop"),
    ]


def test_longest_matching_site_rule_takes_precedence(spark, tmp_path):
    pages(spark, URLS).write.parquet(str(tmp_path / "pages.parquet"))
    rows = url_verdicts(spark, str(tmp_path)).collect()
    assert len(rows) == len(URLS)
    for row in rows:
        host, suffix = split_host_and_suffix(URLS[row.page_id])
        path = re.split("[?#]", suffix)[0]
        matching_rules = [
            f"{domain}/{prefix}"
            for domain, _, prefix in (site.partition("/") for site in SITE_RULES)
            if f".{host}".endswith(f".{domain}") and path.startswith(f"/{prefix}")
        ]
        assert row[1:4] == (host, path, max(matching_rules, key=len, default=None))
        assert row.verdict == SITE_RULES.get(row.rule, row.verdict)


def test_blocks_spam_hosts_and_applies_filter_list_patterns(spark, tmp_path):
    supported_lines = [
        "||tracker.test^",
        " /banner/*.gif|\r",
        "@@||tracker.test/about^",
    ]
    ignored_lines = [
        "[List 2.0]",
        "! a note",
        "",
        "@@",
        "a.test##.ad",
        "||a.test^$script",
        r"/\d+/",
    ]
    ignored_lines += ["|https:", "://a.test"]
    filter_list_path = tmp_path / "filters.txt"
    filter_list_path.write_text("\n".join(supported_lines + ignored_lines))
    assert url_filter.read_filter_list(spark, str(filter_list_path)).count() == len(
        supported_lines
    )

    expected_verdicts = {
        "http://cdn.tracker.test/1": "block",
        "http://tracker.test/about": "allow",
        "http://a.test/banner/1.gif": "block",
        "http://a.test/1": "allow",
        "http://poker-room.test/": "block",
        "http://www.best-pills.test/": "block",
        "http://roads.test/stop-spam.html": "allow",
    }
    pages(spark, expected_verdicts).write.parquet(str(tmp_path / "pages.parquet"))
    verdicts_df = url_verdicts(spark, str(tmp_path), str(filter_list_path))
    assert to_sorted_tuples(verdicts_df, "page_id", "verdict") == list(
        enumerate(expected_verdicts.values())
    )


def test_empty_inputs_return_no_rows_or_default_verdict(spark):
    empty_rules_df = url_filter.pattern_rules(spark, {})
    assert url_filter.apply_url_rules(pages(spark, []), empty_rules_df).count() == 0
    verdicts_df = url_filter.apply_url_rules(pages(spark, URLS[-1:]), empty_rules_df)
    assert to_sorted_tuples(verdicts_df, "verdict") == [("allow",)]
