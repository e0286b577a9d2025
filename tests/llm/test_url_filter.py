"""Test the sweep-based URL filter against brute-force matching of every rule to every URL."""

from __future__ import annotations

import random

from tests.compare import collect_as_map, collect_records
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table,
    add_conflicting_columns,
)
from tillhouse.llm.url_filter import ALLOW, BLOCK, with_verdicts

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "host string, path string, verdict string"


def test_nested_rules_match_brute_force_search(spread_out):
    rng = random.Random(2)

    def generate_host_path(max_depth):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_depth))
        )
        return host, "/" + "".join(
            rng.choices("x/é\U0010ffff", k=rng.randint(0, max_depth))
        )

    rules = {generate_host_path(3): rng.choice([ALLOW, BLOCK]) for _ in range(150)}
    host_paths = [generate_host_path(4) for _ in range(600)] + [
        ("a.b", generate_host_path(6)[1]) for _ in range(300)
    ]

    def find_longest_match(host, path):
        matching_rules = [
            r
            for r in rules
            if f".{host}".endswith(f".{r[0]}") and path.startswith(r[1])
        ]
        best_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            ("".join(best_match), rules[best_match])
            if best_match
            else (None, "unlisted")
        )

    pages = table(
        spread_out,
        enumerate(f"http://{host}{path}" for host, path in host_paths),
        PAGE_SCHEMA,
    )
    rules_df = table(
        spread_out, [(*rule, verdict) for rule, verdict in rules.items()], RULE_SCHEMA
    )
    actual = collect_as_map(
        with_verdicts(pages, rules_df, default="unlisted"),
        "page_id",
        ("rule", "verdict"),
    )
    assert actual == {
        n: find_longest_match(*host_path) for n, host_path in enumerate(host_paths)
    }
    assert len(set(actual.values())) > 50


def test_edge_case_urls_and_rules(spark):
    long_path = "/" + "x" * 200_000
    cases = {
        "HTTP://WWW.Example.ORG/Ab?q=/c#d": (
            "www.example.org",
            "/Ab",
            "example.org/A",
            BLOCK,
        ),
        "http://example.org/ab": ("example.org", "/ab", "org", ALLOW),
        "http://notexample.org/Ab": ("notexample.org", "/Ab", "org", ALLOW),
        "http://example.org?next=http://x.net/A": ("example.org", "", "org", ALLOW),
        "http://É.net/a\nb#/": ("É.net", "/a\nb", "net/", BLOCK),
        "http://example.org:80/A": ("example.org:80", "/A", None, ALLOW),
        f"x://x.com{long_path}": ("x.com", long_path, "com/x", BLOCK),
        "example.org/A": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rules = [
        ("org", None, ALLOW),
        ("Example.org", "/A", BLOCK),
        ("net", "/", ALLOW),
        ("net", "/", BLOCK),
        ("com", "/x", None),
        (None, "", BLOCK),
    ]
    pages = add_conflicting_columns(
        table(spark, [(None, url) for url in cases] * 2, PAGE_SCHEMA), "host", "prefix"
    )
    actual = collect_records(with_verdicts(pages, table(spark, rules, RULE_SCHEMA)))
    assert len(actual) == 2 * len(cases)
    for row in actual:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == cases[
            row["url"]
        ]
    assert_conflicting_columns_preserved(actual)


def test_empty_pages_or_rules(spark):
    pages = table(spark, [(1, "x://a/")], PAGE_SCHEMA)
    rules = table(spark, [("a", "/", BLOCK)], RULE_SCHEMA)
    assert collect_records(with_verdicts(pages.limit(0), rules)) == []
    assert collect_as_map(
        with_verdicts(pages, rules.limit(0)), "page_id", "verdict"
    ) == {1: ALLOW}
