"""Tests for URL filtering against brute-force itemset enumeration. All URLs are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.texts import collect_column
from tillwatch.llm.url_filter import (
    RULE_SCHEMA,
    UrlListEntry,
    classify_urls,
    mine_rules,
)

LABELLED_SCHEMA = "url string, blocked boolean"


def make_pages_df(spark, urls: list[str | None]):
    return spark.createDataFrame(list(enumerate(urls)), "doc_id long, url string")


def test_mined_rules_and_verdicts_match_brute_force(spark):
    rng, examples = random.Random(1), {}
    for i in range(600):
        host, path = rng.sample("abcdefg", 2), rng.sample("vwxyz", 2)
        is_blocked = "a" in host or ("b" in host and "x" in path) or rng.random() < 0.03
        tokens = {
            *(f"host:{word}" for word in host),
            *(f"path:{word}" for word in path),
        }
        examples[f"http://{'.'.join(host)}/{'/'.join(path)}#{i}"] = tokens, is_blocked

    total_counts = Counter()
    blocked_counts = Counter()
    for tokens, is_blocked in examples.values():
        itemsets = [
            frozenset(items) for n in range(1, 5) for items in combinations(tokens, n)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    strong_rules = {
        items
        for items, n in blocked_counts.items()
        if n >= 12 and n / total_counts[items] >= 0.9
    }
    expected = {
        items: (
            blocked_counts[items] / 600,
            blocked_counts[items] / total_counts[items],
        )
        for items in strong_rules
        if not any(items - {token} in strong_rules for token in items)
    }
    assert {frozenset(["host:a"]), frozenset(["host:b", "path:x"])} <= expected.keys()

    rows = [(url, is_blocked) for url, (_, is_blocked) in examples.items()]
    labelled_df = spark.createDataFrame(
        [*rows, *rows[:1] * 300, ("http://a", None)], LABELLED_SCHEMA
    )
    rules = mine_rules(
        labelled_df.selectExpr("*", "1 tokens", "2 items"), min_support=0.02
    )
    assert {frozenset(row.tokens): row[1:] for row in rules.collect()} == expected
    verdicts = collect_column(
        classify_urls(make_pages_df(spark, list(examples)), rules), "verdict"
    )
    expected_blocked = [
        any(rule <= tokens for rule in expected) for tokens, _ in examples.values()
    ]
    assert [verdict == "block" for verdict in verdicts] == expected_blocked


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    long_url = "http://bad.test/" + "/".join(map(str, range(5000)))
    rows = [(f"{long_url}#{i}", True) for i in range(5)] + [
        ("http://good.test/1", False),
        (None, True),
    ]
    rules = mine_rules(spark.createDataFrame(rows, LABELLED_SCHEMA))
    classified_df = classify_urls(
        make_pages_df(spark, [long_url, "http://good.test/1"]), rules
    )
    assert collect_column(classified_df, "verdict") == ["block", "allow"]


def test_long_urls_cause_no_missing_or_spurious_rules(spark, no_broadcast):
    """Tokens a and b predict blocking only jointly; alone, each is weaker than any other long-URL token.

    The pair {y, z} would incorrectly qualify as a rule if only the short URLs were counted.
    """
    rng, examples = (
        random.Random(2),
        [(set("yz"), True)] * 12 + [(set("wx"), True)] * 12,
    )
    examples += [({word}, False) for word in "abwxyz" for _ in range(60)]
    for i in range(45):
        signal_words = ["ab", "ayz", "byz"][i % 3]
        examples.append(
            ({*rng.sample("cdefghijklmnop", 12), *signal_words}, signal_words == "ab")
        )

    total_counts = Counter()
    blocked_counts = Counter()
    for words, is_blocked in examples:
        tokens = [f"path:{word}" for word in words]
        itemsets = [
            frozenset(items) for n in range(1, 5) for items in combinations(tokens, n)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    strong_rules = {
        items
        for items, n in blocked_counts.items()
        if n >= 10 and n / total_counts[items] >= 0.9
    }
    expected = {
        items: (
            blocked_counts[items] / len(examples),
            blocked_counts[items] / total_counts[items],
        )
        for items in strong_rules
        if not any(other < items for other in strong_rules)
    }
    assert {
        frozenset(["path:a", "path:b"]),
        frozenset(["path:w", "path:x"]),
    } <= expected.keys()

    rows = [
        (f"x:///{'/'.join(words)}#{i}", is_blocked)
        for i, (words, is_blocked) in enumerate(examples)
    ]
    rules = mine_rules(spark.createDataFrame(rows, LABELLED_SCHEMA), min_count=10)
    assert {frozenset(row.tokens): row[1:] for row in rules.collect()} == expected


def test_collapses_tokens_that_always_co_occur(spark):
    shared_path = "/".join(map(str, range(5000)))
    urls = {
        f"x://a/{shared_path}": True,
        f"x://b/{shared_path}": False,
        "x://a/": False,
    }
    rows = [
        (f"{url}#{i}", is_blocked) for url, is_blocked in urls.items() for i in range(5)
    ]
    (rule,) = mine_rules(spark.createDataFrame(rows, LABELLED_SCHEMA)).collect()
    assert tuple(rule) == (["host:a", "path:0"], 1 / 3, 1.0)


def test_longest_matching_list_entry_overrides_mined_rules(spark):
    list_entries = [
        UrlListEntry("allow", "org"),
        UrlListEntry("allow", "example.org", "/es/"),
        UrlListEntry("block", "example.org", "/es/"),
    ]
    mined_rules = [(["host:bets"], 0.1, 0.9), (["path:es"], 0.1, 0.9)]
    mined_rules += [(["query:ref", "host:bets"], 0.1, 1.0)]
    cases = {
        "http://Bets.EXAMPLE.org/es/#?": (
            "bets.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        "http://bets.myexample.org/es/": (
            "bets.myexample.org",
            "/es/",
            "org/",
            "allow",
        ),
        "x://org/ES/": ("org", "/ES/", "org/", "allow"),
        "http://bets.org?u=a://b/c&ref": ("bets.org", "", None, "block"),
        "http://É.org:80/a\nb": ("É.org:80", "/a\nb", None, "allow"),
        "bets.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    colliding_columns_df = make_pages_df(spark, list(cases)).selectExpr(
        "*", "1 host", "2 verdict"
    )
    results = classify_urls(
        colliding_columns_df,
        spark.createDataFrame(mined_rules, RULE_SCHEMA),
        list_entries,
    ).collect()
    assert {
        row.url: (row.host, row.path, row.listing, row.verdict) for row in results
    } == cases
    assert results[0].mined_rule == ["host:bets"]
    assert results[3].mined_rule == ["query:ref", "host:bets"]


def test_handles_empty_inputs_and_rejects_too_many_rules(spark):
    rules = mine_rules(spark.createDataFrame([], LABELLED_SCHEMA))
    assert (
        collect_column(
            classify_urls(make_pages_df(spark, ["http://a/"] * 2), rules), "verdict"
        )
        == ["allow"] * 2
    )
    assert classify_urls(make_pages_df(spark, []), rules).collect() == []
    single_rule_df = spark.createDataFrame([(["a"], 1.0, 1.0)], RULE_SCHEMA)
    with pytest.raises(ValueError, match="higher support"):
        classify_urls(make_pages_df(spark, []), single_rule_df, max_rules=0)
