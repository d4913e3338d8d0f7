"""Tests for URL filtering. All hosts are fictional."""

import pytest
from pyspark.sql.functions import col

from filmloom.llm.bloom import BlockedBloomFilter
from filmloom.llm.url_filter import Rule, canonical_url, classify_urls
from tests.llm.corpus import make_df
from tests.support import collect_sorted_values

PAGES_SCHEMA = "page_id bigint, url string"
RULES = [
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("allow", "tie"),
    Rule("block", "tie"),
]


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(spark, as_if_large):
    long_path = "/x" * 200_000
    non_canonical_url = "https://WWW.bad.example:443//p/?b=2&utm_source=x&a=1#top"
    cases = [
        (
            "http://A.Example.NET/en/1?q=/de/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/#/en/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("x://Ü.tie/a\nb://c", "Ü.tie", "/a\nb://c", "tie/", "block"),
        (f"http://b.example{long_path}", "b.example", long_path, None, "allow"),
        *[(non_canonical_url, "www.bad.example:443", "//p/", None, "block")] * 20,
        ("https://bad.example/p?a=1", "bad.example", "/p", None, "allow"),
        *((url, "", "", None, "allow") for url in (None, "", "example.net/en/")),
    ]
    pages = make_df(
        spark,
        [(n or None, case[0]) for n, case in enumerate(cases)],
        PAGES_SCHEMA,
        clashing=True,
    )
    blocklist = ["http://bad.example/p?a=1&b=2"] * 2 + [
        cases[0][0],
        None,
        "",
        "example.net/en/",
    ]
    result = classify_urls(
        pages, make_df(spark, zip(blocklist), "url string", clashing=True), RULES
    )
    actual = collect_sorted_values(result, "page_id", "host", "path", "rule", "verdict")
    assert actual == [(n or None, *case[1:]) for n, case in enumerate(cases)]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Python" not in plan and "InArrow" not in plan


def test_normalizes_urls_to_canonical_form(spark):
    expected = {
        "HTTP://me@www.Site.example.:80/a//B/?ref=x&z=1&&y=2#top": "site.example/a/B?y=2&z=1",
        "https://site.example/?gclid=1": "site.example",
        "https://site.example:8080/?reference=1": "site.example:8080?reference=1",
        "site.example/a": None,
    }
    urls = make_df(spark, zip(expected), "url string")
    assert dict(urls.select("url", canonical_url(col("url"))).collect()) == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter(spark.range(0, 40_000, 2))
    hits_by_parity = dict(
        bloom.screen(spark.range(40_000), "id").groupBy(col("id") % 2).count().collect()
    )
    assert hits_by_parity[0] == 20_000 and hits_by_parity.get(1, 0) < 100


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(spark):
    pages = spark.range(6_000).selectExpr(
        "id AS page_id", "'http://a.example/' || id AS url"
    )
    result = classify_urls(pages, pages.filter("page_id % 3 = 0"), max_filter_bytes=64)
    assert collect_sorted_values(result.filter("verdict = 'block'"), "page_id") == [
        (n,) for n in range(0, 6_000, 3)
    ]


@pytest.mark.parametrize("pages", [[], [(1, "http://a.example/")] * 2])
def test_empty_blocklist_allows_all_urls(spark, pages):
    result = classify_urls(
        make_df(spark, pages, PAGES_SCHEMA), make_df(spark, [], "url string")
    )
    assert collect_sorted_values(result, "verdict") == [("allow",)] * len(pages)
