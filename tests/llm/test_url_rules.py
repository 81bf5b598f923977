"""URL verdicts against a loop over all rules."""

from __future__ import annotations

import itertools
import re

from airshed.llm import url_rules

URLS = [None, "", "no scheme", "http://", "http://example.org", "HTTPS://A.Example.ORG/es/x?q",
        "http://example.org/es", "http://example.org/en/12", "http://notexample.org/en/1",
        "http://org/es/", "http://a.b.c.example.org/en/1#x", "x://y://com/fr/", "http://com/fr/a",
        "http://shop.com/fr/?a", "http://shop.com/de/", "http://shop.net/de/", "http://.org/\u00e9",
        "http://example.org/en/1/deep/er", "http://example.org/\U0010ffff", "http://com/fr/a"]


def plain(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1], m[2]) if m else ("", "")
    host = re.sub("[A-Z]", lambda x: x[0].lower(), host)
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0]) + len(r[1]), len(r[0]), r[2]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def check(spark, rules):
    pages = spark.createDataFrame([*enumerate(URLS), (3, URLS[3])], "page_id long, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = [(r.page_id, (r.host, r.path, r.rule, r.verdict))
           for r in url_rules.judge_urls(pages, table, shares=3).collect()]
    expected = [(i, plain(u, rules)) for i, u in [*enumerate(URLS), (3, URLS[3])]]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_crawl_rules(spark):
    check(spark, url_rules.CRAWL_RULES)


def test_nested_and_neighbouring_rules(spark):
    paths = ["", "/", "/e", "/en", "/en/", "/en/1", "/en/1/", "/en/1/deep", "/es/", "/z"]
    kinds = itertools.cycle(["allow", "block", "block"])
    rules = [(h, p, next(kinds)) for h in ("org", "example.org", "b.c.example.org", "com") for p in paths]
    check(spark, rules + [("org", "/", "block"), ("org", "/", "allow")])


def test_no_rules_and_no_pages(spark):
    check(spark, [])
    none = spark.createDataFrame([], "page_id long, url string")
    rules = spark.createDataFrame(url_rules.CRAWL_RULES, "host string, path string, verdict string")
    assert url_rules.judge_urls(none, rules).count() == 0
