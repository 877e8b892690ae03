"""Url verdicts against a plain rule-by-rule version."""

from __future__ import annotations

import re

from cardlake.llm.queries import SECTION_RULES
from cardlake.llm.url_rules import judge_urls

URLS = [
    "http://www.example.com/en/1?x=/fr/", "https://a.www.Example.COM/en/", "http://example.com/en/", "http://b.example.com/en/x",
    "http://example.com/EN/", "http://example.com", "http://example.com?q=http://a.net/es/", "https://shop.net/es/1", "https://net/fr/#top",
    "https://shop.net/de/", "ftp://planet/es/", "", None, "no scheme/en/", "://x.net/es/", "http:///en/", "http://com/", "http://com/",
    "http://example.com./en/", "x\n://a.net/fr/\n?", "http://é.com/é", "http://" + "a." * 3000 + "com/" + "b/" * 5000,
]


def plain(url, rules, default):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fit = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fit, default=(0, 0, None, default))
    return host, path, best[2], best[3]


def test_same_as_rule_by_rule(spark):
    rules = spark.sql(SECTION_RULES)
    pages = spark.createDataFrame([(i // 2, url, "x") for i, url in enumerate(URLS)], "page_id long, url string, host string")
    out = judge_urls(pages, rules, default="unknown")
    assert out.columns == ["page_id", "host", "path", "rule", "verdict"]
    plain_rules = [tuple(r) for r in rules.collect()]
    key = lambda row: tuple(str(x) for x in row)
    want = sorted([(i // 2, *plain(url, plain_rules, "unknown")) for i, url in enumerate(URLS)], key=key)
    assert sorted(map(tuple, out.collect()), key=key) == want


def test_empty_tables_and_null_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x"), (None, None)], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r["verdict"] for r in judge_urls(pages, none).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), spark.sql(SECTION_RULES)).count() == 0
    odd = spark.createDataFrame([(None, "/", "block"), ("a.com", "/x", "block")], "host string, path string, verdict string")
    assert {r["rule"] for r in judge_urls(pages, odd).collect()} == {"a.com/x", None}
