"""URL rules and the list lookup, on addresses made up for the test."""

from __future__ import annotations

from shopstream.llm import urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
PAGES = [
    ("http://a.Example.NET/en/1?x#y", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://a.example.net/de/1", "a.example.net", "/de/1", "net/", "block"),
    ("http://notexample.com/de/1", "notexample.com", "/de/1", None, "allow"),
    ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
    ("https://www.shop.com/a/index.html?utm_source=x#top", "www.shop.com", "/a/index.html", None, "block"),
    ("https://shop.com/a?page=2", "shop.com", "/a", None, "allow"),
    ("https://shop.com/b?q=2&page=1&ref=z", "shop.com", "/b", None, "block"),
    ("http://x.net?no=path", "x.net", "", None, "allow"),
    ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
    ("a\nb://HÄ.org/fr/é", "hÄ.org", "/fr/é", "org/fr/", "allow"),
]
LISTED = ["http://shop.com/a/", "http://shop.com/b?page=1&q=2", None, "http://shop.com/a", "http://a.example.net/en/1?x"]


def test_rules_then_list(spark):
    pages = spark.createDataFrame([(i, p[0], "x") for i, p in enumerate(PAGES)], "page_id long, url string, listed string")
    listed = spark.createDataFrame([(u,) for u in LISTED], "url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages, RULES, listed).collect()}
    assert got == {i: p[1:] for i, p in enumerate(PAGES)}
    assert urls.judge(pages, RULES, listed.limit(0)).where("verdict = 'block'").count() == 2
    assert urls.judge(pages.limit(0), RULES, listed).count() == 0


def test_filter_passes_every_listed_page_and_few_others(spark):
    from shopstream.llm import bloom
    keys = spark.range(0, 20_000, 2).selectExpr("cast(id as string) as key")
    rows = spark.range(20_000).selectExpr("id", "cast(id as string) as key")
    table = bloom.build(keys, "key")
    passed = bloom.may_hold(rows, "key", table)
    assert passed.where("id % 2 = 0").count() == 10_000
    assert passed.where("id % 2 = 1").count() < 500
    assert bloom.cannot_hold(rows, "key", table).count() == 20_000 - passed.count()
