"""Searches grow with distinct searches and product names, not with requests times lines."""

from __future__ import annotations

import datetime as dt

import pytest

from shopstream.operators import search

DAY = dt.date(2024, 3, 1)


@pytest.fixture(scope="module")
def case(spark):
    """40 made-up requests for the same words in either order, and 60 made-up lines of two products."""
    parsed = spark.createDataFrame(
        [(i, DAY, ["red", "cup"] if i % 2 else ["cup", "red"], i, 7, True) for i in range(1, 41)]
        + [(41, DAY, [], 1, 7, False), (42, None, ["cup"], 1, 7, False)],
        "request_id long, day date, terms array<string>, startpage int, page_size int, valid boolean")
    lines = spark.createDataFrame(
        [(DAY, f"d{i:02}", ["big", "red", "cup"] if i % 3 else ["blue", "cup"], "F" if i % 2 else None, i % 5) for i in range(60)],
        "dt date, order_detail_id string, sku_tokens array<string>, user_gender string, user_age int")
    return parsed, lines, [f"d{i:02}" for i in range(60) if i % 3]


def test_same_searches_and_names_are_matched_once(case):
    parsed, lines, hits = case
    matched = search.match_wordings(parsed, search.wordings(lines)).collect()
    assert [(r.request_id, r.lines) for r in matched] == [(1, len(hits))]


def test_every_request_gets_its_hits(case):
    parsed, lines, hits = case
    matched = search.match_wordings(parsed, search.wordings(lines)).select("request_id", "dt", "sku_tokens")
    got = sorted((r.request_id, r.order_detail_id) for r in search.hit_lines(parsed, matched, lines).collect())
    assert got == [(i, h) for i in range(1, 41) for h in hits]


def test_every_request_gets_its_count_and_buckets(case):
    parsed, lines, hits = case
    by_gender = search.match_wordings(parsed, search.wordings(lines, "user_gender"))
    totals = {r.request_id: r.total for r in search.search_total(parsed, by_gender).collect()}
    assert totals == {i: len(hits) if i <= 40 else 0 for i in range(1, 43)}
    found = search.for_all_requests(parsed, search.gender_facet(by_gender)).collect()
    women = sum(int(h[1:]) % 2 for h in hits)
    assert sorted((r.request_id, r.gender, r.hits) for r in found) == [(i, "F", women) for i in range(1, 41)]


def test_every_request_gets_its_own_page(case):
    parsed, lines, hits = case
    matched = search.match_wordings(parsed, search.wordings(lines))
    page = search.search_page(parsed, search.page_lines(parsed, matched, lines), spread=3).collect()
    want = [(i, p, hits[p - 1]) for i in range(1, 41) for p in range(7 * i - 6, 7 * i + 1) if p <= len(hits)]
    assert sorted((r.request_id, r.position, r.order_detail_id) for r in page) == want
