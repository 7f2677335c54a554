"""Queries without expected-result SQL, checked against plain-Python versions over the same rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

import brute
from shopstream.operators import tokens as tok
from shopstream.plans import alerts, dashboard, ingest, sales, search
from shopstream.sources import tables


@pytest.fixture(scope="module")
def search_case(spark, sf01):
    words = brute.dictionary(r.word for r in tables.dict_words(spark, sf01).collect())
    index = [r.asDict(recursive=True) for r in sales.sale_detail_index(spark, sf01).collect()]
    requests = [r.asDict() for r in tables.search_requests(spark, sf01).collect()]
    return words, index, requests, brute.search(requests, index, words)


def test_sku_tokens_match_plain_scan(spark, sf01):
    words = brute.dictionary(r.word for r in tables.dict_words(spark, sf01).collect())
    got = {r.sku_name: r.tokens for r in sales.sku_tokens(spark, sf01).collect()}
    names = {r.sku_name for r in ingest.parse_order_lines(spark, sf01).collect() if r.sku_name}
    assert set(got) == names
    for name in names:
        assert got[name] == brute.tokens(name, words), name


def test_tokenizer_rules(spark):
    # Made-up product names covering dictionary words, Han characters and Latin runs.
    words = spark.createDataFrame([(1, " 手机", None), (2, "笔记本", None), (3, "笔记", None),
                                   (4, "red", None), (5, "2024款", None)],
                                  "word_id long, word string, added_at timestamp")
    texts = spark.createDataFrame([("小米Play 手机 64GB",), ("笔记本笔记",), ("RED-redwood",),
                                   ("2024款",), ("",)], "t string")
    got = {r.t: r.tokens for r in tok.tokenize(texts, "t", tok.dictionary_words(words)).collect()}
    assert got["小米Play 手机 64GB"] == ["小", "米", "play", "手机", "64gb"]
    assert got["笔记本笔记"] == ["笔记本", "笔记"]
    assert got["RED-redwood"] == ["red", "redwood"]
    assert got["2024款"] == ["2024", "款"]
    assert got[""] == []


def test_keyword_match_and_total(spark, sf01, search_case):
    _, _, requests, expected = search_case
    got = Counter((r.request_id, r.order_detail_id) for r in search.keyword_match(spark, sf01).collect())
    want = Counter((rid, oid) for rid, e in expected.items() for oid in e["ids"])
    assert got == want
    totals = {r.request_id: r.total for r in search.search_total(spark, sf01).collect()}
    assert totals == {rid: len(e["ids"]) for rid, e in expected.items()}


def test_facets(spark, sf01, search_case):
    _, _, _, expected = search_case
    genders = {(r.request_id, r.rank): (r.gender, r.hits) for r in search.gender_facet(spark, sf01).collect()}
    ages = {(r.request_id, r.rank): (r.user_age, r.hits) for r in search.age_facet(spark, sf01).collect()}
    want_g, want_a = {}, {}
    for rid, e in expected.items():
        g = Counter(h["user_gender"] for h in e["hits"] if h["user_gender"] is not None)
        for rank, (k, n) in enumerate(sorted(g.items(), key=lambda kv: (-kv[1], kv[0]))[:2], 1):
            want_g[(rid, rank)] = (k, n)
        a = Counter(h["user_age"] for h in e["hits"] if h["user_age"] is not None)
        for rank, (k, n) in enumerate(sorted(a.items(), key=lambda kv: (-kv[1], kv[0]))[:120], 1):
            want_a[(rid, rank)] = (k, n)
    assert genders == want_g
    assert ages == want_a


def test_shares_page_and_response(spark, sf01, search_case):
    _, _, requests, expected = search_case
    g = {(r.request_id, r.gender): r.pct for r in search.gender_share(spark, sf01).collect()}
    b = {(r.request_id, r.band): r.pct for r in search.age_band_share(spark, sf01).collect()}
    page = {(r.request_id, r.position): r.order_detail_id for r in search.search_page(spark, sf01).collect()}
    resp = {r.request_id: r for r in search.sale_search(spark, sf01).collect()}
    assert len(resp) == len(requests)
    for r in requests:
        rid, e = r["request_id"], expected[r["request_id"]]
        total = len(e["hits"])
        m = brute.pct(sum(1 for h in e["hits"] if h["user_gender"] == "M"), total)
        f = brute.pct(sum(1 for h in e["hits"] if h["user_gender"] == "F"), total)
        ages = [h["user_age"] for h in e["hits"]]
        bands = [brute.pct(sum(1 for a in ages if a is not None and a < 20), total),
                 brute.pct(sum(1 for a in ages if a is not None and 20 <= a <= 29), total),
                 brute.pct(sum(1 for a in ages if a is not None and a >= 30), total)]
        assert (g[(rid, "M")], g[(rid, "F")]) == (m, f)
        assert [b[(rid, "under_20")], b[(rid, "20_to_29")], b[(rid, "30_and_over")]] == bands
        first = ((r["startpage"] or 1) - 1) * (r["page_size"] or 0)
        want_page = {(rid, first + i + 1): oid for i, oid in enumerate(e["page"])}
        assert {k: v for k, v in page.items() if k[0] == rid} == want_page
        got = resp[rid]
        assert (got.total, got.male_pct, got.female_pct) == (total, m, f)
        assert [got.under_20_pct, got.from_20_to_29_pct, got.from_30_pct] == bands
        assert got.detail == e["page"]


def test_search_rank(spark, sf01, search_case):
    _, _, _, expected = search_case
    got = {(r.request_id, r.order_detail_id): r.score for r in search.search_rank(spark, sf01).collect()}
    want = {(rid, oid): s for rid, e in expected.items() for oid, s in e["scores"].items()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9)


def test_abuse_rings_match_union_find(spark, sf01):
    ev = ingest.parse_events(spark, sf01).where("evid = 'coupon' and uid is not null").collect()
    want = brute.components([("device:" + r.mid, "account:" + r.uid) for r in ev])
    got = {f"{r.node_type}:{r.node_id}": (r.component, r.size)
           for r in alerts.abuse_ring_components(spark, sf01).collect()}
    assert got == want


def test_dau_approx_within_five_percent(spark, sf01):
    exact = {r.log_date: r.dau for r in dashboard.dau_total(spark, sf01).collect()}
    approx = {r.log_date: r.dau_estimate for r in dashboard.dau_approx(spark, sf01).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, day


def test_forecast_matches_trailing_mean(spark, sf01):
    hourly = {(r.create_date, r.create_hour): (float(r.amount) if r.amount is not None else None)
              for r in dashboard.order_amount_by_hour(spark, sf01).collect()}
    want = brute.forecast(hourly)
    got = {(r.forecast_date, r.hour): (r.forecast_amount, r.days_observed)
           for r in dashboard.order_amount_forecast(spark, sf01).collect()}
    assert set(got) == set(want)
    for k, (amount, days) in want.items():
        assert got[k][0] == pytest.approx(amount, rel=1e-9, abs=1e-9)
        assert got[k][1] == days


def test_log_ingest_values_are_stamped_bodies(spark, sf01):
    posts = {r.post_id: r for r in tables.app_logs(spark, sf01).collect()}
    routed = ingest.log_routes(spark, sf01).collect()
    rejected = {r.post_id for r in ingest.log_rejects(spark, sf01).where("reason = 'bad_json'").collect()}
    assert {r.post_id for r in routed} | rejected == set(posts)
    for r in routed:
        body = json.loads(posts[r.post_id].body)
        body["ts"] = int(posts[r.post_id].received_at.timestamp() * 1000 + 0.5)
        assert json.loads(r.value) == body
        assert r.topic == ("startup" if body.get("type") == "startup" else "event")


def test_cdc_ingest_values(spark, sf01):
    got = {(r.seq, r.image_no): (r.topic, json.loads(r.value)) for r in ingest.cdc_messages(spark, sf01).collect()}
    routes = {("order_info", "INSERT"): "order", ("order_detail", "INSERT"): "order_detail",
              ("user_info", "INSERT"): "user", ("user_info", "UPDATE"): "user"}
    want = {}
    for e in tables.binlog_entries(spark, sf01).collect():
        topic = routes.get((e.table_name, e.op))
        if e.entry_type != "ROWDATA" or topic is None:
            continue
        for i, image in enumerate(e.row_images or []):
            if image:
                want[(e.seq, i)] = (topic, {p.name: p.value for p in image if p.name is not None})
    assert got == want


def test_realtime_hour_response_maps(spark, sf01):
    rows = {(r.metric, r.report_date, r.hour): (r.today, r.yesterday)
            for r in dashboard.hourly_vs_yesterday(spark, sf01).collect()}
    maps = {(r.metric, r.report_date): r for r in dashboard.realtime_hour_response(spark, sf01).collect()}
    assert set(maps) == {k[:2] for k in rows}
    for (metric, day), r in maps.items():
        for hour, value in r.today.items():
            assert rows[(metric, day, hour)][0] == pytest.approx(value)
        assert sum(r.today.values()) == pytest.approx(
            sum(v[0] for k, v in rows.items() if k[:2] == (metric, day)))
        before = maps.get((metric, day - dt.timedelta(days=1)))
        assert r.yesterday == (before.today if before is not None else {})
