"""Hand-made rows that pin boundaries: masking, ages, shares, windows, joins, paging.

Every post, change entry, order, user and event below is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopstream.functions import columns as C
from shopstream.operators import activity, alerts, cdc, logs, sales, search

UTC = dt.timezone.utc


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def test_mask_phone(spark):
    # Made-up phone numbers.
    df = spark.createDataFrame([("13800001234",), ("+8613800001234",), ("12",), ("",), (None,)], "s string")
    got = [r.m for r in df.select(C.mask_phone(F.col("s")).alias("m")).collect()]
    assert got == ["138****1234", "+86****0001234", "12****", "****", None]


def test_age_runs_ahead_of_calendar(spark):
    df = spark.createDataFrame([("2004-01-07",), ("2004-01-08",), ("1994-01-09",), ("1994-01-10",)], "b string")
    got = [r.a for r in df.select(C.age_in_365_day_years(F.to_date("b"), F.lit(dt.date(2024, 1, 2))).alias("a")).collect()]
    assert got == [20, 19, 30, 29]


def test_percent_half_up(spark):
    df = spark.createDataFrame([(23, 80), (1, 16), (15, 16), (0, 0)], "n int, t int")
    got = [r.p for r in df.select(C.percent_half_up(F.col("n"), F.col("t")).alias("p")).collect()]
    assert got == [28.8, 6.3, 93.8, 0.0]


def test_strict_parsers(spark):
    # Made-up times, amounts and counts in valid and broken forms.
    df = spark.createDataFrame([("2024-03-01 01:02:03", "12.50", "3"), ("2024-3-1 01:02:03", "1,234.50", "3.0"),
                                ("2024-02-30 01:02:03", "N/A", "-1"), ("2024-03-01T01:02:03", "", "")],
                               "t string, m string, n string")
    got = df.select(C.strict_wall_time(F.col("t")).alias("t"), C.plain_money(F.col("m")).alias("m"),
                    C.plain_int(F.col("n")).alias("n")).collect()
    assert got[0].t == dt.datetime(2024, 3, 1, 1, 2, 3) and str(got[0].m) == "12.50" and got[0].n == 3
    assert all(r.t is None and r.m is None and r.n is None for r in got[1:])


def _posts(spark, bodies, start="2024-03-01T10:00:00"):
    base = ts(start)
    rows = [(i + 1, base + dt.timedelta(seconds=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "post_id long, received_at timestamp, body string")


def test_log_routing_and_rejects(spark):
    # Made-up log posts, including deliberately broken ones.
    bodies = ['{"type":"startup","mid":"a"}', '{"type":"event","mid":"a"}', '{"type":"Startup","mid":"a"}',
              '{"mid":"a"}', '{"type":"startup","mid":"a"', '[{"mid":"a"}]', '{"type":"event","mid":12}',
              '{"type":"event","mid":"  "}', '{"type":"event","mid":null}', '  {"type":"startup","mid":" b "}\n',
              '{"type":"event","mid":"a"} junk']
    posts = _posts(spark, bodies)
    d = logs.decode_posts(posts)
    routes = [r.route for r in d.select(logs.route_of(d).alias("route"), "post_id").orderBy("post_id").collect()]
    assert routes == ["startup", "event", "event", "event", "rejected", "rejected", "event", "event",
                      "event", "startup", "rejected"]
    rejects = {r.post_id: r.reason for r in logs.log_rejects(posts).collect()}
    assert rejects == {5: "bad_json", 6: "bad_json", 7: "no_mid", 8: "no_mid", 9: "no_mid", 11: "bad_json"}
    starts = {r.post_id: r.mid for r in logs.parse_startups(posts).collect()}
    assert starts == {1: "a", 10: "b"}


def test_log_stamp_replaces_client_time(spark):
    posts = spark.createDataFrame([(1, dt.datetime.fromtimestamp(0.005, UTC), '{"ts":1,"pgid":7}')],
                                  "post_id long, received_at timestamp, body string")
    import json
    assert json.loads(logs.routed_logs(posts).collect()[0].value) == {"pgid": 7, "ts": 5}


def test_first_visit_per_day_not_per_device(spark):
    # Made-up startup posts of one device around midnight.
    rows = [(1, "d", ts("2024-03-01T09:30:00")), (2, "d", ts("2024-03-01T08:15:00")),
            (3, "d", ts("2024-03-02T00:00:00"))]
    bodies = [(pid, t, '{"type":"startup","mid":"%s"}' % m) for pid, m, t in rows]
    posts = spark.createDataFrame(bodies, "post_id long, received_at timestamp, body string")
    fv = activity.device_first_visits(logs.parse_startups(posts)).orderBy("log_date").collect()
    assert [(r.log_date.isoformat(), r.log_hour) for r in fv] == [("2024-03-01", "08"), ("2024-03-02", "00")]


def _events(spark, rows):
    """rows: (post_id, mid, uid, evid, time text)"""
    data = [(pid, mid, uid, evid, "1", int(ts(t).timestamp() * 1000)) for pid, mid, uid, evid, t in rows]
    return spark.createDataFrame(data, "post_id long, mid string, uid string, evid string, itemid string, ts long")


def test_sliding_alerts_and_throttle(spark):
    # Made-up coupon claims by three accounts on one device.
    ev = _events(spark, [(1, "m", "a", "coupon", "2024-03-01T10:00:01"),
                         (2, "m", "b", "coupon", "2024-03-01T10:00:22"),
                         (3, "m", "c", "coupon", "2024-03-01T10:00:43")])
    windows = alerts.coupon_alerts(alerts.device_activity(ev)).collect()
    assert len(windows) == 26
    ends = sorted(r.window_end for r in windows)
    assert (ends[0], ends[-1]) == (dt.datetime(2024, 3, 1, 10, 0, 50), dt.datetime(2024, 3, 1, 10, 5, 0))
    assert len(alerts.alert_throttle(alerts.coupon_alerts(alerts.device_activity(ev))).collect()) == 5
    assert alerts.coupon_alerts(alerts.device_activity(ev, 5, 5)).count() == 0


@pytest.mark.parametrize("rows", [
    [("a", "coupon"), ("b", "coupon"), ("a", "coupon")],
    [("a", "coupon"), ("b", "coupon"), (None, "coupon")],
    [("a", "coupon"), ("b", "coupon"), ("c", "addCart")],
    [("a", "coupon"), ("b", "coupon"), ("c", "coupon"), ("d", "clickItem")],
])
def test_no_alert_cases(spark, rows):
    ev = _events(spark, [(i, "m", uid, evid, f"2024-03-01T10:00:0{i}") for i, (uid, evid) in enumerate(rows, 1)])
    assert alerts.coupon_alerts(alerts.device_activity(ev)).count() == 0


def _orders_lines(spark, order_time, line_times):
    o = spark.createDataFrame([("o1", "1001", ts(order_time), "u1", ts(order_time).date(), ts(order_time))],
                              "id string, order_status string, create_time timestamp, user_id string, "
                              "create_date date, arrived_at timestamp")
    l_ = spark.createDataFrame([(f"l{i}", "o1", "s", "n", None, ts(t)) for i, t in enumerate(line_times)],
                               "id string, order_id string, sku_id string, sku_name string, "
                               "order_price decimal(18,2), arrived_at timestamp")
    return o, l_


def test_interval_join_bounds(spark):
    # A made-up order and lines arriving around it.
    o, l_ = _orders_lines(spark, "2024-03-01T10:00:00", ["2024-03-01T09:50:00", "2024-03-01T10:00:01",
                                                         "2024-03-01T10:10:00", "2024-03-01T10:10:01",
                                                         "2024-03-01T09:49:59"])
    got = sorted(r.order_detail_id for r in sales.order_line_interval_join(o, l_).collect())
    assert got == ["l0", "l1", "l2"]
    misses = {r.order_detail_id: r.gap_ms for r in
              sales.sale_join_misses(sales.order_line_join(o, l_)).collect()}
    assert misses == {"l3": 601000, "l4": -601000}


def test_asof_enrichment(spark):
    # A made-up user changed once, and sales before, between and at the changes.
    users = spark.createDataFrame([(1, 0, "u1", "x", "1", None, "M", "INSERT", ts("2024-03-01T09:00:00")),
                                   (2, 0, "u1", "x", "2", None, "M", "UPDATE", ts("2024-03-01T11:00:00"))],
                                  "seq long, image_no int, id string, login_name string, user_level string, "
                                  "birthday date, gender string, op string, changed_at timestamp")
    got = {}
    for t in ["2024-03-01T08:00:00", "2024-03-01T10:00:00", "2024-03-01T11:00:00"]:
        o, l_ = _orders_lines(spark, t, [t])
        r = sales.user_enrich_asof(sales.order_line_interval_join(o, l_), sales.user_versions(users)).collect()[0]
        got[t[11:16]] = r.user_level
    assert got == {"08:00": None, "10:00": "1", "11:00": "2"}


def test_last_image_pair_wins_and_deletes_dropped(spark):
    # Made-up change entries: a marker, a redelivered user insert, a delete and an order update.
    img = lambda *pairs: [{"name": n, "value": v} for n, v in pairs]
    entries = spark.createDataFrame([
        (1, ts("2024-03-01T10:00:00"), "TRANSACTIONBEGIN", None, None, None),
        (2, ts("2024-03-01T10:00:01"), "ROWDATA", "user_info", "INSERT",
         [img(("id", "7"), ("gender", "M"), ("gender", "F")), []]),
        (2, ts("2024-03-01T10:00:01"), "ROWDATA", "user_info", "INSERT",
         [img(("id", "7"), ("gender", "M"), ("gender", "F")), []]),
        (3, ts("2024-03-01T10:00:02"), "ROWDATA", "user_info", "DELETE", [[]]),
        (4, ts("2024-03-01T10:00:03"), "ROWDATA", "order_info", "UPDATE", [img(("id", "9"))]),
    ], "seq long, arrived_at timestamp, entry_type string, table_name string, op string, "
       "row_images array<array<struct<name:string,value:string>>>")
    users = cdc.parse_users(entries).collect()
    assert [(u.seq, u.id, u.gender) for u in users] == [(2, "7", "F")]
    assert cdc.cdc_ingest(entries).count() == 1


def test_search_paging(spark):
    # Made-up search requests and hits.
    parsed = spark.createDataFrame([(1, dt.date(2024, 3, 1), ["x"], p, 2, True) for p in [1]] +
                                   [(2, dt.date(2024, 3, 1), ["x"], 3, 2, True),
                                    (3, dt.date(2024, 3, 1), ["x"], 4, 2, True),
                                    (4, dt.date(2024, 3, 1), ["x"], 0, 2, True)],
                                   "request_id long, day date, terms array<string>, startpage int, "
                                   "page_size int, valid boolean")
    hits = spark.createDataFrame([(rid, f"d{i}", None, None) for rid in [1, 2, 3, 4] for i in range(5)],
                                 "request_id long, order_detail_id string, user_gender string, user_age int")
    got = {}
    for r in search.search_page(parsed, hits, spread=3).collect():
        got.setdefault(r.request_id, []).append((r.position, r.order_detail_id))
    assert {k: sorted(v) for k, v in got.items()} == {1: [(1, "d0"), (2, "d1")], 2: [(5, "d4")]}


def test_late_posts_across_blocks(spark):
    # Made-up receive times, some behind earlier posts.
    times = ["2024-03-01T10:00:00", "2024-03-01T10:30:00", "2024-03-01T10:05:00", "2024-03-01T10:25:00",
             "2024-03-01T10:30:00", "2024-03-01T10:19:59"]
    posts = spark.createDataFrame([(i + 1, ts(t), "x") for i, t in enumerate(times)],
                                  "post_id long, received_at timestamp, body string")
    for block in [1, 2, 4, 1 << 20]:
        got = {r.post_id: r.lateness_ms for r in activity.late_posts(posts, block_size=block).collect()}
        assert got == {3: 25 * 60000, 6: 10 * 60000 + 1000}


def test_unseen_devices_anti_join(spark):
    d = dt.date(2024, 3, 1)
    firsts = spark.createDataFrame([(d, "a"), (d, "b"), (dt.date(2024, 3, 2), "a")], "log_date date, mid string")
    seen = spark.createDataFrame([(d, "a")], "log_date date, mid string")
    got = sorted((r.log_date.day, r.mid) for r in activity.unseen_devices(firsts, seen).collect())
    assert got == [(1, "b"), (2, "a")]


def test_serving_day_read_prunes_partitions(spark, tmp_path):
    from shopstream.sources import serving
    rows = [(dt.date(2024, 3, d), f"m{d}") for d in (1, 2, 3)]
    spark.createDataFrame(rows, "log_date date, mid string").write.partitionBy("log_date").parquet(str(tmp_path / "t"))
    df = serving.read_day(spark, str(tmp_path / "t"), "log_date", "2024-03-02")
    assert [r.mid for r in df.collect()] == ["m2"]
    assert "PartitionFilters: [isnotnull(log_date" in df._jdf.queryExecution().executedPlan().toString()
    both = serving.read_days(spark, str(tmp_path / "t"), "log_date", dt.date(2024, 3, 1), dt.date(2024, 3, 2))
    assert sorted(r.mid for r in both.collect()) == ["m1", "m2"]


def test_alerting_windows_equal_filtered_activity(spark, sf01):
    from shopstream.plans import alerts as alert_plans
    from compare import normalized_rows
    ev = logs.parse_events(__import__("shopstream.sources.tables", fromlist=["x"]).app_logs(spark, sf01))
    for size, slide in [(300, 10), (5, 5), (60, 20)]:
        want = alerts.coupon_alerts(alerts.device_activity(ev, size, slide))
        got = alerts.alerting_windows(ev, size, slide)
        cols = want.columns
        assert normalized_rows([r.asDict(recursive=True) for r in got.collect()], cols) == \
            normalized_rows([r.asDict(recursive=True) for r in want.collect()], cols)


def test_breakdowns_sum_to_daily_totals(spark, sf01):
    from shopstream.plans import dashboard
    dau = {r.log_date: r.dau for r in dashboard.dau_total(spark, sf01).collect()}
    by_channel = {}
    for r in dashboard.dau_by_channel(spark, sf01).collect():
        by_channel[r.log_date] = by_channel.get(r.log_date, 0) + r.devices
    assert by_channel == dau
    totals = {r.create_date: (r.orders, r.amount) for r in dashboard.order_amount_total(spark, sf01).collect()}
    mix = {}
    for r in dashboard.order_status_mix(spark, sf01).collect():
        n, a = mix.get(r.create_date, (0, 0))
        mix[r.create_date] = (n + r.orders, a + (r.amount or 0))
    assert {d: v[0] for d, v in mix.items()} == {d: v[0] for d, v in totals.items()}
    assert all(mix[d][1] == (totals[d][1] or 0) for d in totals)


def test_late_posts_random_against_scan(spark):
    import random
    rng = random.Random(7)
    # Made-up receive times with bursts of posts landing up to an hour late.
    base = ts("2024-03-01T00:00:00")
    times = [base + dt.timedelta(seconds=i * 30 - (rng.random() < 0.2) * rng.randint(0, 3600))
             for i in range(300)]
    posts = spark.createDataFrame([(i + 1, t, "x") for i, t in enumerate(times)],
                                  "post_id long, received_at timestamp, body string")
    want, high = {}, None
    for i, t in enumerate(times):
        if high is not None and (high - t).total_seconds() * 1000 > 600_000:
            want[i + 1] = int((high - t).total_seconds() * 1000)
        high = t if high is None else max(high, t)
    for block in [1, 7, 64, 1 << 20]:
        got = {r.post_id: r.lateness_ms for r in activity.late_posts(posts, block_size=block).collect()}
        assert got == want, block
