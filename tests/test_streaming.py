"""Streaming jobs: any micro-batch split and a restart give the batch answer; replays change nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import normalized_rows
from shopstream.operators import activity, alerts, cdc, logs, sales
from shopstream.plans import dashboard, ingest
from shopstream.plans import sales as sale_plans
from shopstream.sources import tables
from shopstream.streaming import jobs
from shopstream.streaming.sinks import KeyedTable, write_batch_output

ONCE = {"availableNow": True}


def _split(source_dir, name, order_col, parts, dest):
    """Copy a table into ``parts`` files in ``order_col`` order, as a producer would land them."""
    table = pq.read_table(f"{source_dir}/{name}.parquet").sort_by(order_col)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = f"{dest}/{name}_{i:03d}.parquet"
        paths.append((path, chunk))
    return paths


def _land(files):
    for path, chunk in files:
        pq.write_table(chunk, path)


def _same(got, want):
    cols = want.columns
    g = normalized_rows([r.asDict(recursive=True) for r in got.collect()], cols)
    w = normalized_rows([r.asDict(recursive=True) for r in want.collect()], cols)
    assert g == w, (list(w - g)[:3], list(g - w)[:3])


def _run(query):
    query.awaitTermination()
    assert query.exception() is None, query.exception()


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="shopstream-stream-test-")


def test_dau_stream_split_and_restart(spark, sf001, work):
    src = f"{work}/in"
    os.makedirs(src)
    files = _split(sf001, "app_logs", "post_id", 4, src)
    _land(files[:2])
    stream = tables.stream_table(spark, src, "app_logs", max_files_per_trigger=1)
    _run(jobs.start_dau(stream, f"{work}/out", f"{work}/ck", ONCE))
    _land(files[2:])
    _run(jobs.start_dau(stream, f"{work}/out", f"{work}/ck", ONCE))
    got = jobs.active_devices_table(f"{work}/out").read(spark).select(*activity.FIRST_VISIT_COLUMNS)
    _same(got, dashboard.device_first_visits(spark, sf001))
    counts = spark.read.parquet(f"{work}/out/batch_counts")
    assert counts.select(F.countDistinct("batch_id")).first()[0] == 4
    assert counts.where("devices > launches").count() == 0
    new_per_day = {r.log_date: r.n for r in counts.groupBy("log_date").agg(F.sum("new_devices").alias("n")).collect()}
    assert new_per_day == {r.log_date: r.dau for r in dashboard.dau_total(spark, sf001).collect()}


def test_change_streams_split_and_restart(spark, sf001, work):
    src = f"{work}/in"
    os.makedirs(src)
    files = _split(sf001, "binlog_entries", "seq", 3, src)
    _land(files[:1])
    stream = tables.stream_table(spark, src, "binlog_entries", max_files_per_trigger=1)
    out = f"{work}/out"
    for _ in range(2):
        _run(jobs.start_orders(stream, out, f"{work}/ck_orders", ONCE))
        _run(jobs.start_users(stream, out, f"{work}/ck_users", ONCE))
        _run(jobs.start_sale_detail(stream, tables.dict_words(spark, sf001), out, f"{work}/ck_sales", ONCE))
        _land(files[1:])
    _same(jobs.orders_table(out).read(spark).select(*cdc.ORDER_COLUMNS), ingest.parse_orders(spark, sf001))
    _same(jobs.users_table(out).read(spark).select(*sales.USER_LATEST_COLUMNS), sale_plans.user_latest(spark, sf001))
    _same(jobs.read_user_changes(spark, out), ingest.parse_users(spark, sf001))
    _same(jobs.read_sale_detail(spark, out),
          sale_plans.sale_detail_index(spark, sf001))


def test_ingest_jobs_match_batch(spark, sf001, work):
    src = f"{work}/in"
    os.makedirs(src)
    _land(_split(sf001, "app_logs", "post_id", 2, src) + _split(sf001, "binlog_entries", "seq", 2, src))
    _run(jobs.start_log_ingest(tables.stream_table(spark, src, "app_logs", 1), f"{work}/logs",
                               f"{work}/ck1", ONCE))
    _run(jobs.start_cdc_ingest(tables.stream_table(spark, src, "binlog_entries", 1), f"{work}/cdc",
                               f"{work}/ck2", ONCE))
    routed = spark.read.parquet(f"{work}/logs/topics").drop("batch_id")
    _same(routed, ingest.log_routes(spark, sf001))
    archive = spark.read.parquet(f"{work}/logs/archive")
    assert archive.count() == tables.app_logs(spark, sf001).count()
    bad = spark.read.parquet(f"{work}/logs/quarantine")
    assert bad.count() == ingest.log_rejects(spark, sf001).where("reason = 'bad_json'").count()
    _same(spark.read.parquet(f"{work}/cdc/topics").drop("batch_id"), ingest.cdc_messages(spark, sf001))


def test_alert_job_closes_windows_and_matches_batch(spark, sf01, work):
    src = f"{work}/in"
    os.makedirs(src)
    _land(_split(sf01, "app_logs", "post_id", 3, src))
    # A made-up post stamped far in the future; it only moves the watermark past every window.
    end = pa.table({"post_id": pa.array([-1], pa.int64()),
                    "received_at": pa.array([dt.datetime(2999, 1, 1, tzinfo=dt.timezone.utc)],
                                            pa.timestamp("us", tz="UTC")),
                    "body": ['{"type":"event","mid":"end"}']})
    pq.write_table(end, f"{src}/app_logs_999.parquet")
    stream = tables.stream_table(spark, src, "app_logs", max_files_per_trigger=1)
    _run(jobs.start_alerts(stream, f"{work}/out", f"{work}/ck", ONCE))
    got = jobs.alerts_table(f"{work}/out").read(spark).select(*alerts.THROTTLED_COLUMNS)
    want = alerts.alert_throttle(alerts.coupon_alerts(alerts.device_activity(
        logs.parse_events(tables.app_logs(spark, sf01)))))
    _same(got, want)


def test_preview_shows_every_row_of_a_typed_stream(spark, sf001, work):
    src = f"{work}/in"
    os.makedirs(src)
    _land(_split(sf001, "app_logs", "post_id", 2, src))
    query = jobs.start_preview(logs.parse_startups(tables.stream_table(spark, src, "app_logs", 1)), 2, ONCE)
    _run(query)
    assert sum(p.numInputRows for p in query.recentProgress) == tables.app_logs(spark, sf001).count()


def test_a_job_that_starts_over_keeps_what_older_runs_wrote(spark, work):
    # Made-up posts: the second file lands after the first checkpoint was given up.
    src, out = f"{work}/in", f"{work}/out"
    os.makedirs(src)

    def land(name, mid):
        post = pa.table({"post_id": pa.array([ord(mid)], pa.int64()), "body": [f'{{"type":"startup","mid":"{mid}"}}'],
                         "received_at": pa.array([dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)], pa.timestamp("us", tz="UTC"))})
        pq.write_table(post, f"{src}/{name}.parquet")

    land("app_logs_0", "a")
    _run(jobs.start_dau(tables.stream_table(spark, src, "app_logs"), out, f"{work}/ck_old", ONCE))
    _run(jobs.start_log_ingest(tables.stream_table(spark, src, "app_logs"), out, f"{work}/ck_old_logs", ONCE))
    os.makedirs(f"{work}/later")
    src = f"{work}/later"
    land("app_logs_1", "b")
    _run(jobs.start_dau(tables.stream_table(spark, src, "app_logs"), out, f"{work}/ck_new", ONCE))
    _run(jobs.start_log_ingest(tables.stream_table(spark, src, "app_logs"), out, f"{work}/ck_new_logs", ONCE))
    assert {r.mid for r in jobs.active_devices_table(out).read(spark).collect()} == {"a", "b"}
    assert spark.read.parquet(f"{out}/archive").count() == 2


ARRIVALS = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def _entry(seq, minute, table, **fields):
    return (seq, ARRIVALS + dt.timedelta(minutes=minute), "ROWDATA", table, "INSERT", [[*fields.items()]])


def test_sale_detail_follows_images_that_are_captured_again(spark, work):
    # Made-up orders, lines and users: order 1 and line 21 come again too late to pair, order 3 in time.
    order = {"user_id": "u", "create_time": "2024-03-01 11:00:00"}
    batches = [
        [_entry(1, 0, "order_info", id="1", order_status="1001", **order), _entry(2, 1, "order_detail", id="11", order_id="1", sku_name="tea"),
         _entry(3, 1, "order_info", id="2", order_status="1001", **order), _entry(4, 1, "order_detail", id="21", order_id="2")],
        [_entry(5, 2, "user_info", id="u", gender="F", user_level="1"), _entry(6, 3, "order_info", id="3", order_status="1001", **order),
         _entry(7, 3, "order_detail", id="31", order_id="3")],
        [_entry(8, 5, "user_info", id="u", gender="M", user_level="2"), _entry(9, 6, "order_info", id="3", order_status="1002", **order)],
        [_entry(10, 40, "order_info", id="1", order_status="1002", **order), _entry(11, 41, "order_detail", id="21", order_id="2")],
        [_entry(12, 80, "user_info", id="u", gender="F", user_level="3"), _entry(13, 80, "order_detail", id="12", order_id="1")],
        [_entry(14, 81, "order_info", id="4", order_status="1001", **order), _entry(15, 82, "order_detail", id="41", order_id="4")]]
    words = spark.createDataFrame([(1, "tea", ARRIVALS)], tables.DICT_WORDS_SCHEMA)
    words.write.parquet(f"{work}/in/dict_words.parquet")
    for number, rows in enumerate(batches):
        landed = spark.createDataFrame(rows, tables.BINLOG_SCHEMA).coalesce(1)
        landed.write.parquet(f"{work}/in/binlog_entries_{number}.parquet")
        landed.write.mode("append").parquet(f"{work}/all/binlog_entries.parquet")
        _run(jobs.start_sale_detail(tables.stream_table(spark, f"{work}/in", "binlog_entries"), tables.dict_words(spark, f"{work}/in"),
                                    f"{work}/out", f"{work}/ck", ONCE))
        if number == 0:
            words.write.parquet(f"{work}/all/dict_words.parquet")
        got = jobs.read_sale_detail(spark, f"{work}/out")
        _same(got, sale_plans.sale_detail_index(spark, f"{work}/all"))
    assert {(r.order_detail_id, r.order_status, r.user_gender, r.user_level) for r in got.collect()} == {
        ("31", "1002", "M", "2"), ("41", "1001", "F", "3")}


def test_keyed_table_replay_is_a_no_op(spark, work):
    # Made-up keyed rows.
    rows = [("a", 1, dt.date(2024, 3, 1)), ("b", 2, dt.date(2024, 3, 1))]
    schema = "k string, v int, d date"
    table = KeyedTable(f"{work}/t", ["k"], [F.col("v").desc()], "d", relocating=True)
    table.upsert(spark.createDataFrame(rows, schema), "x-0")
    newer = spark.createDataFrame([("a", 5, dt.date(2024, 3, 2)), ("b", 1, dt.date(2024, 3, 1))], schema)
    for _ in range(2):
        table.upsert(newer, "x-1")
        assert sorted((r.k, r.v, r.d.day) for r in table.read(spark).collect()) == [("a", 5, 2), ("b", 2, 1)]
        assert spark.read.parquet(table.path).count() == 4


def test_keyed_table_takes_a_batch_again_after_a_crash(spark, work):
    # Made-up keyed rows; the first attempt stops after a part of the batch.
    schema = "k string, v int, d date"
    table = KeyedTable(f"{work}/t", ["k"], [F.col("v").desc()], "d")
    batch = spark.createDataFrame([("a", 3, dt.date(2024, 3, 1)), ("b", 1, dt.date(2024, 3, 1))], schema)
    write_batch_output(batch.limit(1), table.path, "x-1", ["d"])
    table.upsert(batch, "x-1")
    assert sorted((r.k, r.v) for r in table.read(spark).collect()) == [("a", 3), ("b", 1)]


def test_day_filter_reaches_the_files_of_a_keyed_table(spark, work):
    # Made-up keyed rows.
    table = KeyedTable(f"{work}/t", ["k"], [F.col("v").desc()], "d")
    table.upsert(spark.createDataFrame([("a", 1, dt.date(2024, 3, 1))], "k string, v int, d date"), "x-0")
    day = table.read(spark).where(F.col("d") == dt.date(2024, 3, 1))
    assert "PartitionFilters: [isnotnull(d" in day._jdf.queryExecution().executedPlan().toString()
