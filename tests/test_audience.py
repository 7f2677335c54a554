"""Active devices by period: sketches against exact counts, in batch and in a stream."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from shopstream.operators import audience
from shopstream.plans import dashboard, ingest
from shopstream.sources import tables
from shopstream.streaming import jobs

ONCE = {"availableNow": True}


def exact(rows):
    """{(day, days): distinct devices} of (day, device) rows, by plain sets."""
    by_day = {}
    for day, mid in rows:
        by_day.setdefault(day, set()).add(mid)
    return {(day, n): len(set().union(*(by_day.get(day - dt.timedelta(days=i), set()) for i in range(n))) - {None})
            for day in by_day for n in audience.PERIODS}


def estimates(df):
    return {(r.log_date, r.days): r.devices for r in df.collect()}


def assert_close(got, want, error=0.03):
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= error * want[k] for k in want), [(k, got[k], want[k]) for k in want][:5]


def test_periods_equal_exact_counts(spark, sf01):
    launches = ingest.parse_startups(spark, sf01).select("log_date", "mid").distinct().collect()
    assert_close(estimates(dashboard.active_devices_by_period(spark, sf01)), exact(launches))


def test_gaps_repeats_and_null_devices(spark):
    first, later = dt.date(2024, 2, 27), dt.date(2024, 3, 4)
    rows = [(first, "00", "a"), (first, "00", "a"), (first, "23", "a"), (first, "23", None),
            (later, "01", "b"), (later + dt.timedelta(days=1), "01", None)]
    startups = spark.createDataFrame(rows, "log_date date, log_hour string, mid string")
    got = estimates(audience.active_devices(audience.hourly_sketches(startups)))
    assert got == exact([(day, mid) for day, _, mid in rows])
    assert got[(later, 7)] == 2 and got[(later + dt.timedelta(days=1), 7)] == 1
    assert audience.active_devices(audience.hourly_sketches(startups.limit(0))).collect() == []


def test_many_devices_stay_within_the_error(spark):
    day = "date_add(date'2024-01-01', cast(id % 9 as int))"
    startups = spark.range(300_000).selectExpr(f"{day} as log_date", "'05' as log_hour", "cast(id as string) as mid")
    got = estimates(audience.active_devices(audience.hourly_sketches(startups)))
    assert got[(dt.date(2024, 1, 9), 7)] == pytest.approx(300_000 * 7 / 9, rel=0.03)
    assert got[(dt.date(2024, 1, 9), 28)] == pytest.approx(300_000, rel=0.03)


def test_stream_adds_batches_and_repeated_posts_change_nothing(spark, sf001):
    work = tempfile.mkdtemp(prefix="shopstream-audience-test-")
    os.makedirs(f"{work}/in")
    posts = pq.read_table(f"{sf001}/app_logs.parquet").sort_by("post_id")
    half = posts.num_rows // 2
    pq.write_table(posts.slice(0, half), f"{work}/in/app_logs_0.parquet")
    pq.write_table(posts.slice(half), f"{work}/in/app_logs_1.parquet")
    want = exact(ingest.parse_startups(spark, sf001).select("log_date", "mid").distinct().collect())
    for checkpoint in ("first", "second"):  # the second run reads all posts again
        stream = tables.stream_table(spark, f"{work}/in", "app_logs", max_files_per_trigger=1)
        query = jobs.start_audience(stream, f"{work}/out", f"{work}/{checkpoint}", ONCE)
        query.awaitTermination()
        assert query.exception() is None
        assert_close(estimates(audience.active_devices(spark.read.parquet(f"{work}/out/device_sketches"))), want)
