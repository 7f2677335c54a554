"""Streams over tables stored as folders, parsing edges, replays and new reports. All posts are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import normalized_rows
from shopstream.functions import columns as C
from shopstream.operators import activity, alerts, cdc, logs, reports
from shopstream.plans import dashboard, ingest, sales, streams
from shopstream.session import use_utc
from shopstream.sources import tables
from shopstream.streaming import jobs

T0 = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def folders(spark, sf001, tmp_path_factory):
    """The raw tables as folders of three part files each."""
    out = str(tmp_path_factory.mktemp("folders"))
    for name in ("app_logs", "binlog_entries", "dict_words"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


def rows(df):
    return normalized_rows([r.asDict(recursive=True) for r in df.collect()], df.columns)


@pytest.mark.parametrize(("stream", "batch"), [
    (streams.log_ingest, ingest.log_routes), (streams.cdc_ingest, ingest.cdc_messages),
    (streams.dau_stream, dashboard.device_first_visits), (streams.order_stream, ingest.parse_orders),
    (streams.user_dimension_stream, sales.user_latest), (streams.sale_detail_stream, sales.sale_detail_index)])
def test_streams_read_folder_tables(spark, folders, stream, batch):
    want = rows(batch(spark, folders))
    assert want and rows(stream(spark, folders)) == want


def test_streams_over_empty_tables_return_no_rows(spark, tmp_path):
    for name in ("app_logs", "binlog_entries", "dict_words"):
        spark.createDataFrame([], tables.SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    for stream in (streams.log_ingest, streams.dau_stream, streams.order_stream, streams.sale_detail_stream):
        assert stream(spark, str(tmp_path)).count() == 0


def posts(spark, *bodies):
    return use_utc(spark).createDataFrame([(i, T0, b) for i, b in enumerate(bodies)], tables.APP_LOGS_SCHEMA)


def test_a_body_is_one_object(spark):
    good = ['{"mid":"a"}', ' {"mid":"a"}\n', '{"mid":"b","mid":"a"}', '{"mid":"a","x":["end"]}']
    bad = ['{"mid":"a"}{"mid":"b"}', '{"mid":"a"} junk}', '{"mid":"a"},{"mid":"b"}', '["a"]', '"a"', "", "{", '{"mid":"a"},"end"]']
    got = {r.post_id for r in logs.parse_events(posts(spark, *good, *bad)).collect()}
    assert got == set(range(len(good)))


def test_ids_keep_their_written_form(spark):
    row = logs.parse_events(posts(spark, '{"mid":"a","pgid":12.0,"npgid":"1.10","itemid":7}')).first()
    assert (row.pgid, row.npgid, row.itemid) == ("12.0", "1.10", "7")


def test_final_line_breaks_are_not_plain_numbers(spark):
    df = spark.createDataFrame([("12.50\n", "3\n"), ("12.50", "3")], "money string, n string")
    got = df.select(C.plain_money(df.money).alias("money"), C.plain_int(df.n).alias("n")).collect()
    assert [(r.money is None, r.n) for r in got] == [(True, None), (False, 3)]


def test_image_counts_do_not_depend_on_ansi_mode(spark, sf001):
    want = rows(ingest.cdc_route_counts(spark, sf001))
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert rows(ingest.cdc_route_counts(spark, sf001)) == want
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_orders_are_parsed_with_one_shuffle(spark, sf001):
    plan = cdc.parse_orders(tables.binlog_entries(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_forecast_of_early_days_divides_by_the_days_there_were(spark):
    days = spark.createDataFrame([(dt.date(2024, 3, 1), "10", 100.0), (dt.date(2024, 3, 3), "10", 50.0)],
                                 "create_date date, create_hour string, amount double")
    got = {r.forecast_date.day: r.forecast_amount for r in reports.order_amount_forecast(days).where("hour = '10'").collect()}
    assert got == {2: 100.0, 4: 50.0}


def test_replayed_batch_keeps_its_counts(spark, folders, tmp_path):
    for checkpoint in ("first", "again"):  # a new checkpoint sends the same batch number once more
        streams.run_to_end(jobs.start_dau(tables.stream_table(spark, folders, "app_logs"), f"{tmp_path}/dau",
                                          f"{tmp_path}/{checkpoint}", streams.ONCE))
    counts = spark.read.parquet(f"{tmp_path}/dau/batch_counts")
    assert counts.where("new_devices != devices").count() == 0


def test_backfill_overwrites_whole_days(spark, tmp_path):
    def index(*rows):
        return spark.createDataFrame([(i, dt.date(2024, 3, day)) for i, day in rows], "id long, dt date")
    sales.rebuild_index(index((1, 1), (2, 1), (3, 2)), f"{tmp_path}/index")
    assert rows(sales.rebuild_index(index((4, 1)), f"{tmp_path}/index")) == rows(index((4, 1), (3, 2)))


def test_retention_by_hand(spark):
    launches = spark.createDataFrame(
        [(m, dt.date(2024, 3, d)) for m, d in [("a", 1), ("a", 2), ("a", 2), ("b", 1), ("b", 8), ("c", 2), ("c", 9)]],
        "mid string, log_date date")
    got = {(r.cohort_date.day, r.days_later): (r.new_devices, r.returned, r.share) for r in activity.device_retention(launches).collect()}
    assert got == {(1, 1): (2, 1, 0.5), (1, 7): (2, 1, 0.5), (1, 14): (2, None, None),
                   (2, 1): (1, 0, 0.0), (2, 7): (1, 1, 1.0), (2, 14): (1, None, None)}


def test_alert_accounts_by_hand(spark):
    found = spark.createDataFrame([("m1", ["a", "b"]), ("m1", ["a"]), ("m2", ["a", "B"])], "mid string, uids array<string>")
    got = {r.uid: (r.devices, r.alerts) for r in alerts.coupon_alert_accounts(found).collect()}
    assert got == {"a": (2, 3), "b": (1, 1), "B": (1, 1)}
