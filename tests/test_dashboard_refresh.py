"""The dashboard's refresh from stored tables against the reports over all days."""

from __future__ import annotations

from shopstream.plans import dashboard
from shopstream.sources import tables


def test_refresh_equals_the_full_reports_of_the_latest_day(spark, sf001):
    got = {r.id: r for r in dashboard.dashboard_refresh(spark, sf001).collect()}
    day = max(r.log_date for r in dashboard.dau_total(spark, sf001).collect())
    totals = {r.id: r.value for r in dashboard.realtime_totals(spark, sf001).collect() if r.report_date == day}
    assert {r.report_date for r in got.values()} == {day}
    assert {i: r.value for i, r in got.items()} == totals and len(totals) == 3
    hours = {r.metric: r for r in dashboard.realtime_hour_response(spark, sf001).collect() if r.report_date == day}
    for metric in ("dau", "order_amount"):
        assert (got[metric].today, got[metric].yesterday) == (hours[metric].today, hours[metric].yesterday)
    assert sum(got["dau"].today.values()) == got["dau"].value
    assert got["new_mid"].today is None and got["new_mid"].yesterday is None


def test_refresh_reads_two_days_of_the_stored_tables(spark, sf001):
    plan = dashboard.dashboard_refresh(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(log_date") >= 1
    assert plan.count("PartitionFilters: [isnotnull(create_date") >= 1


def test_refresh_without_posts_has_no_rows(spark, tmp_path):
    for name in ("app_logs", "binlog_entries"):
        spark.createDataFrame([], tables.SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert dashboard.dashboard_refresh(spark, str(tmp_path)).collect() == []
