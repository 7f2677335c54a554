"""Dashboard queries: active devices, revenue, daily and hourly reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopstream.operators import activity, audience, cdc, logs, reports, revenue
from shopstream.session import checkpointed, fresh_output_dir, use_utc
from shopstream.sources import serving, tables


def _startups(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.parse_startups(tables.app_logs(use_utc(spark), base_dir))


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.parse_orders(tables.binlog_entries(use_utc(spark), base_dir))


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.parse_order_lines(tables.binlog_entries(use_utc(spark), base_dir))


def device_first_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's first launch of each day (the daily active device table)."""
    return activity.device_first_visits(_startups(spark, base_dir))


def dau_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily active devices."""
    return activity.dau_total(_startups(spark, base_dir))


def dau_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active devices by the hour of their first launch."""
    return activity.dau_by_hour(device_first_visits(spark, base_dir))


def dau_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active devices per day by OS and channel of the first launch."""
    return activity.dau_by_channel(device_first_visits(spark, base_dir))


def dedup_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launches against distinct devices per day."""
    return activity.dedup_counts(_startups(spark, base_dir))


def new_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices whose first launch ever falls on each day."""
    return activity.new_devices(_startups(spark, base_dir))


def dau_cumulative(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total of first visits through each hour."""
    return activity.dau_cumulative(dau_by_hour(spark, base_dir))


def hourly_active_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct devices active in each hour (launches and actions)."""
    return activity.hourly_active_devices(logs.parse_visits(tables.app_logs(use_utc(spark), base_dir)))


def dau_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate daily active devices (HyperLogLog++)."""
    return activity.dau_approx(_startups(spark, base_dir))


def active_devices_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """About how many devices were active in the day, week and four weeks up to each day."""
    return audience.active_devices(audience.hourly_sketches(_startups(spark, base_dir)))


def order_amount_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and amount per creation day."""
    return revenue.order_amount_total(_orders(spark, base_dir))


def order_amount_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and amount per creation hour."""
    return revenue.order_amount_by_hour(_orders(spark, base_dir))


def order_status_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and amount per day and status code."""
    return revenue.order_status_mix(_orders(spark, base_dir))


def sales_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and amount per province and day, with the province name."""
    return revenue.sales_by_province(_orders(spark, base_dir),
                                     tables.provinces(spark, base_dir))


def user_sku_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantity, orders and amount per day, user and product."""
    return revenue.user_sku_daily(_orders(spark, base_dir), _lines(spark, base_dir))


def _device_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launches per (day, device), written once for plans that derive several daily metrics."""
    return checkpointed(_startups(spark, base_dir).groupBy("log_date", "mid")
                        .agg(F.count(F.lit(1)).alias("launches")))


def realtime_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard tiles per day: active devices, new devices, order amount."""
    s = _device_days(spark, base_dir)
    return reports.realtime_totals(activity.dau_total(s), activity.new_devices(s),
                                   order_amount_total(spark, base_dir))


def _hourly_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return checkpointed(reports.hourly_metric_rows(dau_by_hour(spark, base_dir),
                                                   order_amount_by_hour(spark, base_dir)))


def hourly_vs_yesterday(spark: SparkSession, base_dir: str) -> DataFrame:
    """24 filled hours per metric and day beside the previous day."""
    return reports.hourly_vs_yesterday(_hourly_rows(spark, base_dir))


def realtime_hour_response(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served hourly payload: sparse hour maps for a day and the day before."""
    return reports.realtime_hour_response(_hourly_rows(spark, base_dir))


def day_over_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent change of dau and order amount against the previous day."""
    return reports.day_over_day(checkpointed(dau_total(spark, base_dir)),
                                checkpointed(order_amount_total(spark, base_dir)))


def daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One history row per day: launches, dau, new devices, orders, amount."""
    s = _device_days(spark, base_dir)
    counts = s.groupBy("log_date").agg(F.sum("launches").alias("launches"))
    return reports.daily_summary(counts, activity.dau_total(s), activity.new_devices(s),
                                 order_amount_total(spark, base_dir))


def order_amount_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next-day hourly order amount from the trailing week's hourly amounts."""
    return reports.order_amount_forecast(order_amount_by_hour(spark, base_dir))


def device_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each day's new devices that launch the app again 1, 7 and 14 days later."""
    later = logs.parse_startups(tables.later_launches(use_utc(spark), base_dir))
    return activity.device_retention(_startups(spark, base_dir).unionByName(later))


def device_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """App sessions per device, ended by half an hour without a post."""
    visits = logs.parse_visits(tables.app_logs(use_utc(spark), base_dir))
    return activity.device_sessions(checkpointed(activity.visit_panes(visits)))


def store_daily_tables(visits: DataFrame, orders: DataFrame, out_dir: str) -> None:
    """Write the tables that dashboard refreshes read: active devices and orders by day, and first days."""
    visits.write.partitionBy("log_date").parquet(f"{out_dir}/active_devices")
    orders.write.partitionBy("create_date").parquet(f"{out_dir}/orders")
    stored = visits.sparkSession.read.schema(visits.schema).parquet(f"{out_dir}/active_devices")
    first_days = stored.groupBy("mid").agg(F.min("log_date").alias("first_date"))
    first_days.repartition("first_date").write.partitionBy("first_date").parquet(f"{out_dir}/first_days")


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the dashboard shows for its latest day, answered from tables stored by day."""
    visits, orders = device_first_visits(spark, base_dir), _orders(spark, base_dir)
    out = fresh_output_dir(spark, "dashboard")
    store_daily_tables(visits, orders, out)
    return refresh_from(spark, out, visits.schema, orders.schema)


def refresh_from(spark: SparkSession, out_dir: str, visit_schema: StructType, order_schema: StructType) -> DataFrame:
    """The refresh for the latest stored day; only its partitions and those of the day before are read."""
    active = f"{out_dir}/active_devices"
    day = spark.read.schema(visit_schema).parquet(active).agg(F.max("log_date")).first()[0]
    last = day or dt.date(1970, 1, 1)
    before = last - dt.timedelta(days=1)
    first_days = serving.read_day(spark, f"{out_dir}/first_days", "first_date", last, "mid string, first_date date")
    found = reports.dashboard_refresh(
        last, serving.read_days(spark, active, "log_date", before, last, visit_schema), first_days,
        serving.read_days(spark, f"{out_dir}/orders", "create_date", before, last, order_schema))
    return found if day else found.limit(0)  # no visits, no current day
