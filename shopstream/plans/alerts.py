"""Coupon-abuse queries over typed action events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import alerts, graph, logs
from shopstream.session import use_utc
from shopstream.sources import tables


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return logs.parse_events(tables.app_logs(use_utc(spark), base_dir))


def device_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device and sliding 300 s / 10 s window: coupon accounts, items, actions, clicks."""
    return alerts.device_activity(_events(spark, base_dir))


def coupon_alerts_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sliding windows with coupons under 3+ accounts and no click."""
    return alerts.alerting_windows(_events(spark, base_dir))


def coupon_alerts_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same test over fixed 5 s windows."""
    return alerts.alerting_windows(_events(spark, base_dir), 5, 5)


def alert_throttle(spark: SparkSession, base_dir: str) -> DataFrame:
    """At most one alert per device and minute."""
    return alerts.alert_throttle(coupon_alerts_sliding(spark, base_dir))


def coupon_alert_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts behind coupon-abuse alerts, to block reseller accounts."""
    return alerts.coupon_alert_accounts(alert_throttle(spark, base_dir))


def alert_top_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten items in most throttled alerts."""
    return alerts.alert_top_items(alert_throttle(spark, base_dir))


def abuse_ring_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices and accounts linked by coupon claims, grouped into rings."""
    return graph.abuse_ring_components(_events(spark, base_dir))
