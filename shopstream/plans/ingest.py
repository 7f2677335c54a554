"""Ingest reports and typed records over the raw log posts and change entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import activity, cdc, logs
from shopstream.session import use_utc
from shopstream.sources import tables


def _posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.app_logs(use_utc(spark), base_dir)


def _entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.binlog_entries(use_utc(spark), base_dir)


def log_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed log messages: every JSON-object post with its topic and server-stamped value."""
    return logs.routed_logs(_posts(spark, base_dir))


def log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined log posts with the reason (bad_json or no_mid)."""
    return logs.log_rejects(_posts(spark, base_dir))


def log_route_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per ingest day and route."""
    return logs.log_route_counts(_posts(spark, base_dir))


def late_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts more than ten minutes behind the receive-time high water of earlier posts."""
    return activity.late_posts(_posts(spark, base_dir))


def parse_startups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed startup records."""
    return logs.parse_startups(_posts(spark, base_dir))


def parse_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed action records."""
    return logs.parse_events(_posts(spark, base_dir))


def cdc_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-image JSON messages of the order, order-line and user topics."""
    return cdc.cdc_ingest(_entries(spark, base_dir))


def cdc_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Routed images that cannot be typed, with the reason."""
    return cdc.cdc_rejects(_entries(spark, base_dir))


def cdc_route_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change entries and images per arrival day, type, table and operation."""
    return cdc.cdc_route_counts(_entries(spark, base_dir))


def parse_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, phone-masked orders, one per id."""
    return cdc.parse_orders(_entries(spark, base_dir))


def parse_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order lines, one per id."""
    return cdc.parse_order_lines(_entries(spark, base_dir))


def parse_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed user change log."""
    return cdc.parse_users(_entries(spark, base_dir))
