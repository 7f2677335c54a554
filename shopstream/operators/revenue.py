"""Order revenue: daily and hourly totals, provinces, per user and product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AMOUNT = "decimal(28,2)"


def order_amount_total(orders: DataFrame) -> DataFrame:
    """Orders and exact amount per creation day, any status; null amounts skipped."""
    return orders.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast(AMOUNT).alias("amount"))


def order_amount_by_hour(orders: DataFrame) -> DataFrame:
    """Orders and exact amount per creation day and hour; empty hours absent."""
    return orders.groupBy("create_date", "create_hour").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast(AMOUNT).alias("amount"))


def order_status_mix(orders: DataFrame) -> DataFrame:
    """Orders and exact amount per creation day and status code (1001 created ... 1004 shipped)."""
    return orders.groupBy("create_date", "order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast(AMOUNT).alias("amount"))


def sales_by_province(orders: DataFrame, provinces: DataFrame) -> DataFrame:
    """Orders and amount per day and province id as sent, with the province name.

    Aggregating first leaves one row per (day, province) to join, and the name
    matches only when the id text is exactly the province id in decimal.
    """
    per = orders.groupBy("create_date", "province_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast(AMOUNT).alias("amount"))
    names = provinces.select(F.col("province_id").cast("string").alias("_pid"),
                             F.col("name").alias("province_name"))
    return (per.join(names, per["province_id"] == names["_pid"], "left")
            .select("create_date", "province_id", "province_name", "orders", "amount"))


def user_sku_daily(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Quantity, distinct orders and exact amount per day, user and product."""
    o = orders.select(F.col("id").alias("order_id"), "create_date", "user_id")
    joined = lines.select("order_id", "sku_id", "sku_num", "order_price").join(o, "order_id")
    return joined.groupBy("create_date", "user_id", "sku_id").agg(
        F.sum("sku_num").cast("long").alias("quantity"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("order_price") * F.col("sku_num")).cast("decimal(38,2)").alias("amount"))
