"""Products: from view to order, and what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_funnel(events: DataFrame, sales: DataFrame) -> DataFrame:
    """Accounts that viewed, carted and ordered each product, and viewers who ordered afterwards.

    ``events`` are typed actions, ``sales`` order lines paired with their orders. Both
    fold to one row per product and account first, so repeats cost no shuffle.
    """
    none = F.lit(None).cast("long")
    acts = events.where(F.col("evid").isin("clickItem", "addCart")).select(
        F.col("itemid").alias("item_id"), "uid", F.when(F.col("evid") == "clickItem", F.col("ts")).alias("viewed"),
        F.when(F.col("evid") == "addCart", F.col("ts")).alias("carted"), none.alias("ordered"))
    orders = sales.select(F.col("sku_id").alias("item_id"), F.col("user_id").alias("uid"), none.alias("viewed"),
                          none.alias("carted"), F.unix_millis("create_time").alias("ordered"))
    accounts = (acts.unionByName(orders).where("item_id <> '' and uid <> ''").groupBy("item_id", "uid")
                .agg(F.min("viewed").alias("viewed"), F.min("carted").alias("carted"), F.max("ordered").alias("ordered")))
    counts = accounts.groupBy("item_id").agg(
        F.count("viewed").alias("viewers"), F.count("carted").alias("carters"), F.count("ordered").alias("buyers"),
        F.count_if(F.col("ordered") >= F.col("viewed")).alias("converted"))
    return counts.withColumn("conversion", F.when(F.col("viewers") > 0, F.col("converted") / F.col("viewers")))


def baskets(lines: DataFrame) -> DataFrame:
    """(order_id, sku_id): the distinct products of each order."""
    return lines.where("sku_id <> ''").select("order_id", "sku_id").distinct()


def bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products that share a basket, and how much more often than chance (lift).

    The join makes one row per basket and pair of its products: it grows with the
    number of orders, as a basket holds what one person buys at once.
    """
    other = baskets.select("order_id", F.col("sku_id").alias("sku_b"))
    pairs = (baskets.withColumnRenamed("sku_id", "sku_a").join(other, "order_id").where("sku_a < sku_b")
             .groupBy("sku_a", "sku_b").agg(F.count("*").alias("baskets")))
    each = baskets.groupBy("sku_id").agg(F.count("*").alias("n"))
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    found = (pairs.join(each.select(F.col("sku_id").alias("sku_a"), F.col("n").alias("baskets_a")), "sku_a")
             .join(each.select(F.col("sku_id").alias("sku_b"), F.col("n").alias("baskets_b")), "sku_b"))
    chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return found.select("sku_a", "sku_b", "baskets", "baskets_a", "baskets_b",
                        (F.col("baskets").cast("double") * total / chance).alias("lift"))
