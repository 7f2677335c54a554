"""Sale-detail queries: order-line pairing, user dimension, enrichment and tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import cdc, logs, products, sales, tokens
from shopstream.session import checkpointed, fresh_output_dir, use_utc
from shopstream.sources import tables


def _orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.parse_orders(tables.binlog_entries(use_utc(spark), base_dir))


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.parse_order_lines(tables.binlog_entries(use_utc(spark), base_dir))


def _users(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdc.parse_users(tables.binlog_entries(use_utc(spark), base_dir))


def order_line_interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines paired with their order when both arrived within 600 s."""
    return sales.order_line_interval_join(_orders(spark, base_dir), _lines(spark, base_dir))


def order_line_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines paired with their order, no arrival bound."""
    return sales.order_line_join(_orders(spark, base_dir), _lines(spark, base_dir))


def sale_join_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs that missed the 600 s bound, with the signed arrival gap."""
    return sales.sale_join_misses(order_line_join(spark, base_dir))


def order_line_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and lines labelled matched, order_only or line_only."""
    return sales.order_line_reconcile(_orders(spark, base_dir), _lines(spark, base_dir))


def user_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current user dimension."""
    return sales.user_latest(_users(spark, base_dir))


def user_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned user dimension with validity ranges."""
    return sales.user_versions(_users(spark, base_dir))


def user_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded pairs with the buyer's current attributes."""
    return sales.user_enrich(order_line_interval_join(spark, base_dir),
                             user_latest(spark, base_dir))


def user_enrich_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounded pairs with the buyer's attributes as of the sale's arrival."""
    return sales.user_enrich_asof(order_line_interval_join(spark, base_dir),
                                  user_versions(spark, base_dir))


def sku_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search tokens of every distinct product name."""
    return tokens.sku_tokens(_lines(spark, base_dir), tables.dict_words(spark, base_dir))


def _sale_detail(spark: SparkSession, base_dir: str, bounded: bool, days: DataFrame | None = None) -> DataFrame:
    o, l_ = _orders(spark, base_dir), _lines(spark, base_dir)
    if days is not None:
        o = o.join(days, o["create_date"] == days["day"], "left_semi")
    pairs = (sales.order_line_interval_join(o, l_) if bounded
             else sales.order_line_join(o, l_))
    enriched = sales.user_enrich_asof(pairs, sales.user_versions(_users(spark, base_dir)))
    names = tokens.sku_tokens(l_ if days is None else pairs, tables.dict_words(spark, base_dir))
    return sales.sale_detail(enriched, names)


def sale_detail_index(spark: SparkSession, base_dir: str, days: DataFrame | None = None) -> DataFrame:
    """Sale-detail index rows of the 600 s join, enriched as of arrival, with tokens.

    With ``days`` (a frame with the column ``day``) orders of other days go before
    lines are joined, buyers looked up and names tokenized.
    """
    return _sale_detail(spark, base_dir, bounded=True, days=days)


def sale_detail_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the sale-detail index with no arrival bound, and return what was written.

    The index lies in a new folder under the shared folder; see ``rebuild_index`` to
    repair one in place.
    """
    rows = _sale_detail(spark, base_dir, bounded=False)
    return rebuild_index(rows, fresh_output_dir(spark, "sale_detail_backfill"))


def rebuild_index(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the ``dt`` partitions that ``rows`` touch as a whole, and read the index back."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt").parquet(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def order_lifecycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every order, with when it was paid, shipped or cancelled."""
    return cdc.order_lifecycle(tables.binlog_entries(use_utc(spark), base_dir))


def product_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that viewed, carted and ordered each product."""
    events = logs.parse_events(tables.app_logs(use_utc(spark), base_dir))
    return products.product_funnel(events, order_line_join(spark, base_dir))


def bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products bought in the same order, with how much more often than chance."""
    return products.bought_together(checkpointed(products.baskets(_lines(spark, base_dir))))
