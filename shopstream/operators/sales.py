"""Sale detail: pair order lines with orders, version users, add buyer attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import columns as C

PAIR_COLUMNS = ["order_detail_id", "order_id", "order_status", "create_time", "user_id",
                "sku_id", "sku_name", "sku_price", "dt", "order_arrived_at", "line_arrived_at"]
ENRICHED_COLUMNS = PAIR_COLUMNS + ["user_gender", "user_level", "user_age"]
USER_LATEST_COLUMNS = ["id", "login_name", "user_level", "birthday", "gender",
                       "changed_at", "seq"]
VERSION_COLUMNS = ["seq", "image_no", "id", "login_name", "user_level", "birthday",
                   "gender", "valid_from", "valid_to"]
SALE_DETAIL_COLUMNS = ["order_detail_id", "order_id", "order_status", "create_time",
                       "user_id", "sku_id", "user_gender", "user_age", "user_level",
                       "sku_price", "sku_name", "dt", "sku_tokens"]


def _pairs(orders: DataFrame, lines: DataFrame, condition: Column | None) -> DataFrame:
    o = orders.select(F.col("id").alias("o_id"), "order_status", "create_time", "user_id",
                      F.col("create_date").alias("dt"),
                      F.col("arrived_at").alias("order_arrived_at"))
    l_ = lines.select(F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_name",
                      F.col("order_price").alias("sku_price"),
                      F.col("arrived_at").alias("line_arrived_at"))
    cond = l_["order_id"] == o["o_id"]
    if condition is not None:
        cond = cond & condition
    return l_.join(o, cond, "inner").select(*PAIR_COLUMNS)


def _in_time(max_gap_seconds: int) -> Column:
    """Whether line and order arrived within ``max_gap_seconds`` of each other."""
    gap = F.expr(f"INTERVAL {int(max_gap_seconds)} SECONDS")
    return (F.col("line_arrived_at") >= F.col("order_arrived_at") - gap) & \
           (F.col("line_arrived_at") <= F.col("order_arrived_at") + gap)


def order_line_interval_join(orders: DataFrame, lines: DataFrame,
                             max_gap_seconds: int = 600) -> DataFrame:
    """Lines paired with their order when both arrived within ``max_gap_seconds``.

    An equi-join on the order id with the arrival bound as an extra condition,
    so the bound is checked inside the join, never as a cross product.
    """
    return _pairs(orders, lines, _in_time(max_gap_seconds))


def order_line_join(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line paired with its order, however far apart they arrived."""
    return _pairs(orders, lines, None)


def sale_join_misses(pairs: DataFrame, max_gap_seconds: int = 600) -> DataFrame:
    """Pairs of ``order_line_join`` that the arrival bound rejects, with the signed gap in milliseconds."""
    return pairs.where(~_in_time(max_gap_seconds)).select(
        "order_detail_id", "order_id",
        (F.unix_millis("line_arrived_at") - F.unix_millis("order_arrived_at")).alias("gap_ms"))


def order_line_reconcile(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order and line labelled matched, order_only or line_only (full outer join)."""
    o = orders.select(F.col("id").alias("o_id"))
    l_ = lines.select(F.col("id").alias("order_detail_id"), F.col("order_id").alias("l_oid"))
    j = o.join(l_, o["o_id"] == l_["l_oid"], "full_outer")
    state = (F.when(F.col("o_id").isNull(), F.lit("line_only"))
             .when(F.col("order_detail_id").isNull(), F.lit("order_only"))
             .otherwise(F.lit("matched")))
    return j.select(F.coalesce("o_id", "l_oid").alias("order_id"), "order_detail_id",
                    state.alias("match_state"))


def user_latest(users: DataFrame) -> DataFrame:
    """The latest image of each user by (changed_at, seq, image_no); deletes not applied."""
    w = Window.partitionBy("id").orderBy(F.col("changed_at").desc(), F.col("seq").desc(),
                                         F.col("image_no").desc())
    return (users.withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
            .select(*USER_LATEST_COLUMNS))


def user_versions(users: DataFrame) -> DataFrame:
    """Each user image with the range [valid_from, valid_to) in which it was current."""
    w = Window.partitionBy("id").orderBy("changed_at", "seq", "image_no")
    return users.select(
        "seq", "image_no", "id", "login_name", "user_level", "birthday", "gender",
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(w).alias("valid_to")).select(*VERSION_COLUMNS)


def _attributes(sales: DataFrame, users: DataFrame, on: Column) -> DataFrame:
    j = sales.join(users, on, "left")
    return j.select(*[sales[c] for c in PAIR_COLUMNS],
                    users["gender"].alias("user_gender"),
                    users["user_level"].alias("user_level"),
                    C.age_in_365_day_years(users["birthday"], sales["dt"]).alias("user_age"))


def user_enrich(sales: DataFrame, latest: DataFrame) -> DataFrame:
    """Buyer gender, level and age (in 365-day years at the sale day) from the current user."""
    u = latest.select("id", "gender", "user_level", "birthday")
    return _attributes(sales, u, sales["user_id"] == u["id"])


def user_enrich_asof(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Buyer attributes as they stood when the sale arrived (the later of its two arrivals).

    A left equi-join on the user id with the version's validity range as an
    extra condition; each sale meets at most one version of its buyer.
    """
    u = versions.select("id", "gender", "user_level", "birthday", "valid_from", "valid_to")
    at = F.greatest(sales["order_arrived_at"], sales["line_arrived_at"])
    on = ((sales["user_id"] == u["id"]) & (u["valid_from"] <= at)
          & (u["valid_to"].isNull() | (at < u["valid_to"])))
    return _attributes(sales, u, on)


def sale_detail(enriched: DataFrame, name_tokens: DataFrame) -> DataFrame:
    """Sale-detail index rows: enriched pairs plus the product-name search tokens."""
    t = name_tokens.select(F.col("sku_name").alias("_name"), F.col("tokens"))
    j = enriched.join(t, enriched["sku_name"] == t["_name"], "left")
    empty = F.array().cast("array<string>")
    return j.select(*[enriched[c] for c in ENRICHED_COLUMNS],
                    F.coalesce(F.col("tokens"), empty).alias("sku_tokens")
                    ).select(*SALE_DETAIL_COLUMNS)
