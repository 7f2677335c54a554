"""Change-capture entries: route row images to topics, quarantine, and type them.

An entry carries a list of after-images, each a list of (name, value) pairs.
Images become one ``fields`` map per image; typed records read from that map
directly, so the JSON text on the topics is produced only where it is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import columns as C
from shopstream.operators.frames import materialize

# (table_name, op) -> topic; every other combination is dropped.
ROUTES = [
    ("order_info", "INSERT", "order"),
    ("order_detail", "INSERT", "order_detail"),
    ("user_info", "INSERT", "user"),
    ("user_info", "UPDATE", "user"),
]

ORDER_FIELDS = ["id", "province_id", "consignee", "order_comment", "consignee_tel",
                "order_status", "payment_way", "user_id", "img_url", "total_amount",
                "expire_time", "delivery_address", "create_time", "operate_time",
                "tracking_no", "parent_order_id", "out_trade_no", "trade_body"]
ORDER_COLUMNS = ORDER_FIELDS + ["create_date", "create_hour", "arrived_at", "seq"]
LINE_COLUMNS = ["id", "order_id", "sku_id", "sku_name", "img_url", "order_price",
                "sku_num", "arrived_at", "seq"]
USER_COLUMNS = ["seq", "image_no", "id", "login_name", "user_level", "birthday",
                "gender", "op", "changed_at"]


def topic_of(table_name: Column, op: Column) -> Column:
    expr = None
    for table, operation, topic in ROUTES:
        cond = (table_name == F.lit(table)) & (op == F.lit(operation))
        expr = F.when(cond, F.lit(topic)) if expr is None else expr.when(cond, F.lit(topic))
    return expr


def distinct_entries(entries: DataFrame) -> DataFrame:
    """Redelivered entries share their seq and are identical; keep one of each."""
    return entries.dropDuplicates(["seq"])


def _last_pair_wins(image: Column) -> Column:
    """Drop nameless pairs and pairs whose name appears again later in the image."""
    return F.filter(image, lambda p, i: p["name"].isNotNull() & ~F.exists(
        F.slice(image, i + 2, F.greatest(F.size(image) - i - 1, F.lit(1))),
        lambda q: q["name"].eqNullSafe(p["name"])))


def routed_entries(entries: DataFrame) -> DataFrame:
    """Row-data entries whose (table, op) has a topic, with that ``topic``."""
    return (entries
            .where(F.col("entry_type") == F.lit("ROWDATA"))
            .withColumn("topic", topic_of(F.col("table_name"), F.col("op")))
            .where(F.col("topic").isNotNull()))


def images_of(routed: DataFrame) -> DataFrame:
    """One row per non-empty after-image of routed entries, with its field map."""
    images = routed.select("seq", "topic", "op", "arrived_at",
                           F.posexplode("row_images").alias("image_no", "image"))
    images = images.where(F.size("image") > 0)
    with_fields = materialize(images, "fields", F.map_from_entries(_last_pair_wins(F.col("image"))))
    return with_fields.select("seq", F.col("image_no").cast("int").alias("image_no"), "topic",
                              "op", "arrived_at", "fields")


def routed_images(entries: DataFrame) -> DataFrame:
    """One row per non-empty after-image of a routed entry, with its field map.

    Columns: seq, image_no, topic, op, arrived_at, fields MAP<STRING,STRING>.
    Redelivered entries are dropped after routing, so the deduplicating shuffle
    carries only row data that reaches a topic.
    """
    return images_of(distinct_entries(routed_entries(entries)))


def cdc_ingest(entries: DataFrame) -> DataFrame:
    """Per-image JSON messages for the order, order-line and user topics."""
    return routed_images(entries).select(
        "seq", "image_no", "topic", "arrived_at", F.to_json("fields").alias("value"))


def _blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def with_reject_reason(images: DataFrame) -> DataFrame:
    """Add ``reason``: why an image cannot be typed, or null when it can."""
    f = F.col("fields")
    return images.withColumn(
        "reason",
        F.when(_blank(f["id"]), F.lit("no_id"))
         .when((F.col("topic") == F.lit("order_detail")) & _blank(f["order_id"]),
               F.lit("no_order_id"))
         .when((F.col("topic") == F.lit("order"))
               & C.strict_wall_time(f["create_time"]).isNull(),
               F.lit("bad_create_time")))


def cdc_rejects(entries: DataFrame) -> DataFrame:
    """Routed images that cannot be typed, with the first applicable reason."""
    return (with_reject_reason(routed_images(entries))
            .where(F.col("reason").isNotNull())
            .select("seq", "image_no", "topic", "reason"))


def typed_images(entries: DataFrame, topic: str, distinct: bool = True) -> DataFrame:
    """Images of one topic that pass the quarantine rules.

    Other topics go before any shuffle. Redelivered entries are dropped unless
    ``distinct`` is false, for callers that keep one row per id anyway.
    """
    routed = routed_entries(entries).where(F.col("topic") == F.lit(topic))
    return valid_images(images_of(distinct_entries(routed) if distinct else routed), topic)


def valid_images(images: DataFrame, topic: str) -> DataFrame:
    """Routed images of one topic that pass the quarantine rules."""
    images = images.where(F.col("topic") == F.lit(topic))
    return with_reject_reason(images).where(F.col("reason").isNull()).drop("reason")


def latest_per_id(df: DataFrame) -> DataFrame:
    """Keep, per id, the image with the largest (seq, image_no).

    ``row_number() == 1`` is planned with a group limit on both sides of the
    shuffle, so a hot id sends one row per map task, not all of its images.
    """
    w = Window.partitionBy("id").orderBy(F.col("seq").desc(), F.col("image_no").desc())
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def type_orders(images: DataFrame) -> DataFrame:
    """Order images to typed, phone-masked records (all images, no dedup)."""
    f = F.col("fields")
    created = C.strict_wall_time(f["create_time"])
    cols = []
    for name in ORDER_FIELDS:
        if name == "total_amount":
            cols.append(C.plain_money(f[name]).alias(name))
        elif name == "create_time":
            cols.append(created.alias(name))
        elif name == "consignee_tel":
            cols.append(C.mask_phone(f[name]).alias(name))
        else:
            cols.append(f[name].alias(name))
    return images.select(*cols,
                         C.utc_date(created).alias("create_date"),
                         C.two_digit_hour(created).alias("create_hour"),
                         "arrived_at", "seq", "image_no")


def parse_orders(entries: DataFrame) -> DataFrame:
    """One typed order per id, from captured order inserts."""
    return latest_per_id(type_orders(typed_images(entries, "order", distinct=False))).select(*ORDER_COLUMNS)


def type_order_lines(images: DataFrame) -> DataFrame:
    f = F.col("fields")
    return images.select(
        f["id"].alias("id"), f["order_id"].alias("order_id"), f["sku_id"].alias("sku_id"),
        f["sku_name"].alias("sku_name"), f["img_url"].alias("img_url"),
        C.plain_money(f["order_price"]).alias("order_price"),
        C.plain_int(f["sku_num"]).alias("sku_num"),
        "arrived_at", "seq", "image_no")


def parse_order_lines(entries: DataFrame) -> DataFrame:
    """One typed order line per id; lines carry only their arrival time."""
    return latest_per_id(type_order_lines(typed_images(entries, "order_detail", distinct=False))
                         ).select(*LINE_COLUMNS)


def type_users(images: DataFrame) -> DataFrame:
    f = F.col("fields")
    return images.select(
        "seq", "image_no", f["id"].alias("id"), f["login_name"].alias("login_name"),
        f["user_level"].alias("user_level"), C.strict_date(f["birthday"]).alias("birthday"),
        f["gender"].alias("gender"), "op", F.col("arrived_at").alias("changed_at"))


def parse_users(entries: DataFrame) -> DataFrame:
    """Every captured user insert and update, one row per image."""
    return type_users(typed_images(entries, "user")).select(*USER_COLUMNS)


def cdc_route_counts(entries: DataFrame) -> DataFrame:
    """Entries and images per arrival day, entry type, table and operation, with the route."""
    e = distinct_entries(entries)
    return (e.groupBy(C.utc_date(F.col("arrived_at")).alias("arrival_date"),
                      "entry_type", "table_name", "op")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.sum(F.coalesce(F.array_size("row_images"), F.lit(0))).cast("long").alias("images"))
            .withColumn("route", F.when(F.col("entry_type") == F.lit("ROWDATA"),
                                        topic_of(F.col("table_name"), F.col("op"))))
            .withColumn("route", F.coalesce(F.col("route"), F.lit("dropped")))
            .select("arrival_date", "entry_type", "table_name", "op", "route",
                    "entries", "images"))


def order_lifecycle(entries: DataFrame) -> DataFrame:
    """Current state of every order, with when it was first paid, shipped and cancelled.

    Takes inserts and updates; an order whose insert was never captured counts too.
    Redelivered entries change no minimum or latest image, so nothing is deduplicated.
    """
    changes = entries.where((F.col("entry_type") == "ROWDATA") & (F.col("table_name") == "order_info")
                            & F.col("op").isin("INSERT", "UPDATE"))
    images = images_of(changes.withColumn("topic", F.lit("order")))
    f = F.col("fields")
    rows = images.where(~_blank(f["id"])).select(
        f["id"].alias("order_id"), F.struct("seq", "image_no").alias("version"),
        F.struct(f["user_id"].alias("user_id"), f["order_status"].alias("status"),
                 C.plain_money(f["total_amount"]).alias("total_amount"),
                 C.strict_wall_time(f["create_time"]).alias("created_at")).alias("state"),
        C.strict_wall_time(f["operate_time"]).alias("changed_at"))

    def first(status: str) -> Column:
        return F.min(F.when(F.col("state.status") == status, F.col("changed_at")))

    orders = rows.groupBy("order_id").agg(
        F.max_by("state", "version").alias("state"), first("1002").alias("paid_at"),
        first("1004").alias("shipped_at"), first("1003").alias("cancelled_at"))
    return orders.select("order_id", "state.*", "paid_at", "shipped_at", "cancelled_at").withColumn(
        "seconds_to_pay", F.unix_timestamp("paid_at") - F.unix_timestamp("created_at"))
