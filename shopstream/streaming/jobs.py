"""Streaming jobs of the warehouse.

Each ``start_*`` function takes a streaming DataFrame of raw rows (app log
posts or change entries, e.g. from ``sources.tables.stream_table`` or a Kafka
topic decoded to the same columns), an output folder and a checkpoint folder,
and starts one query. Every sink is replay-safe: a micro-batch that runs again
after a failure rewrites exactly what it wrote before, so the jobs resume from
their checkpoints without loss or duplicates.

Job outputs under ``out_dir``:

- log ingest: ``archive`` (raw bodies by ingest_date), ``topics`` (routed
  messages by topic), ``quarantine`` (posts that are not JSON objects);
- change ingest: ``topics`` (per-image JSON by topic);
- active devices: ``active_devices`` (first visit per day and device, by
  log_date), ``quarantine``, ``batch_counts`` (per batch and day: startups,
  distinct devices, and devices not seen that day before the batch);
- audience: ``device_sketches`` (sketches of each hour's devices, by log_date);
- orders: ``orders`` (by create_date), ``quarantine``;
- users: ``users`` (current dimension, by id bucket), ``user_changes`` (change log);
- alerts: ``alerts`` (throttled alert index, by alert day), and ``quarantine``
  from ``start_log_quarantine``, which runs beside it;
- sale detail: ``sale_detail`` (index by dt).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.functions import columns as C
from shopstream.operators import activity, alerts, audience, cdc, logs, sales, tokens
from shopstream.sources.tables import BINLOG_SCHEMA
from shopstream.streaming.sinks import KeyedTable, best_per_key, checkpoint_id, path_exists, write_batch_output

# Posts may land up to 40 hours after later-stamped ones; windows stay open that long.
LOG_LATENESS = "41 hours"
# Change entries arrive in log order; redelivered copies repeat an old arrival time.
CDC_LATENESS = "10 minutes"
USER_BUCKETS = 16
JOIN_BOUND_SECONDS = 600


def start_preview(df: DataFrame, rows: int = 20, trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch of an already typed stream, e.g. masked orders, to the console."""
    writer = df.writeStream.format("console").option("numRows", str(rows)).option(
        "truncate", "false")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _start(df: DataFrame, per_batch, checkpoint: str, trigger: dict | None,
           name: str, output_mode: str = "append") -> StreamingQuery:
    """Start a query that gives each batch to ``per_batch`` with an id that no other run has."""
    run: list[str] = []

    def identified(batch: DataFrame, number: int) -> None:
        if not run:
            run.append(checkpoint_id(batch.sparkSession, checkpoint))
        per_batch(batch, f"{run[0]}-{number}")

    writer = (df.writeStream.queryName(name).outputMode(output_mode).foreachBatch(identified)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _routed_images(entries: DataFrame) -> DataFrame:
    """Routed change images without redelivered copies (same seq), within the watermark.

    A copy older than the watermark is dropped as late, which is also right.
    Only routed row data enters the deduplication state.
    """
    routed = (cdc.routed_entries(entries).withWatermark("arrived_at", CDC_LATENESS)
              .dropDuplicatesWithinWatermark(["seq"]))
    return cdc.images_of(routed)


def start_log_ingest(posts: DataFrame, out_dir: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Archive raw posts by day, route JSON objects to topics, quarantine the rest.

    Each output reads the posts of a batch from their source. Posts kept in memory between the
    outputs would take several times the space that they have in files.
    """
    def per_batch(batch: DataFrame, batch_id: str) -> None:
        if batch.isEmpty():
            return
        archive = batch.select("post_id", "received_at", "body",
                               C.utc_date(F.col("received_at")).alias("ingest_date"))
        write_batch_output(archive, f"{out_dir}/archive", batch_id, ["ingest_date"])
        write_batch_output(logs.routed_logs(batch), f"{out_dir}/topics", batch_id, ["topic"])
        bad = logs.log_rejects(batch).where(F.col("reason") == F.lit("bad_json"))
        write_batch_output(bad, f"{out_dir}/quarantine", batch_id)
    return _start(posts, per_batch, checkpoint, trigger, "log_ingest")


def start_cdc_ingest(entries: DataFrame, out_dir: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Write each routed row image as a JSON message on its topic."""
    images = _routed_images(entries)
    messages = images.select("seq", "image_no", "topic", "arrived_at",
                             F.to_json("fields").alias("value"))

    def per_batch(batch: DataFrame, batch_id: str) -> None:
        write_batch_output(batch, f"{out_dir}/topics", batch_id, ["topic"])
    return _start(messages, per_batch, checkpoint, trigger, "cdc_ingest")


def active_devices_table(out_dir: str) -> KeyedTable:
    return KeyedTable(f"{out_dir}/active_devices", ["log_date", "mid"],
                      [F.col("ts").asc(), F.col("post_id").asc()], "log_date")


def start_dau(posts: DataFrame, out_dir: str, checkpoint: str,
              trigger: dict | None = None) -> StreamingQuery:
    """Keep each device's earliest startup of each day in the active-device table.

    The state store remembers the earliest (ts, post_id) of each device and day until no more
    posts of that day can land. A batch writes the devices that are new or whose first
    visit moved, and never reads the table. Posts that are no startups or belong to no device go beside.
    """
    visit = [c for c in activity.FIRST_VISIT_COLUMNS if c not in ("log_date", "mid")]
    devices = (logs.parse_startups(posts).withColumn("event_time", F.timestamp_millis("ts"))
               .withColumn("seen_at", F.current_timestamp())  # the time of the batch, the same again in a replay
               .withWatermark("event_time", LOG_LATENESS)
               .groupBy(F.window("event_time", "1 day"), "log_date", "mid")
               .agg(F.min_by(F.struct(*visit, "seen_at"), F.struct("ts", "post_id")).alias("first"),
                    F.min("seen_at").alias("since"), F.max("seen_at").alias("now"))
               .drop("window"))
    decoded = logs.decode_posts(posts)
    launch = F.col("reason").isNull() & (F.col("log_type") == F.lit("startup"))
    others = decoded.where(launch | F.col("reason").isNotNull()).select(
        C.utc_date(F.col("received_at")).alias("log_date"), "post_id", "received_at", "reason",
        F.when(F.col("reason").isNotNull(), F.col("body")).alias("body"))
    table = active_devices_table(out_dir)

    def per_batch(batch: DataFrame, batch_id: str) -> None:
        batch = batch.persist()
        if batch.isEmpty():
            batch.unpersist()
            return
        rejects = batch.where("reason is not null").select("post_id", "received_at", "reason", "body")
        write_batch_output(rejects, f"{out_dir}/quarantine", batch_id)
        firsts = batch.where("mid is not null")
        counts = batch.where("reason is null").groupBy("log_date").agg(
            F.count("post_id").alias("launches"), F.count("mid").alias("devices"),
            F.count_if(F.col("since") == F.col("now")).alias("new_devices"))
        write_batch_output(counts, f"{out_dir}/batch_counts", batch_id)
        moved = firsts.where("first.seen_at = now").select("log_date", "mid", "first.*")
        table.upsert(moved.select(*activity.FIRST_VISIT_COLUMNS), batch_id)
        batch.unpersist()
    return _start(devices.unionByName(others, allowMissingColumns=True), per_batch, checkpoint, trigger, "dau", "update")


def start_audience(posts: DataFrame, out_dir: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Write a sketch of each hour's devices per batch, for ``audience.active_devices`` to merge.

    The job keeps no state and drops no late post: a sketch is added to its hour
    whenever it comes, and posts that are read twice change no count.
    """
    def per_batch(batch: DataFrame, batch_id: str) -> None:
        write_batch_output(audience.hourly_sketches(batch), f"{out_dir}/device_sketches", batch_id, ["log_date"])
    return _start(logs.parse_startups(posts), per_batch, checkpoint, trigger, "audience")


def orders_table(out_dir: str) -> KeyedTable:
    return KeyedTable(f"{out_dir}/orders", ["id"],
                      [F.col("seq").desc(), F.col("image_no").desc()], "create_date",
                      relocating=True)


def start_orders(entries: DataFrame, out_dir: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Type order inserts, mask phones, quarantine bad ones and upsert by order id."""
    table = orders_table(out_dir)
    images = _routed_images(entries)
    order_images = images.where(F.col("topic") == F.lit("order"))

    def per_batch(batch: DataFrame, batch_id: str) -> None:
        checked = cdc.with_reject_reason(batch).persist()
        if checked.isEmpty():
            checked.unpersist()
            return
        bad = checked.where(F.col("reason").isNotNull()).select("seq", "image_no", "topic", "reason")
        write_batch_output(bad, f"{out_dir}/quarantine", batch_id)
        typed = cdc.type_orders(checked.where(F.col("reason").isNull()))
        latest = cdc.latest_per_id(typed)
        table.upsert(latest.select(*cdc.ORDER_COLUMNS, "image_no"), batch_id)
        checked.unpersist()
    return _start(order_images, per_batch, checkpoint, trigger, "orders")


def users_table(out_dir: str) -> KeyedTable:
    return KeyedTable(f"{out_dir}/users", ["id"],
                      [F.col("changed_at").desc(), F.col("seq").desc(),
                       F.col("image_no").desc()], "id_bucket")


def _id_bucket() -> "F.Column":
    return F.pmod(F.xxhash64("id"), F.lit(USER_BUCKETS)).cast("int")


def start_users(entries: DataFrame, out_dir: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Keep the user dimension current and log every user change."""
    table = users_table(out_dir)
    images = _routed_images(entries)
    user_images = cdc.valid_images(images, "user")

    def per_batch(batch: DataFrame, batch_id: str) -> None:
        changes = cdc.type_users(batch).withColumn("id_bucket", _id_bucket()).persist()
        if changes.isEmpty():
            changes.unpersist()
            return
        write_batch_output(changes, f"{out_dir}/user_changes", batch_id, ["id_bucket"])
        table.upsert(changes.drop("op"), batch_id)
        changes.unpersist()
    return _start(user_images, per_batch, checkpoint, trigger, "users")


def read_user_changes(spark, out_dir: str) -> DataFrame:
    """The user change log written by ``start_users``, one row per image."""
    if not path_exists(spark, f"{out_dir}/user_changes"):  # no user captured yet
        return cdc.parse_users(spark.createDataFrame([], BINLOG_SCHEMA))
    return spark.read.parquet(f"{out_dir}/user_changes").dropDuplicates(["seq", "image_no"]).select(*cdc.USER_COLUMNS)


def start_log_quarantine(posts: DataFrame, out_dir: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keep the posts that the alert job cannot use, with the reason."""
    def per_batch(batch: DataFrame, batch_id: str) -> None:
        write_batch_output(batch, f"{out_dir}/quarantine", batch_id)
    return _start(logs.log_rejects(posts), per_batch, checkpoint, trigger, "log_quarantine")


def alerts_table(out_dir: str) -> KeyedTable:
    return KeyedTable(f"{out_dir}/alerts", ["alert_id"], [F.col("window_start").asc()],
                      "alert_date")


def start_alerts(posts: DataFrame, out_dir: str, checkpoint: str,
                 trigger: dict | None = None, size_seconds: int = 300,
                 slide_seconds: int = 10, min_accounts: int = 3) -> StreamingQuery:
    """Window device actions by event time, raise throttled alerts and upsert them by id.

    While late posts may land, the state store holds each action in one or two blocks of its
    device (see ``alerts.device_blocks``). When the watermark passes a block, its windows are cut
    out and judged, once. Should two blocks alert in one minute, the table keeps the
    earliest window of an alert id.
    """
    table = alerts_table(out_dir)
    events = (logs.parse_events(posts).withColumn("event_time", F.timestamp_millis("ts"))
              .withWatermark("event_time", LOG_LATENESS))
    blocks = alerts.device_blocks(events, F.col("event_time"), size_seconds, slide_seconds)

    def per_batch(batch: DataFrame, batch_id: str) -> None:
        found = alerts.block_alerts(batch, size_seconds, slide_seconds, min_accounts)
        throttled = alerts.alert_throttle(found)
        dated = throttled.withColumn(
            "alert_date", F.to_date(F.timestamp_millis(F.col("alert_minute") * 60000)))
        table.upsert(dated, batch_id)
    return _start(blocks, per_batch, checkpoint, trigger, "alerts")


def _newest_first(*versions: str) -> list["F.Column"]:
    return [F.col(v).desc_nulls_last() for v in versions]


def sale_detail_table(out_dir: str) -> KeyedTable:
    """Pairs of a line with an order and a version of the buyer; see ``read_sale_detail``."""
    return KeyedTable(f"{out_dir}/sale_detail", ["order_detail_id"],
                      _newest_first("line_version", "order_version", "buyer_version"), "dt", relocating=True)


def read_sale_detail(spark, out_dir: str) -> DataFrame | None:
    """The sale-detail index as it stands; None before the first pair.

    A line is paired anew when it or its order is captured again. If the new image
    arrived too late to pair, the old pair is withdrawn: only pairs of the newest images count.
    """
    pairs = sale_detail_table(out_dir).read(spark)
    if pairs is None:
        return None
    newest = (spark.read.parquet(f"{out_dir}/sale_images").groupBy("topic", "id")
              .agg(F.max("version").alias("version")))
    for topic, key, version in (("order", "order_id", "order_version"), ("order_detail", "order_detail_id", "line_version")):
        of_topic = newest.where(F.col("topic") == topic).select(F.col("id").alias(key), F.col("version").alias(version))
        pairs = pairs.join(of_topic, [key, version], "left_semi")
    return pairs.select(*sales.SALE_DETAIL_COLUMNS)


def start_sale_detail(entries: DataFrame, dict_words: DataFrame, out_dir: str, checkpoint: str,
                      trigger: dict | None = None, bound_seconds: int = JOIN_BOUND_SECONDS) -> StreamingQuery:
    """Join orders and lines arriving within ``bound_seconds``, enrich, tokenize and index.

    One query over orders, lines and users. Either side of a pair waits ``bound_seconds`` of
    arrival time for the other, then leaves the join's state. A pair meets all versions of its buyer
    that arrived before it, and waits in a second join until the watermark says that no more can come.
    The newest version wins when the index is read, as does the newest image of a line or order.
    """
    table = sale_detail_table(out_dir)
    version = F.struct("seq", "image_no")
    images = _routed_images(entries)
    orders = cdc.type_orders(cdc.valid_images(images, "order")).select(
        F.col("id").alias("o_id"), "order_status", "create_time", "user_id",
        F.col("create_date").alias("dt"), F.col("arrived_at").alias("order_arrived_at"), version.alias("order_version"))
    lines = cdc.type_order_lines(cdc.valid_images(images, "order_detail")).select(
        F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_name",
        F.col("order_price").alias("sku_price"), F.col("arrived_at").alias("line_arrived_at"), version.alias("line_version"))
    gap = F.expr(f"INTERVAL {int(bound_seconds)} SECONDS")
    # Both sides inherit the arrival-time watermark set where copies are dropped.
    joined = lines.join(orders, (F.col("order_id") == F.col("o_id"))
                        & (F.col("line_arrived_at") >= F.col("order_arrived_at") - gap)
                        & (F.col("line_arrived_at") <= F.col("order_arrived_at") + gap), "inner")
    at = F.greatest(F.unix_micros("order_arrived_at"), F.unix_micros("line_arrived_at"))
    pairs = joined.select(*(c for c in sales.PAIR_COLUMNS if not c.endswith("arrived_at")), "order_version", "line_version",
                          F.timestamp_micros(at).alias("paired_at"))
    buyers = cdc.type_users(cdc.valid_images(images, "user")).select(
        F.col("id").alias("u_id"), F.col("gender").alias("user_gender"), "user_level", "birthday", "changed_at",
        F.struct(F.unix_micros("changed_at").alias("at"), "seq", "image_no").alias("buyer_version"))
    known = pairs.join(buyers, (F.col("user_id") == F.col("u_id")) & (F.col("changed_at") <= F.col("paired_at")), "inner").select(
        *pairs.columns, "user_gender", "user_level", C.age_in_365_day_years(F.col("birthday"), F.col("dt")).alias("user_age"),
        "buyer_version")
    captured = cdc.images_of(cdc.routed_entries(entries))
    captured = [cdc.valid_images(captured, topic).select("topic", F.col("fields")["id"].alias("id"), version.alias("version"))
                for topic in ("order", "order_detail")]
    rows = known.unionByName(pairs, allowMissingColumns=True)
    for more in captured:
        rows = rows.unionByName(more, allowMissingColumns=True)
    dictionary = tokens.dictionary_words(dict_words)

    def per_batch(batch: DataFrame, batch_id: str) -> None:
        batch = batch.persist()
        if batch.isEmpty():
            batch.unpersist()
            return
        write_batch_output(batch.where("topic is not null").select("topic", "id", "version"), f"{out_dir}/sale_images", batch_id)
        found = best_per_key(batch.where("topic is null").drop("topic", "id", "version"), table.key, table.prefer)
        names = tokens.tokenize(found, "sku_name", dictionary).withColumnRenamed("sku_name", "_name")
        indexed = found.join(names, found["sku_name"] == names["_name"], "left").withColumn(
            "sku_tokens", F.coalesce("tokens", F.array().cast("array<string>")))
        table.upsert(indexed.select(*sales.SALE_DETAIL_COLUMNS, "order_version", "line_version", "buyer_version"), batch_id)
        batch.unpersist()
    return _start(rows, per_batch, checkpoint, trigger, "sale_detail")
