"""Coupon-abuse alerts: per-device activity in event-time windows, vetoes and throttling.

Windows are assembled from blocks. A block holds the actions of one device that the
windows starting in a stretch of four window lengths need, so an action goes to one or two
blocks, and only those are shuffled or kept by a stream. A 300 s window sliding by 10 s would
otherwise send every action to 30 windows. Windows are cut out of a block where it lies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators.frames import materialize

COUPON = "coupon"
CLICK = "clickItem"
ALERT_COLUMNS = ["window_start", "window_end", "mid", "uids", "item_ids", "events", "clicked"]
THROTTLED_COLUMNS = ["alert_id", "mid", "alert_minute", "window_start", "window_end",
                     "uids", "item_ids", "events", "ts"]


def _block_step(size_seconds: int, slide_seconds: int) -> int:
    """Seconds from one block to the next: whole slides, four window lengths or more."""
    return -(-4 * size_seconds // slide_seconds) * slide_seconds


def device_blocks(events: DataFrame, time: Column, size_seconds: int, slide_seconds: int) -> DataFrame:
    """Per device and block of windows: its actions, with account and item of coupon claims.

    ``time`` is the event time of ``events``; a stream gives its watermarked column. Blocks
    end with a full minute of window ends where their length allows it.
    """
    step = _block_step(size_seconds, slide_seconds)
    offset = (1 - size_seconds // slide_seconds) * slide_seconds % step
    coupon = F.col("evid") == F.lit(COUPON)
    block = F.window(time, f"{step + max(0, size_seconds - slide_seconds)} seconds", f"{step} seconds", f"{offset} seconds")
    return events.groupBy(block.alias("block"), "mid").agg(F.collect_list(F.struct(
        "ts", "post_id", "evid", F.when(coupon, F.col("uid")).alias("uid"),
        F.when(coupon, F.col("itemid")).alias("itemid"))).alias("acts"))


def _distinct(acts: str, field: str) -> Column:
    return F.array_distinct(F.array_compact(F.transform(acts, lambda a: a[field])))


def windows_of(blocks: DataFrame, size_seconds: int, slide_seconds: int) -> DataFrame:
    """The windows of ``device_blocks`` that hold an action; see ``device_activity``."""
    size_ms, slide_ms = size_seconds * 1000, slide_seconds * 1000
    block_first = F.unix_millis("block.start")
    block_last = block_first + (_block_step(size_seconds, slide_seconds) - slide_seconds) * 1000
    ordered = materialize(blocks, "_acts", F.sort_array("acts"))
    earliest = F.floor((F.col("_acts")[0]["ts"] - size_ms) / slide_ms) * slide_ms + slide_ms
    latest = F.floor(F.element_at("_acts", -1)["ts"] / slide_ms) * slide_ms
    first, last = F.greatest(block_first, earliest), F.least(block_last, latest)
    starts = ordered.select("mid", "_acts", F.explode(
        F.when(first <= last, F.sequence(first, last, F.lit(slide_ms).cast("long")))).alias("start_ms"))
    inside = F.filter("_acts", lambda a: (a["ts"] >= F.col("start_ms")) & (a["ts"] < F.col("start_ms") + size_ms))
    held = materialize(starts, "_held", inside).where(F.size("_held") > 0)
    return held.select(
        F.timestamp_millis("start_ms").alias("window_start"),
        F.timestamp_millis(F.col("start_ms") + F.lit(size_ms)).alias("window_end"), "mid",
        F.array_sort(_distinct("_held", "uid")).alias("uids"), F.array_sort(_distinct("_held", "itemid")).alias("item_ids"),
        F.array_compact(F.transform("_held", lambda a: a["evid"])).alias("events"),
        F.exists("_held", lambda a: a["evid"].eqNullSafe(F.lit(CLICK))).alias("clicked"))


def device_activity(events: DataFrame, size_seconds: int = 300,
                    slide_seconds: int = 10) -> DataFrame:
    """Per (window, device): sorted coupon accounts and items, all actions in order, click flag.

    Windows start at every multiple of ``slide_seconds`` since the epoch and
    hold events with start <= ts < start + size.
    """
    blocks = device_blocks(events, F.timestamp_millis("ts"), size_seconds, slide_seconds)
    return windows_of(blocks, size_seconds, slide_seconds)


def block_alerts(blocks: DataFrame, size_seconds: int, slide_seconds: int, min_accounts: int) -> DataFrame:
    """Alerting windows of ``device_blocks``; blocks with too few coupon accounts are not cut into windows."""
    busy = blocks.where(F.size(_distinct("acts", "uid")) >= min_accounts)
    return coupon_alerts(windows_of(busy, size_seconds, slide_seconds), min_accounts)


def alerting_windows(events: DataFrame, size_seconds: int = 300, slide_seconds: int = 10,
                     min_accounts: int = 3) -> DataFrame:
    """Alerting windows with their full activity, equal to ``coupon_alerts(device_activity(events, ...))``."""
    blocks = device_blocks(events, F.timestamp_millis("ts"), size_seconds, slide_seconds)
    return block_alerts(blocks, size_seconds, slide_seconds, min_accounts)


def coupon_alerts(activity: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Windows where a device claimed coupons under ``min_accounts``+ accounts and clicked no item."""
    return activity.where((F.size("uids") >= min_accounts) & ~F.col("clicked")) \
        .select(*ALERT_COLUMNS)


def alert_throttle(alerts: DataFrame) -> DataFrame:
    """One alert per device and minute of window end: the earliest window of that minute."""
    end_ms = F.unix_millis("window_end")
    minute = F.floor((end_ms - F.lit(1)) / F.lit(60000)).cast("long")
    w = Window.partitionBy("mid", "alert_minute").orderBy("window_start")
    return (alerts.withColumn("alert_minute", minute)
            .withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
            .select(F.concat_ws("_", "mid", F.col("alert_minute").cast("string")).alias("alert_id"),
                    "mid", "alert_minute", "window_start", "window_end", "uids", "item_ids",
                    "events", end_ms.alias("ts")))


def alert_top_items(throttled: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` items found in most throttled alerts, ties by item id."""
    counts = (throttled.select(F.explode("item_ids").alias("item_id"))
              .groupBy("item_id").agg(F.count(F.lit(1)).alias("alerts")))
    top = counts.orderBy(F.col("alerts").desc(), F.col("item_id").asc()).limit(k)
    w = Window.orderBy(F.col("alerts").desc(), F.col("item_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "item_id", "alerts")


def coupon_alert_accounts(throttled: DataFrame) -> DataFrame:
    """Accounts found in alerts, with the alerting devices and alerts of each."""
    return (throttled.select("mid", F.explode(F.array_distinct("uids")).alias("uid"))
            .groupBy("uid", "mid").agg(F.count("*").alias("n"))
            .groupBy("uid").agg(F.count("*").alias("devices"), F.sum("n").alias("alerts")))
