"""Daily active devices: first visits, totals, hourly series, new devices, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import columns as C

FIRST_VISIT_COLUMNS = ["log_date", "mid", "uid", "os", "appid", "area", "ch", "vs",
                       "log_hour", "ts", "post_id"]


def hours_of_day() -> "F.Column":
    """The 24 two-digit hours 00..23 as an array column."""
    return F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0"))


def device_first_visits(startups: DataFrame) -> DataFrame:
    """Each device's earliest startup of each day, by (ts, post_id).

    ``row_number() == 1`` lets Spark keep only each map task's first row per
    (day, device) before the shuffle, so a device sending a tenth of all posts
    does not pile its launches into one task.
    """
    w = Window.partitionBy("log_date", "mid").orderBy("ts", "post_id")
    return (startups.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).select(*FIRST_VISIT_COLUMNS))


def unseen_devices(first_visits: DataFrame, seen: DataFrame) -> DataFrame:
    """First visits of devices not yet in ``seen`` for that day (anti join on day and device)."""
    return first_visits.join(seen.select("log_date", "mid"), ["log_date", "mid"], "left_anti")


def dau_total(startups: DataFrame) -> DataFrame:
    """Distinct devices per day; equals the day's first-visit row count."""
    return startups.groupBy("log_date").agg(F.count_distinct("mid").alias("dau"))


def dau_by_hour(first_visits: DataFrame) -> DataFrame:
    """First visits per day and hour; hours without any are absent."""
    return first_visits.groupBy("log_date", "log_hour").agg(F.count(F.lit(1)).alias("devices"))


def dau_by_channel(first_visits: DataFrame) -> DataFrame:
    """Active devices per day by the OS and channel of their first launch that day.

    Each device counts once per day, under its first visit, so the rows of a
    day sum to that day's active devices.
    """
    return first_visits.groupBy("log_date", "os", "ch").agg(F.count(F.lit(1)).alias("devices"))


def dedup_counts(startups: DataFrame) -> DataFrame:
    """Launches (retries included) against distinct devices per day."""
    return startups.groupBy("log_date").agg(F.count(F.lit(1)).alias("launches"),
                                            F.count_distinct("mid").alias("devices"))


def new_devices(startups: DataFrame) -> DataFrame:
    """Devices whose first launch ever falls on each day; 0 on days with none.

    A device has one row for each of its days when its first one is looked up.
    """
    days = startups.select("mid", "log_date").distinct()
    first = F.min("log_date").over(Window.partitionBy("mid"))
    return (days.withColumn("first", first).groupBy("log_date")
            .agg(F.count_if(F.col("log_date") == F.col("first")).alias("new_devices")))


def dau_cumulative(by_hour: DataFrame) -> DataFrame:
    """Running total of first visits through each of the 24 hours of each day."""
    days = by_hour.groupBy("log_date").agg(F.collect_list(F.struct("log_hour", "devices")).alias("hours"))

    def until(hour):
        counted = F.transform("hours", lambda h: F.when(h["log_hour"] <= hour, h["devices"]).otherwise(0))
        return F.struct(hour.alias("log_hour"), F.aggregate(counted, F.lit(0).cast("long"), lambda a, n: a + n).alias("devices_so_far"))

    return days.select("log_date", F.inline(F.transform(hours_of_day(), until)))


def hourly_active_devices(visits: DataFrame) -> DataFrame:
    """Distinct devices active (launch or action) in each hour of each day, from (mid, ts) of all posts."""
    at = F.timestamp_millis("ts")
    return (visits.select("mid", C.utc_date(at).alias("log_date"), C.two_digit_hour(at).alias("log_hour"))
            .groupBy("log_date", "log_hour").agg(F.count_distinct("mid").alias("devices")))


def dau_approx(startups: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of daily active devices (deterministic; exact when small)."""
    return startups.groupBy("log_date").agg(
        F.approx_count_distinct("mid", rsd=relative_error).cast("double").alias("dau_estimate"))


def late_posts(posts: DataFrame, threshold_ms: int = 600_000,
               block_size: int = 1 << 20) -> DataFrame:
    """Posts that landed more than ``threshold_ms`` behind the running receive-time high water.

    The running maximum over post order is computed in blocks of consecutive
    post ids: each block's maximum is a small table whose prefix maximum is
    taken once, and within a block a window ordered by post_id finishes the
    job. No step sees more than one block of posts, however large the log.
    """
    p = posts.select("post_id", "received_at",
                     F.floor(F.col("post_id") / F.lit(block_size)).alias("block"))
    block_max = p.groupBy("block").agg(F.max("received_at").alias("block_max"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select("block", F.max("block_max").over(before).alias("carried"))
    inside = Window.partitionBy("block").orderBy("post_id").rowsBetween(
        Window.unboundedPreceding, -1)
    marked = (p.join(carried, "block", "left")
              .withColumn("high_water",
                          F.greatest(F.max("received_at").over(inside), F.col("carried"))))
    lateness = F.unix_millis("high_water") - F.unix_millis("received_at")
    return (marked.withColumn("lateness_ms", lateness)
            .where(F.col("lateness_ms") > F.lit(threshold_ms))
            .select("post_id", "received_at", "high_water", "lateness_ms"))


def device_retention(startups: DataFrame, days_later: tuple[int, ...] = (1, 7, 14)) -> DataFrame:
    """Per first day of devices: how many launch again exactly so many days later, and their share.

    Both are null where the later day lies after the last launch day of the input.
    """
    launches = startups.select("mid", "log_date").distinct()
    first = launches.groupBy("mid").agg(F.min("log_date").alias("cohort_date"))
    later = F.datediff("log_date", "cohort_date")
    returned = (launches.join(first, "mid").where(later.isin(*days_later))
                .groupBy("cohort_date", later.alias("days_later")).agg(F.count("*").alias("returned")))
    sizes = first.groupBy("cohort_date").agg(F.count("*").alias("new_devices"))
    last = launches.agg(F.max("log_date").alias("last_date"))  # a single row
    grid = sizes.join(last, F.col("cohort_date") <= F.col("last_date")).select(
        "*", F.explode(F.array(*map(F.lit, days_later))).alias("days_later"))
    known = F.date_add("cohort_date", F.col("days_later")) <= F.col("last_date")
    count = F.when(known, F.coalesce("returned", F.lit(0).cast("long")))
    return grid.join(returned, ["cohort_date", "days_later"], "left").select(
        "cohort_date", "days_later", "new_devices", count.alias("returned"),
        (count / F.col("new_devices")).alias("share"))


def visit_panes(visits: DataFrame, idle_ms: int = 1_800_000) -> DataFrame:
    """Posts folded to one row per device, account and pane of ``idle_ms``.

    Two posts of one pane are less than ``idle_ms`` apart, so a pane never holds a
    session break, and a device that sends a tenth of all posts keeps few rows.
    """
    pane = F.floor(F.col("ts") / F.lit(idle_ms)).alias("pane")
    return visits.groupBy("mid", pane, "uid").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_if("is_launch").alias("launches"), F.count_if(~F.col("is_launch")).alias("actions"))


def device_sessions(panes: DataFrame, idle_ms: int = 1_800_000) -> DataFrame:
    """App sessions per device from ``visit_panes``: a pause of more than ``idle_ms`` ends one."""
    spans = panes.groupBy("mid", "pane").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    in_order = Window.partitionBy("mid").orderBy("pane")
    pause = F.col("first_ts") - F.lag("last_ts").over(in_order)
    marked = spans.withColumn("opens", F.when(pause.isNull() | (pause > idle_ms), F.col("first_ts")))
    session = F.last("opens", ignorenulls=True).over(in_order).alias("session")
    found = (panes.join(marked.select("mid", "pane", session), ["mid", "pane"]).groupBy("mid", "session")
             .agg(F.max("last_ts").alias("last_ts"), F.sum("launches").alias("launches"),
                  F.sum("actions").alias("actions"), F.count_distinct("uid").alias("accounts")))
    return found.select("mid", F.timestamp_millis("session").alias("session_start"),
                        F.timestamp_millis("last_ts").alias("session_end"),
                        (F.col("last_ts") - F.col("session")).alias("duration_ms"), "launches", "actions", "accounts")
