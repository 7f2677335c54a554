"""Dashboard reports: daily totals, hourly series against the day before, changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.operators import activity, revenue
from shopstream.operators.activity import hours_of_day


def realtime_totals(dau: DataFrame, new: DataFrame, amounts: DataFrame) -> DataFrame:
    """Three tiles per date that has a startup or an order: dau, new_mid, order_amount."""
    days = (dau.select(F.col("log_date").alias("report_date"))
            .unionByName(amounts.select(F.col("create_date").alias("report_date")))
            .distinct())
    wide = (days
            .join(dau.withColumnRenamed("log_date", "report_date"), "report_date", "left")
            .join(new.withColumnRenamed("log_date", "report_date"), "report_date", "left")
            .join(amounts.select(F.col("create_date").alias("report_date"), "amount"),
                  "report_date", "left"))
    tiles = F.array(
        F.struct(F.lit("dau").alias("id"), F.lit("Daily active devices").alias("name"),
                 F.coalesce(F.col("dau"), F.lit(0)).cast("double").alias("value")),
        F.struct(F.lit("new_mid").alias("id"), F.lit("New devices").alias("name"),
                 F.coalesce(F.col("new_devices"), F.lit(0)).cast("double").alias("value")),
        F.struct(F.lit("order_amount").alias("id"), F.lit("Order amount").alias("name"),
                 F.col("amount").cast("double").alias("value")))
    return wide.select("report_date", F.inline(tiles))


def hourly_metric_rows(by_hour_dau: DataFrame, by_hour_amount: DataFrame) -> DataFrame:
    """Sparse (metric, date, hour, value) rows of both hourly metrics; null amounts kept."""
    dau = by_hour_dau.select(F.lit("dau").alias("metric"), F.col("log_date").alias("date"),
                             F.col("log_hour").alias("hour"),
                             F.col("devices").cast("double").alias("value"))
    amt = by_hour_amount.select(F.lit("order_amount").alias("metric"),
                                F.col("create_date").alias("date"),
                                F.col("create_hour").alias("hour"),
                                F.col("amount").cast("double").alias("value"))
    return dau.unionByName(amt)


def hourly_vs_yesterday(rows: DataFrame) -> DataFrame:
    """24 filled hours per metric and date: today's value beside the previous day's.

    Each sparse row counts once for its own date and once, shifted a day, as
    "yesterday" of the next date; one aggregation then lines the two up.
    """
    today = rows.select("metric", F.col("date").alias("report_date"), "hour",
                        F.col("value").alias("today"), F.lit(None).cast("double").alias("yesterday"))
    shifted = rows.select("metric", F.date_add("date", 1).alias("report_date"), "hour",
                          F.lit(None).cast("double").alias("today"), F.col("value").alias("yesterday"))
    both = today.unionByName(shifted).groupBy("metric", "report_date", "hour").agg(
        F.sum("today").alias("today"), F.sum("yesterday").alias("yesterday"))
    dates = rows.select("metric", F.col("date").alias("report_date")).distinct()
    grid = dates.select("metric", "report_date", F.explode(hours_of_day()).alias("hour"))
    return (grid.join(both, ["metric", "report_date", "hour"], "left")
            .select("metric", "report_date", "hour",
                    F.coalesce("today", F.lit(0.0)).alias("today"),
                    F.coalesce("yesterday", F.lit(0.0)).alias("yesterday")))


def realtime_hour_response(rows: DataFrame) -> DataFrame:
    """Sparse hour -> value maps for each metric and date and for the day before."""
    entries = rows.where(F.col("value").isNotNull())
    maps = entries.groupBy("metric", "date").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("hour", "value")))).alias("m"))
    dates = rows.select("metric", F.col("date").alias("report_date")).distinct()
    today = maps.select("metric", F.col("date").alias("report_date"), F.col("m").alias("today"))
    yday = maps.select("metric", F.date_add("date", 1).alias("report_date"),
                       F.col("m").alias("yesterday"))
    empty = F.create_map().cast("map<string,double>")
    return (dates.join(today, ["metric", "report_date"], "left")
            .join(yday, ["metric", "report_date"], "left")
            .select("metric", "report_date", F.coalesce("today", empty).alias("today"),
                    F.coalesce("yesterday", empty).alias("yesterday")))


def day_over_day(dau: DataFrame, amounts: DataFrame) -> DataFrame:
    """Signed percent change of each daily metric against the previous calendar day."""
    vals = (dau.select(F.lit("dau").alias("metric"), F.col("log_date").alias("report_date"),
                       F.col("dau").cast("double").alias("value"))
            .unionByName(amounts.select(F.lit("order_amount").alias("metric"),
                                        F.col("create_date").alias("report_date"),
                                        F.col("amount").cast("double").alias("value"))))
    prev = vals.select("metric", F.date_add("report_date", 1).alias("report_date"),
                       F.col("value").alias("previous"))
    change = F.when(F.col("previous").isNotNull() & (F.col("previous") != 0)
                    & F.col("value").isNotNull(),
                    F.round((F.col("value") - F.col("previous")) / F.col("previous") * 100, 2))
    return (vals.join(prev, ["metric", "report_date"], "left")
            .select("metric", "report_date", "value", "previous", change.alias("change_pct")))


def daily_summary(launches: DataFrame, dau: DataFrame, new: DataFrame,
                  amounts: DataFrame) -> DataFrame:
    """One row per date with a startup or an order: launches, dau, new devices, orders, amount."""
    a = amounts.withColumnRenamed("create_date", "report_date")
    l_ = launches.select(F.col("log_date").alias("report_date"), "launches")
    d = dau.withColumnRenamed("log_date", "report_date")
    n = new.withColumnRenamed("log_date", "report_date")
    days = l_.select("report_date").unionByName(a.select("report_date")).distinct()
    zero = F.lit(0).cast("long")
    return (days.join(l_, "report_date", "left").join(d, "report_date", "left")
            .join(n, "report_date", "left").join(a, "report_date", "left")
            .select("report_date",
                    F.coalesce("launches", zero).alias("launches"),
                    F.coalesce("dau", zero).alias("dau"),
                    F.coalesce("new_devices", zero).alias("new_devices"),
                    F.coalesce("orders", zero).alias("orders"),
                    F.col("amount").cast("decimal(28,2)").alias("amount")))


def order_amount_forecast(by_hour_amount: DataFrame, history_days: int = 7) -> DataFrame:
    """Next-day hourly order amount: per hour, the mean of the last ``history_days`` days.

    For every date D with orders the forecast is for D + 1. Each hour averages
    the amounts of that hour over the ``history_days`` calendar days ending at
    D, an absent hour or day counting as 0, so a quiet hour pulls the forecast
    down instead of vanishing. Days before the first date with orders don't
    count, so early dates rest on fewer days of history. ``days_observed`` says
    how many of the days had any order at all.
    """
    per_day = by_hour_amount.groupBy("create_date").agg(F.lit(1).alias("_seen"))
    # one row per calendar day, so a single window is small
    days = F.datediff("create_date", F.min("create_date").over(Window.partitionBy(F.lit(1)))) + 1
    dates = per_day.select(F.col("create_date").alias("base_date"),
                           F.least(days, F.lit(history_days)).alias("days"))
    spread = (by_hour_amount.where(F.col("amount").isNotNull())
              .select("create_hour", F.col("amount").cast("double").alias("amount"),
                      F.explode(F.sequence(F.col("create_date"),
                                           F.date_add("create_date", history_days - 1)))
                      .alias("base_date")))
    sums = spread.groupBy("base_date", "create_hour").agg(F.sum("amount").alias("total"))
    seen = (per_day.select(F.explode(F.sequence(F.col("create_date"),
                                                F.date_add("create_date", history_days - 1)))
                           .alias("base_date"))
            .groupBy("base_date").agg(F.count(F.lit(1)).alias("days_observed")))
    grid = dates.select("base_date", "days", F.explode(hours_of_day()).alias("hour"))
    return (grid.join(sums, (grid["base_date"] == sums["base_date"])
                      & (grid["hour"] == sums["create_hour"]), "left")
            .drop(sums["base_date"])
            .join(seen, "base_date", "left")
            .select(F.date_add("base_date", 1).alias("forecast_date"), "hour",
                    (F.coalesce("total", F.lit(0.0)) / F.col("days"))
                    .alias("forecast_amount"),
                    F.col("days_observed").cast("int").alias("days_observed")))


def dashboard_refresh(day: dt.date, visits: DataFrame, first_days: DataFrame, orders: DataFrame) -> DataFrame:
    """The tiles of ``day`` with their hourly values beside those of the day before.

    ``visits`` and ``orders`` need only hold these two days. New devices have no
    hourly series, so their maps are null.
    """
    dau = visits.groupBy("log_date").agg(F.count("*").alias("dau"))
    new = first_days.groupBy(F.col("first_date").alias("log_date")).agg(F.count("*").alias("new_devices"))
    tiles = realtime_totals(dau, new, revenue.order_amount_total(orders)).where(F.col("report_date") == F.lit(day))
    rows = hourly_metric_rows(activity.dau_by_hour(visits), revenue.order_amount_by_hour(orders)).where("value is not null")

    def hours_of(date: dt.date) -> Column:
        entries = F.collect_list(F.when(F.col("date") == F.lit(date), F.struct("hour", "value")))
        return F.map_from_entries(F.array_sort(entries))

    maps = rows.groupBy(F.col("metric").alias("id")).agg(
        hours_of(day).alias("today"), hours_of(day - dt.timedelta(days=1)).alias("yesterday"))
    empty = F.create_map().cast("map<string,double>")
    hourly = F.col("id") != "new_mid"
    return tiles.join(maps, "id", "left").select(
        "report_date", "id", "value", *(F.when(hourly, F.coalesce(c, empty)).alias(c) for c in ("today", "yesterday")))
