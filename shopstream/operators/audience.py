"""Active devices over any period, from one small sketch for each hour.

Distinct devices of a week are not the sum of its days', so exact counts read the
launches again for every period asked for. A HyperLogLog sketch of an hour's devices
takes a few kilobytes, however many there are, and sketches merge: those of 168
hours give the week. A device that is added twice changes nothing, so sketches of
overlapping or repeated batches merge without harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 registers: a standard error of 0.8 %.
SKETCH_BITS = 14
# A day, a week and four weeks, each up to and including the day reported.
PERIODS = (1, 7, 28)


def hourly_sketches(startups: DataFrame) -> DataFrame:
    """(log_date, log_hour, devices): a sketch of the devices launched in each hour; null devices do not count."""
    return startups.groupBy("log_date", "log_hour").agg(F.hll_sketch_agg("mid", SKETCH_BITS).alias("devices"))


def merged(sketches: DataFrame, *by: str) -> DataFrame:
    """One sketch for each value of ``by``, e.g. of an hour that several batches have written."""
    return sketches.groupBy(*by).agg(F.hll_union_agg("devices").alias("devices"))


def active_devices(sketches: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """(log_date, days, devices): about how many devices were active in the ``days`` days up to each day with launches.

    Hours are merged into days first, so that the periods share that work and only
    a day's one sketch is repeated for the days that it counts for.
    """
    days = merged(sketches, "log_date")
    spans = F.array(*map(F.lit, periods))
    ends = (days.select("log_date", "devices", F.explode(spans).alias("days"))
            .select("devices", "days", F.explode(F.expr("sequence(log_date, date_add(log_date, days - 1))")).alias("log_date")))
    reported = ends.join(days.select("log_date"), "log_date", "left_semi")
    return merged(reported, "log_date", "days").select("log_date", "days", F.hll_sketch_estimate("devices").alias("devices"))
