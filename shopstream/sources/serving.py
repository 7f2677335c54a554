"""Reads of the serving tables the streaming jobs keep (active devices, orders, indexes).

Every serving table is partitioned by its day column, so a one-day read
touches one folder: the day filter is a partition filter, pruned at listing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_day(spark: SparkSession, table_dir: str, day_column: str, day: dt.date | str,
             schema: T.StructType | str | None = None) -> DataFrame:
    """One day of a day-partitioned serving table."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    value = day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
    return reader.parquet(table_dir).where(F.col(day_column) == F.lit(value))


def read_days(spark: SparkSession, table_dir: str, day_column: str, first: dt.date,
              last: dt.date, schema: T.StructType | None = None) -> DataFrame:
    """An inclusive range of days, e.g. a day and the one before for hourly comparisons."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_dir).where(F.col(day_column).between(F.lit(first), F.lit(last)))
