"""Raw input tables: app log posts, change-capture entries and small dimensions.

Each table is one parquet dataset ``<base_dir>/<name>.parquet``. Readers select
only the columns the warehouse uses, so the parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

APP_LOGS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

ROW_IMAGE = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
]))

BINLOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("entry_type", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("row_images", T.ArrayType(ROW_IMAGE)),
])

SEARCH_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("dt", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("startpage", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
])

PROVINCES_SCHEMA = T.StructType([
    T.StructField("province_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("area_code", T.StringType()),
])

DICT_WORDS_SCHEMA = T.StructType([
    T.StructField("word_id", T.LongType()),
    T.StructField("word", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

SCHEMAS = {
    "app_logs": APP_LOGS_SCHEMA,
    "later_launches": APP_LOGS_SCHEMA,
    "binlog_entries": BINLOG_SCHEMA,
    "search_requests": SEARCH_REQUESTS_SCHEMA,
    "provinces": PROVINCES_SCHEMA,
    "dict_words": DICT_WORDS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of one raw table with its declared columns."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*SCHEMAS[name].fieldNames())


def app_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """App log posts, dealt out over ``shopstream.scan.tasks`` tasks if the session sets it.

    A parquet row group is the smallest split, so a table landed as one large row
    group is parsed by one task. Set the number for such tables only: it shuffles
    every body.
    """
    posts = read_table(spark, base_dir, "app_logs")
    tasks = spark.conf.get("shopstream.scan.tasks", None)
    return posts.repartition(int(tasks)) if tasks else posts


def later_launches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Launch posts of the two weeks after ``app_logs``."""
    return read_table(spark, base_dir, "later_launches")


def binlog_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change entries; their consumers deduplicate by seq, a shuffle that also spreads them."""
    return read_table(spark, base_dir, "binlog_entries")


def search_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "search_requests")


def provinces(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "provinces")


def dict_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dict_words")


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None,
                 spread_to: int | None = None) -> DataFrame:
    """A raw table as a file stream.

    ``<name>*.parquet`` may be files or folders of part files; both are watched, so
    a producer that lands one file per interval feeds one micro-batch per file. The declared
    schema is always given: a stream never infers it. ``spread_to`` deals the
    rows of each micro-batch out over that many tasks, for producers that land
    few large files; a partitioned source such as Kafka does not need it.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(f"{base_dir.rstrip('/')}/{name}*.parquet")
    return stream.repartition(spread_to) if spread_to else stream
