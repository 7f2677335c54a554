"""Streaming jobs run over a whole table folder, returning what they wrote.

Each function starts its job on the raw table as a file stream with the
``availableNow`` trigger, waits until every file present at start has been
processed, and reads back the job's table. Output and checkpoints go to a new
folder under the shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import audience
from shopstream.plans import dashboard, ingest, sales
from shopstream.session import fresh_output_dir, use_utc
from shopstream.sources import tables
from shopstream.streaming import jobs
from shopstream.streaming.sinks import path_exists

ONCE = {"availableNow": True}


def run_to_end(query) -> None:
    """Wait for an availableNow query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _written(table: DataFrame | None, like: DataFrame) -> DataFrame:
    """What a job wrote; without any row, an empty frame with the columns of its batch form."""
    return like.limit(0) if table is None else table.select(*like.columns)


def _topics(spark: SparkSession, out: str) -> DataFrame | None:
    return spark.read.parquet(f"{out}/topics") if path_exists(spark, f"{out}/topics") else None


def log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the log collector job; return the routed messages it wrote to the topics."""
    use_utc(spark)
    out = fresh_output_dir(spark, "log_ingest")
    run_to_end(jobs.start_log_ingest(tables.stream_table(spark, base_dir, "app_logs"),
                                     out, f"{out}/_checkpoint", ONCE))
    return _written(_topics(spark, out), ingest.log_routes(spark, base_dir))


def cdc_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the change-capture router; return the per-image messages it wrote."""
    use_utc(spark)
    out = fresh_output_dir(spark, "cdc_ingest")
    run_to_end(jobs.start_cdc_ingest(tables.stream_table(spark, base_dir, "binlog_entries"),
                                     out, f"{out}/_checkpoint", ONCE))
    return _written(_topics(spark, out), ingest.cdc_messages(spark, base_dir))


def dau_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the active-device job; return the active-device table it keeps."""
    use_utc(spark)
    out = fresh_output_dir(spark, "dau_stream")
    run_to_end(jobs.start_dau(tables.stream_table(spark, base_dir, "app_logs"),
                              out, f"{out}/_checkpoint", ONCE))
    return _written(jobs.active_devices_table(out).read(spark), dashboard.device_first_visits(spark, base_dir))


def audience_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the audience job; return the active devices by period that its sketches give."""
    use_utc(spark)
    out = fresh_output_dir(spark, "audience_stream")
    run_to_end(jobs.start_audience(tables.stream_table(spark, base_dir, "app_logs"), out, f"{out}/_checkpoint", ONCE))
    path = f"{out}/device_sketches"
    found = audience.active_devices(spark.read.parquet(path)) if path_exists(spark, path) else None
    return _written(found, dashboard.active_devices_by_period(spark, base_dir))


def order_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the order job; return the orders table it keeps."""
    use_utc(spark)
    out = fresh_output_dir(spark, "order_stream")
    run_to_end(jobs.start_orders(tables.stream_table(spark, base_dir, "binlog_entries"),
                                 out, f"{out}/_checkpoint", ONCE))
    return _written(jobs.orders_table(out).read(spark), ingest.parse_orders(spark, base_dir))


def user_dimension_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the user dimension job; return the current user table."""
    use_utc(spark)
    out = fresh_output_dir(spark, "user_dimension_stream")
    run_to_end(jobs.start_users(tables.stream_table(spark, base_dir, "binlog_entries"),
                                out, f"{out}/_checkpoint_users", ONCE))
    return _written(jobs.users_table(out).read(spark), sales.user_latest(spark, base_dir))


def sale_detail_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the sale-detail job; return the sale-detail index."""
    use_utc(spark)
    out = fresh_output_dir(spark, "sale_detail_stream")
    run_to_end(jobs.start_sale_detail(tables.stream_table(spark, base_dir, "binlog_entries"), tables.dict_words(spark, base_dir),
                                      out, f"{out}/_checkpoint", ONCE))
    return _written(jobs.read_sale_detail(spark, out), sales.sale_detail_index(spark, base_dir))
