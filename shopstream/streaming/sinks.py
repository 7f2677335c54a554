"""Replay-safe parquet sinks for ``foreachBatch``.

Parquet has no MERGE, so a keyed table is a log of changes: each micro-batch
appends its rows, and readers keep the preferred row of each key. What a batch
writes depends on the batch alone, not on the size of the table. To shorten the log,
write what ``read`` returns to a new folder in a batch job and read from there; where a table
format with MERGE INTO is available, it should replace this class.

Batches are told apart by the id of their checkpoint and their number in it. A
job that starts over with a new checkpoint counts from 0 again and still adds to
what older runs wrote.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave a query's checkpoint when it first started."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def best_per_key(df: DataFrame, key: list[str], prefer: list[Column]) -> DataFrame:
    """Keep one row per key: the first by ``prefer``."""
    w = Window.partitionBy(*key).orderBy(*prefer)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


class KeyedTable:
    """A parquet table partitioned by one column and upserted by key from micro-batches.

    ``prefer`` orders competing rows of a key and the first wins, whichever batch
    brought it, so the order of batches does not matter. ``relocating`` says that a
    key's partition value may change; otherwise a filter on it reaches the files.
    """

    def __init__(self, path: str, key: list[str], prefer: list[Column], partition_by: str,
                 relocating: bool = False):
        self.path = path.rstrip("/")
        self.key = key if relocating else list(dict.fromkeys([partition_by, *key]))
        self.prefer = prefer
        self.partition_by = partition_by

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The current row of each key; None before the first batch."""
        if not path_exists(spark, self.path):
            return None
        return best_per_key(spark.read.parquet(self.path).drop("batch_id"), self.key, self.prefer)

    def upsert(self, batch: DataFrame, batch_id: str) -> None:
        """Append the batch's rows; a batch that comes again replaces what it wrote before."""
        write_batch_output(batch, self.path, batch_id, [self.partition_by])


def write_batch_output(batch: DataFrame, path: str, batch_id: str,
                       partition_by: list[str] | None = None) -> None:
    """Append-only output of one micro-batch, replay-safe.

    Rows go under ``batch_id=<id>`` (inside any other partition columns) with a
    dynamic partition overwrite, so replaying a batch rewrites exactly what it
    wrote before and nothing else.
    """
    cols = list(partition_by or []) + ["batch_id"]
    (batch.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))
