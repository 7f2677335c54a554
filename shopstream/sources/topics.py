"""Message topics: the raw tables as Kafka topics, and routed messages back to topics.

The jobs take any DataFrame with the raw columns, so a Kafka deployment only
decodes its records into those columns. Kafka needs the
``spark-sql-kafka`` package on the classpath; without it ``format("kafka")``
fails at start, and the file streams of ``sources.tables`` serve instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.sources.tables import SCHEMAS


def read_topic(spark: SparkSession, servers: str, topic: str, table: str,
               starting_offsets: str = "earliest") -> DataFrame:
    """A topic of JSON records as a stream with the columns of raw table ``table``.

    Offsets live in the query checkpoint, not in a consumer group, so two jobs
    reading one topic never steal each other's records, and a restart resumes
    where the checkpoint says.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    record = F.from_json(F.col("value").cast("string"), SCHEMAS[table])
    return raw.select(record.alias("r")).select("r.*")


def write_topics(messages: DataFrame, servers: str, checkpoint: str):
    """Publish routed messages (columns ``topic`` and ``value``) to the topic of each row."""
    return (messages.select("topic", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("checkpointLocation", checkpoint)
            .start())
