"""Session settings every job relies on, and the shared folder for job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Days and hours are UTC throughout the warehouse.
SESSION_TIME_ZONE = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session settings that parsing relies on: UTC dates and hours, repeated JSON keys."""
    if spark.conf.get("spark.sql.session.timeZone") != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    # A post may name a key twice; the last value counts, as in most JSON parsers.
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys", "false") != "true":
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep their written tables there. When the setting is
    missing on a local session (tests, a laptop) a fresh local folder is made and
    registered; on a cluster the setting is required, because a machine-local
    folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    local = tempfile.mkdtemp(prefix="shopstream-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` writes under the shared folder."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return base


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """Compute ``df`` once into the shared folder and read it back from there.

    Plans that use one expensive intermediate several times (parsed records
    feeding three daily metrics, the sale index feeding hits and statistics)
    would otherwise recompute it per use. A reliable checkpoint also cuts the
    lineage, so a lost executor recomputes from the checkpoint, not the raw log.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
