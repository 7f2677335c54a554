"""The log collector keeps no posts in memory between its outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopstream.sources import tables
from shopstream.streaming import jobs


def test_log_ingest_caches_no_posts(spark, sf001, tmp_path, monkeypatch):
    kept = []
    kind = type(spark.range(1))
    persist = kind.persist

    def counted(self: DataFrame, *args) -> DataFrame:
        kept.append(self.columns)
        return persist(self, *args)

    monkeypatch.setattr(kind, "persist", counted)
    query = jobs.start_log_ingest(tables.stream_table(spark, sf001, "app_logs"), f"{tmp_path}/out",
                                  f"{tmp_path}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    assert query.exception() is None
    assert spark.read.parquet(f"{tmp_path}/out/archive").count() == tables.app_logs(spark, sf001).count()
    assert kept == []
