"""A search index on disk: built once, then searched without touching change entries.

Under its folder lie ``lines`` (the sale lines by day), ``postings`` (which wordings hold a
token and how often, by day and by a hash of the token) and ``tokens`` (how many lines
of a day hold a token, beside the day's line count and mean length). A wording stands for the lines of a
day whose names have the same tokens; its smallest line id names it. A search reads the folders of the days
and token parts that it asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.operators import search
from shopstream.session import checkpointed

# Folders that the tokens of a day are dealt out to.
TOKEN_PARTS = 16
LINE_COLUMNS = ["order_id", "order_status", "create_time", "user_id", "sku_id", "user_gender", "user_age", "user_level",
                "sku_price", "sku_name"]


def _part(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(TOKEN_PARTS)).cast("int")


def _write(rows: DataFrame, path: str, *by: str) -> None:
    (rows.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def store(sales: DataFrame, path: str) -> None:
    """Write the index of the days in ``sales``; other days that it holds stay as they are."""
    same = Window.partitionBy("dt", "sku_tokens")
    lines = sales.withColumn("wording", F.min("order_detail_id").over(same))
    worded = search.wordings(lines, "wording")
    found = search.postings(worded).withColumn("part", _part(F.col("term")))
    _write(lines.select("order_detail_id", "wording", *LINE_COLUMNS, "dt"), f"{path}/lines", "dt")
    _write(found.select("wording", "term", "tf", "dl", "dt", "part"), f"{path}/postings", "dt", "part")
    _write(search.token_counts(worded), f"{path}/tokens", "dt")


def _read(spark: SparkSession, path: str, **wanted: list) -> DataFrame:
    """A table of the index, only the folders with the wanted values."""
    table = spark.read.parquet(path)
    for column, values in wanted.items():
        table = table.where(F.col(column).isin(values))
    return table


def ranked_hits(parsed: DataFrame, path: str) -> DataFrame:
    """(request_id, dt, wording, score): wordings that hold all tokens of a search, with their BM25 score.

    Requests for the same day and words are one search, under the smallest of them. The days and token
    parts asked for come to the driver: a few numbers for each day of the calendar.
    """
    spark = parsed.sparkSession
    asked = checkpointed(search.with_search(parsed).where("request_id = search_id").dropDuplicates(["request_id"])
                         .select("request_id", F.col("day").alias("dt"), F.size("terms").alias("n_terms"),
                                 F.explode("terms").alias("term")).withColumn("part", _part(F.col("term"))))
    folders = asked.select("dt", "part").distinct().collect()
    days, parts = sorted({r.dt for r in folders}), sorted({r.part for r in folders})
    counts = _read(spark, f"{path}/tokens", dt=days)
    found = _read(spark, f"{path}/postings", dt=days, part=parts).drop("part")
    scored = asked.drop("part").join(counts, ["dt", "term"]).join(found, ["dt", "term"])
    return (scored.groupBy("request_id", "dt", "wording", "n_terms")
            .agg(F.count("*").alias("matched"), F.sum(search.bm25_part()).alias("score"))
            .where("matched = n_terms").select("request_id", "dt", "wording", "score"))


def relevance_page(parsed: DataFrame, path: str, spread: int = 32) -> DataFrame:
    """The requested page of each request, most relevant lines first.

    Scores count to six decimals; equal ones go by line id. Only the lines that may be on
    a page or before it are ranked, in ``spread`` groups for each search first.
    """
    days = [r.day for r in parsed.where("valid").select("day").distinct().collect()]
    lines = _read(parsed.sparkSession, f"{path}/lines", dt=days)
    asked = parsed.where("startpage >= 1 and page_size >= 1")
    hits = search.page_lines(asked, ranked_hits(asked, path), lines, "wording").drop("wording")
    shown = search.ranked_page(asked, hits, [F.round("score", 6).desc(), F.col("order_detail_id").asc()], spread)
    return shown.join(lines, ["dt", "order_detail_id"]).select("request_id", "position", "order_detail_id", "score", *LINE_COLUMNS, "dt")
