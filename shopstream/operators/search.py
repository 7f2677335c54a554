"""Sale search: keyword requests against the day's sale-detail index.

Whether a line is a hit depends on the tokens of its product name alone. So lines of a day
with equal tokens are matched as one wording, and requests for the same day and words as one
search, through an inverted index of (day, token). Answers go to all requests of a search in the
end. Frames of hits have the smallest request of each search as ``request_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions import columns as C
from shopstream.operators.tokens import tokenize

# Age bands of the share report: id, lower bound (inclusive), upper bound (inclusive).
AGE_BANDS = [("under_20", None, 19), ("20_to_29", 20, 29), ("30_and_over", 30, None)]
GENDERS = ["M", "F"]


def parse_requests(requests: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Requests with their search day, distinct keyword tokens and a validity flag."""
    toks = tokenize(requests, "keyword", dictionary)
    r = requests.join(toks, requests["keyword"].eqNullSafe(toks["keyword"]), "left")
    terms = F.array_distinct(F.coalesce(toks["tokens"], F.array().cast("array<string>")))
    day = C.strict_date(requests["dt"])
    return r.select(requests["request_id"], day.alias("day"), terms.alias("terms"),
                    requests["startpage"], requests["page_size"],
                    (day.isNotNull() & (F.size(terms) > 0)).alias("valid"))


def postings(sales: DataFrame) -> DataFrame:
    """One row per distinct token of each row of ``sales``, with the token's count and the name's length."""
    p = sales.withColumn("dl", F.size("sku_tokens")).withColumn("term", F.explode(F.array_distinct("sku_tokens")))
    return p.withColumn("tf", F.size(F.filter("sku_tokens", lambda x: x == F.col("term"))))


def with_search(parsed: DataFrame) -> DataFrame:
    """Add ``search_id``: the smallest valid request for the same day and words; null for invalid ones."""
    alone = F.when(~F.col("valid"), F.col("request_id"))
    same = Window.partitionBy("day", F.array_sort("terms"), alone)
    return parsed.withColumn("search_id", F.when(F.col("valid"), F.min("request_id").over(same)))


def wordings(sales: DataFrame, *by: str) -> DataFrame:
    """How many ``lines`` of a day have equal name tokens, and equal values of the columns ``by``."""
    return sales.groupBy("dt", "sku_tokens", *by).agg(F.count(F.lit(1)).alias("lines"))


def match_wordings(parsed: DataFrame, worded: DataFrame) -> DataFrame:
    """The wordings that hold every token of a search, with its ``request_id`` and ``terms``."""
    q = (with_search(parsed).where("request_id = search_id").dropDuplicates(["request_id"])
         .select("request_id", F.col("day").alias("dt"), "terms", F.col("terms")[0].alias("term")))
    w = worded.withColumn("term", F.explode(F.array_distinct("sku_tokens")))
    return (q.join(w, ["dt", "term"]).drop("term")
            .where(F.forall("terms", lambda x: F.array_contains("sku_tokens", x))))


def for_all_requests(parsed: DataFrame, found: DataFrame) -> DataFrame:
    """Rows found for a search, once for each of its requests."""
    asked = with_search(parsed).where("valid").select(F.col("request_id").alias("_asked"), "search_id")
    return (asked.join(found, F.col("search_id") == F.col("request_id"))
            .select(F.col("_asked").alias("request_id"), *[c for c in found.columns if c != "request_id"]))


def hit_lines(parsed: DataFrame, matched: DataFrame, sales: DataFrame, spread: int = 8) -> DataFrame:
    """(request, line) for every hit, with the columns that ``matched`` has beside a wording.

    The result grows with requests times lines. It comes from the last join and is not shuffled;
    the lines of a wording are dealt out to ``spread`` parts, so that no task makes all hits of a popular product.
    """
    beside = [c for c in matched.columns if c not in ("request_id", "dt", "sku_tokens")]
    requests = (with_search(parsed).where("valid").groupBy(F.col("search_id").alias("request_id"))
                .agg(F.collect_list("request_id").alias("_requests")))
    asked = matched.join(requests, "request_id").drop("request_id").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    part = F.pmod(F.xxhash64("order_detail_id"), F.lit(spread)).cast("int")
    tasks = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = (sales.select("dt", "sku_tokens", "order_detail_id", part.alias("_part"))
             .repartition(tasks, "dt", "sku_tokens", "_part"))
    return (lines.join(asked, ["dt", "sku_tokens", "_part"])
            .select(F.explode("_requests").alias("request_id"), "order_detail_id", *beside))


def search_total(parsed: DataFrame, hits: DataFrame) -> DataFrame:
    """Hits per request before paging; 0 for invalid requests or no match."""
    n = hits.groupBy(F.col("request_id").alias("search_id")).agg(F.sum("lines").alias("total"))
    return (with_search(parsed).select("request_id", "search_id").join(n, "search_id", "left")
            .select("request_id", F.coalesce("total", F.lit(0)).cast("long").alias("total")))


def _top_buckets(hits: DataFrame, key: str, out: str, k: int, tie) -> DataFrame:
    counts = (hits.where(F.col(key).isNotNull())
              .groupBy("request_id", key).agg(F.sum("lines").alias("hits")))
    w = Window.partitionBy("request_id").orderBy(F.col("hits").desc(), tie)
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("request_id", F.col("rank").cast("int").alias("rank"),
                    F.col(key).alias(out), "hits"))


def gender_facet(hits: DataFrame, k: int = 2) -> DataFrame:
    """The ``k`` genders with most hits per search (exact values; null is no bucket)."""
    return _top_buckets(hits, "user_gender", "gender", k, F.col("user_gender").asc())


def age_facet(hits: DataFrame, k: int = 120) -> DataFrame:
    """The ``k`` ages with most hits per search, ties to the smaller age."""
    return _top_buckets(hits, "user_age", "user_age", k, F.col("user_age").asc())


def share_counts(parsed: DataFrame, hits: DataFrame) -> DataFrame:
    """Per request: total hits, hits per gender letter and per age band (one aggregation)."""
    def lines(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("lines")))

    aggs = [F.sum("lines").alias("total")]
    for g in GENDERS:
        aggs.append(lines(F.col("user_gender") == F.lit(g)).alias(f"g_{g}"))
    for band, lo, hi in AGE_BANDS:
        cond = F.col("user_age").isNotNull()
        if lo is not None:
            cond = cond & (F.col("user_age") >= lo)
        if hi is not None:
            cond = cond & (F.col("user_age") <= hi)
        aggs.append(lines(cond).alias(f"b_{band}"))
    counts = hits.groupBy(F.col("request_id").alias("search_id")).agg(*aggs)
    filled = with_search(parsed).select("request_id", "search_id").join(counts, "search_id", "left")
    return filled.select("request_id", *[F.coalesce(c, F.lit(0)).alias(c)
                                         for c in counts.columns if c != "search_id"])


def gender_share(counts: DataFrame) -> DataFrame:
    """Percent of each request's hits bought by M and by F buyers."""
    rows = F.array(*[F.struct(F.lit(g).alias("gender"),
                              C.percent_half_up(F.col(f"g_{g}"), F.col("total")).alias("pct"))
                     for g in GENDERS])
    return counts.select("request_id", F.inline(rows))


def age_band_share(counts: DataFrame) -> DataFrame:
    """Percent of each request's hits per age band; null ages count only in the total."""
    rows = F.array(*[F.struct(F.lit(b).alias("band"),
                              C.percent_half_up(F.col(f"b_{b}"), F.col("total")).alias("pct"))
                     for b, _, _ in AGE_BANDS])
    return counts.select("request_id", F.inline(rows))


def _asked_pages(parsed: DataFrame) -> DataFrame:
    return (with_search(parsed).where("valid and startpage >= 1 and page_size >= 1")
            .select("request_id", "search_id", F.col("startpage").cast("long").alias("page"),
                    F.col("page_size").cast("long").alias("size")))


def _reach(pages: DataFrame) -> DataFrame:
    """How many hits of each search its pages need."""
    return pages.groupBy("search_id").agg(F.max(F.col("page") * F.col("size")).alias("last"))


def page_lines(parsed: DataFrame, matched: DataFrame, lines: DataFrame, wording: str = "sku_tokens") -> DataFrame:
    """``matched`` with the first lines of each wording, as many as the pages of its search can show."""
    of_wording = Window.partitionBy("dt", wording).orderBy("order_detail_id")
    placed = lines.select("dt", wording, "order_detail_id", F.row_number().over(of_wording).alias("_place"))
    asked = matched.join(_reach(_asked_pages(parsed)), F.col("request_id") == F.col("search_id")).drop("search_id")
    return asked.join(placed, ["dt", wording]).where("_place <= last").drop("_place", "last")


def ranked_page(parsed: DataFrame, hits: DataFrame, order: list[Column], spread: int = 32) -> DataFrame:
    """The hits on the requested page of each request, with their ``position`` by ``order``.

    Hits of a search are spread over ``spread`` hash buckets first, and each bucket keeps
    those that a page can reach. So a keyword that a large share of a day
    matches never sorts all its hits in one task.
    """
    pages = _asked_pages(parsed)
    h = hits.withColumnRenamed("request_id", "search_id").join(_reach(pages), "search_id")
    in_bucket = Window.partitionBy("search_id", F.pmod(F.xxhash64("order_detail_id"), F.lit(spread))).orderBy(*order)
    near = h.withColumn("_place", F.row_number().over(in_bucket)).where("_place <= last")
    ranked = (near.withColumn("position", F.row_number().over(Window.partitionBy("search_id").orderBy(*order)))
              .where("position <= last").drop("_place", "last"))
    paged = (ranked.join(pages.select("search_id", "size").distinct(), "search_id")
             .withColumn("page", F.expr("(position - 1) div size + 1")))
    return paged.join(pages, ["search_id", "size", "page"]).drop("search_id", "size", "page")


def search_page(parsed: DataFrame, hits: DataFrame, spread: int = 32) -> DataFrame:
    """The requested page of each request's hits ordered by order_detail_id."""
    return (ranked_page(parsed, hits.select("request_id", "order_detail_id"), [F.col("order_detail_id").asc()], spread)
            .select("request_id", "position", "order_detail_id"))


def bm25_part(k1: float = 1.2, b: float = 0.75) -> Column:
    """What a token adds to the score of a line, from tf, dl, n_with_term, n_docs and avgdl."""
    n = F.col("n_with_term")
    idf = F.log(F.lit(1.0) + (F.col("n_docs") - n + F.lit(0.5)) / (n + F.lit(0.5)))
    tf = F.col("tf").cast("double")
    norm = tf + F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("dl") / F.col("avgdl"))
    return idf * tf * F.lit(k1 + 1.0) / norm


def token_counts(worded: DataFrame) -> DataFrame:
    """Per day and token: the lines that hold it, beside the day's lines and their mean token count."""
    lines = F.sum("lines")
    days = worded.groupBy("dt").agg(lines.alias("n_docs"), (F.sum(F.col("lines") * F.size("sku_tokens")) / lines).alias("avgdl"))
    return postings(worded).groupBy("dt", "term").agg(lines.alias("n_with_term")).join(days, "dt")


def search_rank(matched: DataFrame, worded: DataFrame, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """BM25 score of every matched wording over the sale lines of its day: all its lines have this score."""
    terms = (postings(matched.select("request_id", "dt", "sku_tokens", "terms"))
             .where(F.array_contains("terms", F.col("term"))).join(token_counts(worded), ["dt", "term"]))
    return terms.groupBy("request_id", "dt", "sku_tokens").agg(F.sum(bm25_part(k1, b)).alias("score"))


def sale_search(counts: DataFrame, page: DataFrame) -> DataFrame:
    """One response per request: total, shares over all hits, and the page's ids in order."""
    detail = page.groupBy("request_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "order_detail_id"))),
                    lambda x: x["order_detail_id"]).alias("detail"))
    pct = C.percent_half_up
    t = F.col("total")
    return (counts.join(detail, "request_id", "left")
            .select("request_id", t.cast("long").alias("total"),
                    pct(F.col("g_M"), t).alias("male_pct"),
                    pct(F.col("g_F"), t).alias("female_pct"),
                    pct(F.col("b_under_20"), t).alias("under_20_pct"),
                    pct(F.col("b_20_to_29"), t).alias("from_20_to_29_pct"),
                    pct(F.col("b_30_and_over"), t).alias("from_30_pct"),
                    F.coalesce("detail", F.array().cast("array<string>")).alias("detail")))
