"""Sale-search queries: one result per search request over the sale-detail index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import search, stored_index, tokens
from shopstream.plans.sales import sale_detail_index
from shopstream.session import checkpointed, fresh_output_dir, use_utc
from shopstream.sources import tables


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    dictionary = tokens.dictionary_words(tables.dict_words(spark, base_dir))
    return search.parse_requests(tables.search_requests(spark, base_dir), dictionary)


def _asked(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parsed requests, computed once, and the index of the days that they ask for."""
    parsed = checkpointed(_parsed(spark, base_dir))
    index = sale_detail_index(spark, base_dir, parsed.where("valid").select("day").distinct())
    return parsed, index.select("dt", "order_detail_id", "sku_tokens", "user_gender", "user_age")


def _counted(spark: SparkSession, base_dir: str, *by: str) -> tuple[DataFrame, DataFrame]:
    """Parsed requests, and how many lines each search hits by the columns ``by``."""
    parsed, index = _asked(spark, base_dir)
    return parsed, search.match_wordings(parsed, search.wordings(index, *by))


def keyword_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """(request, line) for every line of the asked day holding every keyword token."""
    parsed, index = _asked(spark, base_dir)
    lines = checkpointed(index.select("dt", "order_detail_id", "sku_tokens"))
    matched = search.match_wordings(parsed, search.wordings(lines))
    return search.hit_lines(parsed, matched.select("request_id", "dt", "sku_tokens"), lines)


def search_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits per request before paging."""
    return search.search_total(*_counted(spark, base_dir))


def gender_facet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top two buyer genders per request."""
    parsed, hits = _counted(spark, base_dir, "user_gender")
    return search.for_all_requests(parsed, search.gender_facet(hits))


def age_facet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 120 buyer ages per request."""
    parsed, hits = _counted(spark, base_dir, "user_age")
    return search.for_all_requests(parsed, search.age_facet(hits))


def gender_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent of hits by M and F buyers per request."""
    return search.gender_share(search.share_counts(*_counted(spark, base_dir, "user_gender", "user_age")))


def age_band_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent of hits per buyer age band per request."""
    return search.age_band_share(search.share_counts(*_counted(spark, base_dir, "user_gender", "user_age")))


def search_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """The requested page of each request's hits."""
    parsed, index = _asked(spark, base_dir)
    lines = checkpointed(index.select("dt", "order_detail_id", "sku_tokens"))
    matched = search.match_wordings(parsed, search.wordings(lines))
    return search.search_page(parsed, search.page_lines(parsed, matched, lines))


def search_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """BM25 relevance of every hit."""
    parsed, index = _asked(spark, base_dir)
    lines = checkpointed(index.select("dt", "order_detail_id", "sku_tokens"))
    worded = search.wordings(lines)
    return search.hit_lines(parsed, search.search_rank(search.match_wordings(parsed, worded), worded), lines)


def sale_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full search response per request: total, shares and the page's ids."""
    parsed, index = _asked(spark, base_dir)
    index = checkpointed(index)
    counts = search.share_counts(parsed, search.match_wordings(parsed, search.wordings(index, "user_gender", "user_age")))
    matched = search.match_wordings(parsed, search.wordings(index))
    return search.sale_search(counts, search.search_page(parsed, search.page_lines(parsed, matched, index)))


def relevance_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The requested page of each request, most relevant lines first, from a stored index.

    The index of all days is built here first. A service keeps it and calls ``stored_index.relevance_page``.
    """
    parsed = checkpointed(_parsed(spark, base_dir))
    path = fresh_output_dir(spark, "search-index")
    stored_index.store(checkpointed(sale_detail_index(spark, base_dir)), path)
    return stored_index.relevance_page(parsed, path)
