"""The stored search index answers as the searches over change entries do."""

from __future__ import annotations

from collections import defaultdict

import pytest

from shopstream.operators import search, stored_index, tokens
from shopstream.plans import sales
from shopstream.plans import search as searches
from shopstream.session import use_utc
from shopstream.sources import tables


def test_pages_hold_the_best_hits_in_order(spark, sf01):
    ranked, details = defaultdict(list), {r.order_detail_id: r for r in sales.sale_detail_index(spark, sf01).collect()}
    for r in searches.search_rank(spark, sf01).collect():
        ranked[r.request_id].append((-round(r.score, 6), r.order_detail_id, r.score))
    want = []
    for r in tables.search_requests(spark, sf01).collect():
        if (r.startpage or 0) >= 1 and (r.page_size or 0) >= 1:
            first = (r.startpage - 1) * r.page_size
            want += [(r.request_id, first + i, line, score)
                     for i, (_, line, score) in enumerate(sorted(ranked[r.request_id])[first:first + r.page_size], 1)]
    got = searches.relevance_search(spark, sf01).collect()
    assert want and sorted((r.request_id, r.position, r.order_detail_id) for r in got) == sorted(w[:3] for w in want)
    scores = {w[:2]: w[3] for w in want}
    for r in got:
        line = details[r.order_detail_id].asDict()
        assert r.score == pytest.approx(scores[r.request_id, r.position])
        assert all(r[c] == line[c] for c in [*stored_index.LINE_COLUMNS, "dt"])


def test_a_search_reads_the_folders_it_asks_for(spark, sf001, tmp_path):
    use_utc(spark)
    index = sales.sale_detail_index(spark, sf001)
    stored_index.store(index, str(tmp_path))
    day = index.agg({"dt": "max"}).first()[0]
    stored_index.store(index.where(index.dt == day), str(tmp_path))  # a day written again replaces only itself
    assert spark.read.parquet(f"{tmp_path}/lines").count() == index.count()
    name = index.where((index.dt == day) & index.sku_name.isNotNull()).first().sku_name
    # a made-up request for the name of a product sold that day
    request = spark.createDataFrame([(1, None, str(day), name, 1, 5)], tables.SEARCH_REQUESTS_SCHEMA)
    parsed = search.parse_requests(request, tokens.dictionary_words(tables.dict_words(spark, sf001)))
    hits = stored_index.ranked_hits(parsed, str(tmp_path))
    assert hits.count() >= 1
    plan = hits._jdf.queryExecution().executedPlan().toString()
    assert "binlog_entries" not in plan and "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
