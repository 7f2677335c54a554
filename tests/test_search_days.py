"""Searches build their index for the asked days only."""

from __future__ import annotations

import datetime as dt

from compare import normalized_rows
from shopstream.plans import sales


def test_index_of_some_days_is_that_part_of_the_whole(spark, sf001):
    def rows(df):
        return normalized_rows([r.asDict(recursive=True) for r in df.collect()], df.columns)

    day = dt.date(2024, 3, 4)
    whole = sales.sale_detail_index(spark, sf001)
    some = sales.sale_detail_index(spark, sf001, spark.createDataFrame([(day,), (dt.date(2020, 1, 1),)], "day date"))
    want = rows(whole.where(whole.dt == day))
    assert want and rows(some) == want
