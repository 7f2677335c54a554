"""Each query with expected-result SQL returns exactly the rows DuckDB computes from it."""

from __future__ import annotations

import pytest

from compare import diff, duck
from shopstream.plans import alerts, dashboard, ingest, expected_sql, sales, search

PLAN_MODULES = [ingest, dashboard, sales, search, alerts]


def plan(name):
    for module in PLAN_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", expected_sql.available())
def test_matches_expected_sql(spark, sf001, name):
    missing, missing_rows, extra, extra_rows, ref_count = diff(
        plan(name)(spark, sf001), duck(sf001), expected_sql.load(name))
    assert (missing, extra) == (0, 0), (missing_rows, extra_rows)
