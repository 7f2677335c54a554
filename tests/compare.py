"""Run expected-result SQL in DuckDB over raw parquet tables and compare rows with Spark."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["app_logs", "binlog_entries", "search_requests", "provinces", "dict_words"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("f", round(float(v), 6))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def normalized_rows(rows, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in rows)


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()], names


def diff(spark_df, con, sql: str, limit: int = 5):
    """Return (missing_in_spark, extra_in_spark) samples and counts."""
    cols = spark_df.columns
    s = normalized_rows([r.asDict(recursive=True) for r in spark_df.collect()], cols)
    d_rows, d_names = duck_rows(con, sql)
    assert set(cols) <= set(d_names), f"SQL result lacks columns {set(cols) - set(d_names)}"
    d = normalized_rows(d_rows, cols)
    missing = d - s
    extra = s - d
    return (sum(missing.values()), list(missing)[:limit],
            sum(extra.values()), list(extra)[:limit], sum(d.values()))
