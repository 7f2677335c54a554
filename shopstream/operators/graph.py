"""Connected components of the device-account coupon graph (abuse rings).

Alternating large-star and small-star rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) over an edge DataFrame. Each
round is a pair of aggregations and joins on node ids; the loop stops when the
edges form stars around each component's smallest label, which takes
O(log^2 n) rounds. Lineage is cut every round with a reliable checkpoint in
the shared folder, so a lost executor recomputes one round, not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import ensure_checkpoint_dir


def coupon_links(events: DataFrame) -> DataFrame:
    """Undirected device-account links from coupon claims with a known account."""
    return (events.where((F.col("evid") == F.lit("coupon")) & F.col("uid").isNotNull())
            .select(F.concat(F.lit("device:"), "mid").alias("a"),
                    F.concat(F.lit("account:"), "uid").alias("b"))
            .distinct())


def _orient(edges: DataFrame) -> DataFrame:
    """Edges as (hi, lo) with hi > lo, self-loops and repeats removed."""
    return (edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
            .where(F.col("hi") != F.col("lo")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    m = both.groupBy("u").agg(F.min("v").alias("m"))
    m = m.select("u", F.least("u", "m").alias("m"))
    bigger = both.where(F.col("v") > F.col("u")).join(m, "u")
    return _orient(bigger.select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    j = e.join(m, "hi")
    moved = j.select(F.col("lo").alias("a"), F.col("m").alias("b"))
    kept = m.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return _orient(moved.unionByName(kept))


def _is_star_forest(e: DataFrame) -> bool:
    """Every node has at most one smaller neighbour and every such neighbour is a root."""
    multi = e.groupBy("hi").count().where(F.col("count") > 1).limit(1).count()
    if multi:
        return False
    chained = e.join(e.select(F.col("hi").alias("lo")), "lo", "left_semi").limit(1).count()
    return chained == 0


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, component) with component the smallest node label reachable from node."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.select("a", "b").distinct().checkpoint()
    e = _orient(edges).checkpoint()
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = _small_star(_large_star(e)).checkpoint()
    else:
        raise RuntimeError("connected components did not converge")
    nodes = (edges.select(F.col("a").alias("node"))
             .unionByName(edges.select(F.col("b").alias("node"))).distinct())
    parent = e.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    return (nodes.join(parent, "node", "left")
            .select("node", F.coalesce("root", "node").alias("component")))


def abuse_ring_components(events: DataFrame) -> DataFrame:
    """Device and account nodes with their ring (component label) and ring size."""
    comp = connected_components(coupon_links(events))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    kind = F.substring_index("node", ":", 1)
    return (comp.join(sizes, "component")
            .select(kind.alias("node_type"),
                    F.expr("substring(node, length(substring_index(node, ':', 1)) + 2)")
                    .alias("node_id"),
                    "component", "size"))
