"""Connected components on DataFrames, by alternating large-star and small-star rounds.

Input is bipartite: entities on one side, shared attribute values (an email, a phone) on the
other, one edge per (entity, value). Each value first becomes a star: every member is linked to
the value's smallest member, so a value shared by a huge group costs one edge per member, never
members squared. The entity graph is then contracted with the alternating algorithm of Kiveris
et al. ("Connected Components in MapReduce and Beyond", 2014): a large-star step links every
larger neighbour of a node to the node's smallest neighbour, a small-star step links every
smaller neighbour to the smallest of them. Each step is two aggregations and a join; the number
of rounds grows with log^2 of the component size rather than with its diameter. When a round
(large-star then small-star) changes nothing, every component is a star around its smallest id.
Each round's edges are checkpointed to the shared folder, so lineage stays short and a lost
executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantera import storage


def _symmetric(pairs: DataFrame) -> DataFrame:
    """Both orientations of each (a, b) edge as (u, v), without self loops or repeats."""
    both = pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        pairs.select(F.col("b").alias("u"), F.col("a").alias("v")))
    return both.where(F.col("u") != F.col("v")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m"))
    linked = e.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return _symmetric(linked)


def _small_star(e: DataFrame) -> DataFrame:
    low = e.where(F.col("v") < F.col("u"))
    m = low.groupBy("u").agg(F.min("v").alias("m"))
    linked = low.join(m, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
        m.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return _symmetric(linked)


def _same(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``nodes(id)`` and ``edges(id, value)`` to ``(id, component)``; component = smallest id.

    Raises if the graph has not settled after ``max_rounds`` rounds (no partial answer).
    """
    member = edges.select("id", "value").distinct()
    root = member.groupBy("value").agg(F.min("id").alias("_root"))
    star = member.join(root, "value").select(F.col("id").alias("a"), F.col("_root").alias("b"))
    e = storage.cut_lineage(_symmetric(star))
    for _ in range(max_rounds):
        nxt = storage.cut_lineage(_small_star(storage.cut_lineage(_large_star(e))))
        if _same(nxt, e):
            # A round that changes nothing leaves every component a star around its smallest id.
            label = e.groupBy("u").agg(F.min("v").alias("_m")).select(
                F.col("u").alias("id"), F.least("u", "_m").alias("component"))
            ids = nodes.select("id").distinct()
            return ids.join(label, "id", "left").select("id", F.coalesce("component", F.col("id")).alias("component"))
        e = nxt
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def component_sizes(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select("id", "component", "size")
