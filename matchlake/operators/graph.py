"""Graphs kept as tables of links: connected components and k-cores.

Both repeat a step over all links until nothing changes. Each step only passes
small values along the links and combines them per node before the shuffle, so
a node with very many links needs no task of its own. The joins of a round ask
for a merge: broadcasts would send the nodes through the driver in every round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from matchlake.session import stored


def both_ways(links: DataFrame) -> DataFrame:
    """Every link between two different nodes once in each direction: columns a and b."""
    there = links.where("a != b").select("a", "b")
    return there.unionByName(there.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def _round(state: DataFrame, changed: Column) -> tuple[DataFrame, int]:
    """The stored state after a round, and in how many rows it changed."""
    seen = Observation()
    state = stored(state.observe(seen, F.count_if(changed).alias("changed")), "graph-round")
    return state, seen.get.get("changed", 0)


def components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach: columns node and root.

    In each round a node takes the smallest root among its neighbours and then
    that root's own root, so a chain of n nodes takes about log n rounds.
    """
    links = stored(both_ways(links), "graph-links")
    roots = stored(links.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")), "graph-round")
    while True:
        root_of = roots.select(F.col("node").alias("_node"), F.col("root").alias("_root"))
        near = links.join(root_of.hint("merge"), F.col("b") == F.col("_node")).groupBy(F.col("a").alias("node")).agg(F.min("_root").alias("near"))
        lower = roots.join(near.hint("merge"), "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jumped = lower.join(root_of.hint("merge"), F.col("root") == F.col("_node")).select("node", "old", F.least("root", "_root").alias("root"))
        jumped, changed = _round(jumped, F.col("old") != F.col("root"))
        roots = jumped.select("node", "root")
        if not changed:
            return roots


def core_numbers(links: DataFrame) -> DataFrame:
    """Degree and core number of every linked node: columns node, degree, core.

    A node's core number is found by repeated lowering: starting from its
    degree, a node keeps the greatest h such that h of its neighbours still
    have h or more. Neighbours are counted per value, never listed.
    """
    links = stored(both_ways(links), "graph-links")
    state = stored(links.groupBy(F.col("a").alias("node")).agg(F.count("*").alias("degree")).withColumn("core", F.col("degree")), "graph-round")
    while True:
        own = state.select(F.col("node").alias("a"), F.col("core").alias("_own"))
        other = state.select(F.col("node").alias("b"), F.col("core").alias("_other"))
        values = links.join(other.hint("merge"), "b").join(own.hint("merge"), "a").groupBy("a", F.least("_own", "_other").alias("value")).count()
        falling = Window.partitionBy("a").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, 0)
        kept = values.withColumn("_upto", F.sum("count").over(falling)).groupBy(F.col("a").alias("node")).agg(
            F.max(F.least("value", "_upto")).alias("_new")
        )
        lowered = state.join(kept.hint("merge"), "node").select("node", "degree", F.col("core").alias("_old"), F.col("_new").alias("core"))
        lowered, changed = _round(lowered, F.col("_old") != F.col("core"))
        state = lowered.select("node", "degree", "core")
        if not changed:
            return state
