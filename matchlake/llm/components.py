"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Root of every linked node: columns node and root, from links with long columns a and b.

    In each round every node joins the neighbour that comes first in a hashed
    order (or itself), twice over, and links are rewritten to the joined nodes.
    A star vanishes in one round and a chain shrinks by a constant factor, so
    the number of rounds is logarithmic. Links within a joined group disappear,
    which keeps a hot group from being carried along. Nodes without links are
    not listed.
    """
    left = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    roots = None
    while not left.isEmpty():
        both = left.select("a", "b").unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.min(F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("id")))
        own = F.struct(F.xxhash64("a").alias("h"), F.col("a").alias("id"))
        joined = both.groupBy("a").agg(first.alias("first")).select(F.col("a").alias("node"), F.least("first", own)["id"].alias("up"))
        joined = stored(joined, "links-up")
        above = joined.select(F.col("node").alias("_n"), F.col("up").alias("_u"))
        step = stored(joined.join(above, F.col("up") == F.col("_n")).select("node", F.col("_u").alias("up")), "links-step")
        if roots is None:
            roots = step.select("node", F.col("up").alias("root"))
        else:
            to = step.select(F.col("node").alias("_n"), "up")
            roots = roots.join(to, F.col("root") == F.col("_n"), "left").select("node", F.coalesce("up", "root").alias("root"))
        roots = stored(roots, "links-roots")
        ends_a = step.select(F.col("node").alias("a"), F.col("up").alias("_a"))
        ends_b = step.select(F.col("node").alias("b"), F.col("up").alias("_b"))
        left = left.join(ends_a, "a").join(ends_b, "b").where("_a != _b")
        left = stored(left.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct(), "links")
    if roots is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
