"""Approximate nearest neighbours by a forest of random-projection trees.

Every tree splits the space by hyperplanes between two random vectors of a
bounded sample; every vector of the table is then filed under its leaf in each
tree. A query walks all trees through one shared priority queue: the branch
whose hyperplanes lie closest comes next, from whichever tree, until the leaves
visited hold a set share of the table. The vectors in these leaves are ranked by
their exact distance.

Work is spread by leaf. A leaf with many vectors is split into blocks, each of
which ranks its own candidates and returns only its nearest few.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.llm.storage import hashed_sample, read_table, stored
from matchlake.llm.vectors import comparable_vectors, matrix, one_table_per_length

TREES, DEPTH = 8, 8
# Vectors read to place the hyperplanes.
SAMPLE = 20_000
# A query visits leaves until they hold this many vectors per vector of the table (a vector counts in
# each tree), and at least LEAST_VISITED in all. Embeddings without clear clusters need this much.
VISITED_SHARE = 1.25
LEAST_VISITED = 16_000
BLOCK_ROWS = 8192


@dataclass
class Forest:
    """Hyperplanes of all trees in heap order: node n has the children 2n + 1 and 2n + 2."""

    normals: np.ndarray  # tree, inner node, dimension
    offsets: np.ndarray  # tree, inner node

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of every vector in every tree."""
        out = np.zeros((len(vectors), len(self.normals)), np.int64)
        for tree, (normals, offsets) in enumerate(zip(self.normals, self.offsets)):
            margins = vectors @ normals.T - offsets
            node = np.zeros(len(vectors), np.int64)
            while len(node) and node[0] < len(offsets):
                node = 2 * node + 1 + (margins[np.arange(len(node)), node] > 0)
            out[:, tree] = node - len(offsets)
        return out

    def visit(self, query: np.ndarray, sizes: np.ndarray, enough: float) -> list[tuple[int, int]]:
        """Leaves (tree, leaf) in the order of the shared queue until they hold ``enough`` vectors."""
        inner = self.offsets.shape[1]
        margins = np.einsum("tnd,d->tn", self.normals, query) - self.offsets
        queue = [(0.0, tree, 0) for tree in range(len(self.normals))]
        found, held = [], 0
        while queue and held < enough:
            behind, tree, node = heapq.heappop(queue)
            while node < inner:
                margin = margins[tree, node]
                near = 2 * node + 1 + int(margin > 0)
                far = 4 * node + 3 - near
                heapq.heappush(queue, (max(behind, abs(margin)), tree, far))
                node = near
            if size := sizes[tree, node - inner]:
                found.append((tree, node - inner))
                held += size
        return found


def grow_forest(sample: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 5) -> Forest:
    rng = np.random.default_rng(seed)
    inner = 2**depth - 1
    forest = Forest(np.zeros((trees, inner, sample.shape[1])), np.zeros((trees, inner)))
    for tree in range(trees):
        rows = {0: np.arange(len(sample))}
        for node in range(inner):
            here = rows.pop(node)
            if len(here) > 1:
                a, b = sample[rng.choice(here, 2, replace=False)]
                normal = a - b
                normal = normal / (np.linalg.norm(normal) or 1.0)
                along = sample[here] @ normal
                forest.normals[tree, node], forest.offsets[tree, node] = normal, np.median(along)
                right = along > forest.offsets[tree, node]
            else:
                right = np.zeros(len(here), bool)
            rows[2 * node + 1], rows[2 * node + 2] = here[~right], here[right]
    return forest


def _nearest(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest rows of each query among the leaf blocks it visits in this task."""
    if queries.empty or rows.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
    blocks = dict(tuple(rows.groupby(["tree", "leaf", "block"], sort=False)))
    found = []
    for key, asking in queries.groupby(["tree", "leaf", "block"], sort=False):
        if key not in blocks:
            continue
        ids, vectors = blocks[key]["vec_id"].to_numpy(), matrix(blocks[key]["embedding"])
        for query_id, query in zip(asking["query_id"], asking["embedding"]):
            distance = np.sqrt(((vectors - np.asarray(query, np.float64)) ** 2).sum(axis=1))
            others = np.flatnonzero(ids != query_id)
            if len(others) > k:
                # Everything up to the k-th distance, so that ties are settled by id below.
                others = others[distance[others] <= np.partition(distance[others], k - 1)[k - 1]]
            order = others[np.lexsort((ids[others], distance[others]))]
            order = order[np.sort(np.unique(ids[order], return_index=True)[1])][:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[order], "score": distance[order]}))
    if not found:
        return _nearest(queries.iloc[:0], rows, k)
    out = pd.concat(found).drop_duplicates(["query_id", "vec_id"]).sort_values(["query_id", "score", "vec_id"])
    return out.groupby("query_id").head(k)


def nearest_neighbours(queries: DataFrame, table: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by Euclidean distance.

    Both inputs have vec_id and embedding. Returns query_id, rank (from 1),
    vec_id and score (the distance), ties by vec_id. A query is never its own
    neighbour, and a repeated vec_id is listed once, at its nearest. Null, zero
    and non-finite vectors take no part, and a query meets vectors of its own
    length; empty inputs give an empty result; other columns are ignored.
    """
    found = [_nearest_of_length(queries, rows, k) for rows in one_table_per_length(table)]
    return reduce(DataFrame.unionByName, found, table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double"))


def _nearest_of_length(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    spark = rows.sparkSession
    sample = hashed_sample(rows, "vec_id", SAMPLE).toPandas()
    forest = grow_forest(matrix(sample["embedding"]))
    width = sample["embedding"].map(len).iloc[0]

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaves=list(forest.leaves(matrix(batch["embedding"]))))

    filed = stored(rows.mapInPandas(file, "vec_id long, embedding array<float>, leaves array<long>"), "forest")
    filed = filed.select("vec_id", "embedding", F.posexplode("leaves").alias("tree", "leaf"))
    # One count per leaf of the forest, whatever the size of the table.
    sizes = np.zeros((TREES, 2**DEPTH), np.int64)
    for r in filed.groupBy("tree", "leaf").count().collect():
        sizes[r.tree, r.leaf] = r["count"]
    blocks = -(-sizes // BLOCK_ROWS)
    enough = max(VISITED_SHARE * sizes[0].sum(), LEAST_VISITED)
    tasks = int(max(2 * spark.sparkContext.defaultParallelism, sizes.sum() // (4 * BLOCK_ROWS)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query_id, query in zip(batch["vec_id"], batch["embedding"]):
                visits = forest.visit(np.asarray(query, np.float64), sizes, enough)
                places = [(query_id, query, t, leaf, b) for t, leaf in visits for b in range(blocks[t, leaf])]
                yield pd.DataFrame(places, columns=["query_id", "embedding", "tree", "leaf", "block"])

    asked = comparable_vectors(queries).where(F.size("embedding") == int(width)).dropDuplicates(["vec_id"])
    asked = asked.mapInPandas(search, "query_id long, embedding array<float>, tree int, leaf long, block long")
    counts = F.array(*[F.array(*[F.lit(int(n)) for n in row]) for row in blocks]) if blocks.max() > 1 else None
    per_leaf = F.lit(1) if counts is None else F.get(F.get(counts, F.col("tree")), F.col("leaf").cast("int"))
    filed = filed.withColumn("block", F.pmod(F.xxhash64("vec_id"), per_leaf).cast("bigint"))
    task = F.pmod(F.xxhash64(F.col("tree").cast("int"), "leaf", "block"), F.lit(tasks)).alias("task")
    near = (
        asked.select("*", task)
        .groupBy("task")
        .cogroup(filed.select("*", task).groupBy("task"))
        .applyInPandas(lambda q, r: _nearest(q, r, k), "query_id long, vec_id long, score double")
    )
    near = near.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector id among all embeddings."""
    table = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(table.where(F.col("vec_id") % 100 == 0), table)
