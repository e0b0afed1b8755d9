"""Near-duplicate embeddings by range search on a robust-pruned flat graph.

1. Equal vectors become one node with a count of copies.
2. Nodes go to the shards of their nearest cluster centres, at first four. A dense
   group attracts many centres; shards between which sampled links would be lost
   are united, so the group stays whole however large it grows.
3. Each shard builds a graph: every node keeps near neighbours, pruned so that
   none lies behind another, plus links back. A node's lists from all its shards
   are united.
4. Every node searches its shards: greedily from the shard's medoid, and from its
   own place in the graph; once within range the search spreads over all nodes
   in range. Cosines are computed in double precision on the original vectors.
5. A pair is counted in the first shard it shares. Shards return a link count per
   node and its local component, never the pairs.

``audit`` compares the links of sampled nodes with a scan of all vectors. If too
many are missing, the search is repeated with twice as many shards per node.
A shard too large for one task is split into blocks, and each pair of blocks is
searched as a shard of its own.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.components import connected_components
from matchlake.llm.storage import hashed_sample, read_table, stored
from matchlake.llm.vectors import matrix, one_table_per_length

LEAST_COSINE = 0.95
# The search passes through nodes a little out of range to reach others in range.
SLACK = 0.03
OVERLAP = 4
SHARD_ROWS, BLOCK_ROWS = 3000, 6000
SAMPLE = 20_000
NEAREST, RANDOM, DEGREE, ALPHA = 40, 8, 20, 1.2
BEAM = 8
# Nodes compared with a scan: those with links, and those without, where a lost link is rarer.
AUDITED, AUDITED_ALONE = 100, 1000
LEAST_RECALL = 0.99


def cluster_centres(sample: np.ndarray, n: int, rounds: int = 6) -> np.ndarray:
    """Centres of ``n`` clusters of unit vectors."""
    centres = sample[np.random.default_rng(7).choice(len(sample), n, replace=False)].copy()
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        for k in np.unique(nearest):
            mean = sample[nearest == k].mean(axis=0)
            centres[k] = mean / (np.linalg.norm(mean) or 1.0)
    return centres


def unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling first keeps very small and very large components from under- or overflowing.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest_shards(vectors: np.ndarray, centres: np.ndarray, shard_of: np.ndarray, overlap: int) -> np.ndarray:
    """The ``overlap`` nearest shards of every vector, nearest first; ``shard_of`` numbers the shard of each centre.

    A vector in range of this one can have its nearest centre at most twice the
    range farther away than this one's. Shards beyond that are replaced by the
    nearest, which loses no link.
    """
    order = np.argsort(shard_of, kind="stable")
    first = np.flatnonzero(np.r_[True, np.diff(shard_of[order]) > 0])
    numbers, found = shard_of[order][first], []
    for at in range(0, len(vectors), 512):
        cosines = np.maximum.reduceat(vectors[at : at + 512] @ centres[order].T, first, axis=1)
        near = np.argsort(-cosines, axis=1, kind="stable")[:, :overlap]
        distance = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(cosines, near, axis=1), 0))
        reachable = distance - distance[:, :1] <= 2 * np.sqrt(2 - 2 * LEAST_COSINE) + 1e-9
        found.append(numbers[np.where(reachable, near, near[:, :1])])
    return np.concatenate(found)


def united_shards(sample: np.ndarray, centres: np.ndarray, overlap: int) -> np.ndarray:
    """Shard number of every centre, such that linked vectors of the sample share a shard."""
    shard_of = np.arange(len(centres))
    while True:
        shards = nearest_shards(sample, centres, shard_of, overlap)
        cut = []
        for at in range(0, len(sample), 256):
            a, b = np.nonzero(sample[at : at + 256] @ sample[at:].T >= LEAST_COSINE)
            a, b = a + at, b + at
            apart = shards[a, 0] != shards[b, 0]
            a, b = a[apart], b[apart]
            apart = ~_share(shards[a], shards[b])
            cut.append(np.unique(np.stack([shards[a[apart], 0], shards[b[apart], 0]], axis=1), axis=0))
        a, b = np.concatenate(cut).T
        if not len(a):
            return shard_of
        shard_of = _smallest_reachable(len(centres), a, b)[shard_of]


def _share(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether two rows have a number in common."""
    common = np.zeros(len(a), bool)
    for k in range(a.shape[1]):
        common |= (a[:, k, None] == b).any(axis=1)
    return common


def pruned_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbours of every node: near ones, robustly pruned, and those that chose it."""
    n = len(vectors)
    if n < 2:
        return [np.empty(0, np.int64)] * n
    rng = np.random.default_rng(11)
    near = min(NEAREST, n - 1)
    sources, targets = [], []
    for at in range(0, n, 256):
        rows = np.arange(at, min(at + 256, n))
        cosines = vectors[rows] @ vectors.T
        cosines[np.arange(len(rows)), rows] = -np.inf
        picked = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
        picked = np.concatenate([picked, rng.integers(0, n, (len(rows), RANDOM))], axis=1)
        gap = 2 - 2 * np.take_along_axis(cosines, picked, axis=1)
        order = np.argsort(gap, axis=1, kind="stable")
        picked, gap = np.take_along_axis(picked, order, axis=1), np.take_along_axis(gap, order, axis=1)
        own = vectors[picked]
        between = 2 - 2 * np.matmul(own, own.transpose(0, 2, 1))
        open_ = np.isfinite(gap)
        every = np.arange(len(rows))
        for _ in range(DEGREE):
            best = open_.argmax(axis=1)
            some = open_[every, best]
            if not some.any():
                break
            sources.append(rows[some])
            targets.append(picked[every, best][some])
            # Anything much closer to the chosen neighbour than to this node is reached through it.
            open_ &= ALPHA**2 * between[every, best] > gap
            open_[every, best] = False
    a, b = np.concatenate(sources), np.concatenate(targets)
    edges = np.unique(np.concatenate([a * n + b, b * n + a]))
    return np.split(edges % n, np.searchsorted(edges // n, np.arange(1, n)))


def search_in_range(vectors: np.ndarray, graph: list[np.ndarray], queries: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) of at least ``cosine``, for queries given as node numbers."""
    n = len(vectors)
    degree = np.array([len(g) for g in graph])
    starts, flat = np.concatenate([[0], np.cumsum(degree)[:-1]]), np.concatenate(graph).astype(np.int64)
    medoid = int((vectors @ vectors.mean(axis=0)).argmax())
    seen = np.zeros((len(queries), n), bool)
    every = np.arange(len(queries))
    target = vectors[queries]

    def cosines_of(who: np.ndarray, node: np.ndarray) -> np.ndarray:
        # In steps, since a dense group puts millions of pairs in range at once.
        steps = range(0, len(who), 100_000)
        parts = [np.einsum("ij,ij->i", target[who[at : at + 100_000]], vectors[node[at : at + 100_000]]) for at in steps]
        return np.concatenate(parts) if parts else np.empty(0)

    def expand(who: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unseen neighbours of the nodes, as (query, node, cosine)."""
        count = degree[node]
        at = np.repeat(starts[node] - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        who, node = np.repeat(who, count), flat[at]
        new = ~seen[who, node]
        key = np.unique(who[new] * n + node[new])
        who, node = key // n, key % n
        seen[who, node] = True
        return who, node, cosines_of(who, node)

    seen[every, queries] = True
    hits = [(every, queries)]
    edge = [(every, queries)]
    # Greedy phase: each query moves to the best nodes next to those it has.
    front_who, front_node = every, np.full(len(queries), medoid)
    seen[every, medoid] = True
    reached = np.einsum("ij,j->i", target, vectors[medoid])
    inside = (reached >= cosine - SLACK) & (queries != medoid)
    edge.append((every[inside], front_node[inside]))
    hits.append((every[reached >= cosine], front_node[reached >= cosine]))
    best = reached.copy()
    while len(front_who):
        who, node, cosines = expand(front_who, front_node)
        inside = cosines >= cosine - SLACK
        edge.append((who[inside], node[inside]))
        hits.append((who[cosines >= cosine], node[cosines >= cosine]))
        order = np.lexsort((-cosines, who))
        who, node, cosines = who[order], node[order], cosines[order]
        first = np.searchsorted(who, who, side="left")
        top = np.arange(len(who)) - first < BEAM
        better = np.full(len(queries), -np.inf)
        np.maximum.at(better, who, cosines)
        closer = better > best
        best = np.maximum(best, better)
        go = top & closer[who]
        front_who, front_node = who[go], node[go]
    # Range phase: spread over everything in range.
    who, node = (np.concatenate(x) for x in zip(*edge))
    while len(who):
        who, node, cosines = expand(who, node)
        hits.append((who[cosines >= cosine], node[cosines >= cosine]))
        inside = cosines >= cosine - SLACK
        who, node = who[inside], node[inside]
    who, node = (np.concatenate(x) for x in zip(*hits))
    who = queries[who]
    other = who != node
    return who[other], node[other]


def _smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            return label


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    nodes = shard["node"].to_numpy()
    graph = pruned_graph(unit(matrix(shard["embedding"])))
    return pd.DataFrame({"node": nodes, "near": [nodes[g] for g in graph]})


def _search(shard: pd.DataFrame) -> pd.DataFrame:
    """Per node of one shard: links counted here and the smallest node reachable here."""
    shard = shard.sort_values("node").reset_index(drop=True)
    nodes, copies = shard["node"].to_numpy(), shard["copies"].to_numpy()
    vectors, shards, block = unit(matrix(shard["embedding"])), np.stack(shard["shards"].to_numpy()), shard["own"].to_numpy()
    number, mixed = shard["shard"].iloc[0], block.min() != block.max()
    graph = []
    for near in shard["near"]:
        at = np.minimum(np.searchsorted(nodes, near), len(nodes) - 1)
        graph.append(at[nodes[at] == near])
    links, label = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    # Other shards with a lower number; -1 and -2 never match each other.
    lower_a, lower_b = np.where(shards < number, shards, -1), np.where(shards < number, shards, -2)
    step = max(16, min(512, 2_000_000 // len(nodes)))
    for at in range(0, len(nodes), step):
        a, b = search_in_range(vectors, graph, np.arange(at, min(at + step, len(nodes))), LEAST_COSINE)
        # Count a pair in the first shard both are in, and there in the task of their two blocks.
        counted = ~_share(lower_a[a], lower_b[b]) & (~mixed | (block[a] != block[b]))
        links += np.bincount(a[counted], copies[b[counted]], len(nodes)).astype(np.int64)
        roots = _smallest_reachable(len(nodes), np.concatenate([a, np.arange(len(nodes))]), np.concatenate([b, label]))
        label = roots
    linked = (links > 0) | (label != np.arange(len(nodes)))
    return pd.DataFrame({"a": nodes[linked], "b": nodes[label[linked]], "links": links[linked]})


def _in_shards(nodes: DataFrame, overlap: int) -> tuple[DataFrame, bool]:
    """Nodes with the shards they belong to, one row per shard (and pair of blocks) that a node takes part in.

    Also returns whether every node is in all shards that can hold a link of it.
    """
    total = nodes.count()
    sample = unit(matrix(hashed_sample(nodes.select("node", "embedding"), "node", SAMPLE).toPandas()["embedding"]))
    count = max(1, min(len(sample), total * OVERLAP // SHARD_ROWS))
    centres = cluster_centres(sample, count)
    shard_of = united_shards(sample, centres, overlap) if overlap < count else np.zeros(count, np.int64)
    whole = overlap >= len(np.unique(shard_of))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(shards=list(nearest_shards(unit(matrix(batch["embedding"])), centres, shard_of, overlap)))

    assigned = nodes.mapInPandas(assign, "node long, copies long, embedding array<float>, shards array<long>")
    assigned = stored(assigned, "graph-shards").withColumn("shard", F.explode(F.array_distinct("shards")))
    sizes = assigned.groupBy("shard").agg(F.ceil(F.count("*") / F.lit(BLOCK_ROWS)).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int")
    placed = (
        assigned.join(sizes, "shard")
        .withColumn("own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("pair", F.least("own", "_other").cast("bigint") * F.col("_blocks") + F.greatest("own", "_other"))
        .drop("_other", "_blocks")
    )
    return placed, whole


def _search_shards(nodes: DataFrame, overlap: int) -> tuple[DataFrame, bool]:
    """Links and root of every node, searched in ``overlap`` shards each, and whether those are all that matter."""
    placed, whole = _in_shards(nodes.select("node", "copies", "embedding"), overlap)
    placed = stored(placed, "graph-placed")
    built = placed.groupBy("shard", "pair").applyInPandas(_build, "node long, near array<long>")
    united = built.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    found = placed.join(united, "node").groupBy("shard", "pair").applyInPandas(_search, "a long, b long, links long")
    found = stored(found, "graph-links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = connected_components(found.select("a", "b"))
    known = nodes.join(counts, "node", "left").join(roots, "node", "left").select(
        "k1", "k2", "first_id", "node", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "node").alias("root")
    )
    return stored(known, "graph-known"), whole


def near_vectors(table: DataFrame) -> DataFrame:
    """Link vectors of cosine ``LEAST_COSINE`` or more.

    Returns vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id reachable, itself included) and kept (whether that is its
    own). Null, zero and non-finite vectors link with nothing, and vectors of
    different lengths not with each other. Repeated rows link with each other.
    An empty table gives an empty result; other columns are ignored.
    """
    every = table.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    key = [F.xxhash64("embedding").alias("k1"), F.xxhash64(F.lit(1), "embedding").alias("k2")]
    spaces = [_near_of_length(rows, key) for rows in one_table_per_length(table)]
    known = reduce(DataFrame.unionByName, spaces, table.sparkSession.createDataFrame([], "k1 long, k2 long, n_links long, component_id long"))
    out = every.select("vec_id", *key).join(known, ["k1", "k2"], "left")
    return out.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(False)).alias("kept"),
    )


def _near_of_length(rows: DataFrame, key: list[Column]) -> DataFrame:
    """Links and component of every distinct vector, known by its two hashes."""
    groups = rows.groupBy(*key).agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")
    )
    nodes = stored(groups.withColumn("node", F.monotonically_increasing_id()), "graph-nodes")
    overlap = OVERLAP
    known, whole = _search_shards(nodes, overlap)
    while (recall := audit(nodes, known)) < LEAST_RECALL and not whole:
        overlap *= 2
        known, whole = _search_shards(nodes, overlap)
    if recall < LEAST_RECALL:
        warnings.warn(f"range search found {recall:.3f} of the links of sampled vectors")
    smallest = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return known.join(smallest, "root").select("k1", "k2", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")


def audit(nodes: DataFrame, known: DataFrame) -> float:
    """Estimated share of all links that were found, from a scan of all nodes for sampled ones with and without links."""
    sizes = known.agg(F.count_if(F.col("links") > 0), F.count_if(F.col("links") == 0), F.sum("links")).first()
    linked, alone = (
        known.where(rule).orderBy(F.xxhash64("node")).limit(n).select("node", "links")
        for rule, n in (("links > 0", AUDITED), ("links = 0", AUDITED_ALONE))
    )
    asked = nodes.join(F.broadcast(linked.unionByName(alone)), "node").select("node", "links", "embedding").toPandas()
    queries, ids = unit(matrix(asked["embedding"])), asked["node"].to_numpy()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(queries), np.int64)
        for batch in batches:
            if len(batch):
                near = (queries @ unit(matrix(batch["embedding"])).T >= LEAST_COSINE) & (ids[:, None] != batch["node"].to_numpy())
                total += near @ batch["copies"].to_numpy()
        yield pd.DataFrame({"node": ids, "links": total})

    true = nodes.select("node", "copies", "embedding").mapInPandas(scan, "node long, links long")
    true = true.groupBy("node").agg(F.sum("links").alias("true")).toPandas()
    asked = asked.merge(true, on="node")
    lost = asked["true"] - asked["links"]
    missing = sum(n * lost[rows].mean() for n, rows in zip(sizes, (asked["links"] > 0, asked["links"] == 0)) if n)
    return float(sizes[2] / max(sizes[2] + missing, 1)) if missing > 0 else 1.0


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding, whatever its label."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
