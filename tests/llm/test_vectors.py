import numpy as np
import pytest

from matchlake.llm import vectorgraph
from matchlake.llm.forest import nearest_neighbours
from matchlake.llm.vectorgraph import near_vectors

VECTOR = "vec_id long, embedding array<float>, label int"
ODD = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], []]


def table(spark, vectors, extra=ODD):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 0) for i, v in enumerate([*vectors, *extra])]
    return spark.createDataFrame(rows, VECTOR)


def grouped_vectors(seed=0):
    rng = np.random.default_rng(seed)
    lone = rng.normal(size=(500, 16))
    near = [lone[i] + rng.normal(size=(40, 16)) * 0.16 for i in range(6)]
    return np.concatenate([lone, *near, lone[:5], lone[:5] * 2]).astype(np.float32)


def test_neighbours_match_a_full_scan(spark):
    x = grouped_vectors().astype(float)
    data = table(spark, x)
    rows = nearest_neighbours(data.where("vec_id % 20 = 0"), data, 5).toPandas()
    found = 0
    for q, g in rows.groupby("query_id"):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        others = np.delete(np.arange(len(x)), q)
        best = others[np.lexsort((others, distance[others]))][:5]
        g = g.sort_values("rank")
        assert g["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(g["score"], distance[g["vec_id"]], rtol=1e-12)
        found += len(set(best) & set(g["vec_id"]))
    assert found == len(rows) == 5 * len(range(0, len(x), 20))


def test_few_or_no_vectors(spark):
    data = table(spark, np.eye(16)[:3])
    rows = nearest_neighbours(data.where("vec_id = 0"), data).collect()
    assert [(r.rank, r.vec_id) for r in sorted(rows, key=lambda r: r.rank)] == [(1, 1), (2, 2)]
    assert nearest_neighbours(table(spark, []), table(spark, [])).count() == 0
    assert near_vectors(data.limit(0)).count() == 0
    assert {(r.n_links, r.component_id == r.vec_id, r.kept) for r in near_vectors(table(spark, [])).collect()} == {(0, True, True)}


@pytest.mark.parametrize("block_rows", [6000, 150])
def test_links_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vectorgraph, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(vectorgraph, "SHARD_ROWS", 400)
    x = grouped_vectors(3).astype(float)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    label = np.arange(len(x))
    for _ in range(50):
        label = np.minimum(label, np.where(linked, label, len(x)).min(axis=1))
    rows = {r.vec_id: r for r in near_vectors(table(spark, x)).collect()}
    assert len(rows) == len(x) + len(ODD)
    assert [rows[i].n_links for i in range(len(x))] == linked.sum(axis=1).tolist()
    assert [rows[i].component_id for i in range(len(x))] == label.tolist()
    assert all(rows[i].n_links == 0 and rows[i].kept for i in range(len(x), len(rows)))


def test_a_large_dense_group_stays_whole(spark, monkeypatch):
    # As many shards for 3,000 vectors as a table of 150,000 has.
    monkeypatch.setattr(vectorgraph, "SHARD_ROWS", 60)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 64))
    x[:1000] = x[0] + rng.normal(size=(1000, 64)) * 0.17 * np.linalg.norm(x[0]) / 8
    x = x.astype(np.float32).astype(float)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    rows = {r.vec_id: r for r in near_vectors(table(spark, x, [])).collect()}
    assert links[:1000].min() > 900
    assert [rows[i].n_links for i in range(len(x))] == links.tolist()
    assert {rows[i].component_id for i in range(1000)} == {0}


def test_search_widens_until_sampled_links_are_found(spark, monkeypatch):
    monkeypatch.setattr(vectorgraph, "SHARD_ROWS", 40)
    monkeypatch.setattr(vectorgraph, "OVERLAP", 1)
    # Too small a sample to show the links that the shards cut.
    monkeypatch.setattr(vectorgraph, "SAMPLE", 60)
    rng = np.random.default_rng(6)
    x = rng.normal(size=(600, 16))
    x[300:] = x[:300] + rng.normal(size=(300, 16)) * 0.25
    x = x.astype(np.float32).astype(float)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = sum(r.n_links for r in near_vectors(table(spark, x, [])).collect())
    assert found >= 0.99 * links.sum() > 0


def test_vectors_meet_others_of_their_length(spark):
    rng = np.random.default_rng(2)
    vectors = [*rng.standard_normal((20, 8)).tolist(), [1.0, 2.0, 3.0], [1.0, 2.0, 3.0], [9.0, -1.0, 0.0]]
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    near = nearest_neighbours(table.where("vec_id IN (0, 20)"), table, 10).collect()
    assert [r.vec_id for r in sorted(near, key=lambda r: r["rank"]) if r.query_id == 20] == [21, 22]
    assert len([r for r in near if r.query_id == 0 and r.vec_id < 20]) == 10 and len(near) == 12
    links = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table).collect()}
    assert links[20] == links[21] == (1, 20) and links[22] == (0, 22) and len(links) == 23
