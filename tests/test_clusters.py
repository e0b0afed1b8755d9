"""Groups found through links, against plain single-machine versions. All rows are made up for these tests."""

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.operators.combat import revenge_kills
from matchlake.operators import graph
from matchlake.operators.graph import components, core_numbers
from matchlake.operators.proximity import death_hot_spots

LANDED = dt.datetime(2026, 3, 2, 12)


def kill_rows(spark, kills):
    """Telemetry of (match_id, seq, payload fields)."""
    rows = [(m, i, LANDED, json.dumps({"_T": "LogPlayerKill", **p})) for m, i, p in kills]
    return spark.createDataFrame(rows + rows[:5], schemas.TELEMETRY_SCHEMA)


def reach(nodes, near):
    """Groups of nodes that reach each other."""
    left, groups = set(nodes), []
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            node = todo.pop()
            group.add(node)
            found = {n for n in left if near(node, n)}
            left -= found
            todo += found
        groups.append(group)
    return groups


@pytest.mark.parametrize("seed", range(2))
def test_components_and_cores(spark, seed):
    rng = random.Random(seed)
    links = [(rng.randrange(80), rng.randrange(80)) for _ in range(45 + 60 * seed)] + [(i, i + 1) for i in range(100, 112)]
    links += [(a, b) for a in range(200, 206) for b in range(200, 206)] + [(300, i) for i in range(301, 340)]
    df = spark.createDataFrame(links, "a long, b long")
    near = {(a, b) for a, b in links if a != b} | {(b, a) for a, b in links if a != b}
    nodes = {a for a, _ in near}
    roots = {r.node: r.root for r in components(df).collect()}
    assert roots == {n: min(g) for g in reach(nodes, lambda a, b: (a, b) in near) for n in g}

    cores, left, k = {}, set(nodes), 0
    while left:
        weak = {n for n in left if sum((n, m) in near for m in left) <= k}
        cores |= dict.fromkeys(weak, k)
        left -= weak
        k += not weak
    assert {r.node: r.core for r in core_numbers(df).collect()} == cores
    assert components(df.limit(0)).count() == 0 and core_numbers(df.limit(0)).count() == 0


@pytest.mark.parametrize("count,spread,least", [(150, 400_000, 3), (400, 150_000, 6)])
def test_hot_spots_equal_a_plain_scan(spark, count, spread, least):
    rng, radius = random.Random(count), 10_000.0
    deaths = [(f"m{i % 7}", i, {"victim": {"location": {"x": round(rng.gauss(0, spread / 4), 1), "y": round(rng.gauss(0, spread / 4), 1)}}}) for i in range(count)]
    # Exactly the radius apart, on a cell's border.
    deaths += [("m0", 1000 + i, {"victim": {"location": {"x": 900_000 + radius * i, "y": -radius}}}) for i in range(5)]
    maps = {f"m{i}": "North" if i % 2 else "South" for i in range(6)}
    current = spark.createDataFrame([(m, ((n,),)) for m, n in maps.items()], "requested_id string, doc struct<data:struct<mapName:string>>")
    current = current.withColumn("doc", F.struct(F.struct(F.struct("doc.data.mapName").alias("attributes")).alias("data")))

    points = {(m, i): (maps[m], p["victim"]["location"]) for m, i, p in deaths if m in maps}
    near = lambda a, b: points[a][0] == points[b][0] and math.dist(points[a][1].values(), points[b][1].values()) <= radius
    cores = {a for a in points if sum(near(a, b) for b in points) >= least}
    expected = {}
    for spot in reach(cores, near):
        around = {a for a in points if any(near(a, c) for c in spot)}
        middle = [sum(points[c][1][k] for c in spot) / len(spot) for k in "xy"]
        expected[min(spot)] = (points[min(spot)][0], len(spot), len(around), len({m for m, _ in around}), *[round(v, 3) for v in middle])

    got = death_hot_spots(kill_rows(spark, deaths), current, radius, least).collect()
    assert {
        (r.first_match_id, r.first_seq): (r.map_name, r.cores, r.deaths, r.matches, round(r.center_x, 3), round(r.center_y, 3)) for r in got
    } == expected
    assert len(got) == len(expected)


def test_revenge_equals_a_plain_walk(spark):
    rng = random.Random(4)
    kills = []
    for i in range(600):
        (v, k) = rng.randrange(12), rng.randrange(12)
        player = lambda n: {"accountId": f"p{n}", "teamId": n % 4}
        kills.append((f"m{i % 3}", i, {"_D": f"2026-03-02T10:{rng.randrange(50):02}:00Z", "victim": player(v), "killer": player(k) if i % 20 else None}))
    expected = set()
    usable = sorted((m, p["_D"], i, p["victim"]["accountId"], p["victim"]["teamId"], p["killer"]["accountId"], p["killer"]["teamId"]) for m, i, p in kills if p["killer"])
    for at, (m, _, i, victim, team, killer, _) in enumerate(usable):
        for m2, _, j, victim2, _, avenger, team2 in usable[at + 1 :]:
            if m2 == m and victim2 == killer and team2 == team and avenger not in (victim, killer):
                expected.add((m, i, j, victim, killer, avenger))
                break
    got = [tuple(r)[:6] for r in revenge_kills(kill_rows(spark, kills)).collect()]
    assert set(got) == expected and len(got) == len(expected) > 100


def test_rounds_send_no_nodes_through_the_driver(spark, monkeypatch):
    plans, step = [], graph._round

    def watched(state, changed):
        plans.append(state._jdf.queryExecution().executedPlan().toString())
        return step(state, changed)

    monkeypatch.setattr(graph, "_round", watched)
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "a int, b int")
    assert {r.node: r.core for r in core_numbers(links).collect()} == {1: 2, 2: 2, 3: 2, 4: 1}
    assert components(links).where("root = 1").count() == 4
    assert plans and not any("Broadcast" in p for p in plans)
