"""Similar routes against a plain comparison of all pairs. All routes are made up for these tests."""

import datetime as dt
import json
import math
import random
from functools import cache

from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.operators import routes as route_ops
from matchlake.operators.routes import similar_routes

LANDED = dt.datetime(2026, 3, 2, 12)


def leash(a, b):
    @cache
    def up_to(i, j):
        steps = [up_to(x, y) for x, y in ((i - 1, j), (i, j - 1), (i - 1, j - 1)) if x >= 0 and y >= 0]
        return max(math.dist(a[i], b[j]), min(steps, default=0))

    return up_to(len(a) - 1, len(b) - 1)


def test_all_similar_pairs_are_found(spark):
    rng = random.Random(3)
    maps = {"m0": "Isle", "m1": "Isle", "m2": "Dunes", "m3": None}
    routes, rows = {}, []
    for match in maps:
        for player in range(14):
            x, y = rng.choice([(0, 0), (50, 20), (-30, 5)])
            route = []
            for _ in range(rng.randint(1, 9)):
                x, y = x + rng.randint(-5, 12), y + rng.randint(-9, 9)
                route.append((float(x), float(y)))
            routes[match, f"p{player}"] = route
    routes["m1", "p0"] = routes["m0", "p0"]
    for (match, player), route in routes.items():
        for t, (x, y) in enumerate(route):
            location = {"accountId": player, "location": {"x": x, "y": y}}
            rows.append((match, len(rows), LANDED, json.dumps({"_T": "LogPlayerPosition", "elapsedTime": t // 2, "character": location})))
    odd = [{"elapsedTime": None, "character": {"accountId": "p0", "location": {"x": 1e9, "y": 0}}}, {"elapsedTime": 1, "character": None}]
    rows += [("m0", 10_000 + i, LANDED, json.dumps({"_T": "LogPlayerPosition", **e})) for i, e in enumerate(odd)]
    shuffled = rng.sample(rows, len(rows)) + rows[:20]
    documents = spark.createDataFrame(list(maps.items()), "requested_id string, map_name string").select(
        "requested_id", F.struct(F.struct(F.struct(F.col("map_name").alias("mapName")).alias("attributes")).alias("data")).alias("doc")
    )
    telemetry = spark.createDataFrame(shuffled, schemas.TELEMETRY_SCHEMA)
    for distance in (20.0, 0.0):
        want = {
            (*a, *b): leash(tuple(routes[a]), tuple(routes[b]))
            for a in routes
            for b in routes
            if a < b and maps[a[0]] and maps[a[0]] == maps[b[0]] and leash(tuple(routes[a]), tuple(routes[b])) <= distance
        }
        found = similar_routes(telemetry, documents, distance).collect()
        assert len(found) == len(want) and {tuple(r)[:4]: r.route_distance for r in found} == want
        assert want
    assert similar_routes(telemetry.limit(0), documents).count() == 0


def test_crowded_places_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(route_ops, "BLOCK_ROUTES", 8)
    rng = random.Random(5)
    # Long and short walks that begin and end close together, but for a few that stray in between.
    routes = {}
    for player in range(60):
        middle = [(float(rng.randint(0, 12)), float(rng.randint(0, 12) + 40 * (player % 7 == 0))) for _ in range(rng.choice([1, 3, 30]))]
        routes[f"m{player % 3}", f"p{player}"] = [(0.0, 0.0), *middle, (5.0, 5.0)]
    rows = [(*id, *map(list, zip(*route))) for id, route in routes.items()]
    table = spark.createDataFrame(rows, "match_id string, account_id string, x array<double>, y array<double>").select(
        F.struct("match_id", "account_id").alias("id"), F.lit("Isle").alias("map_name"), "x", "y"
    )
    monkeypatch.setattr(route_ops, "player_routes", lambda telemetry, documents: table)
    lengths = {(*a, *b): leash(tuple(routes[a]), tuple(routes[b])) for a in routes for b in routes if a < b}
    want = {pair: length for pair, length in lengths.items() if length <= 10.0}
    found = similar_routes(None, None, 10.0)
    # Blocks of one crowded place go to Python as groups of their own; no pair carries its positions there.
    assert "FlatMapGroupsInArrow" in found._jdf.queryExecution().executedPlan().toString()
    found = found.collect()
    assert len(found) == len(want) and {tuple(r)[:4]: r.route_distance for r in found} == want
    assert 0 < len(want) < len(lengths)
