"""Routes that follow nearly the same course, within and across matches.

Two routes are as far apart as the shortest leash that lets two walkers follow
them side by side, each moving on at their own pace. Such a leash reaches from
start to start, from end to end, and between the outermost points of both
routes. A grid over starts and ends brings together only routes that may pass
the first two tests. Routes of a cell meet in blocks, so that their positions are
sent once per block and not once per pair; what passes all tests is measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.proximity import cells
from matchlake.session import stored
from matchlake.sources.telemetry import events

# The most routes of either side that a block compares, about.
BLOCK_ROUTES = 2_000
# Pairs tested at a time, and positions of one side held at a time while leashes are measured.
TESTED_PAIRS = 1_000_000
MEASURED_POINTS = 50_000


class _Routes:
    """Routes of one side of a block: their positions laid end to end, and where each route starts."""

    def __init__(self, rows: pa.Table):
        self.ids = rows.select(["match_id", "account_id"])
        self.length = pc.list_value_length(rows["x"]).to_numpy().astype(np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.x, self.y = (pc.list_flatten(rows[c]).to_numpy() for c in "xy")
        last = self.start + self.length - 1
        self.ends = [self.x[self.start], self.y[self.start], self.x[last], self.y[last]]
        self.extent = [f.reduceat(v, self.start) for v in (self.x, self.y) for f in (np.minimum, np.maximum)]

    def positions(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Coordinates of the chosen routes, a column each; what follows a shorter route's end has no meaning."""
        at = self.start[chosen] + np.arange(self.length[chosen].max())[:, None]
        at = np.minimum(at, len(self.x) - 1)
        return self.x[at], self.y[at]


def leashes(a: _Routes, b: _Routes, i: np.ndarray, j: np.ndarray, distance: float) -> np.ndarray:
    """Shortest leash (discrete Fréchet distance) of each pair of routes ``a[i]`` and ``b[j]``, longest pairs first.

    The leash for walks up to two positions follows from the three steps that
    lead there. Positions whose numbers have the same sum don't depend on each
    other, so each such diagonal is computed at once, for all pairs that reach it.
    A pair whose leash exceeds ``distance`` may get infinity: every walk touches
    one of two diagonals in a row, so it is given up once both exceed it throughout.
    """
    (ax, ay), (bx, by) = a.positions(i), b.positions(j)
    n, m = len(ax), len(bx)
    pair, end, steps = np.arange(len(i)), a.length[i], a.length[i] + b.length[j] - 2
    # Row k + 1 belongs to position k of the first route; the rows around a diagonal stay out of reach.
    before, last, now = np.full((3, n + 2, len(i)), np.inf)
    before[0] = 0
    out = np.full(len(i), np.inf)
    diagonals = np.arange(steps[0] + 2)
    reached = np.searchsorted(-steps, -diagonals, "right")
    for s in diagonals[:-1]:
        low, high, left, more = max(0, s - m + 1), min(n - 1, s), reached[s], reached[s + 1]
        there = slice(s - high, s - low + 1)
        apart = ax[low : high + 1, :left] - bx[there, :left][::-1]
        dy = ay[low : high + 1, :left] - by[there, :left][::-1]
        apart *= apart
        dy *= dy
        apart += dy
        np.sqrt(apart, out=apart)
        step = np.minimum(last[low + 1 : high + 2, :left], last[low : high + 1, :left])
        np.minimum(step, before[low : high + 1, :left], out=step)
        np.maximum(apart, step, out=now[low + 1 : high + 2, :left])
        now[low], now[high + 2] = np.inf, np.inf
        if more < left:
            out[pair[more:left]] = now[end[more:left], np.arange(more, left)]
        before, last, now = last, now, before
        if s % 4 == 3 and more:
            hopeful = np.flatnonzero(np.minimum(last[low : high + 2, :more], before[low : high + 2, :more]).min(axis=0) <= distance)
            if not len(hopeful):
                break
            if 2 * len(hopeful) < more:
                ax, ay, bx, by, before, last, now = (v[:, hopeful] for v in (ax, ay, bx, by, before, last, now))
                pair, end, steps = pair[hopeful], end[hopeful], steps[hopeful]
                reached = np.searchsorted(-steps, -diagonals, "right")
    return out


def _candidates(a: _Routes, b: _Routes, rows: slice, distance: float) -> np.ndarray:
    """Which of the first side's ``rows`` and the other side's routes pass the tests of ends and extents."""
    passed = None
    # A little more than the distance: rounding may not cost a pair, and its leash is measured anyway.
    most = distance * distance * (1 + 1e-9)
    for k in (0, 2):
        dx = a.ends[k][rows, None] - b.ends[k]
        dy = a.ends[k + 1][rows, None] - b.ends[k + 1]
        dx *= dx
        dy *= dy
        dx += dy
        near = dx <= most
        passed = near if passed is None else passed & near
    i, j = np.nonzero(passed)
    i += rows.start
    for u, v in zip(a.extent, b.extent):
        close = np.abs(u[i] - v[j]) <= distance
        i, j = i[close], j[close]
    return np.stack([i, j])


def _similar(block: pa.Table, distance: float) -> Iterator[pa.Table]:
    """Similar pairs of a block's own routes and those that reach its cell, the smaller id first."""
    own, reaching = block.filter(block["own"]), block.filter(pc.invert(block["own"]))
    if not len(own) or not len(reaching):
        return
    a, b = _Routes(own), _Routes(reaching)
    height = max(1, TESTED_PAIRS // len(reaching))
    for top in range(0, len(own), height):
        i, j = _candidates(a, b, slice(top, top + height), distance)
        longest_first = np.argsort(-(a.length[i] + b.length[j]), kind="stable")
        i, j = i[longest_first], j[longest_first]
        (match_a, account_a), (match_b, account_b) = a.ids.take(i).columns, b.ids.take(j).columns
        smaller = pc.or_(pc.less(match_a, match_b), pc.and_(pc.equal(match_a, match_b), pc.less(account_a, account_b)))
        once = np.flatnonzero(smaller.to_numpy())
        i, j = i[once], j[once]
        found = np.empty(len(i))
        start = 0
        while start < len(i):
            # No route of a pair is longer than both together, and the longest pair comes first.
            end = start + max(1, MEASURED_POINTS // int(a.length[i[start]] + b.length[j[start]]))
            found[start:end] = leashes(a, b, i[start:end], j[start:end], distance)
            start = end
        similar = np.flatnonzero(found <= distance)
        if len(similar):
            ids = [*a.ids.take(i[similar]).columns, *b.ids.take(j[similar]).columns]
            yield pa.table([*ids, found[similar]], ["match_a", "account_a", "match_b", "account_b", "route_distance"])


def player_routes(raw_telemetry: DataFrame, current_documents: DataFrame) -> DataFrame:
    """One row per player and match on a known map: id (match_id, account_id), map_name, and arrays x and y in order of time.

    A route is as long as one player's match, whatever the size of the table.
    """
    maps = current_documents.select(F.col("requested_id").alias("match_id"), F.col("doc.data.attributes.mapName").alias("map_name")).dropna()
    ev = events(raw_telemetry, ["_T", "elapsedTime", "character.accountId", "character.location"], types=["LogPlayerPosition"])
    positions = ev.select(
        "match_id", F.col("character.accountId").alias("account_id"), F.col("elapsedTime").alias("t"), "seq", "character.location.x", "character.location.y"
    ).dropna()
    walked = positions.groupBy("match_id", "account_id").agg(F.sort_array(F.collect_list(F.struct("t", "seq", "x", "y"))).alias("p"))
    return walked.join(maps, "match_id").select(
        F.struct("match_id", "account_id").alias("id"), "map_name", F.col("p.x").alias("x"), F.col("p.y").alias("y")
    )


def similar_routes(raw_telemetry: DataFrame, current_documents: DataFrame, distance: float = 100_000.0) -> DataFrame:
    """All pairs of routes on one map whose leash is at most ``distance``.

    Columns: match_a, account_a, match_b, account_b (the smaller id first) and
    route_distance. A route lies in one cell of starts and ends and is sent to
    every cell that its reach touches; pairs meet in the first one's own cell,
    exactly once. A crowded cell is split into pairs of blocks for many tasks.
    """
    routes = stored(player_routes(raw_telemetry, current_documents), "routes")
    routes = routes.select("id.match_id", "id.account_id", "map_name", "x", "y")
    marks = {"x1": F.get("x", F.lit(0)), "y1": F.get("y", F.lit(0)), "x2": F.element_at("x", -1), "y2": F.element_at("y", -1)}
    width = max(2 * distance, 1.0)
    own = routes.withColumns({k: F.floor(mark / width) for k, mark in marks.items()})
    reaching = routes
    for k, mark in marks.items():
        reaching = reaching.withColumn(k, F.explode(cells(mark, distance, width)))

    place = ["map_name", *marks]
    counts = own.groupBy(place).agg(F.count("*").alias("a")).join(reaching.groupBy(place).agg(F.count("*").alias("b")), place)
    blocks = [F.ceil(F.col(side) / BLOCK_ROUTES).alias(f"{side}_blocks") for side in "ab"]
    # A cell that only its own route reaches has no pairs.
    crowds = stored(counts.where("b > 1").select(*place, F.monotonically_increasing_id().alias("cell"), *blocks), "route-cells")

    def dealt(side: DataFrame, name: str, other: str) -> DataFrame:
        """Each route in one block of its side, once for every block of the other side."""
        block = F.pmod(F.xxhash64("match_id", "account_id"), F.col(f"{name}_blocks"))
        every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}_blocks") - 1))
        dealt = side.join(crowds, place).withColumns({name: block, other: every})
        return dealt.select("cell", "a", "b", F.lit(name == "a").alias("own"), "match_id", "account_id", "x", "y")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pairs in _similar(pa.Table.from_batches(batches), distance):
            yield from pairs.combine_chunks().to_batches()

    schema = "match_a string, account_a string, match_b string, account_b string, route_distance double"
    both = dealt(own, "a", "b").unionByName(dealt(reaching, "b", "a"))
    return both.groupBy("cell", "a", "b").applyInArrow(compare, schema)
