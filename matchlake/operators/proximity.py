"""Who and what was close together: player encounters and hot spots of deaths.

Both find near pairs through a grid, so that only rows of neighbouring cells
meet and no step compares all rows of a match or map.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.operators.graph import components
from matchlake.session import stored
from matchlake.sources.telemetry import events


def cells(value: Column, reach: float, width: float) -> Column:
    """Numbers of all cells of ``width`` that lie within ``reach`` of a value."""
    return F.sequence(F.floor((value - reach) / width), F.floor((value + reach) / width))


def player_encounters(raw_telemetry: DataFrame, distance: float = 20_000.0, seconds: float = 10.0) -> DataFrame:
    """Pairs of players recorded within ``distance`` and ``seconds`` of each other, per match.

    Columns: match_id, account_a and account_b (in code point order), meetings
    (pairs of such positions), closest, and first_time, the elapsed time of the
    later position of the earliest meeting.

    A position lies in one cell of time and place, and is sent to every cell
    that its reach touches, three to four on average; pairs meet in the first
    one's own cell, exactly once.
    """
    ev = events(raw_telemetry, ["_T", "elapsedTime", "character.accountId", "character.location"], types=["LogPlayerPosition"])
    positions = ev.select(
        "match_id", F.col("character.accountId").alias("account"), F.col("elapsedTime").alias("t"), "character.location.*"
    ).dropna()
    positions = stored(positions, "positions")
    # Cells twice as wide as the reach keep the number of copies low.
    steps = {"t": (seconds, max(2 * seconds, 1.0)), "x": (distance, max(2 * distance, 1.0)), "y": (distance, max(2 * distance, 1.0))}
    own = positions.withColumns({f"c{k}": F.floor(F.col(k) / width) for k, (_, width) in steps.items()})
    reaching = positions
    for k, (reach, width) in steps.items():
        reaching = reaching.withColumn(f"c{k}", F.explode(cells(F.col(k), reach, width)))
    reaching = reaching.withColumnsRenamed({"account": "account_b", "t": "t2", "x": "x2", "y": "y2", "z": "z2"})
    apart = F.sqrt(F.pow(F.col("x") - F.col("x2"), 2) + F.pow(F.col("y") - F.col("y2"), 2) + F.pow(F.col("z") - F.col("z2"), 2))
    met = own.join(reaching, ["match_id", "ct", "cx", "cy"]).where(
        (F.col("account") < F.col("account_b")) & (F.abs(F.col("t") - F.col("t2")) <= seconds) & (apart <= distance)
    )
    return met.groupBy("match_id", F.col("account").alias("account_a"), "account_b").agg(
        F.count("*").alias("meetings"), F.min(apart).alias("closest"), F.min(F.greatest("t", "t2")).alias("first_time")
    )


def _apart(a: str, b: str) -> Column:
    """Distance in x and y of two points held in struct columns."""
    return F.sqrt(F.pow(F.col(f"{a}.x") - F.col(f"{b}.x"), 2) + F.pow(F.col(f"{a}.y") - F.col(f"{b}.y"), 2))


# Steps to the cells whose points may be within the radius, when a cell's diagonal is the radius.
_AROUND = [(i, j) for i in range(-2, 3) for j in range(-2, 3)]


def _near(left: DataFrame, right: DataFrame, radius: float, step: list[tuple[int, int]] = _AROUND) -> DataFrame:
    """Rows of ``left`` with each row of ``right`` whose point ``q`` is within ``radius`` of their point ``p``."""
    steps = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in step]))
    moved = left.withColumn("_s", steps).withColumn("_cell", F.struct((F.col("cell.i") + F.col("_s.i")).alias("i"), (F.col("cell.j") + F.col("_s.j")).alias("j")))
    there = right.withColumnsRenamed({"map_name": "_map", "cell": "_there"})
    return moved.join(there, (F.col("map_name") == F.col("_map")) & (F.col("_cell") == F.col("_there"))).where(_apart("p", "q") <= radius)


def _linked_cells(cores: DataFrame, radius: float) -> DataFrame:
    """Links (a, b) that join all cells with cores near each other, directly or by way of other cells.

    Per direction, a cell's outermost core stands for it first. Only cells
    that these few points leave apart have their cores compared one by one,
    which spares the crowded middle of a hot spot.
    """
    forward = [s for s in _AROUND if s > (0, 0)]
    node = F.struct("map_name", "cell")
    ends = cores.groupBy("map_name", "cell").agg(
        F.array(*[F.max_by("p", i * F.col("p.x") + j * F.col("p.y")) for i, j in forward]).alias("fore"),
        F.array(*[F.min_by("p", i * F.col("p.x") + j * F.col("p.y")) for i, j in forward]).alias("back"),
    )
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in forward])
    starts = ends.select("map_name", node.alias("a"), F.inline(F.arrays_zip(F.col("fore").alias("p"), steps.alias("s"), F.sequence(F.lit(0), F.lit(len(forward) - 1)).alias("k"))), "cell")
    starts = starts.withColumn("cell", F.struct((F.col("cell.i") + F.col("s.i")).alias("i"), (F.col("cell.j") + F.col("s.j")).alias("j")))
    beside = starts.join(ends.select("map_name", "cell", node.alias("b"), "back"), ["map_name", "cell"]).withColumn("q", F.get("back", F.col("k")))
    beside = stored(beside.select("a", "b", (_apart("p", "q") <= radius).alias("near")), "spot-cells")
    sure = beside.where("near").select("a", "b")
    root = components(sure)
    known = [root.select(F.col("node").alias(x), F.col("root").alias(f"{x}_root")) for x in "ab"]
    apart = beside.where("NOT near").join(known[0], "a", "left").join(known[1], "b", "left")
    apart = apart.where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select("a", "b")
    points = cores.select(node.alias("node"), "p")
    tested = apart.join(points.select(F.col("node").alias("a"), "p"), "a").join(points.select(F.col("node").alias("b"), F.col("p").alias("q")), "b")
    return sure.unionByName(tested.where(_apart("p", "q") <= radius).select("a", "b").distinct())


def death_hot_spots(raw_telemetry: DataFrame, current_documents: DataFrame, radius: float = 25_000.0, least: int = 3) -> DataFrame:
    """Places where players die in clusters, across all matches of a map (density clustering).

    A death with at least ``least`` deaths within ``radius``, itself included, is
    a core; cores near each other form one hot spot, whatever cells they lie in.
    Columns: map_name, first_match_id and first_seq (its first core), cores,
    deaths (those near a core), matches, center_x and center_y (mean of cores).

    Cells are so small that all deaths in one are near each other: a cell with
    ``least`` deaths has cores only, and no deaths are counted there. Only
    deaths in emptier cells look at their surroundings, so the work grows with
    the number of deaths, not with its square.
    """
    maps = current_documents.select(F.col("requested_id").alias("match_id"), F.col("doc.data.attributes.mapName").alias("map_name")).dropna()
    ev = events(raw_telemetry, ["_T", "victim.location"], types=["LogPlayerKill"])
    width = radius / math.sqrt(2) * (1 - 1e-9)
    place = ev.select("match_id", "seq", F.struct("victim.location.x", "victim.location.y").alias("p")).where("p.x IS NOT NULL AND p.y IS NOT NULL")
    cell = F.struct(F.floor(F.col("p.x") / width).alias("i"), F.floor(F.col("p.y") / width).alias("j"))
    deaths = stored(place.join(maps, "match_id").select("map_name", cell.alias("cell"), "p", F.struct("match_id", "seq").alias("id")), "deaths")
    crowded = deaths.groupBy("map_name", "cell").agg((F.count("*") >= least).alias("crowded"))
    deaths = deaths.join(crowded, ["map_name", "cell"])
    sparse = deaths.where("NOT crowded").drop("crowded")
    others = deaths.select("map_name", "cell", F.col("p").alias("q"))
    counted = _near(sparse, others, radius).groupBy("map_name", "cell", "p", "id").agg((F.count("*") >= least).alias("core"))
    counted = stored(counted, "lone-deaths")
    cores = stored(deaths.where("crowded").drop("crowded").unionByName(counted.where("core").drop("core")), "spot-cores")

    node = F.struct("map_name", "cell")
    roots = components(_linked_cells(cores, radius)).select(F.col("node").alias("_node"), F.col("root").alias("_root"))
    cores = cores.join(roots, node == F.col("_node"), "left").withColumn("spot", F.coalesce("_root", node)).drop("_node", "_root")
    cores = stored(cores, "spot-cores")
    edge = _near(counted.where("NOT core").drop("core"), cores.select("map_name", "cell", F.col("p").alias("q"), "spot"), radius)
    members = cores.select("spot", "id", "p").unionByName(edge.select("spot", "id").distinct().withColumn("p", F.lit(None).cast(cores.schema["p"].dataType)))
    return members.groupBy("spot").agg(
        F.min(F.when(F.col("p").isNotNull(), F.col("id"))).alias("first"),
        F.count("p").alias("cores"),
        F.count("*").alias("deaths"),
        F.count_distinct("id.match_id").alias("matches"),
        F.avg("p.x").alias("center_x"),
        F.avg("p.y").alias("center_y"),
    ).select(
        "spot.map_name", F.col("first.match_id").alias("first_match_id"), F.col("first.seq").alias("first_seq"), "cores", "deaths", "matches", "center_x", "center_y"
    )
