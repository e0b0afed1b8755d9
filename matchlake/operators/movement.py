"""Movement analytics: paths, vehicle trips, zones, circles and active players."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.datasets import GAME_STATE, LOG_VEHICLE_LEAVE, LOG_VEHICLE_RIDE
from matchlake.functions.columns import seconds_between, utc_date, utc_instant
from matchlake.operators.events import ACCOUNT_PATHS
from matchlake.session import checkpoint_root
from matchlake.sources.telemetry import events

# Width, in seconds of match time, of the chunks a player's positions are split into.
PATH_CHUNK_SECONDS = 60.0


def _distance(a: Column, b: Column) -> Column:
    return F.sqrt(
        F.pow(a["x"] - b["x"], 2) + F.pow(a["y"] - b["y"], 2) + F.pow(a["z"] - b["z"], 2)
    )


def player_path_length(raw_telemetry: DataFrame, chunk_seconds: float = PATH_CHUNK_SECONDS) -> DataFrame:
    """Per (match_id, account_id): positions and total straight-line distance travelled.

    Positions are ordered by elapsed time (NULL first), then seq. To keep a
    player with a huge number of positions from landing in one task, the
    ordered walk runs in two levels: consecutive steps inside fixed chunks of
    match time (one window partition per player and chunk), then one step
    across each chunk boundary, from a chunk's last position to the next
    chunk's first, over per-chunk summaries.
    """
    ev = events(raw_telemetry, ["_T", "elapsedTime", "character.accountId", "character.location"], types=["LogPlayerPosition"])
    pos = ev.where(
        (F.col("_T") == "LogPlayerPosition")
        & F.col("character.accountId").isNotNull()
        & F.col("character.location.x").isNotNull()
        & F.col("character.location.y").isNotNull()
        & F.col("character.location.z").isNotNull()
    ).select(
        "match_id",
        F.col("character.accountId").alias("account_id"),
        F.col("elapsedTime").alias("t"),
        "seq",
        F.floor(F.col("elapsedTime") / F.lit(chunk_seconds)).alias("chunk"),
        F.col("character.location").alias("p"),
    )
    order = F.struct(F.col("t"), F.col("seq"))
    in_chunk = Window.partitionBy("match_id", "account_id", "chunk").orderBy(
        F.col("t").asc_nulls_first(), "seq"
    )
    steps = pos.withColumn("step", _distance(F.col("p"), F.lag("p").over(in_chunk)))
    chunks = steps.groupBy("match_id", "account_id", "chunk").agg(
        F.count("*").alias("positions"),
        F.coalesce(F.sum("step"), F.lit(0.0)).alias("inner"),
        F.min_by("p", order).alias("first_p"),
        F.max_by("p", order).alias("last_p"),
    )
    across = Window.partitionBy("match_id", "account_id").orderBy(F.col("chunk").asc_nulls_first())
    stitched = chunks.withColumn(
        "boundary", F.coalesce(_distance(F.col("first_p"), F.lag("last_p").over(across)), F.lit(0.0))
    )
    return stitched.groupBy("match_id", "account_id").agg(
        F.sum("positions").cast("bigint").alias("positions"),
        (F.sum("inner") + F.sum("boundary")).alias("distance"),
    )


# Width, in seconds of event time, of the chunks a rider's vehicle timeline is split into.
TRIP_CHUNK_SECONDS = 3600


def vehicle_trips(raw_telemetry: DataFrame, chunk_seconds: int = TRIP_CHUNK_SECONDS) -> DataFrame:
    """Pair each boarding with the rider's next exit from the same vehicle model.

    Rides and leaves of one (match, account, vehicle) form a timeline ordered
    by time, rides before leaves at equal times, then seq. Every leave belongs
    to the latest ride at or before it, and a ride's trip ends at the first
    leave it owns. Rides are numbered inside fixed chunks of event time, so no
    timeline has to fit in one task. Only a chunk's last ride can end in a
    later chunk: it is stitched to the leaves that precede that chunk's first
    ride (number 0), over at most two rows per chunk.
    """
    paths = ["_T", "_D", "character.accountId", "vehicle.vehicleId", "rideDistance"]
    ev = events(raw_telemetry, paths, types=[LOG_VEHICLE_RIDE.event_type, LOG_VEHICLE_LEAVE.event_type])
    timeline = ev.select(
        "match_id",
        F.col("character.accountId").alias("account_id"),
        F.col("vehicle.vehicleId").alias("vehicle_id"),
        utc_instant(F.col("_D")).alias("time"),
        F.when(F.col("_T") == LOG_VEHICLE_RIDE.event_type, F.lit(0)).otherwise(F.lit(1)).alias("kind"),
        "seq",
        F.col("rideDistance").alias("ride_distance"),
    ).where(
        F.col("time").isNotNull() & F.col("account_id").isNotNull() & F.col("vehicle_id").isNotNull()
    ).withColumn("chunk", F.floor(F.unix_seconds(F.col("time")) / F.lit(chunk_seconds)))
    rider = ["match_id", "account_id", "vehicle_id"]
    is_ride = F.col("kind") == 0
    chunk = Window.partitionBy(*rider, "chunk")
    so_far = chunk.orderBy("time", "kind", "seq").rowsBetween(Window.unboundedPreceding, 0)
    numbered = timeline.withColumn("ride_no", F.sum(is_ride.cast("int")).over(so_far)).withColumn(
        "rides", F.sum(is_ride.cast("int")).over(chunk)
    )
    trips = numbered.groupBy(*rider, "chunk", "ride_no").agg(
        F.first("rides").alias("rides"),
        F.max(F.when(is_ride, F.col("time"))).alias("ride_time"),
        F.min_by(
            F.when(~is_ride, F.struct("time", "ride_distance")),
            F.when(~is_ride, F.struct("time", "seq")),
        ).alias("leave"),
    )
    inner = F.when((F.col("ride_no") > 0) & (F.col("ride_no") < F.col("rides")), F.col("chunk"))
    stitch = Window.partitionBy(*rider, inner).orderBy("chunk", "ride_no")
    later_leave = F.when(F.lead("ride_no").over(stitch) == 0, F.lead("leave").over(stitch))
    trips = trips.withColumn("leave", F.coalesce("leave", later_leave)).where(F.col("ride_no") > 0)
    return trips.select(
        *rider,
        "ride_time",
        F.col("leave.time").alias("leave_time"),
        seconds_between(F.col("leave.time"), F.col("ride_time")).alias("seconds"),
        F.col("leave.ride_distance").alias("ride_distance"),
    )


def zone_visits(raw_telemetry: DataFrame) -> DataFrame:
    """Per named zone: position events listing it and distinct (match, player) pairs seen there."""
    ev = events(raw_telemetry, ["_T", "character.accountId", "character.zone"], types=["LogPlayerPosition"])
    visits = ev.where(F.col("_T") == "LogPlayerPosition").select(
        "match_id",
        F.col("character.accountId").alias("account_id"),
        F.explode(F.array_distinct(F.col("character.zone"))).alias("zone"),
    ).where(F.col("zone").isNotNull())
    return visits.groupBy("zone").agg(
        F.count("*").alias("position_events"),
        F.count_distinct("match_id", "account_id").alias("players"),
    )


def circle_final(raw_telemetry: DataFrame) -> DataFrame:
    """Per match: the last recorded safety and warning circle, and the number of snapshots.

    ``max_by`` over (elapsed time, seq) is an aggregate, so each task reduces
    its share of a match to one candidate before the shuffle.
    """
    ev = events(raw_telemetry, ["_T", *GAME_STATE.paths], types=[GAME_STATE.event_type])
    states = ev.where(F.col("_T") == GAME_STATE.event_type).select(
        "match_id",
        "seq",
        *[F.col(path).alias(name) for name, path in GAME_STATE.columns],
    )
    last = F.max_by(
        F.struct("elapsed_time", "safety_zone_x", "safety_zone_y", "safety_zone_radius", "warning_zone_radius"),
        F.struct("elapsed_time", "seq"),
    )
    return states.groupBy("match_id").agg(F.count("*").alias("snapshots"), last.alias("l")).select(
        "match_id",
        "snapshots",
        F.col("l.elapsed_time").alias("last_elapsed_time"),
        F.col("l.safety_zone_x").alias("safety_zone_x"),
        F.col("l.safety_zone_y").alias("safety_zone_y"),
        F.col("l.safety_zone_radius").alias("safety_zone_radius"),
        F.col("l.warning_zone_radius").alias("warning_zone_radius"),
    )


# Width, in seconds of match time, of the chunks in which positions meet the circles of their match.
CIRCLE_CHUNK_SECONDS = 60.0


def circle_exposure(raw_telemetry: DataFrame, chunk_seconds: float = CIRCLE_CHUNK_SECONDS) -> DataFrame:
    """Per (match_id, account_id): positions outside the safety circle in force at their time, and the first of them.

    Positions and circles form one timeline per match, walked in fixed chunks
    of match time so that no match has to fit in one task. A position before
    its chunk's first circle takes the last circle of the chunks before, from a
    summary of one row per chunk. The narrow timeline is checkpointed, as the
    walk and the summary both read it.
    """
    ev = events(
        raw_telemetry,
        [
            "_T",
            "elapsedTime",
            "character.accountId",
            "character.location",
            "gameState.elapsedTime",
            "gameState.safetyZonePosition",
            "gameState.safetyZoneRadius",
        ],
        types=["LogPlayerPosition", GAME_STATE.event_type],
    )
    is_circle = F.col("_T") == GAME_STATE.event_type

    def either(circle: str, position: str) -> Column:
        return F.when(is_circle, F.col(circle)).otherwise(F.col(position))

    timeline = ev.select(
        "match_id",
        "seq",
        F.when(~is_circle, F.col("character.accountId")).alias("account_id"),
        either("gameState.elapsedTime", "elapsedTime").alias("t"),
        either("gameState.safetyZonePosition.x", "character.location.x").alias("x"),
        either("gameState.safetyZonePosition.y", "character.location.y").alias("y"),
        F.when(is_circle, F.col("gameState.safetyZoneRadius")).alias("radius"),
    ).where("t IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL AND (account_id IS NOT NULL OR radius IS NOT NULL)")
    checkpoint_root(raw_telemetry.sparkSession)
    timeline = timeline.withColumn("chunk", F.floor(F.col("t") / F.lit(chunk_seconds))).checkpoint()

    circle = F.when(F.col("radius").isNotNull(), F.struct("x", "y", "radius"))
    # Circles come before positions of the same time.
    so_far = Window.partitionBy("match_id", "chunk").orderBy("t", F.col("radius").isNull(), "seq")
    walked = timeline.withColumn("circle", F.last(circle, ignorenulls=True).over(so_far)).where("account_id IS NOT NULL")
    last_of_chunk = timeline.groupBy("match_id", "chunk").agg(
        F.max_by(circle, F.when(F.col("radius").isNotNull(), F.struct("t", "seq"))).alias("last")
    )
    before = Window.partitionBy("match_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = last_of_chunk.select("match_id", "chunk", F.last("last", ignorenulls=True).over(before).alias("carried"))
    judged = walked.join(carried, ["match_id", "chunk"], "left").withColumn("circle", F.coalesce("circle", "carried"))
    distance = F.sqrt(F.pow(F.col("x") - F.col("circle.x"), 2) + F.pow(F.col("y") - F.col("circle.y"), 2))
    outside = distance > F.col("circle.radius")
    return judged.groupBy("match_id", "account_id").agg(
        F.count("*").alias("positions"),
        F.count("circle").alias("judged"),
        F.count_if(outside).alias("outside"),
        F.min(F.when(outside, F.col("t"))).alias("first_outside"),
    )


def approx_daily_players(raw_telemetry: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct active account ids per UTC day of event time.

    HyperLogLog++ sketches merge across partitions, so a day's estimate costs
    a fixed-size buffer per task however many players it has.
    """
    ev = events(raw_telemetry, ["_D", *ACCOUNT_PATHS])
    active = ev.select(
        utc_date(utc_instant(F.col("_D"))).alias("day"),
        F.explode(F.array(*[F.col(p) for p in ACCOUNT_PATHS])).alias("account_id"),
    ).where(F.col("day").isNotNull() & F.col("account_id").isNotNull())
    return active.groupBy("day").agg(
        F.approx_count_distinct("account_id", rsd).cast("double").alias("players")
    )


def vehicle_usage(trips: DataFrame) -> DataFrame:
    """Per vehicle model: trips, distinct riders, completed trips, time and distance driven.

    Built on ``vehicle_trips``; a trip without an exit counts as a trip but
    adds no time or distance. Riders are distinct (match, account) pairs.
    """
    done = F.col("leave_time").isNotNull()
    return trips.groupBy("vehicle_id").agg(
        F.count("*").alias("trips"),
        F.count_distinct("match_id", "account_id").alias("riders"),
        F.count_if(done).alias("completed_trips"),
        F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("total_seconds"),
        F.avg("seconds").alias("avg_seconds"),
        F.coalesce(F.sum("ride_distance"), F.lit(0.0)).alias("total_ride_distance"),
    )


def zone_heatmap(raw_telemetry: DataFrame, manifests: DataFrame) -> DataFrame:
    """Position events per map, named zone and game phase (``common.isGame``).

    Positions are counted per (match, zone, phase) first, so the join to the
    per-match map names moves one row per match, zone and phase rather than
    every position; matches without a manifest fall under a NULL map.
    """
    ev = events(raw_telemetry, ["_T", "character.zone", "common.isGame"], types=["LogPlayerPosition"])
    per_match = (
        ev.where(F.col("_T") == "LogPlayerPosition")
        .select(
            "match_id",
            F.col("common.isGame").alias("is_game"),
            F.explode(F.array_distinct(F.col("character.zone"))).alias("zone"),
        )
        .where(F.col("zone").isNotNull())
        .groupBy("match_id", "zone", "is_game")
        .agg(F.count("*").alias("position_events"))
    )
    maps = manifests.groupBy("match_id").agg(F.min("map_name").alias("map_name"))
    return (
        per_match.join(maps, "match_id", "left")
        .groupBy("map_name", "zone", "is_game")
        .agg(F.sum("position_events").cast("bigint").alias("position_events"))
    )
