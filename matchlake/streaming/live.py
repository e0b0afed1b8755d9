"""Live matches: who is alive, and which matches have fallen silent.

Event time is divided into cells no longer than the silence that ends a
session, so events of one cell always belong to one session. Each batch stores,
per match and cell, the first and last event time and the number of events,
and the players seen and killed. Such parts add up in any order: a late event
extends, creates or joins sessions wherever it falls, and no match is ever held
in a task's memory. Sessions are put together when the state is read; a match
is closed by the clock of the whole stream, not by an event of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.functions.columns import utc_instant
from matchlake.operators.events import ACCOUNT_PATHS

LIVE_PATHS = ["_T", "_D", *ACCOUNT_PATHS]
CELL_SECONDS = 600
SILENCE_SECONDS = 1800

CELLS_SCHEMA = "match_id string, cell long, first timestamp, last timestamp, events long"
PLAYERS_SCHEMA = "match_id string, cell long, account_id string, killed boolean"


def _timed(events: DataFrame) -> DataFrame:
    time = utc_instant(F.col("_D"))
    cell = F.floor(F.unix_micros("time") / F.lit(CELL_SECONDS * 1_000_000))
    return events.withColumn("time", time).where("time IS NOT NULL").withColumn("cell", cell)


def cells_of(events: DataFrame) -> DataFrame:
    """Time range and number of events per match and cell."""
    return _timed(events).groupBy("match_id", "cell").agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count("*").alias("events")
    )


def players_of(events: DataFrame) -> DataFrame:
    """Players seen per match and cell, and whether one was killed there."""
    is_kill = F.coalesce(F.col("_T") == "LogPlayerKill", F.lit(False))
    seen = F.array(*[F.struct(F.col(p).alias("account_id"), (is_kill & F.lit(p.startswith("victim."))).alias("killed")) for p in ACCOUNT_PATHS])
    rows = _timed(events).select("match_id", "cell", F.inline(seen)).where("account_id IS NOT NULL")
    return rows.groupBy("match_id", "cell", "account_id").agg(F.max("killed").alias("killed"))


def match_sessions(cells: DataFrame, players: DataFrame, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Sessions of all matches from the stored parts of any number of batches.

    A session ends when its match's next event is more than ``silence_seconds``
    later. Columns: match_id, started, last_event, events, players, alive
    (players not killed in the session), closed (whether the latest event of
    all matches is more than ``silence_seconds`` after the session's last).
    """
    if silence_seconds < CELL_SECONDS:
        raise ValueError(f"silence must last at least {CELL_SECONDS} seconds")
    silence = silence_seconds * 1_000_000
    whole = cells.groupBy("match_id", "cell").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"))
    in_time = Window.partitionBy("match_id").orderBy("cell")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    numbered = whole.withColumn("starts", (F.coalesce(gap, F.lit(0)) > silence).cast("int")).withColumn("session", F.sum("starts").over(in_time))
    sessions = numbered.groupBy("match_id", "session").agg(
        F.min("first").alias("started"), F.max("last").alias("last_event"), F.sum("events").alias("events")
    )
    members = players.join(numbered.select("match_id", "cell", "session"), ["match_id", "cell"])
    members = members.groupBy("match_id", "session", "account_id").agg(F.max("killed").alias("killed"))
    counted = members.groupBy("match_id", "session").agg(F.count("*").alias("players"), F.count_if(~F.col("killed")).alias("alive"))
    now = cells.agg(F.unix_micros(F.max("last"))).first()[0]
    return sessions.join(counted, ["match_id", "session"], "left").select(
        "match_id",
        "started",
        "last_event",
        "events",
        F.coalesce("players", F.lit(0)).alias("players"),
        F.coalesce("alive", F.lit(0)).alias("alive"),
        (F.lit(now) - F.unix_micros("last_event") > silence).alias("closed"),
    )
