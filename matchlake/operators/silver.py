"""Silver datasets: flat projections of one telemetry event type each.

Each projection filters on the exact, case-sensitive event tag and selects
nested fields under their silver names. Nothing is cast, trimmed or filtered
for NULLs; an absent key reads as NULL. These are narrow transformations with
no shuffle of their own beyond the one event deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.datasets import BY_NAME, SILVER_DATASETS, SilverDataset
from matchlake.sources.telemetry import events


def project(typed_events: DataFrame, dataset: SilverDataset, carry: tuple[str, ...] = ()) -> DataFrame:
    """Project already-parsed events (one per match_id and seq) onto one dataset, keeping the columns in ``carry``."""
    return typed_events.where(F.col("_T") == F.lit(dataset.event_type)).select(
        "match_id", *[F.col(path).alias(name) for name, path in dataset.columns], *carry
    )


def silver_dataset(raw_telemetry: DataFrame, name: str) -> DataFrame:
    """One silver dataset straight from landed telemetry rows."""
    dataset = BY_NAME[name]
    typed = events(raw_telemetry, ["_T", *dataset.paths], types=[dataset.event_type])
    return project(typed, dataset)


def player_positions(raw_telemetry: DataFrame) -> DataFrame:
    return silver_dataset(raw_telemetry, "player_positions")


def game_state(raw_telemetry: DataFrame) -> DataFrame:
    return silver_dataset(raw_telemetry, "game_state")


def log_item_pickup(raw_telemetry: DataFrame) -> DataFrame:
    return silver_dataset(raw_telemetry, "log_item_pickup")


def log_item_drop(raw_telemetry: DataFrame) -> DataFrame:
    return silver_dataset(raw_telemetry, "log_item_drop")


def log_vehicle_ride(raw_telemetry: DataFrame) -> DataFrame:
    return silver_dataset(raw_telemetry, "log_vehicle_ride")


def log_vehicle_leave(raw_telemetry: DataFrame) -> DataFrame:
    return silver_dataset(raw_telemetry, "log_vehicle_leave")


def log_player_attack(raw_telemetry: DataFrame) -> DataFrame:
    return silver_dataset(raw_telemetry, "log_player_attack")


def log_player_take_damage(raw_telemetry: DataFrame) -> DataFrame:
    return silver_dataset(raw_telemetry, "log_player_take_damage")


KILL_PATHS = ["_T", "_D", "victim.name", "killer.name", "damageTypeCategory"]


def kill_feed_from_events(typed_events: DataFrame) -> DataFrame:
    return typed_events.where(F.col("_T") == F.lit("LogPlayerKill")).select(
        "match_id",
        "seq",
        F.col("_D").alias("event_time"),
        F.col("victim.name").alias("victim_name"),
        F.col("killer.name").alias("killer_name"),
        F.col("damageTypeCategory").alias("damage_type_category"),
    )


def kill_feed(raw_telemetry: DataFrame) -> DataFrame:
    """One row per kill: event time text, victim, killer (NULL for zone deaths), damage type."""
    return kill_feed_from_events(events(raw_telemetry, KILL_PATHS, types=["LogPlayerKill"]))


__all__ = [d.name for d in SILVER_DATASETS] + ["project", "silver_dataset", "kill_feed"]
