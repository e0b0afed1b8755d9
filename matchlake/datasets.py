"""Registry of the eight silver datasets.

Each dataset is a flat projection of one telemetry event type. The registry
holds, per dataset, the exact (case-sensitive) event tag and the ordered map
from output column to JSON path; types come from the event schema. Silver
jobs, warehouse loads, row counts and ledgers are all driven from here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

from matchlake import schemas


@dataclass(frozen=True)
class SilverDataset:
    name: str
    event_type: str
    columns: tuple[tuple[str, str], ...]
    # Warehouse: True when ingested_at is the load time appended at the end,
    # False when the silver ``ingested_at`` column already holds the event time text.
    load_time_ingested_at: bool = False
    # Named transforms the warehouse load applies, in order.
    transforms: tuple[str, ...] = ("normalize_zone",)

    @property
    def paths(self) -> list[str]:
        return [path for _, path in self.columns]

    @property
    def zone_columns(self) -> list[str]:
        return [name for name, path in self.columns if path.endswith("zone")]

    def silver_schema(self) -> T.StructType:
        fields = [T.StructField("match_id", T.StringType(), True)]
        for name, path in self.columns:
            fields.append(T.StructField(name, field_type(path), True))
        return T.StructType(fields)


def field_type(path: str) -> T.DataType:
    dtype: T.DataType = schemas.EVENT_SCHEMA
    for part in path.split("."):
        assert isinstance(dtype, T.StructType)
        dtype = dtype[part].dataType
    return dtype


def _actor(prefix: str, path: str, *, zone_name: str | None = None, vehicle: bool = False):
    cols = [
        (f"{prefix}name", f"{path}.name"),
        (f"{prefix}account_id", f"{path}.accountId"),
        (f"{prefix}team_id", f"{path}.teamId"),
        (f"{prefix}health", f"{path}.health"),
        (f"{prefix}location_x", f"{path}.location.x"),
        (f"{prefix}location_y", f"{path}.location.y"),
        (f"{prefix}location_z", f"{path}.location.z"),
        (zone_name or f"{prefix}zone", f"{path}.zone"),
    ]
    if vehicle:
        cols.append((f"{prefix}is_in_vehicle", f"{path}.isInVehicle"))
    return tuple(cols)


_VEHICLE_STATE = (
    ("vehicle_type", "vehicle.vehicleType"),
    ("vehicle_id", "vehicle.vehicleId"),
    ("vehicle_seat_index", "vehicle.seatIndex"),
    ("vehicle_health_percent", "vehicle.healthPercent"),
    # The event key is spelled ``feulPercent``; a ``fuelPercent`` key is not read.
    ("vehicle_fuel_percent", "vehicle.feulPercent"),
    ("vehicle_altitude_abs", "vehicle.altitudeAbs"),
    ("vehicle_altitude_rel", "vehicle.altitudeRel"),
    ("vehicle_velocity", "vehicle.velocity"),
    ("is_engine_on", "vehicle.isEngineOn"),
    ("is_in_water_volume", "vehicle.isInWaterVolume"),
    ("is_wheels_in_air", "vehicle.isWheelsInAir"),
    ("vehicle_location_x", "vehicle.location.x"),
    ("vehicle_location_y", "vehicle.location.y"),
    ("vehicle_location_z", "vehicle.location.z"),
)

_RIDER = (
    ("character_name", "character.name"),
    ("account_id", "character.accountId"),
    ("team_id", "character.teamId"),
    ("character_health", "character.health"),
    ("character_location_x", "character.location.x"),
    ("character_location_y", "character.location.y"),
    ("character_location_z", "character.location.z"),
    ("zone", "character.zone"),
    ("seat_index", "seatIndex"),
)

_ITEM_HOLDER = (
    ("ingested_at", "_D"),
    ("character_name", "character.name"),
    ("location_x", "character.location.x"),
    ("location_y", "character.location.y"),
    ("location_z", "character.location.z"),
    ("zone", "character.zone"),
    ("category", "item.category"),
)

PLAYER_POSITIONS = SilverDataset(
    "player_positions",
    "LogPlayerPosition",
    (
        ("elapsed_time", "elapsedTime"),
        ("player_name", "character.name"),
        ("location_x", "character.location.x"),
        ("location_y", "character.location.y"),
        ("location_z", "character.location.z"),
        ("zone", "character.zone"),
    ),
    load_time_ingested_at=True,
)

GAME_STATE = SilverDataset(
    "game_state",
    "LogGameStatePeriodic",
    (
        ("elapsed_time", "gameState.elapsedTime"),
        ("safety_zone_x", "gameState.safetyZonePosition.x"),
        ("safety_zone_y", "gameState.safetyZonePosition.y"),
        ("safety_zone_radius", "gameState.safetyZoneRadius"),
        ("warning_zone_x", "gameState.poisonGasWarningPosition.x"),
        ("warning_zone_y", "gameState.poisonGasWarningPosition.y"),
        ("warning_zone_radius", "gameState.poisonGasWarningRadius"),
    ),
    load_time_ingested_at=True,
)

LOG_ITEM_PICKUP = SilverDataset(
    "log_item_pickup", "LogItemPickup", _ITEM_HOLDER + (("sub_category", "item.subCategory"),)
)

LOG_ITEM_DROP = SilverDataset("log_item_drop", "LogItemDrop", _ITEM_HOLDER)

LOG_VEHICLE_RIDE = SilverDataset(
    "log_vehicle_ride", "LogVehicleRide", (("ingested_at", "_D"),) + _RIDER + _VEHICLE_STATE
)

LOG_VEHICLE_LEAVE = SilverDataset(
    "log_vehicle_leave",
    "LogVehicleLeave",
    (("ingested_at", "_D"),)
    + _RIDER
    + (("ride_distance", "rideDistance"), ("max_speed", "maxSpeed"))
    + _VEHICLE_STATE,
)

LOG_PLAYER_ATTACK = SilverDataset(
    "log_player_attack",
    "LogPlayerAttack",
    (
        ("ingested_at", "_D"),
        ("attack_id", "attackId"),
        ("attack_type", "attackType"),
        ("fire_weapon_stack_count", "fireWeaponStackCount"),
    )
    + _actor("attacker_", "attacker", zone_name="zone", vehicle=True)
    + (
        ("weapon_id", "weapon.itemId"),
        ("weapon_category", "weapon.category"),
        ("weapon_sub_category", "weapon.subCategory"),
        ("weapon_stack_count", "weapon.stackCount"),
        ("is_game", "common.isGame"),
    ),
)

LOG_PLAYER_TAKE_DAMAGE = SilverDataset(
    "log_player_take_damage",
    "LogPlayerTakeDamage",
    (("ingested_at", "_D"), ("attack_id", "attackId"))
    + _actor("attacker_", "attacker")
    + _actor("victim_", "victim")
    + (
        ("damage_type_category", "damageTypeCategory"),
        ("damage_reason", "damageReason"),
        ("damage", "damage"),
        ("damage_causer_name", "damageCauserName"),
        ("is_through_penetrable_wall", "isThroughPenetrableWall"),
        ("is_game", "common.isGame"),
    ),
)

SILVER_DATASETS: tuple[SilverDataset, ...] = (
    PLAYER_POSITIONS,
    GAME_STATE,
    LOG_ITEM_PICKUP,
    LOG_ITEM_DROP,
    LOG_VEHICLE_RIDE,
    LOG_VEHICLE_LEAVE,
    LOG_PLAYER_ATTACK,
    LOG_PLAYER_TAKE_DAMAGE,
)

BY_NAME = {d.name: d for d in SILVER_DATASETS}
DATASET_NAMES = tuple(d.name for d in SILVER_DATASETS)


def all_paths() -> list[str]:
    """Every event field any silver dataset reads, plus the event type."""
    seen: dict[str, None] = {"_T": None}
    for d in SILVER_DATASETS:
        for p in d.paths:
            seen[p] = None
    return list(seen)
