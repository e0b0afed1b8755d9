"""Explicit input schemas for every document the match jobs read.

Nothing in the library infers a schema from data: inference over sparse,
mixed-type telemetry would make the column set depend on which event types a
batch happens to contain. Every field is nullable, so an absent key or a JSON
null simply reads as NULL and an absent event type yields an empty dataset.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"
STRICT_JSON = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN, "allowSingleQuotes": "false"}


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, D, I, L, B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType()

POINT = _struct(("x", D), ("y", D), ("z", D))
# A player as it appears in character / attacker / victim / killer.
ACTOR = _struct(
    ("accountId", S),
    ("name", S),
    ("teamId", I),
    ("health", D),
    ("location", POINT),
    ("zone", T.ArrayType(S)),
    ("isInVehicle", B),
    ("isInBlueZone", B),
    ("isInRedZone", B),
    ("ranking", L),
)

ITEM = _struct(
    ("itemId", S), ("category", S), ("subCategory", S), ("stackCount", I), ("attachedItems", T.ArrayType(S))
)

# One schema for every telemetry event type; an event fills only its own keys.
EVENT_SCHEMA = _struct(
    ("_T", S),
    ("_D", S),
    ("elapsedTime", D),
    ("common", _struct(("isGame", D))),
    ("character", ACTOR),
    ("attacker", ACTOR),
    ("victim", ACTOR),
    ("killer", ACTOR),
    (
        "gameState",
        _struct(
            ("elapsedTime", D),
            ("safetyZonePosition", POINT),
            ("safetyZoneRadius", D),
            ("poisonGasWarningPosition", POINT),
            ("poisonGasWarningRadius", D),
            ("redZonePosition", POINT),
            ("redZoneRadius", D),
            ("numJoinPlayers", L),
            ("numStartPlayers", L),
            ("numAlivePlayers", L),
            ("numAliveTeams", L),
        ),
    ),
    ("item", ITEM),
    ("weapon", ITEM),
    (
        "vehicle",
        _struct(
            ("vehicleType", S),
            ("vehicleId", S),
            ("seatIndex", I),
            ("healthPercent", D),
            ("feulPercent", D),
            ("fuelPercent", D),
            ("vehicleUniqueId", L),
            ("altitudeAbs", D),
            ("altitudeRel", D),
            ("velocity", D),
            ("isEngineOn", B),
            ("isInWaterVolume", B),
            ("isWheelsInAir", B),
            ("location", POINT),
        ),
    ),
    ("seatIndex", I),
    ("rideDistance", D),
    ("maxSpeed", D),
    ("attackId", L),
    ("attackType", S),
    ("fireWeaponStackCount", I),
    ("damageTypeCategory", S),
    ("damageReason", S),
    ("damage", D),
    ("damageCauserName", S),
    ("isThroughPenetrableWall", B),
    ("distance", D),
    ("healAmount", D),
    ("fellowPassengers", T.ArrayType(S)),
    ("numAlivePlayers", L),
)

REFERENCE = _struct(("type", S), ("id", S))
REFERENCES = T.ArrayType(REFERENCE)

# Sample response: a list of match references.
SAMPLE_DOC_SCHEMA = _struct(
    (
        "data",
        _struct(
            ("type", S),
            ("id", S),
            ("attributes", _struct(("createdAt", S), ("shardId", S))),
            ("relationships", _struct(("matches", _struct(("data", REFERENCES))))),
        ),
    ),
)

# Match response: the match header plus a mixed `included` array of
# participants, rosters and assets (the union of their shapes).
INCLUDED_ITEM = _struct(
    ("type", S),
    ("id", S),
    (
        "attributes",
        _struct(
            ("name", S),
            ("URL", S),
            ("createdAt", S),
            ("description", S),
            ("shardId", S),
            ("won", S),
            (
                "stats",
                _struct(
                    ("name", S),
                    ("playerId", S),
                    ("kills", L),
                    ("damageDealt", D),
                    ("winPlace", L),
                    ("timeSurvived", D),
                    ("rank", L),
                    ("teamId", L),
                ),
            ),
        ),
    ),
    (
        "relationships",
        _struct(
            ("team", _struct(("data", S))),
            ("participants", _struct(("data", REFERENCES))),
        ),
    ),
)

MATCH_DOC_SCHEMA = _struct(
    (
        "data",
        _struct(
            ("type", S),
            ("id", S),
            (
                "attributes",
                _struct(
                    ("createdAt", S),
                    ("gameMode", S),
                    ("mapName", S),
                    ("duration", L),
                    ("shardId", S),
                    ("isCustomMatch", B),
                    ("matchType", S),
                    ("seasonState", S),
                    ("titleId", S),
                    ("stats", S),
                    ("tags", S),
                ),
            ),
            (
                "relationships",
                _struct(
                    ("assets", _struct(("data", REFERENCES))),
                    ("rosters", _struct(("data", REFERENCES))),
                ),
            ),
            ("links", _struct(("self", S))),
        ),
    ),
    ("included", T.ArrayType(INCLUDED_ITEM)),
)

# Match response with every statistic of its participants, whatever their keys.
MATCH_STATS_SCHEMA = _struct(
    ("data", _struct(("id", S))),
    (
        "included",
        T.ArrayType(
            _struct(("type", S), ("id", S), ("attributes", _struct(("stats", T.MapType(S, T.VariantType())))))
        ),
    ),
)

MATCH_DURATION_SCHEMA = _struct(("data", _struct(("attributes", _struct(("duration", D))))))

NAMED_ID = T.ArrayType(_struct(("id", L), ("name", S)))

GAME_CATALOG_SCHEMA = _struct(
    ("id", L),
    ("name", S),
    ("summary", S),
    ("updated_at", L),
    ("platforms", NAMED_ID),
    ("game_engines", NAMED_ID),
)

# A bronze manifest as written to storage.
MANIFEST_SCHEMA = _struct(
    ("match_id", S),
    ("telemetry_url", S),
    ("map_name", S),
    ("game_mode", S),
    ("match_created_at", S),
)

# The staged-manifest table, keyed by match_id.
STAGED_MANIFEST_SCHEMA = _struct(
    ("match_id", S),
    ("telemetry_url", S),
    ("ingest_date", S),
    ("extracted_at", T.TimestampType()),
    ("match_created_at", T.TimestampType()),
    ("map_name", S),
    ("game_mode", S),
    ("raw_manifest", S),
    ("ingested_at", T.TimestampType()),
)

TELEMETRY_SCHEMA = _struct(
    ("match_id", S), ("seq", L), ("landed_at", T.TimestampType()), ("payload", S)
)
MATCH_DOCS_SCHEMA = _struct(
    ("request_id", S),
    ("match_id", S),
    ("shard", S),
    ("fetched_at", T.TimestampType()),
    ("status", I),
    ("body", S),
)
SAMPLE_DOCS_SCHEMA = _struct(
    ("sample_id", S), ("shard", S), ("fetched_at", T.TimestampType()), ("status", I), ("body", S)
)
WRITE_LEDGER_SCHEMA = _struct(
    ("match_id", S),
    ("dataset", S),
    ("ingest_date", S),
    ("state", S),
    ("updated_at", T.TimestampType()),
)


def prune(schema: T.StructType, paths: list[str] | tuple[str, ...]) -> T.StructType:
    """Keep only the fields on the given dotted paths (a path to a struct keeps all of it).

    Parsing with the pruned schema still validates the whole document, but
    materialises only what the caller reads.
    """
    wanted: dict[str, list[str]] = {}
    for path in paths:
        head, _, rest = path.partition(".")
        wanted.setdefault(head, [])
        if rest:
            wanted[head].append(rest)
        else:
            wanted[head] = ["*"]
    fields = []
    for field in schema.fields:
        if field.name not in wanted:
            continue
        sub = wanted[field.name]
        if "*" in sub or not isinstance(field.dataType, T.StructType):
            fields.append(field)
        else:
            fields.append(T.StructField(field.name, prune(field.dataType, sub), True))
    return T.StructType(fields)


def with_corrupt_column(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, S, True)])
