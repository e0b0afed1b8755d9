"""Match-document tables and bronze manifests.

Every operator takes a table of documents (any number of matches) and works
row-wise or with explodes, so nothing is gathered per match. Joins here are
between per-match tables, keyed by match id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.functions.columns import (
    ingest_date_of,
    iso_utc_text,
    timestamp_literal,
    utc_instant,
)
from matchlake.operators.graph import core_numbers
from matchlake.operators.reshape import flatten_structs
from matchlake.sources.documents import current_match_documents, usable_samples

# --- samples ---------------------------------------------------------------------------------


def sample_match_ids(sample_docs: DataFrame) -> DataFrame:
    """Every match reference of every usable sample, in array order, duplicates kept."""
    samples = usable_samples(sample_docs)
    return samples.select(
        "sample_id",
        "shard",
        F.posexplode("doc.data.relationships.matches.data").alias("pos", "ref"),
    ).select("sample_id", "shard", F.col("pos").cast("int").alias("pos"), F.col("ref.id").alias("match_id"))


def first_matches(sample_docs: DataFrame, n: int = 2) -> DataFrame:
    """The first n match references of each sample."""
    return sample_match_ids(sample_docs).where(F.col("pos") < n)


def sampled_matches(sample_docs: DataFrame) -> DataFrame:
    """Distinct (shard, match_id) pairs referenced by samples, ids non-NULL and non-empty."""
    return (
        sample_match_ids(sample_docs)
        .where(F.col("match_id").isNotNull() & (F.col("match_id") != ""))
        .select("shard", "match_id")
        .distinct()
    )


def plan_requests(sample_docs: DataFrame, base: str = "https://api.example") -> DataFrame:
    """One match-detail request URL per distinct sampled (shard, match_id)."""
    return sampled_matches(sample_docs).select(
        "shard",
        "match_id",
        F.concat(F.lit(base), F.lit("/shards/"), F.col("shard"), F.lit("/matches/"), F.col("match_id")).alias(
            "url"
        ),
    )


# --- match documents -------------------------------------------------------------------------


def match_asset_refs(current: DataFrame) -> DataFrame:
    """Asset references of each current document, with their array position."""
    return current.select(
        F.col("doc.data.id").alias("match_id"),
        F.posexplode("doc.data.relationships.assets.data").alias("pos", "ref"),
    ).select(
        "match_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("ref.type").alias("asset_type"),
        F.col("ref.id").alias("asset_id"),
    )


def match_header(current: DataFrame) -> DataFrame:
    """The ``data`` object of each current document flattened to dotted column names.

    Prefixes are kept (``attributes.mapName``); arrays such as
    ``relationships.assets.data`` stay whole.
    """
    return flatten_structs(current.select("doc.data.*"))


def _included(current: DataFrame) -> DataFrame:
    return current.select(
        F.col("doc.data.id").alias("match_id"),
        F.posexplode("doc.included").alias("pos", "item"),
    )


def match_included(current: DataFrame) -> DataFrame:
    """One row per included item, tagged with the match id."""
    return _included(current).select(
        "match_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("item.type").alias("type"),
        F.col("item.id").alias("id"),
        F.col("item.attributes.name").alias("name"),
        F.col("item.attributes.stats.name").alias("stats_name"),
    )


def _of_type(current: DataFrame, kind: str) -> DataFrame:
    return _included(current).where(F.col("item.type") == F.lit(kind))


def match_participants(current: DataFrame) -> DataFrame:
    """Participants with their stats; column names are the stats keys without prefixes."""
    return _of_type(current, "participant").select(
        "match_id",
        F.col("item.id").alias("id"),
        F.col("item.type").alias("type"),
        F.col("item.attributes.shardId").alias("shardId"),
        *[
            F.col(f"item.attributes.stats.{k}").alias(k)
            for k in ("name", "playerId", "kills", "damageDealt", "winPlace", "timeSurvived")
        ],
    )


def participant_stats(match_docs: DataFrame) -> DataFrame:
    """One row per participant and statistic of the current documents, known in advance or not.

    Numbers come as ``number_value``; strings, booleans and the JSON text of
    nested values as ``text_value``; a JSON null has neither.
    """
    current = current_match_documents(match_docs, schemas.MATCH_STATS_SCHEMA)
    listed = current.select(F.col("doc.data.id").alias("match_id"), F.posexplode("doc.included").alias("pos", "item"))
    stats = listed.where(F.col("item.type") == "participant").select(
        "match_id", "pos", F.col("item.id").alias("participant_id"), F.explode("item.attributes.stats").alias("stat", "value")
    )
    kind = F.schema_of_variant("value")
    is_number = kind.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    text = F.when(kind == "STRING", F.try_variant_get("value", "$", "string")).when(
        ~is_number & (kind != "VOID"), F.to_json("value")
    )
    return stats.select(
        "match_id",
        "pos",
        "participant_id",
        "stat",
        F.when(is_number, F.try_variant_get("value", "$", "double")).alias("number_value"),
        text.alias("text_value"),
    )


def match_rosters(current: DataFrame) -> DataFrame:
    """Rosters with rank, team, win flag (text) and member references in document order."""
    return _of_type(current, "roster").select(
        "match_id",
        F.col("item.id").alias("id"),
        F.col("item.type").alias("type"),
        F.col("item.attributes.shardId").alias("shardId"),
        F.col("item.attributes.stats.rank").alias("rank"),
        F.col("item.attributes.stats.teamId").alias("teamId"),
        F.col("item.attributes.won").alias("won"),
        F.col("item.relationships.team.data").alias("team_data"),
        F.col("item.relationships.participants.data").alias("participants_data"),
    )


def match_assets(current: DataFrame) -> DataFrame:
    """Assets with the ``attributes.`` prefix removed: name, URL, createdAt, description."""
    return _of_type(current, "asset").select(
        "match_id",
        F.col("item.id").alias("id"),
        F.col("item.type").alias("type"),
        *[F.col(f"item.attributes.{k}").alias(k) for k in ("name", "URL", "createdAt", "description")],
    )


def telemetry_url_column(doc: Column, assets_only: bool = False) -> Column:
    """URL of the first included item named exactly 'telemetry' (of any type by default)."""

    def wanted(x: Column) -> Column:
        cond = x["attributes"]["name"] == F.lit("telemetry")
        if assets_only:
            cond = cond & (x["type"] == F.lit("asset"))
        return cond

    return F.get(F.filter(doc["included"], wanted), 0)["attributes"]["URL"]


def telemetry_url(current: DataFrame, assets_only: bool = False) -> DataFrame:
    return current.select(
        F.col("doc.data.id").alias("match_id"),
        telemetry_url_column(F.col("doc"), assets_only).alias("telemetry_url"),
    )


MANIFEST_COLUMNS = ["match_id", "telemetry_url", "map_name", "game_mode", "match_created_at"]


def build_manifests(current: DataFrame, created_at_attribute: str = "createdAt") -> DataFrame:
    """One manifest per current document: id, telemetry URL, map, mode, creation time text."""
    attrs = F.col("doc.data.attributes")
    return current.select(
        F.col("doc.data.id").alias("match_id"),
        telemetry_url_column(F.col("doc")).alias("telemetry_url"),
        attrs["mapName"].alias("map_name"),
        attrs["gameMode"].alias("game_mode"),
        attrs[created_at_attribute].alias("match_created_at"),
    )


def reject_reason_of(match_id: Column, telemetry_url: Column) -> Column:
    """First failing manifest rule: an empty or NULL match id, then telemetry URL.

    White space is not trimmed: an id of one space is accepted.
    """
    return F.when(_blank(match_id), F.lit("match_id")).when(
        _blank(telemetry_url), F.lit("telemetry_url")
    )


def reject_reason() -> Column:
    return reject_reason_of(F.col("match_id"), F.col("telemetry_url"))


def _blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def validate_manifests(manifests: DataFrame, strict: bool = False) -> DataFrame:
    """Adds ``reject_reason`` (NULL for a valid manifest).

    In strict mode the first rejected row fails the job when the result is
    computed (``raise_error`` runs on the executors; nothing is collected).
    """
    reason = reject_reason()
    if strict:
        reason = F.when(
            reason.isNotNull(),
            F.raise_error(F.concat(F.lit("rejected manifest: "), reason)),
        ).otherwise(reason)
    return manifests.select(*MANIFEST_COLUMNS, reason.alias("reject_reason"))


def valid_manifests(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reject_reason").isNull()).select(*MANIFEST_COLUMNS)


def rejected_manifests(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("reject_reason").isNotNull())


def raw_manifest_json() -> Column:
    """The five manifest fields as a JSON object, nulls kept."""
    return F.to_json(F.struct(*MANIFEST_COLUMNS), {"ignoreNullFields": "false"})


def stage_manifests(valid: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Valid manifests -> staged-table rows with lineage, lenient timestamps and raw JSON."""
    return valid.select(
        "match_id",
        "telemetry_url",
        F.lit(ingest_date_of(run_ts)).alias("ingest_date"),
        timestamp_literal(run_ts).alias("extracted_at"),
        utc_instant(F.col("match_created_at")).alias("match_created_at"),
        "map_name",
        "game_mode",
        raw_manifest_json().alias("raw_manifest"),
    )


def stage_from_documents(match_docs: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Staged rows for every current match document that passes validation."""
    current = current_match_documents(match_docs)
    return stage_manifests(valid_manifests(validate_manifests(build_manifests(current))), run_ts)


def latest_update_per_match(updates: DataFrame) -> DataFrame:
    """One update per match id: latest ``extracted_at``, then greatest ``raw_manifest`` text."""
    cols = [c for c in updates.columns if c != "match_id"]
    return updates.groupBy("match_id").agg(
        F.max_by(F.struct(*cols), F.struct("extracted_at", "raw_manifest")).alias("u")
    ).select("match_id", *[F.col(f"u.{c}").alias(c) for c in cols])


def manifest_changes(staged: DataFrame, new_rows: DataFrame) -> DataFrame:
    """For matches in both tables: each manifest field whose value would change."""
    fields = ["telemetry_url", "map_name", "game_mode", "match_created_at"]

    def as_text(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            "match_id",
            *[F.col(c).alias(f"{prefix}{c}") for c in fields[:3]],
            iso_utc_text(F.col("match_created_at")).alias(f"{prefix}match_created_at"),
        )

    both = as_text(staged, "old_").join(as_text(latest_update_per_match(new_rows), "new_"), "match_id")
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("field"),
                    F.col(f"old_{c}").alias("old_value"),
                    F.col(f"new_{c}").alias("new_value"),
                )
                for c in fields
            ]
        )
    ).alias("p")
    return (
        both.select("match_id", pairs)
        .select("match_id", "p.field", "p.old_value", "p.new_value")
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def map_mode_breakdown(manifests: DataFrame) -> DataFrame:
    """Matches per (map, mode); NULL forms its own value."""
    return manifests.groupBy("map_name", "game_mode").agg(F.count_distinct("match_id").alias("matches"))


def kill_leaderboard(participants: DataFrame, top: int = 100) -> DataFrame:
    """Top players by kills reported in match documents.

    Per-player totals come from one aggregation; the top-k then runs as a
    per-partition take-ordered before a single small merge, never a global sort.
    """
    totals = (
        participants.where(F.col("playerId").isNotNull())
        .groupBy(F.col("playerId").alias("player_id"))
        .agg(
            F.sum(F.coalesce(F.col("kills"), F.lit(0))).cast("bigint").alias("kills"),
            F.count_distinct("match_id").alias("matches"),
        )
    )
    best = totals.orderBy(F.col("kills").desc(), F.col("player_id").asc()).limit(top)
    w = Window.orderBy(F.col("kills").desc(), F.col("player_id").asc())
    return best.select(F.row_number().over(w).alias("rank"), "player_id", "kills", "matches")


def roster_members(current: DataFrame) -> DataFrame:
    """Rosters expanded to one row per member, with the member's name and player id."""
    rosters = match_rosters(current)
    members = rosters.select(
        "match_id",
        F.col("id").alias("roster_id"),
        F.posexplode("participants_data").alias("member_pos", "ref"),
        F.col("teamId").alias("team_id"),
        "rank",
        (F.col("won") == F.lit("true")).alias("won"),
    ).select(
        "match_id",
        "roster_id",
        F.col("member_pos").cast("int").alias("member_pos"),
        "team_id",
        "rank",
        "won",
        F.col("ref.id").alias("participant_id"),
    )
    people = (
        match_participants(current)
        .groupBy("match_id", F.col("id").alias("participant_id"))
        .agg(F.min("name").alias("player_name"), F.min("playerId").alias("player_id"))
    )
    return members.join(people, ["match_id", "participant_id"], "left").select(
        "match_id",
        "roster_id",
        "member_pos",
        "team_id",
        "rank",
        "won",
        "participant_id",
        "player_name",
        "player_id",
    )


def squad_cores(members: DataFrame) -> DataFrame:
    """Per player of ``roster_members``: how many team mates they ever had, and how tightly knit their circle is.

    Columns: player_id, team_mates, core. ``core`` is the greatest k such that
    the player belongs to a set in which everyone shared a roster with at least
    k others of the set. A player who was always alone has 0 in both.
    """
    seats = members.where("player_id IS NOT NULL").select("match_id", "roster_id", "player_id").distinct()
    mates = seats.withColumnRenamed("player_id", "b")
    links = seats.withColumnRenamed("player_id", "a").join(mates, ["match_id", "roster_id"]).where("a < b").select("a", "b")
    knit = core_numbers(links)
    players = seats.select("player_id").distinct()
    zero = F.lit(0).cast("bigint")
    return players.join(knit, F.col("player_id") == F.col("node"), "left").select(
        "player_id", F.coalesce("degree", zero).alias("team_mates"), F.coalesce("core", zero).alias("core")
    )
