"""Ready-to-run jobs: each takes a session and the folder holding the landed tables.

Every job reads its tables from ``tables_dir`` (one ``<table>.parquet`` per
table), runs the operators over all of them and returns a DataFrame; jobs
that store data write under the shared checkpoint folder of the session.
Runs that need a load time use ``DEFAULT_RUN_TS`` unless given one, so a
rerun gives the same rows.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.datasets import PLAYER_POSITIONS
from matchlake.functions.columns import ingest_date_of
from matchlake.operators import audit as audit_ops
from matchlake.operators import catalog as catalog_ops
from matchlake.operators import combat as combat_ops
from matchlake.operators import coverage as coverage_ops
from matchlake.operators import events as ev_ops
from matchlake.operators import ledger as ledger_ops
from matchlake.operators import matches as match_ops
from matchlake.operators import movement as movement_ops
from matchlake.operators import profile as profile_ops
from matchlake.operators import proximity as proximity_ops
from matchlake.operators import reshape as reshape_ops
from matchlake.operators import routes as route_ops
from matchlake.operators import silver as silver_ops
from matchlake.operators import warehouse as wh_ops
from matchlake.plans import bronze as bronze_plan
from matchlake.plans import catalog as catalog_plan
from matchlake.plans import configured as configured_plan
from matchlake.plans import event_tables as event_tables_plan
from matchlake.plans import explore as explore_plan
from matchlake.plans import flow as flow_plan
from matchlake.plans import silver as silver_plan
from matchlake.plans import warehouse as warehouse_plan
from matchlake.session import new_workspace
from matchlake.sinks import landing
from matchlake.sinks import manifests as manifest_store
from matchlake.sinks import silver as silver_store
from matchlake.sinks import warehouse as wh_store
from matchlake.sinks.snapshots import SnapshotTable
from matchlake.sources import documents as docs
from matchlake.sources import tables
from matchlake.sources import telemetry as tel
from matchlake.streaming import manifests as stream_manifests
from matchlake.streaming import telemetry as stream_telemetry

DEFAULT_RUN_TS = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_telemetry(spark, tables_dir)


# --- telemetry: typed events and silver datasets -------------------------------------------


def scan_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tel.scan_telemetry(_telemetry(spark, tables_dir))


def quarantine_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tel.quarantine_telemetry(_telemetry(spark, tables_dir))


def player_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_ops.player_positions(_telemetry(spark, tables_dir))


def game_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_ops.game_state(_telemetry(spark, tables_dir))


def log_item_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_ops.log_item_pickup(_telemetry(spark, tables_dir))


def log_item_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_ops.log_item_drop(_telemetry(spark, tables_dir))


def log_vehicle_ride(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_ops.log_vehicle_ride(_telemetry(spark, tables_dir))


def log_vehicle_leave(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_ops.log_vehicle_leave(_telemetry(spark, tables_dir))


def log_player_attack(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_ops.log_player_attack(_telemetry(spark, tables_dir))


def log_player_take_damage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_ops.log_player_take_damage(_telemetry(spark, tables_dir))


def kill_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_ops.kill_feed(_telemetry(spark, tables_dir))


def conform_player_positions(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    rows = silver_ops.player_positions(_telemetry(spark, tables_dir))
    return wh_ops.conform(rows, "player_positions", run_ts)


def conform_take_damage(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS
) -> DataFrame:
    rows = silver_ops.log_player_take_damage(_telemetry(spark, tables_dir))
    return wh_ops.conform(rows, "log_player_take_damage", run_ts)


# --- telemetry: event summaries -------------------------------------------------------------


def event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev_ops.event_type_counts(_telemetry(spark, tables_dir))


def top_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev_ops.top_event_types(_telemetry(spark, tables_dir))


def has_event_type(spark: SparkSession, tables_dir: str, tag: str = "LogPlayerKill") -> DataFrame:
    return ev_ops.has_event_type(_telemetry(spark, tables_dir), tag)


def dataset_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev_ops.dataset_row_counts(_telemetry(spark, tables_dir))


def daily_event_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev_ops.daily_event_volume(_telemetry(spark, tables_dir))


def late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev_ops.late_events(_telemetry(spark, tables_dir))


def match_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev_ops.match_timeline(_telemetry(spark, tables_dir))


# --- sample and match documents -------------------------------------------------------------


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs.current_match_documents(tables.read_match_docs(spark, tables_dir))


def parse_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs.parse_documents(tables.read_sample_docs(spark, tables_dir), tables.read_match_docs(spark, tables_dir))


def sample_match_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_ops.sample_match_ids(tables.read_sample_docs(spark, tables_dir))


def first_matches(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    return match_ops.first_matches(tables.read_sample_docs(spark, tables_dir), n)


def plan_requests(spark: SparkSession, tables_dir: str, base: str = "https://api.example") -> DataFrame:
    return match_ops.plan_requests(tables.read_sample_docs(spark, tables_dir), base)


def match_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_ops.match_header(_current(spark, tables_dir))


def match_asset_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_ops.match_asset_refs(_current(spark, tables_dir))


def match_included(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_ops.match_included(_current(spark, tables_dir))


def match_participants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_ops.match_participants(_current(spark, tables_dir))


def participant_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_ops.participant_stats(tables.read_match_docs(spark, tables_dir))


def match_duration_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage_ops.match_duration_check(tables.read_match_docs(spark, tables_dir), _telemetry(spark, tables_dir))


def match_rosters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_ops.match_rosters(_current(spark, tables_dir))


def match_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_ops.match_assets(_current(spark, tables_dir))


def telemetry_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_ops.telemetry_url(_current(spark, tables_dir))


def build_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_ops.build_manifests(_current(spark, tables_dir))


def validate_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_ops.validate_manifests(match_ops.build_manifests(_current(spark, tables_dir)))


def stage_manifests(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return match_ops.stage_from_documents(tables.read_match_docs(spark, tables_dir), run_ts)


def manifest_changes(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    staged = tables.read_manifest_stage(spark, tables_dir)
    new_rows = match_ops.stage_from_documents(tables.read_match_docs(spark, tables_dir), run_ts)
    return match_ops.manifest_changes(staged, new_rows)


def map_mode_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_ops.map_mode_breakdown(match_ops.build_manifests(_current(spark, tables_dir)))


def kill_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_ops.kill_leaderboard(match_ops.match_participants(_current(spark, tables_dir)))


def roster_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_ops.roster_members(_current(spark, tables_dir))


def fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage_ops.fetch_failures(tables.read_match_docs(spark, tables_dir))


def pending_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage_ops.pending_matches(tables.read_match_docs(spark, tables_dir), _telemetry(spark, tables_dir))


def sample_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage_ops.sample_coverage(
        tables.read_sample_docs(spark, tables_dir),
        tables.read_match_docs(spark, tables_dir),
        _telemetry(spark, tables_dir),
    )


# --- combat and movement analytics ----------------------------------------------------------


def player_match_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return combat_ops.player_match_stats(_telemetry(spark, tables_dir))


def attack_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return combat_ops.attack_hits(_telemetry(spark, tables_dir))


def weapon_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return combat_ops.weapon_hit_rates(_telemetry(spark, tables_dir))


def first_kills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return combat_ops.first_kills(_telemetry(spark, tables_dir))


def approx_damage_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return combat_ops.approx_damage_quantiles(_telemetry(spark, tables_dir))


def reconcile_participant_kills(spark: SparkSession, tables_dir: str) -> DataFrame:
    participants = match_ops.match_participants(_current(spark, tables_dir))
    return combat_ops.reconcile_participant_kills(participants, _telemetry(spark, tables_dir))


def player_path_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement_ops.player_path_length(_telemetry(spark, tables_dir))


def vehicle_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement_ops.vehicle_trips(_telemetry(spark, tables_dir))


def vehicle_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement_ops.vehicle_usage(movement_ops.vehicle_trips(_telemetry(spark, tables_dir)))


def survival_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return combat_ops.survival_times(_telemetry(spark, tables_dir))


def landing_delay_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev_ops.landing_delay_by_day(_telemetry(spark, tables_dir))


def zone_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    manifests = match_ops.build_manifests(_current(spark, tables_dir))
    return movement_ops.zone_heatmap(_telemetry(spark, tables_dir), manifests)


def team_placements(spark: SparkSession, tables_dir: str) -> DataFrame:
    members = match_ops.roster_members(_current(spark, tables_dir))
    return combat_ops.team_placements(members, _telemetry(spark, tables_dir))


def zone_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement_ops.zone_visits(_telemetry(spark, tables_dir))


def circle_final(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement_ops.circle_final(_telemetry(spark, tables_dir))


def circle_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement_ops.circle_exposure(_telemetry(spark, tables_dir))


def player_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    return combat_ops.player_strength(_telemetry(spark, tables_dir))


def approx_daily_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement_ops.approx_daily_players(_telemetry(spark, tables_dir))


def revenge_kills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return combat_ops.revenge_kills(_telemetry(spark, tables_dir))


def player_encounters(
    spark: SparkSession, tables_dir: str, distance: float = 20_000.0, seconds: float = 10.0
) -> DataFrame:
    return proximity_ops.player_encounters(_telemetry(spark, tables_dir), distance, seconds)


def death_hot_spots(spark: SparkSession, tables_dir: str, radius: float = 25_000.0, least: int = 3) -> DataFrame:
    return proximity_ops.death_hot_spots(_telemetry(spark, tables_dir), _current(spark, tables_dir), radius, least)


def similar_routes(spark: SparkSession, tables_dir: str, distance: float = 100_000.0) -> DataFrame:
    return route_ops.similar_routes(_telemetry(spark, tables_dir), _current(spark, tables_dir), distance)


def squad_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_ops.squad_cores(match_ops.roster_members(_current(spark, tables_dir)))


# --- catalog, ledger and audit --------------------------------------------------------------


def catalog_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_ops.catalog_latest(tables.read_game_catalog(spark, tables_dir))


def catalog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_ops.catalog_history(tables.read_game_catalog(spark, tables_dir))


def catalog_platform_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_ops.catalog_platform_counts(catalog_ops.catalog_latest(tables.read_game_catalog(spark, tables_dir)))


def select_game_fields(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    return catalog_ops.select_game_fields(tables.read_game_catalog(spark, tables_dir), limit)


def ledger_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_ops.ledger_latest_state(tables.read_write_ledger(spark, tables_dir))


def missing_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_ops.missing_sources(tables.read_write_ledger(spark, tables_dir))


def object_path(spark: SparkSession, tables_dir: str, flow: str = "silver_match_flow") -> DataFrame:
    return ledger_ops.object_path(tables.read_manifest_stage(spark, tables_dir), flow)


def row_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_ops.row_count_audit(
        tables.read_sample_docs(spark, tables_dir),
        _telemetry(spark, tables_dir),
        tables.read_game_catalog(spark, tables_dir),
    )


# --- structure profiles and reshaping --------------------------------------------------------


def json_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_ops.json_structure(tables.read_match_docs(spark, tables_dir))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_ops.schema_drift(_telemetry(spark, tables_dir))


def silver_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_ops.silver_profile(_telemetry(spark, tables_dir))


def flatten_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reshape_ops.flatten_telemetry(_telemetry(spark, tables_dir))


# --- stored runs: silver, warehouse, bronze, catalog, landing --------------------------------
#
# These jobs write under a fresh folder of the session's shared checkpoint
# location and return what they stored, read back from storage.


def run_silver(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    root = new_workspace(spark, "silver")
    return silver_plan.run_silver(spark, _telemetry(spark, tables_dir), root, run_ts)


def write_silver(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    root = new_workspace(spark, "write-silver")
    raw = _telemetry(spark, tables_dir)
    silver_store.replace_matches(
        silver_ops.player_positions(raw), root, PLAYER_POSITIONS, ingest_date_of(run_ts), raw.select("match_id")
    )
    stored = silver_store.scan_silver(spark, root, "player_positions")
    return stored.groupBy("ingest_date", "match_id").agg(F.count("*").alias("rows"))


def scan_silver(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Write player positions, then read back every landed match's partitions for that date."""
    root = new_workspace(spark, "scan-silver")
    raw = _telemetry(spark, tables_dir)
    ingest_date = ingest_date_of(run_ts)
    silver_store.write_dataset(silver_ops.player_positions(raw), root, "player_positions", ingest_date)
    listed = raw.select("match_id").distinct()
    return silver_store.scan_silver(
        spark, root, "player_positions", ingest_date, listed, respect_ledger=False
    ).drop("ingest_date")


def rerun_silver_match(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Silver for every landed match, then a rerun of the matches that have match documents."""
    root = new_workspace(spark, "rerun-silver")
    raw = _telemetry(spark, tables_dir)
    silver_plan.run_silver(spark, raw, root, run_ts)
    listed = tables.read_match_docs(spark, tables_dir).select("match_id").distinct()
    return silver_plan.rerun_silver_match(spark, raw, root, run_ts, listed)


def resume_silver(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Restart from the write ledger of earlier runs: only incomplete matches are processed."""
    root = new_workspace(spark, "resume-silver")
    silver_plan.seed_ledger(tables.read_write_ledger(spark, tables_dir), root)
    return silver_plan.resume_silver(spark, _telemetry(spark, tables_dir), root, run_ts)


def run_warehouse(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Silver for every landed match, then the warehouse load run twice (the second adds nothing)."""
    root = new_workspace(spark, "warehouse")
    silver_root, warehouse_root = f"{root}/silver", f"{root}/warehouse"
    silver_plan.run_silver(spark, _telemetry(spark, tables_dir), silver_root, run_ts)
    first = warehouse_plan.run_warehouse(spark, silver_root, warehouse_root, run_ts)
    second = warehouse_plan.run_warehouse(spark, silver_root, warehouse_root, run_ts)
    return warehouse_plan.load_report(spark, first, second)


def run_match_flow(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Every sampled match from its manifest over silver to the warehouse, with how far it got."""
    return flow_plan.run_match_flow(
        spark,
        tables.read_sample_docs(spark, tables_dir),
        tables.read_match_docs(spark, tables_dir),
        tables.read_manifest_stage(spark, tables_dir),
        _telemetry(spark, tables_dir),
        new_workspace(spark, "match-flow"),
        run_ts,
    )


PICKUP_COLUMNS = (
    "match_id",
    "ingest_date",
    "ingested_at",
    "character_name",
    "location_x",
    "location_y",
    "location_z",
    "zone",
    "category",
    "sub_category",
)


def load_configured_dataset(
    spark: SparkSession,
    tables_dir: str,
    run_ts: dt.datetime = DEFAULT_RUN_TS,
    dataset: str = "log_item_pickup",
    transforms: Sequence[str] = ("normalize_zone",),
    columns: Sequence[str] = PICKUP_COLUMNS,
) -> DataFrame:
    """One silver dataset loaded into an empty warehouse table, with the transforms and columns configured for it."""
    path = f"{new_workspace(spark, 'configured-load')}/{dataset}"
    rows = silver_ops.silver_dataset(_telemetry(spark, tables_dir), dataset)
    return warehouse_plan.load_configured(spark, rows, path, dataset, run_ts, transforms, columns)


def load_from_configuration(
    spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS, configuration: str | None = None
) -> DataFrame:
    """Silver for every landed match, then all datasets that a JSON file lists loaded at once; by default every one."""
    root = new_workspace(spark, "load-from-configuration")
    if configuration is None:
        configuration = f"{root}/configuration"
        text = json.dumps(configured_plan.default_configuration())
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(configuration)
    silver_plan.run_silver(spark, _telemetry(spark, tables_dir), f"{root}/silver", run_ts)
    return configured_plan.load_from_configuration(spark, f"{root}/silver", f"{root}/warehouse", configuration, run_ts)


def append_rows(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Conformed player positions appended twice to an empty table with skip-loaded on."""
    path = f"{new_workspace(spark, 'append-rows')}/player_positions"
    schema = wh_ops.warehouse_schema(PLAYER_POSITIONS)
    rows = wh_ops.conform(silver_ops.player_positions(_telemetry(spark, tables_dir)), PLAYER_POSITIONS, run_ts)
    wh_store.append_rows(spark, rows, path, schema, skip_loaded=True)
    wh_store.append_rows(spark, rows, path, schema, skip_loaded=True)
    return wh_store.read_table(spark, path, schema)


def upsert_manifests(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Staged manifests upserted with every current match document, as a new snapshot version."""
    table = SnapshotTable(spark, new_workspace(spark, "manifest-stage"), schemas.STAGED_MANIFEST_SCHEMA)
    table.create_if_absent(tables.read_manifest_stage(spark, tables_dir))
    updates = match_ops.stage_from_documents(tables.read_match_docs(spark, tables_dir), run_ts)
    table.commit(manifest_store.upsert_manifests(table.read(), updates, run_ts))
    return table.read()


def run_bronze(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return bronze_plan.run_bronze(
        spark,
        tables.read_sample_docs(spark, tables_dir),
        tables.read_match_docs(spark, tables_dir),
        tables.read_manifest_stage(spark, tables_dir),
        new_workspace(spark, "bronze"),
        run_ts,
    )


def _write_valid_manifests(spark: SparkSession, tables_dir: str, run_ts: dt.datetime) -> str:
    root = f"{new_workspace(spark, 'manifests')}/manifests"
    valid = match_ops.valid_manifests(match_ops.validate_manifests(match_ops.build_manifests(_current(spark, tables_dir))))
    manifest_store.write_manifests(valid, root, run_ts)
    return root


def write_manifests(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    root = _write_valid_manifests(spark, tables_dir, run_ts)
    stored = manifest_store.scan_manifests(spark, root)
    return stored.select(
        "match_id",
        "ingest_date",
        manifest_store.manifest_object_path(F.col("ingest_date"), F.col("match_id")).alias("path"),
    )


def scan_manifests(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    return manifest_store.scan_manifests(spark, _write_valid_manifests(spark, tables_dir, run_ts))


def run_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_workspace(spark, "catalog")
    out = catalog_plan.run_catalog(spark, tables.read_game_catalog(spark, tables_dir), root)
    if out is None:
        return spark.createDataFrame([], catalog_plan.CATALOG_OUTPUT_SCHEMA)
    return out


def land_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_workspace(spark, "landing")
    return landing.land_telemetry(_telemetry(spark, tables_dir), root)


def event_type_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_tables_plan.write_event_tables(_telemetry(spark, tables_dir), new_workspace(spark, "event-tables"))


# --- streaming ------------------------------------------------------------------------------
#
# Each job consumes the whole table as a stream (everything available now),
# with its checkpoint under a fresh folder, and returns the stored result.


def stream_telemetry_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_workspace(spark, "stream-telemetry")
    stream_telemetry.run_to_end(spark, tables.table_path(tables_dir, "telemetry"), root, outputs=("silver",))
    return stream_telemetry.stored_silver_counts(spark, root)


def stream_kill_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_workspace(spark, "stream-kills")
    stream_telemetry.run_to_end(spark, tables.table_path(tables_dir, "telemetry"), root, outputs=("kill_feed",))
    return stream_telemetry.stored_kill_feed(spark, root)


def stream_event_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_workspace(spark, "stream-counts")
    stream_telemetry.run_to_end(spark, tables.table_path(tables_dir, "telemetry"), root, outputs=("hourly_counts",))
    return stream_telemetry.stored_hourly_counts(spark, root)


def stream_live_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_workspace(spark, "stream-live")
    stream_telemetry.run_to_end(spark, tables.table_path(tables_dir, "telemetry"), root, outputs=("live_matches",))
    return stream_telemetry.stored_live_matches(spark, root)


def stream_manifest_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_manifests.run_manifest_stream(
        spark,
        tables.table_path(tables_dir, "match_docs"),
        tables.read_manifest_stage(spark, tables_dir),
        new_workspace(spark, "stream-manifests"),
    )


def explore_matches(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    return explore_plan.explore_matches(
        tables.read_sample_docs(spark, tables_dir),
        tables.read_match_docs(spark, tables_dir),
        _telemetry(spark, tables_dir),
        n,
    )
