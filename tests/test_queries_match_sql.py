"""Every query with stated results against its DuckDB SQL, on the clean and the odd tables."""

import pytest

from matchlake import jobs
from matchlake.operators import sql

from .oracle import assert_same

TELEMETRY_QUERIES = [
    "scan_telemetry",
    "quarantine_telemetry",
    "player_positions",
    "game_state",
    "log_item_pickup",
    "log_item_drop",
    "log_vehicle_ride",
    "log_vehicle_leave",
    "log_player_attack",
    "log_player_take_damage",
    "kill_feed",
    "conform_player_positions",
    "conform_take_damage",
    "event_type_counts",
    "top_event_types",
    "has_event_type",
    "dataset_row_counts",
    "daily_event_volume",
    "late_events",
    "match_timeline",
]


DOCUMENT_QUERIES = [
    "parse_documents",
    "sample_match_ids",
    "first_matches",
    "plan_requests",
    "match_header",
    "match_asset_refs",
    "match_included",
    "match_participants",
    "participant_stats",
    "match_duration_check",
    "match_rosters",
    "match_assets",
    "telemetry_url",
    "build_manifests",
    "validate_manifests",
    "stage_manifests",
    "manifest_changes",
    "map_mode_breakdown",
    "kill_leaderboard",
    "roster_members",
    "fetch_failures",
    "pending_matches",
    "sample_coverage",
]


ANALYTICS_QUERIES = [
    "player_match_stats",
    "attack_hits",
    "weapon_hit_rates",
    "first_kills",
    "reconcile_participant_kills",
    "player_path_length",
    "vehicle_trips",
    "vehicle_usage",
    "survival_times",
    "team_placements",
    "landing_delay_by_day",
    "zone_heatmap",
    "zone_visits",
    "circle_final",
    "circle_exposure",
    "revenge_kills",
    "player_encounters",
]


TABLE_QUERIES = [
    "catalog_latest",
    "catalog_history",
    "catalog_platform_counts",
    "select_game_fields",
    "ledger_latest_state",
    "missing_sources",
    "object_path",
    "row_count_audit",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", TABLE_QUERIES)
def test_tables_match_sql(spark, tables_root, folder, name):
    tables_dir = f"{tables_root}/{folder}"
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same(df, sql.load(name), tables_dir)


STORED_RUNS = [
    "run_silver",
    "rerun_silver_match",
    "resume_silver",
    "run_warehouse",
    "append_rows",
    "scan_silver",
    "write_silver",
    "write_manifests",
    "scan_manifests",
    "upsert_manifests",
    "run_bronze",
    "land_telemetry",
    "run_catalog",
    "run_match_flow",
]


STREAMS = ["stream_telemetry_silver", "stream_kill_feed", "stream_event_type_counts", "stream_live_matches"]
