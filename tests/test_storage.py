"""Storage behaviour: reruns, restarts, empty partitions, upserts, landing and catalog output."""

import datetime as dt
import json
import os
import tempfile

import pytest

from matchlake import jobs, schemas
from matchlake.operators import matches as m
from matchlake.operators.silver import player_positions
from matchlake.plans import catalog as catalog_plan
from matchlake.sinks import manifests as manifest_store
from matchlake.sinks.snapshots import SnapshotTable
from matchlake.sources import tables

RUN_TS = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _telemetry_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.TELEMETRY_SCHEMA)


def _position(name, x=1.0, zone=None, t="LogPlayerPosition"):
    # Made-up telemetry events for these tests.
    return json.dumps(
        {"_T": t, "_D": "2026-03-02T10:00:00.000Z", "elapsedTime": x,
         "character": {"name": name, "accountId": f"account.{name}", "location": {"x": x, "y": 0, "z": 0}, "zone": zone}}
    )


def test_strict_validation_fails_the_job(spark):
    manifests = spark.createDataFrame(
        [("", "u", None, None, None)], "match_id string, telemetry_url string, map_name string, game_mode string, match_created_at string"
    )
    assert m.validate_manifests(manifests).first().reject_reason == "match_id"
    with pytest.raises(Exception, match="rejected manifest"):
        m.validate_manifests(manifests, strict=True).collect()


def test_upsert_writes_a_new_version_and_keeps_the_old(spark, tables_root):
    tables_dir = f"{tables_root}/odd"
    table = SnapshotTable(spark, tempfile.mkdtemp(prefix="stage-"), schemas.STAGED_MANIFEST_SCHEMA)
    table.create_if_absent(tables.read_manifest_stage(spark, tables_dir))
    before = table.read().count()
    updates = m.stage_from_documents(tables.read_match_docs(spark, tables_dir), RUN_TS)
    version = table.commit(manifest_store.upsert_manifests(table.read(), updates, RUN_TS))
    assert version == 2
    assert spark.read.parquet(f"{table.root}/v00000001").count() == before
    after = table.read()
    assert after.count() == after.select("match_id").distinct().count()


def test_catalog_output_kept_when_no_records(spark, tables_root):
    root = tempfile.mkdtemp(prefix="catalog-")
    catalog = tables.read_game_catalog(spark, f"{tables_root}/odd")
    first = catalog_plan.run_catalog(spark, catalog, root)
    n = first.count()
    again = catalog_plan.run_catalog(spark, catalog.limit(0), root)
    assert again.count() == n
    assert catalog_plan.catalog_output(spark, root).current_version() == 1


def test_append_rows_skip_loaded(spark, tables_root):
    df = jobs.append_rows(spark, f"{tables_root}/sf0.001")
    assert df.count() == jobs.conform_player_positions(spark, f"{tables_root}/sf0.001").count()


def test_single_parse_quarantine_equals_standalone(spark, tables_root):
    from matchlake.sources.telemetry import parsed_deliveries, quarantine_of, quarantine_telemetry

    raw = tables.read_telemetry(spark, f"{tables_root}/odd")
    one_pass = quarantine_of(parsed_deliveries(raw, ["_D"])).select("match_id", "seq", "landed_at", "reason")
    standalone = quarantine_telemetry(raw)
    assert sorted(map(tuple, one_pass.collect())) == sorted(map(tuple, standalone.collect()))


def test_plain_append_doubles_and_skip_loaded_adds_nothing(spark, tables_root):
    from matchlake.datasets import BY_NAME
    from matchlake.operators.warehouse import conform, warehouse_schema
    from matchlake.sinks import warehouse as wh

    raw = tables.read_telemetry(spark, f"{tables_root}/sf0.001")
    rows = conform(player_positions(raw), "player_positions", RUN_TS)
    schema = warehouse_schema(BY_NAME["player_positions"])
    path = tempfile.mkdtemp(prefix="wh-") + "/player_positions"
    first = wh.append_rows(spark, rows, path, schema)
    assert wh.append_rows(spark, rows, path, schema, skip_loaded=True) == 0
    assert wh.append_rows(spark, rows, path, schema) == first
    assert wh.read_table(spark, path, schema).count() == 2 * first
