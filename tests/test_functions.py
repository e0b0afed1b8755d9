"""Column functions, reshaping helpers and the fetcher on small rows built here."""

import datetime as dt
import json
import os
import random
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchlake.functions.columns import iso_utc_text, nan_to_null, utc_date, utc_hour, utc_instant, zone_text
from matchlake.operators.reshape import flatten_structs, select_present, strip_prefixes


def test_zone_text_matches_python_json_with_spaces(spark):
    zones = [["Old Mill", "Ashgrove"], ["Zaubermühle"], ['a "quoted", name'], [], None, ["x", None]]
    df = spark.createDataFrame([(z,) for z in zones], "z array<string>")
    got = [r[0] for r in df.select(zone_text(F.col("z"))).collect()]
    want = [json.dumps(z, ensure_ascii=False) if z else None for z in zones]
    assert got == want


def test_utc_instant_and_text(spark):
    rows = [
        ("2026-03-02T10:00:00Z",),
        ("2026-03-02T10:00:00.5+02:00",),
        ("2026-03-02T10:00:00",),
        ("not a time",),
        ("",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "t string").select(utc_instant(F.col("t")).alias("ts"))
    df = df.select("ts", iso_utc_text(F.col("ts")).alias("text"), utc_date(F.col("ts")).alias("d"), utc_hour(F.col("ts")).alias("h"))
    got = [(r.text, r.d) for r in df.collect()]
    assert got == [
        ("2026-03-02T10:00:00Z", dt.date(2026, 3, 2)),
        ("2026-03-02T08:00:00.5Z", dt.date(2026, 3, 2)),
        ("2026-03-02T10:00:00Z", dt.date(2026, 3, 2)),
        (None, None),
        (None, None),
        (None, None),
    ]


def test_dates_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2026-03-02T23:30:00Z",)], "t string").select(utc_instant(F.col("t")).alias("ts"))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = df.select(utc_date(F.col("ts")).alias("d"), iso_utc_text(F.col("ts")).alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.d == dt.date(2026, 3, 2) and row.s == "2026-03-02T23:30:00Z"


def test_nan_to_null(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,), (None,)], "x double")
    assert [r[0] for r in df.select(nan_to_null(F.col("x"))).collect()] == [None, 1.5, None]


def test_reshape_helpers(spark):
    df = spark.createDataFrame([((1, (2, "z")), [1, 2])], "a struct<b:int, c:struct<d:int, e:string>>, arr array<int>")
    flat = flatten_structs(df)
    assert flat.columns == ["a.b", "a.c.d", "a.c.e", "arr"]
    stripped = strip_prefixes(flat, ["a.c.", "a."])
    assert stripped.columns == ["b", "d", "e", "arr"]
    clash = strip_prefixes(spark.createDataFrame([(1, 2)], "`x.id` int, id int"), ["x."])
    assert clash.columns == ["x.id", "id"]
    assert select_present(stripped, ["e", "missing", "b"]).columns == ["e", "b"]


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_silver_projection_stays_in_the_jvm(spark, tables_root, folder):
    from matchlake import jobs

    plan = jobs.log_player_take_damage(spark, f"{tables_root}/{folder}")._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_catalog_bodies_and_zone_transform(spark):
    from matchlake.operators.warehouse import apply_transforms
    from matchlake.sources.documents import parse_catalog_bodies

    # Made-up catalog responses for this test.
    bodies = spark.createDataFrame(
        [('[{"id": 6, "name": "A", "platforms": [{"id": 1, "name": "P"}]}, {"id": 7}]',), ("not json",), (None,)],
        "body string",
    )
    rows = {r.id: r for r in parse_catalog_bodies(bodies).collect()}
    assert set(rows) == {6, 7} and rows[6].platforms[0].id == 1 and rows[7].platforms is None
    zones = spark.createDataFrame([(["a", "b"], "x")], "victim_zone array<string>, other string")
    assert apply_transforms(zones, ["normalize_zone"]).first().victim_zone == '["a", "b"]'
    with pytest.raises(KeyError):
        apply_transforms(zones, ["no_such_transform"])


def test_vehicle_trips_across_chunk_boundaries(spark):
    import datetime as dt

    from matchlake import schemas
    from matchlake.operators.movement import vehicle_trips

    def ev(seq, kind, t, dist=None):
        # Made-up vehicle events for this test.
        body = {"_T": kind, "_D": t, "character": {"accountId": "acc"}, "vehicle": {"vehicleId": "car"}}
        if dist is not None:
            body["rideDistance"] = dist
        return ("m", seq, dt.datetime(2026, 3, 2), json.dumps(body))

    rows = [
        ev(1, "LogVehicleLeave", "2026-03-02T09:00:00Z", 1.0),   # before any ride: ignored
        ev(2, "LogVehicleRide", "2026-03-02T09:59:59Z"),
        ev(3, "LogVehicleLeave", "2026-03-02T10:00:30Z", 5.0),   # next chunk, ends ride 2
        ev(4, "LogVehicleLeave", "2026-03-02T10:00:40Z", 6.0),   # second leave of the same ride
        ev(5, "LogVehicleRide", "2026-03-02T11:00:00Z"),
        ev(6, "LogVehicleRide", "2026-03-02T11:00:00Z"),         # same time: first ride gets nothing
        ev(7, "LogVehicleLeave", "2026-03-02T11:00:00Z", 7.0),   # at the ride time: belongs to it
        ev(8, "LogVehicleRide", "2026-03-02T12:00:00Z"),         # never left
    ]
    raw = spark.createDataFrame(rows, schemas.TELEMETRY_SCHEMA)
    got = sorted(((r.ride_time.isoformat(), r.seconds, r.ride_distance) for r in vehicle_trips(raw, 3600).collect()), key=repr)
    assert got == sorted([
        ("2026-03-02T09:59:59", 31.0, 5.0),
        ("2026-03-02T11:00:00", 0.0, 7.0),
        ("2026-03-02T11:00:00", None, None),
        ("2026-03-02T12:00:00", None, None),
    ], key=repr)


def test_command_line_lists_and_runs_jobs(spark, tables_root):
    from matchlake.__main__ import available_jobs, main

    names = available_jobs()
    assert {"run_silver", "event_type_counts", "stream_kill_feed"} <= set(names)
    out = tempfile.mkdtemp(prefix="cli-") + "/counts"
    assert main(["event_type_counts", f"{tables_root}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_jdbc_column_types_follow_the_declared_schema():
    from matchlake.datasets import PLAYER_POSITIONS
    from matchlake.operators.warehouse import warehouse_schema
    from matchlake.sinks.warehouse import jdbc_column_types

    assert jdbc_column_types(warehouse_schema(PLAYER_POSITIONS)) == (
        "match_id STRING, ingest_date STRING, elapsed_time DOUBLE, player_name STRING, "
        "location_x DOUBLE, location_y DOUBLE, location_z DOUBLE, zone STRING, ingested_at TIMESTAMP"
    )


def test_document_and_quarantine_plans_parse_once(spark, tables_root):
    from matchlake import jobs

    for name in ("match_participants", "quarantine_telemetry", "event_type_counts", "log_vehicle_ride"):
        plan = getattr(jobs, name)(spark, f"{tables_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert plan.count("from_json(") == 1, name


def test_day_and_hour_results_ignore_the_session_zone(spark, tables_root):
    from matchlake import jobs

    tables_dir = f"{tables_root}/sf0.001"
    utc = sorted(map(tuple, jobs.daily_event_volume(spark, tables_dir).collect()), key=repr)
    paths = sorted(map(tuple, jobs.object_path(spark, tables_dir).collect()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert sorted(map(tuple, jobs.daily_event_volume(spark, tables_dir).collect()), key=repr) == utc
        assert sorted(map(tuple, jobs.object_path(spark, tables_dir).collect()), key=repr) == paths
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_top_k_plans_limit_before_shuffling(spark, tables_root):
    from matchlake import jobs

    tables_dir = f"{tables_root}/sf0.001"
    kills = jobs.first_kills(spark, tables_dir)
    kills.collect()
    plan = kills._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2  # one partial limit before the exchange, one final
    leaders = jobs.kill_leaderboard(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in leaders


def test_zone_text_property_matches_json_dumps(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Any printable text, quotes, backslashes, commas and brackets included;
    # control characters are escaped with uppercase hex, which is the same JSON value.
    names = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), max_size=12)
    zones = st.one_of(st.none(), st.lists(st.one_of(st.none(), names), max_size=4))

    @settings(max_examples=25, deadline=None)
    @given(st.lists(zones, min_size=1, max_size=8))
    def check(batch):
        df = spark.createDataFrame([(z,) for z in batch], "z array<string>")
        got = [r[0] for r in df.select(zone_text(F.col("z"))).collect()]
        assert got == [json.dumps(z, ensure_ascii=False) if z else None for z in batch]

    check()
