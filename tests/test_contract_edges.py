"""Edge cases of parsing, silver storage and landing. All payloads are made up for these tests."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.functions.columns import utc_instant
from matchlake.operators.catalog import serialize_nested
from matchlake.operators.silver import log_vehicle_leave, player_positions
from matchlake.sources import telemetry

RUN_TS = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
LANDED = dt.datetime(2026, 3, 2, 11)
POSITION = '{"_T":"LogPlayerPosition","character":{"name":"p"}}'


def rows(spark, *events):
    return spark.createDataFrame([(m, i, LANDED, p) for i, (m, p) in enumerate(events)], schemas.TELEMETRY_SCHEMA)


def test_only_single_json_objects_are_events(spark):
    bad = ['{"_T":"X"} trailing', "{'_T':'Y'}", '{"_T":"X"}{"_T":"X"}', '{"_T":"X"},{"_T":"X"}', "[1]", '{"_T":']
    bad += ['{"_T":"X"}] trailing', '{"_T":"X"}]', '{"_T":"X"},5] x', '{"_T":"X"}] {"_T":"X"}']
    good = ['{"_T":"X"}', ' {"_T":"X","damage":"not a number"} ']
    raw = rows(spark, *[("m", p) for p in bad + good])
    assert {r.seq for r in telemetry.scan_telemetry(raw).collect()} == {10, 11}
    assert {r.seq for r in telemetry.quarantine_telemetry(raw).collect()} == set(range(10))


def test_event_type_is_filtered_before_the_shuffle(spark):
    plan_text = log_vehicle_leave(rows(spark, ("a", POSITION)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan_text.index("Window ") < plan_text.index("LogVehicleLeave", plan_text.index("Window "))
    assert plan_text.count("from_json") == 1


def test_null_names_and_date_only_text(spark):
    catalog = spark.createDataFrame([(1, [(1, None)])], "id long, platforms array<struct<id long, name string>>")
    assert serialize_nested(catalog).first().platforms_json == '[{"id":1,"name":null}]'
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        texts = ["2026-03-02", "2026-03-02T00:00:00", "2026-03-02T02:00:00+02", "2026-03-02T00:00:00Z"]
        times = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_seconds(utc_instant(F.col("t"))).alias("s"))
        assert {r.s for r in times.collect()} == {1772409600}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
