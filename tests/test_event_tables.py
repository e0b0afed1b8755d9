"""Tables per event type with columns found in the data. All events are made up for these tests."""

import datetime as dt
import json
import tempfile

from matchlake import jobs, schemas
from matchlake.functions.fields import object_fields
from matchlake.plans.event_tables import read_event_table, write_event_tables

LANDED = dt.datetime(2026, 3, 2, 12)


def landed(spark, payloads):
    rows = [("m", i, LANDED, p if isinstance(p, str) or p is None else json.dumps(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows + rows[:3], schemas.TELEMETRY_SCHEMA)


def test_every_field_becomes_a_column(spark):
    root = tempfile.mkdtemp(prefix="event-tables-")
    payloads = [
        {"_T": "Ride", "vehicle": None, "big": 2**60, "odd name`.x": "ø", "Health": 1, "health": 2.5},
        {"_T": "Ride", "vehicle": {"id": "v", "seats": [1, {"a": None}], "empty": {}}, "big": 3, "match_id": "inner"},
        {"_T": "Ride", "either": "1", "flag": True},
        {"_T": "Ride", "either": 1, "huge": 10**30},
        {"_T": "ride", "": 0},
        {"_T": ""},
        {"_T": "a/b*c %41", "lone": "\ud800"},
        {"_T": None, "x": 1},
        '{"_T":"Ride"}]',
        '{"_T":"Ride","x":NaN}',
        None,
    ]
    got = {(r.event_type, r.field): (r.events, r.filled, r.kind) for r in write_event_tables(landed(spark, payloads), root).collect()}
    assert got == {
        ("Ride", "_T"): (4, 4, "text"),
        ("Ride", "vehicle"): (4, 0, None),
        ("Ride", "vehicle.id"): (4, 1, "text"),
        ("Ride", "vehicle.seats"): (4, 1, "array"),
        ("Ride", "big"): (4, 2, "number"),
        ("Ride", "huge"): (4, 1, "number"),
        ("Ride", "odd name`.x"): (4, 1, "text"),
        ("Ride", "Health"): (4, 1, "number"),
        ("Ride", "health"): (4, 1, "number"),
        ("Ride", "match_id"): (4, 1, "text"),
        ("Ride", "either"): (4, 2, "mixed"),
        ("Ride", "flag"): (4, 1, "boolean"),
        ("ride", "_T"): (1, 1, "text"),
        ("ride", ""): (1, 1, "number"),
        ("", "_T"): (1, 1, "text"),
        ("a/b*c %41", "_T"): (1, 1, "text"),
        ("a/b*c %41", "lone"): (1, 1, "text"),
    }
    rides = {r["seq"]: r for r in read_event_table(spark, root, "Ride").collect()}
    assert sorted(rides) == [0, 1, 2, 3]
    assert (rides[0]["big"], rides[0]["Health"], rides[0]["health~2"], rides[0]["odd name`.x"]) == (2**60, 1, 2.5, "ø")
    assert (rides[1]["vehicle.id"], json.loads(rides[1]["vehicle.seats"]), rides[1]["match_id~2"]) == ("v", [1, {"a": None}], "inner")
    assert [rides[2]["either"], rides[3]["either"], rides[3]["huge"], rides[2]["flag"]] == ['"1"', "1", str(10**30), True]
    assert read_event_table(spark, root, "").count() == read_event_table(spark, root, "a/b*c %41").count() == 1
    few = read_event_table(spark, root, "Ride", wanted=["vehicle.id", "unknown", "big"], prefixes=["vehicle."])
    assert few.columns == ["match_id", "seq", "id", "big"]


def test_no_telemetry_gives_no_tables(spark):
    root = tempfile.mkdtemp(prefix="event-tables-")
    assert write_event_tables(landed(spark, ["[]"]), root).count() == 0


def test_counts_agree_with_the_structure_report(spark, tables_root):
    tables_dir = f"{tables_root}/odd"
    tables = {r.event_type: r.events for r in jobs.event_type_tables(spark, tables_dir).collect()}
    tags = {r.event_type: r.events for r in jobs.schema_drift(spark, tables_dir).where("path = '_T' AND event_type IS NOT NULL").collect()}
    assert tables == tags


def test_numbers_tell_which_columns_hold_them(spark):
    # Made-up payload.
    text = '{"_T":"t","a":999999999999999,"b":-1000000000000000,"c":9223372036854775808,"d":1.50,"e":1e400,"f":[1e400,2],"g":true}'
    assert object_fields(text) == (
        "t",
        {"_T": "st", "a": "i999999999999999", "b": "l-1000000000000000", "c": "h9223372036854775808", "d": "d1.5", "e": "h1E+400", "f": 'a["1E+400",2]', "g": "btrue"},
    )
    root = tempfile.mkdtemp(prefix="event-tables-")
    write_event_tables(landed(spark, [text, {"_T": "t", "a": 0.5, "b": 0.5, "d": 1}]), root)
    types = dict(read_event_table(spark, root, "t").dtypes)
    assert [types[c] for c in "abcdefg"] == ["double", "string", "string", "double", "string", "string", "boolean"]
