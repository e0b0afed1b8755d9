"""Structure profiles against a brute-force walk of the same documents."""

import json
from collections import Counter

import pandas as pd
import pytest

from matchlake import jobs
from matchlake.functions.sketch import sketch
from matchlake.operators import profile


def walk(value, path, first_only, out):
    if isinstance(value, dict):
        if not value:
            out.add((path, "empty_dict"))
        for k, v in value.items():
            walk(v, f"{path}.{k}" if path else k, first_only, out)
    elif isinstance(value, list):
        if not value:
            out.add((path, "empty_list"))
        for v in value[:1] if first_only else value:
            walk(v, path + "[]", first_only, out)
    else:
        name = {bool: "bool", int: "int", float: "float", str: "str", type(None): "NoneType"}[type(value)]
        out.add((path, name))


def test_sketch_example():
    doc = {"a": [{"x": 1}, {"y": 2}], "b": [], "c": {}, "d": None, "e": 1.5, "f": True}
    assert sketch(doc) == {
        ("a[].x", "int"),
        ("b", "empty_list"),
        ("c", "empty_dict"),
        ("d", "NoneType"),
        ("e", "float"),
        ("f", "bool"),
    }
    assert ("a[].y", "int") in sketch(doc, all_elements=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_json_structure_brute_force(spark, tables_root, folder):
    tables_dir = f"{tables_root}/{folder}"
    docs = pd.read_parquet(f"{tables_dir}/match_docs.parquet")
    expected = Counter()
    for body in docs.loc[docs.status == 200, "body"].dropna():
        try:
            value = json.loads(body)
        except ValueError:
            continue
        seen = set()
        walk(value, "", True, seen)
        expected.update(seen)
    got = {(r.path, r.type_name): r.docs for r in jobs.json_structure(spark, tables_dir).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_schema_drift_brute_force(spark, tables_root, folder):
    tables_dir = f"{tables_root}/{folder}"
    rows = pd.read_parquet(f"{tables_dir}/telemetry.parquet")
    expected = Counter()
    seen_events = set()
    for match_id, seq, payload in zip(rows.match_id, rows.seq, rows.payload):
        try:
            value = json.loads(payload)
        except ValueError:
            continue
        if not isinstance(value, dict) or (match_id, seq) in seen_events:
            continue
        seen_events.add((match_id, seq))
        leaves = set()
        walk(value, "", False, leaves)
        t = value.get("_T")
        expected.update((t, p, n) for p, n in leaves)
    got = {(r.event_type, r.path, r.type_name): r.events for r in jobs.schema_drift(spark, tables_dir).collect()}
    assert got == dict(expected)


def test_flatten_telemetry_names_every_leaf(spark, tables_root):
    df = jobs.flatten_telemetry(spark, f"{tables_root}/sf0.001")
    assert {"match_id", "seq", "_T", "character.location.x", "vehicle.feulPercent", "killer.name"} <= set(df.columns)
    assert df.count() == jobs.scan_telemetry(spark, f"{tables_root}/sf0.001").count()


def test_documents_are_sketched_a_few_at_a_time(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.001"
    for job in (jobs.json_structure, jobs.explore_matches):
        plan = job(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_each_document_is_sketched_once(spark, capsys):
    docs = spark.createDataFrame([("r", 200, '{"a": [1]}'), ("s", 200, "no JSON"), ("t", 200, None)], "request_id string, status int, body string")
    found = profile.json_structure(docs)
    assert [tuple(r) for r in found.collect()] == [("a[]", "int", 1)]
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("BatchEvalPython") == 1
