"""Streaming jobs: restarts resume without loss or duplication; late and redelivered rows."""

import datetime as dt
import json
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from matchlake import jobs, schemas
from matchlake.streaming import manifests as stream_manifests
from matchlake.streaming import telemetry as stream_telemetry

from .oracle import normalize


def _rows(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def _landing_files(tables_dir: str, parts: int) -> list[pd.DataFrame]:
    """Telemetry split into chunks in landing order; redeliveries land in later chunks."""
    df = pd.read_parquet(f"{tables_dir}/telemetry.parquet").sort_values("landed_at")
    size = -(-len(df) // parts)
    return [df.iloc[i * size:(i + 1) * size] for i in range(parts)]


def test_telemetry_stream_survives_restarts(spark, tables_root):
    tables_dir = f"{tables_root}/odd"
    source = tempfile.mkdtemp(prefix="landed-")
    root = tempfile.mkdtemp(prefix="stream-")
    chunks = _landing_files(tables_dir, 4)
    # Two files land before each start; every start resumes from the checkpoint.
    for start in (0, 2):
        for i in (start, start + 1):
            chunks[i].to_parquet(f"{source}/part-{i:03d}.parquet", index=False)
        queries = stream_telemetry.start_telemetry_streams(spark, source, root, max_files_per_trigger=1)
        for q in queries:
            q.awaitTermination()
        if start == 0:
            partial = stream_telemetry.stored_kill_feed(spark, root).count()
            assert 0 < partial < jobs.kill_feed(spark, tables_dir).count()
    got_counts = _rows(stream_telemetry.stored_silver_counts(spark, root))
    want_counts = _rows(jobs.dataset_row_counts(spark, tables_dir))
    assert got_counts == want_counts
    assert _rows(stream_telemetry.stored_kill_feed(spark, root)) == _rows(jobs.kill_feed(spark, tables_dir))
    assert _rows(stream_telemetry.stored_live_matches(spark, root)) == _rows(jobs.stream_live_matches(spark, tables_dir))
    # A further restart with nothing new adds nothing.
    stream_telemetry.run_to_end(spark, source, root)
    assert _rows(stream_telemetry.stored_silver_counts(spark, root)) == want_counts


def test_replayed_batch_overwrites_its_own_partition(spark, tables_root):
    root = tempfile.mkdtemp(prefix="replay-")
    rows = spark.createDataFrame([("m1", 1)], "match_id string, seq long")
    stream_telemetry.write_batch(rows, f"{root}/out", 0)
    stream_telemetry.write_batch(rows, f"{root}/out", 0)
    stream_telemetry.write_batch(rows, f"{root}/out", 1)
    assert spark.read.parquet(f"{root}/out").count() == 2


def test_manifest_stream_latest_fetch_wins(spark):
    """The latest usable fetch of a match wins, whichever batch brings it. All responses are made up."""
    root = tempfile.mkdtemp(prefix="manifests-")

    def body(match_id, map_name):
        asset = {"type": "asset", "id": "a", "attributes": {"name": "telemetry", "URL": f"https://t.example/{match_id}"}}
        attributes = {"createdAt": "2026-03-01T00:00:00Z", "gameMode": "duo", "mapName": map_name}
        data = {"type": "match", "id": match_id, "attributes": attributes}
        data["relationships"] = {"assets": {"data": [{"type": "asset", "id": "a"}]}}
        return json.dumps({"data": data, "included": [asset]})

    def hour(h):
        return dt.datetime(2026, 3, 2, h)

    batches = [
        [("r1", "x", 200, body("x", "new"), 5), ("r2", "y", 200, body("y", "old"), 1)],
        [("r3", "x", 200, body("x", "late delivery"), 3), ("r4", "y", 200, body("y", "new"), 4), ("r5", "y", 500, None, 6)],
    ]
    for batch in batches:
        rows = [(r, m, "s", status, text, hour(h)) for r, m, status, text, h in batch]
        frame = spark.createDataFrame(rows, "request_id string, match_id string, shard string, status int, body string, fetched_at timestamp")
        frame.select(*[F.col(f.name).cast(f.dataType) for f in schemas.MATCH_DOCS_SCHEMA]).coalesce(1).write.mode("append").parquet(f"{root}/source")
    initial = spark.createDataFrame([("z",)], "match_id string").select(
        *[(F.col("match_id") if f.name == "match_id" else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.STAGED_MANIFEST_SCHEMA]
    )
    got = stream_manifests.run_manifest_stream(spark, f"{root}/source", initial, f"{root}/out", max_files_per_trigger=1)
    assert {(r.match_id, r.map_name) for r in got.collect()} == {("x", "new"), ("y", "new"), ("z", None)}
    # Each batch wrote one row per usable response of its own.
    assert spark.read.parquet(f"{root}/out/staged").groupBy("batch_id").count().select("count").collect() == [(2,), (2,)]


def test_late_events_join_sessions(spark):
    """Two sessions become one when an event between them arrives late. All events are made up."""
    root = tempfile.mkdtemp(prefix="live-")

    def event(match_id, seq, time, tag="LogPlayerPosition", **players):
        ids = {k: {"accountId": v} for k, v in players.items()}
        return match_id, seq, dt.datetime(2026, 3, 2, 20), json.dumps({"_T": tag, "_D": f"2026-03-02T{time}Z", **ids})

    batches = [
        [event("a", 0, "10:00:00", character="p"), event("a", 1, "10:50:00", "LogPlayerKill", victim="p", killer="q")],
        [event("a", 2, "10:30:00", character="r"), event("a", 0, "10:00:00", character="p"), event("b", 0, "11:20:00"), event("b", 1, "bad")],
        [event("b", 2, "11:20:00.001", character="z")],
    ]
    want = [
        {("a", 0, 1, 1, 1, True), ("a", 50, 1, 2, 1, False)},
        {("a", 0, 3, 3, 2, False), ("b", 80, 1, 0, 0, False)},
        {("a", 0, 3, 3, 2, True), ("b", 80, 2, 1, 1, False)},
    ]
    for batch, sessions in zip(batches, want):
        spark.createDataFrame(batch, schemas.TELEMETRY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/source")
        stream_telemetry.run_to_end(spark, f"{root}/source", f"{root}/out", outputs=("live_matches",))
        minute = F.timestamp_diff("MINUTE", F.lit("2026-03-02T10:00:00Z").cast("timestamp"), F.col("started"))
        got = stream_telemetry.stored_live_matches(spark, f"{root}/out").select("match_id", minute, "events", "players", "alive", "closed")
        assert {tuple(r) for r in got.collect()} == sessions
