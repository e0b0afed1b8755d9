"""Telemetry as a stream: silver datasets, kill feed and hourly counts kept current.

One streaming query parses each landed row once and drops redelivered events
with Spark's stateful ``dropDuplicates`` on ``(match_id, seq)``: state
lookups cost per batch, not per history, and the state is checkpointed with
the query, so a restart resumes where it stopped. Because nothing is keyed on
event time, late rows are included however late they are.

Each micro-batch is written by ``foreachBatch`` into partitions named by its
batch id with dynamic partition overwrite. A batch replayed after a failure
rewrites exactly its own partitions, so outputs are exactly-once without
deleting anything. Rows that cannot become events are quarantined by a
second, stateless query over the same source (every landed row is judged).

Layout under a stream root::

    {root}/{dataset}/batch_id=N/     the eight silver datasets
    {root}/kill_feed/batch_id=N/
    {root}/hourly_counts/batch_id=N/ partial counts per (hour, event type)
    {root}/_matches/batch_id=N/      matches with new events
    {root}/live_cells/batch_id=N/    time ranges of matches (see ``live``)
    {root}/live_players/batch_id=N/  players seen and killed
    {root}/_quarantine/batch_id=N/
    {root}/_checkpoints/...
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake import schemas
from matchlake.datasets import SILVER_DATASETS, all_paths
from matchlake.functions.columns import utc_hour, utc_instant
from matchlake.operators.silver import KILL_PATHS, kill_feed_from_events, project
from matchlake.session import run_concurrently
from matchlake.sources.telemetry import parse_payloads, quarantine_telemetry
from matchlake.streaming import live

KILL_FEED_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("victim_name", T.StringType()),
        T.StructField("killer_name", T.StringType()),
        T.StructField("damage_type_category", T.StringType()),
    ]
)
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("events", T.LongType()),
    ]
)


def stream_source_path(path: str) -> str:
    """File stream sources take folders or globs; a single file becomes a one-file glob."""
    if path.endswith(".parquet") and not path.endswith("/"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def telemetry_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.TELEMETRY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(source))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own ``batch_id`` partition, replacing it on replay."""
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


ALL_OUTPUTS = ("silver", "kill_feed", "hourly_counts", "live_matches")


class TelemetryBatchWriter:
    """``foreachBatch`` handler: writes one batch of new (deduplicated) events to the chosen outputs.

    ``outputs`` picks among ``silver`` (the eight datasets and the matches
    seen), ``kill_feed``, ``hourly_counts`` and ``live_matches``.
    """

    def __init__(self, root: str, outputs: tuple[str, ...] = ALL_OUTPUTS):
        self.root = root.rstrip("/")
        self.outputs = outputs

    def __call__(self, new_rows: DataFrame, batch_id: int) -> None:
        new_events = new_rows.where("is_event").drop("is_event").persist()
        hourly = (
            new_events.select(utc_hour(utc_instant(F.col("_D"))).alias("window_start"), F.col("_T").alias("event_type"))
            .where(F.col("window_start").isNotNull())
            .groupBy("window_start", "event_type")
            .agg(F.count("*").alias("events"))
        )
        outputs = []
        if "silver" in self.outputs:
            outputs += [(project(new_events, d), f"{self.root}/{d.name}") for d in SILVER_DATASETS]
            outputs.append((new_events.select("match_id").distinct(), f"{self.root}/_matches"))
        if "kill_feed" in self.outputs:
            outputs.append((kill_feed_from_events(new_events), f"{self.root}/kill_feed"))
        if "hourly_counts" in self.outputs:
            outputs.append((hourly, f"{self.root}/hourly_counts"))
        if "live_matches" in self.outputs:
            outputs.append((live.cells_of(new_events), f"{self.root}/live_cells"))
            outputs.append((live.players_of(new_events), f"{self.root}/live_players"))
        try:
            run_concurrently([lambda df=df, path=path: write_batch(df, path, batch_id) for df, path in outputs])
        finally:
            new_events.unpersist()


class QuarantineBatchWriter:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, landed: DataFrame, batch_id: int) -> None:
        write_batch(quarantine_telemetry(landed), f"{self.root}/_quarantine", batch_id)


def start_telemetry_streams(
    spark: SparkSession,
    source: str,
    root: str,
    *,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    outputs: tuple[str, ...] = ALL_OUTPUTS,
):
    """Start the event and quarantine queries; returns both streaming query handles.

    A root keeps one set of outputs: restart it with the same ``outputs``.
    """
    root = root.rstrip("/")
    landed = telemetry_stream(spark, source, max_files_per_trigger)
    needed = {"silver": all_paths(), "kill_feed": KILL_PATHS, "hourly_counts": ["_T", "_D"], "live_matches": live.LIVE_PATHS}
    paths = sorted({p for name in outputs for p in needed[name]} | {"_T"})
    # The event test runs inside each batch, above the stateful deduplication:
    # filtering the parsed rows directly would be pushed below the parse and
    # make Spark parse each payload twice.
    new_events = parse_payloads(landed, paths).drop("landed_at").dropDuplicates(["match_id", "seq"])

    def start(df: DataFrame, handler, name: str):
        writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", f"{root}/_checkpoints/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    return (
        start(new_events, TelemetryBatchWriter(root, outputs), "events"),
        start(landed, QuarantineBatchWriter(root), "quarantine"),
    )


def run_to_end(
    spark: SparkSession,
    source: str,
    root: str,
    max_files_per_trigger: int | None = None,
    outputs: tuple[str, ...] = ALL_OUTPUTS,
) -> None:
    """Consume everything available now (resuming from the checkpoint), then stop."""
    queries = start_telemetry_streams(
        spark, source, root, max_files_per_trigger=max_files_per_trigger, outputs=outputs
    )
    for query in queries:
        query.awaitTermination()


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], schema)


def stored_kill_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root.rstrip('/')}/kill_feed", KILL_FEED_SCHEMA)


def stored_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    partial = read_batches(spark, f"{root.rstrip('/')}/hourly_counts", HOURLY_SCHEMA)
    return partial.groupBy("window_start", "event_type").agg(F.sum("events").cast("bigint").alias("events"))


def stored_live_matches(spark: SparkSession, root: str, silence_seconds: int = live.SILENCE_SECONDS) -> DataFrame:
    """Sessions of all matches as of the last finished batch (see ``live.match_sessions``)."""
    cells, players = [
        read_batches(spark, f"{root.rstrip('/')}/{name}", T.StructType.fromDDL(schema))
        for name, schema in (("live_cells", live.CELLS_SCHEMA), ("live_players", live.PLAYERS_SCHEMA))
    ]
    return live.match_sessions(cells, players, silence_seconds)


def stored_silver_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored per match with events and per dataset, zeros included."""
    root = root.rstrip("/")
    matches = read_batches(spark, f"{root}/_matches", T.StructType([T.StructField("match_id", T.StringType())])).distinct()
    counted = None
    for dataset in SILVER_DATASETS:
        part = (
            read_batches(spark, f"{root}/{dataset.name}", dataset.silver_schema())
            .groupBy("match_id")
            .agg(F.count("*").alias("row_count"))
            .withColumn("dataset", F.lit(dataset.name))
        )
        counted = part if counted is None else counted.unionByName(part)
    names = F.array(*[F.lit(d.name) for d in SILVER_DATASETS])
    pairs = matches.select("match_id", F.explode(names).alias("dataset"))
    return pairs.join(counted, ["match_id", "dataset"], "left").select(
        "match_id", "dataset", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count")
    )


__all__ = [
    "ALL_OUTPUTS",
    "run_to_end",
    "start_telemetry_streams",
    "stored_kill_feed",
    "stored_hourly_counts",
    "stored_live_matches",
    "stored_silver_counts",
]
