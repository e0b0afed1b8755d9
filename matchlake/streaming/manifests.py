"""Match API responses as a stream, keeping the staged manifest table upserted.

Every usable response (status 200, a JSON object with a data object) becomes
a manifest staged with ``extracted_at`` = its fetch time. A micro-batch writes
only its own staged rows; readers merge them with the initial table: per match
id the row with the latest ``extracted_at`` wins (then the greatest raw
manifest text), whichever batch it arrived in, so a replayed batch yields the
same table.
Rejected manifests are quarantined per batch with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.functions.columns import utc_date, utc_instant
from matchlake.operators import matches as m
from matchlake.sinks.snapshots import SnapshotTable
from matchlake.sources.documents import usable_matches
from matchlake.streaming.telemetry import read_batches, stream_source_path, write_batch


def validated_responses(responses: DataFrame) -> DataFrame:
    """One manifest per usable response, with its fetch time and reject reason."""
    usable = usable_matches(responses)
    built = usable.select(
        "fetched_at",
        F.col("doc.data.id").alias("match_id"),
        m.telemetry_url_column(F.col("doc")).alias("telemetry_url"),
        F.col("doc.data.attributes.mapName").alias("map_name"),
        F.col("doc.data.attributes.gameMode").alias("game_mode"),
        F.col("doc.data.attributes.createdAt").alias("match_created_at"),
    )
    return built.withColumn("reject_reason", m.reject_reason())


def split_validated(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staged rows, rejected manifests) from ``validated_responses`` output."""
    rejected = validated.where(F.col("reject_reason").isNotNull())
    valid = validated.where(F.col("reject_reason").isNull())
    staged = valid.select(
        "match_id",
        "telemetry_url",
        F.date_format(utc_date(F.col("fetched_at")), "yyyy-MM-dd").alias("ingest_date"),
        F.col("fetched_at").alias("extracted_at"),
        utc_instant(F.col("match_created_at")).alias("match_created_at"),
        "map_name",
        "game_mode",
        m.raw_manifest_json().alias("raw_manifest"),
    )
    return staged, rejected


def staged_from_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staged rows, rejected manifests) for a set of raw match responses."""
    return split_validated(validated_responses(responses))


def merge_latest(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Keep, per match id, the row with the latest extracted_at (then greatest raw manifest)."""
    cols = schemas.STAGED_MANIFEST_SCHEMA.fieldNames()
    both = target.select(*cols).unionByName(staged.select(*cols))
    others = [c for c in cols if c != "match_id"]
    return (
        both.groupBy("match_id")
        .agg(F.max_by(F.struct(*others), F.struct("extracted_at", "raw_manifest")).alias("r"))
        .select("match_id", *[F.col(f"r.{c}").alias(c) for c in others])
    )


class ManifestBatchWriter:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, responses: DataFrame, batch_id: int) -> None:
        # The batch's responses are parsed once for both outputs.
        validated = validated_responses(responses).persist()
        try:
            staged, rejected = split_validated(validated)
            write_batch(rejected, f"{self.root}/_rejected", batch_id)
            write_batch(staged.withColumn("ingested_at", F.current_timestamp()), f"{self.root}/staged", batch_id)
        finally:
            validated.unpersist()


def staged_manifests(spark: SparkSession, root: str) -> DataFrame:
    """The staged table: the initial rows merged with those of every batch so far."""
    root = root.rstrip("/")
    table = SnapshotTable(spark, f"{root}/manifest_stage", schemas.STAGED_MANIFEST_SCHEMA)
    return merge_latest(table.read(), read_batches(spark, f"{root}/staged", schemas.STAGED_MANIFEST_SCHEMA))


def run_manifest_stream(
    spark: SparkSession,
    source: str,
    initial_stage: DataFrame,
    root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume all available responses (resuming from the checkpoint); return the staged table."""
    root = root.rstrip("/")
    SnapshotTable(spark, f"{root}/manifest_stage", schemas.STAGED_MANIFEST_SCHEMA).create_if_absent(initial_stage)
    reader = spark.readStream.schema(schemas.MATCH_DOCS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    responses = reader.parquet(stream_source_path(source))
    query = (
        responses.writeStream.foreachBatch(ManifestBatchWriter(root))
        .option("checkpointLocation", f"{root}/_checkpoints/manifests")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return staged_manifests(spark, root)
