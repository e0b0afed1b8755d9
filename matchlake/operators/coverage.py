"""Funnel and failure reports across samples, fetches, manifests and telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.functions.columns import nan_to_null, rows_where, seconds_between, utc_instant
from matchlake.operators import matches as m
from matchlake.sources.documents import current_match_documents, decode
from matchlake.sources.telemetry import events


def landed_match_ids(raw_telemetry: DataFrame) -> DataFrame:
    """Distinct match ids with at least one landed telemetry row (any payload)."""
    return raw_telemetry.select("match_id").distinct()


def fetch_failures(match_docs: DataFrame) -> DataFrame:
    """Per shard and HTTP status: requests, distinct matches, and matches never fetched well.

    A match is fetched well when any of its responses has status 200 and a
    body that is a JSON object.
    """
    decoded = decode(match_docs.where(F.col("status") == 200).select("match_id", "status", "body"), schemas.MATCH_DOC_SCHEMA)
    ok = rows_where(decoded, F.col("is_object"), ["match_id"]).distinct().withColumn("ok", F.lit(True))
    flagged = match_docs.select("shard", "status", "match_id").join(ok, "match_id", "left")
    return flagged.groupBy("shard", "status").agg(
        F.count("*").alias("requests"),
        F.count_distinct("match_id").alias("matches"),
        F.count_distinct(F.when(F.col("ok").isNull(), F.col("match_id"))).alias("never_ok"),
    )


def sample_coverage(sample_docs: DataFrame, match_docs: DataFrame, raw_telemetry: DataFrame) -> DataFrame:
    """Per shard: matches sampled, with a current document, with a valid manifest, with telemetry."""
    sampled = m.sampled_matches(sample_docs)
    current = current_match_documents(match_docs)
    fetched = current.select(
        F.col("requested_id").alias("match_id"),
        F.lit(True).alias("fetched"),
        m.reject_reason_of(F.col("doc.data.id"), m.telemetry_url_column(F.col("doc")))
        .isNull()
        .alias("valid"),
    )
    landed = landed_match_ids(raw_telemetry).withColumn("landed", F.lit(True))
    joined = sampled.join(fetched, "match_id", "left").join(landed, "match_id", "left")
    return joined.groupBy("shard").agg(
        F.count("*").alias("sampled"),
        F.count_if(F.coalesce(F.col("fetched"), F.lit(False))).alias("fetched"),
        F.count_if(F.coalesce(F.col("valid"), F.lit(False))).alias("valid"),
        F.count_if(F.coalesce(F.col("landed"), F.lit(False))).alias("landed"),
    )


def pending_matches(match_docs: DataFrame, raw_telemetry: DataFrame) -> DataFrame:
    """Valid manifests whose telemetry has not landed yet, so only those are fetched.

    Any landed row counts, parseable or not; ids compare exactly. A match with
    several valid manifests keeps the smallest telemetry URL.
    """
    current = current_match_documents(match_docs)
    valid = m.valid_manifests(m.validate_manifests(m.build_manifests(current)))
    return (
        valid.join(landed_match_ids(raw_telemetry), "match_id", "left_anti")
        .groupBy("match_id")
        .agg(F.min("telemetry_url").alias("telemetry_url"))
    )


def match_duration_check(match_docs: DataFrame, raw_telemetry: DataFrame, slack_seconds: float = 60.0) -> DataFrame:
    """Per match with a current document: its duration against the time its telemetry spans.

    ``cut_short`` marks matches whose telemetry spans less than the duration by
    more than ``slack_seconds``; NULL when either time is unknown.
    """
    current = current_match_documents(match_docs, schemas.MATCH_DURATION_SCHEMA)
    durations = current.select(
        F.col("requested_id").alias("match_id"), nan_to_null(F.col("doc.data.attributes.duration")).alias("duration_seconds")
    )
    timed = events(raw_telemetry, ["_D"]).select("match_id", utc_instant(F.col("_D")).alias("time"))
    spans = timed.groupBy("match_id").agg(seconds_between(F.max("time"), F.min("time")).alias("span_seconds"))
    return durations.join(spans, "match_id", "left").withColumn(
        "cut_short", F.col("span_seconds") < F.col("duration_seconds") - F.lit(slack_seconds)
    )
