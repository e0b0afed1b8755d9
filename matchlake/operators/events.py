"""Event-level summaries of telemetry: counts per type, day and match.

All of these are aggregations over deduplicated events. Aggregations are
keyed so that Spark's partial (map-side) aggregation collapses each input
split to one row per key before the shuffle; a match holding a large share of
the events therefore costs no more shuffle volume than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.datasets import SILVER_DATASETS
from matchlake.functions.columns import seconds_between, utc_date, utc_instant
from matchlake.sources.telemetry import events, parse_payloads

ACCOUNT_PATHS = ["character.accountId", "attacker.accountId", "victim.accountId", "killer.accountId"]


def event_type_counts(raw_telemetry: DataFrame) -> DataFrame:
    """Events per match and exact event type; events without a type are left out."""
    return _type_counts(events(raw_telemetry, ["_T"]))


def _type_counts(typed_events: DataFrame) -> DataFrame:
    typed = typed_events.where(F.col("_T").isNotNull())
    return typed.groupBy("match_id", F.col("_T").alias("event_type")).agg(F.count("*").alias("events"))


def top_event_types(raw_telemetry: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent event types of each match; ties by type in code-point order."""
    return top_types_of(events(raw_telemetry, ["_T"]), k)


def top_types_of(typed_events: DataFrame, k: int = 10) -> DataFrame:
    """``top_event_types`` of events already parsed.

    The window runs over per-match type counts, which hold a handful of rows
    per match however large the match is.
    """
    counts = _type_counts(typed_events)
    w = Window.partitionBy("match_id").orderBy(F.col("events").desc(), F.col("event_type").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("match_id", "rank", "event_type", "events")
    )


def has_event_type(raw_telemetry: DataFrame, tag: str = "LogPlayerKill") -> DataFrame:
    """Per match with events: whether any event has exactly the given type."""
    ev = events(raw_telemetry, ["_T"])
    return ev.groupBy("match_id").agg(
        F.bool_or(F.coalesce(F.col("_T") == F.lit(tag), F.lit(False))).alias("has_type")
    )


def dataset_counts_wide(typed_events: DataFrame) -> DataFrame:
    """Per match: one count column per silver dataset (a single aggregation, no join)."""
    return typed_events.groupBy("match_id").agg(
        *[
            F.count_if(F.col("_T") == F.lit(d.event_type)).alias(d.name)
            for d in SILVER_DATASETS
        ]
    )


def unpivot_dataset_counts(wide: DataFrame) -> DataFrame:
    """Wide per-match counts -> one row per (match_id, dataset)."""
    names = [d.name for d in SILVER_DATASETS]
    return wide.unpivot("match_id", names, "dataset", "row_count").select(
        "match_id", "dataset", F.col("row_count").cast("bigint").alias("row_count")
    )


def dataset_row_counts(raw_telemetry: DataFrame) -> DataFrame:
    """Rows of each of the eight silver datasets per match with events, zeros included."""
    return unpivot_dataset_counts(dataset_counts_wide(events(raw_telemetry, ["_T"])))


def daily_event_volume(raw_telemetry: DataFrame) -> DataFrame:
    """Events per UTC day of event time and exact event type (NULL day / type kept as groups)."""
    ev = events(raw_telemetry, ["_T", "_D"])
    return ev.groupBy(
        utc_date(utc_instant(F.col("_D"))).alias("day"), F.col("_T").alias("event_type")
    ).agg(F.count("*").alias("events"))


def late_events(raw_telemetry: DataFrame, threshold_seconds: float = 7200.0) -> DataFrame:
    """Per match: timed events, those landing over two hours after they happened, worst delay."""
    ev = events(raw_telemetry, ["_D"], first_landed=True)
    timed = ev.select(
        "match_id",
        seconds_between(F.col("first_landed_at"), utc_instant(F.col("_D"))).alias("delay"),
    ).where(F.col("delay").isNotNull())
    return timed.groupBy("match_id").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("delay") > F.lit(threshold_seconds)).alias("late"),
        F.max("delay").alias("max_delay_seconds"),
    )


def match_timeline(raw_telemetry: DataFrame) -> DataFrame:
    """Per match: first and last event time, span, events and distinct players.

    One parse and two chained aggregations, no join: each event contributes
    one row for itself (key NULL) and one row per account id it names; the
    first level groups by (match_id, key), the second by match_id. The
    event-row group of a large match is absorbed by partial aggregation.
    """
    ev = events(raw_telemetry, ["_D", *ACCOUNT_PATHS])
    keys = F.array(F.lit(None).cast("string"), *[F.col(p) for p in ACCOUNT_PATHS])
    rows = ev.select(
        "match_id", utc_instant(F.col("_D")).alias("t"), F.posexplode(keys).alias("pos", "key")
    ).where((F.col("pos") == 0) | F.col("key").isNotNull())
    per_key = rows.groupBy("match_id", "key").agg(
        F.count_if(F.col("pos") == 0).alias("events"),
        F.min("t").alias("first_event"),
        F.max("t").alias("last_event"),
    )
    per_match = per_key.groupBy("match_id").agg(
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        F.sum("events").alias("events"),
        F.count("key").alias("players"),
    )
    return per_match.select(
        "match_id",
        "first_event",
        "last_event",
        seconds_between(F.col("last_event"), F.col("first_event")).alias("span_seconds"),
        F.col("events").cast("bigint").alias("events"),
        F.col("players").cast("bigint").alias("players"),
    )


def telemetry_totals(raw_telemetry: DataFrame) -> DataFrame:
    """One row: events, unparseable landed rows and rows per silver dataset.

    Landed rows are grouped once by (match_id, seq, is_event), which both
    deduplicates events and keeps the count of unparseable deliveries.
    """
    parsed = parse_payloads(raw_telemetry, ["_T"])
    per_event = parsed.groupBy("match_id", "seq", "is_event").agg(
        F.count("*").alias("deliveries"), F.first("_T").alias("_T")
    )
    aggs = [
        F.count_if(F.col("is_event")).alias("events"),
        F.coalesce(F.sum(F.when(~F.col("is_event"), F.col("deliveries"))), F.lit(0)).alias(
            "unparseable_rows"
        ),
    ]
    aggs += [
        F.count_if(F.col("is_event") & (F.col("_T") == F.lit(d.event_type))).alias(f"rows_{d.name}")
        for d in SILVER_DATASETS
    ]
    return per_event.agg(*aggs)


def landing_delay_by_day(raw_telemetry: DataFrame, threshold_seconds: float = 7200.0) -> DataFrame:
    """Per UTC day of first landing: timed events, late ones, and average and largest delay.

    Sizes late-data allowances for the streams: an event's delay is its first
    landing minus its event time; events without a readable event time are
    left out.
    """
    ev = events(raw_telemetry, ["_D"], first_landed=True)
    timed = ev.select(
        utc_date(F.col("first_landed_at")).alias("landing_day"),
        seconds_between(F.col("first_landed_at"), utc_instant(F.col("_D"))).alias("delay"),
    ).where(F.col("delay").isNotNull())
    return timed.groupBy("landing_day").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("delay") > F.lit(threshold_seconds)).alias("late"),
        # Whole microseconds add up the same in any order.
        (F.sum(F.round(F.col("delay") * 1_000_000).cast("decimal(20,0)")).cast("double") / F.count("*") / 1_000_000).alias("avg_delay_seconds"),
        F.max("delay").alias("max_delay_seconds"),
    )
