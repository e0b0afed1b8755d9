"""Typed telemetry events from landed payload rows.

A landed row carries one event as JSON text. Parsing happens once per job with
the explicit event schema, pruned to the fields that job reads; Jackson still
checks the whole payload, but only the needed columns are materialised and
shuffled. Redelivered rows share ``(match_id, seq)`` and carry the same
payload, so deduplication runs *after* the parse on the narrow typed columns
instead of moving raw payload text through a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.functions.columns import rows_where, utc_instant

_PARSED = "_event"


def _event_schema(paths: Iterable[str] | None):
    base = schemas.EVENT_SCHEMA if paths is None else schemas.prune(schemas.EVENT_SCHEMA, list(paths))
    return schemas.with_corrupt_column(base)


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is exactly one JSON object.

    The parser stops after the first value, so a second, cheaper pass checks
    that nothing follows it: in an array of the text and the text's hash, the
    hash must come second. A bracket in the text can't feign that end. Rows the parser flagged (truncated text, a non-object, a mistyped field or
    single quotes) are checked with functions that ignore the field types.
    """
    mark = F.xxhash64(text).cast("string")
    alone = F.coalesce(F.get_json_object(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "$[1]") == mark, F.lit(False))
    return (
        F.when(parsed.isNull(), F.lit(False))
        .when(parsed[schemas.CORRUPT_COLUMN].isNull(), alone)
        .otherwise(alone & F.json_object_keys(text).isNotNull() & F.try_parse_json(text).isNotNull())
    )


def parse_payloads(
    raw: DataFrame, paths: Iterable[str] | None = None, carry: Iterable[str] = ()
) -> DataFrame:
    """Parse each landed row; adds ``is_event`` and the event fields as top-level columns.

    Rows are kept one per landed row (no deduplication); payload text is
    dropped unless named in ``carry`` with any other columns to keep.
    """
    carry = list(carry)
    schema = _event_schema(paths)
    parsed = F.from_json(
        "payload",
        schema,
        schemas.STRICT_JSON,
    )
    fields = [f.name for f in schema.fields if f.name != schemas.CORRUPT_COLUMN]
    out = raw.select("match_id", "seq", "landed_at", "payload", *[c for c in carry if c != "payload"], parsed.alias(_PARSED)).select(
        "match_id",
        "seq",
        "landed_at",
        *carry,
        is_json_object(F.col("payload"), F.col(_PARSED)).alias("is_event"),
        *[F.col(f"{_PARSED}.{name}").alias(name) for name in fields],
    )
    return out


def events(
    raw: DataFrame,
    paths: Iterable[str] | None = None,
    *,
    first_landed: bool = False,
    types: list[str] | None = None,
) -> DataFrame:
    """One row per event: payloads that are JSON objects, one per ``(match_id, seq)``.

    Columns: ``match_id``, ``seq``, optionally ``first_landed_at`` (earliest
    landing of the event), then the requested event fields. Deliveries of one
    ``(match_id, seq)`` are ranked in a window (parseable first, then by
    landing time) and the first is kept. The shuffle is keyed by
    ``(match_id, seq)``, so even a match holding a large share of all rows
    spreads over every partition, and it moves only the narrow parsed columns.

    ``types`` keeps only events with these tags (``_T`` must be among the
    paths). Deliveries of one event carry the same payload, so other types are
    dropped before the shuffle.

    The event test is applied to the ranked rows, above the window: a filter
    on the parsed row itself would be pushed below the projection and make
    Spark parse each payload a second time.
    """
    parsed = parse_payloads(raw, paths)
    if types is not None:
        parsed = rows_where(parsed, F.col("is_event") & F.col("_T").isin(types), parsed.columns)
    delivery = Window.partitionBy("match_id", "seq").orderBy(F.col("is_event").desc(), F.col("landed_at"))
    first = parsed.withColumn("_delivery", F.row_number().over(delivery))
    kept = first.where((F.col("_delivery") == 1) & F.col("is_event")).drop("_delivery", "is_event")
    if first_landed:
        return kept.withColumnRenamed("landed_at", "first_landed_at")
    return kept.drop("landed_at")


def parsed_deliveries(raw: DataFrame, paths: Iterable[str] | None = None) -> DataFrame:
    """Every delivery with the event fields and what quarantine needs.

    Columns: ``match_id``, ``seq``, ``landed_at``, ``is_event``, ``reason``
    (``unparseable``, ``no_type`` or NULL), ``delivery`` (rank among the
    deliveries of one ``(match_id, seq)``, as in ``events``) and the requested
    fields. Events and quarantine both come from this single parse;
    ``events_of`` and ``quarantine_of`` split it.
    """
    fields = list(paths) if paths is not None else None
    if fields is not None and "_T" not in fields:
        fields = ["_T", *fields]
    order = Window.partitionBy("match_id", "seq").orderBy(F.col("is_event").desc(), F.col("landed_at"))
    reason = F.when(~F.col("is_event"), F.lit("unparseable")).when(F.col("_T").isNull(), F.lit("no_type"))
    return parse_payloads(raw, fields).withColumns({"delivery": F.row_number().over(order), "reason": reason})


def events_of(deliveries: DataFrame) -> DataFrame:
    """The events of ``parsed_deliveries`` output, one per (match_id, seq)."""
    return deliveries.where("delivery = 1 AND is_event").drop("landed_at", "is_event", "reason", "delivery")


def quarantine_of(deliveries: DataFrame) -> DataFrame:
    """The quarantined landed rows of ``parsed_deliveries`` output, one per delivery."""
    return deliveries.where(F.col("reason").isNotNull()).select("match_id", "seq", "landed_at", "reason")


def scan_telemetry(raw: DataFrame) -> DataFrame:
    """Typed event header per event: type, event-time text and instant, first landing."""
    ev = events(raw, ["_T", "_D"], first_landed=True)
    return ev.select(
        "match_id",
        "seq",
        "first_landed_at",
        F.col("_T").alias("event_type"),
        F.col("_D").alias("event_time_text"),
        utc_instant(F.col("_D")).alias("event_time"),
    )


def quarantine_telemetry(raw: DataFrame) -> DataFrame:
    """Landed rows that cannot become typed events, with the reason.

    ``unparseable``: the payload is not a JSON object. ``no_type``: it is, but
    ``_T`` is absent or JSON null. Every landed row is judged on its own, so
    repeated rows each appear.

    Rows are kept with ``rows_where``: a plain filter on the parsed row would
    be pushed below the parse and evaluate it again.
    """
    parsed = parse_payloads(raw, ["_T"])
    reason = F.when(~F.col("is_event"), F.lit("unparseable")).when(
        F.col("_T").isNull(), F.lit("no_type")
    )
    return rows_where(parsed.withColumn("reason", reason), F.col("reason").isNotNull(), ["match_id", "seq", "landed_at", "reason"])
