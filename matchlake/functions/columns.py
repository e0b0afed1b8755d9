"""Column expressions shared by the match jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches an explicit UTC designator, or a numeric offset after a time, at the end of ISO-8601 text.
_OFFSET_PATTERN = r"([Zz]|[T :]\d{2}[0-9:.]*[+-]\d{2}(:?\d{2})?)$"
_DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}$"


def zone_text(zone: Column) -> Column:
    """Array of place names -> JSON array text, NULL for a NULL or empty array.

    Elements are separated by a comma and one space, as Python's ``json.dumps``
    writes them (``["Old Mill", "Ashgrove"]``), and non-ASCII text is kept
    unescaped. Each element is encoded on its own so that a comma or quote
    inside a name can never be confused with a separator. Control characters
    other than the short escapes come out as uppercase ``\\u00XX`` escapes
    (the same JSON value Python writes in lowercase).
    """
    encoded = F.transform(zone, _element_json)
    return F.when(F.size(zone) > 0, F.concat(F.lit("["), F.array_join(encoded, ", "), F.lit("]")))


def _element_json(x: Column) -> Column:
    wrapped = F.to_json(F.array(x))
    return F.substring(wrapped, F.lit(2), F.length(wrapped) - F.lit(2))


def nan_to_null(c: Column) -> Column:
    """Floating NaN -> NULL (other values pass through)."""
    return F.when(~F.isnan(c), c)


def utc_instant(text: Column) -> Column:
    """ISO-8601 text -> timestamp; text without an offset is taken as UTC; bad text -> NULL.

    The result does not depend on the session time zone.
    """
    trimmed = F.trim(text)
    with_zone = (
        F.when(trimmed.rlike(_OFFSET_PATTERN), trimmed)
        .when(trimmed.rlike(_DATE_PATTERN), F.concat(trimmed, F.lit("T00:00:00Z")))
        .otherwise(F.concat(trimmed, F.lit("Z")))
    )
    return F.when(F.length(trimmed) > 0, F.try_to_timestamp(with_zone))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two instants in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def ingest_date_of(run_ts: dt.datetime) -> str:
    """UTC calendar date of a run time as ``YYYY-MM-DD``."""
    return as_utc(run_ts).strftime("%Y-%m-%d")


def as_utc(run_ts: dt.datetime) -> dt.datetime:
    if run_ts.tzinfo is None:
        return run_ts.replace(tzinfo=dt.timezone.utc)
    return run_ts.astimezone(dt.timezone.utc)


def timestamp_literal(run_ts: dt.datetime) -> Column:
    """A run time as a timestamp literal that means the same instant in any session zone."""
    micros = int(as_utc(run_ts).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def iso_utc_text(ts: Column) -> Column:
    """Instant -> ISO-8601 UTC text with a trailing Z, e.g. 2026-03-02T00:00:00Z.

    Fractional seconds are written only when present (without trailing
    zeros), so equal instants always give equal text in any session zone.
    """
    wall = F.date_format(F.to_utc_timestamp(ts, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    trimmed = F.regexp_replace(F.regexp_replace(wall, "0+$", ""), "[.]$", "")
    return F.concat(trimmed, F.lit("Z"))


def rows_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Keep the rows meeting ``condition``, as the given columns, without a filter node.

    A filter on a column computed by an expensive expression (a JSON parse)
    is pushed below the projection that computes it, so Spark evaluates the
    expression once in the filter and again in the projection. Expanding an
    optional row (zero or one element) keeps the expression in one place.
    """
    optional = F.filter(F.array(F.when(condition, F.struct(*[F.col(c) for c in columns]))), lambda r: r.isNotNull())
    return df.select(F.inline(optional))
