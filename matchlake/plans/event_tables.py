"""One table per telemetry event type, with a column for every field its events carry.

The fields are found in the data, so new event types and new keys are stored
from the day they appear. Payloads are parsed once into a stored list of events,
sorted by type within its files; the fields are counted there, and every type's
table is then written from its own stretch of those files.

Layout::

    {root}/events/          events with a map of their fields
    {root}/fields/          per type and field: its column, kind and counts
    {root}/tables/<type>/   the tables (type names URL-encoded)
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.fields import FIELDS_SCHEMA, HUGE, KINDS, LONG, SHORT, payload_fields
from matchlake.operators.reshape import select_present, strip_prefixes
from matchlake.session import run_concurrently

KEYS = ("match_id", "seq")
# Tables written at the same time.
WRITERS = 8


def table_path(root: str, event_type: str) -> str:
    """Folder of a type's table; names too long for a folder are cut and told apart by a hash."""
    name = quote(event_type, safe="")
    if len(name) > 200:
        name = f"{name[:150]}-{hashlib.sha256(event_type.encode()).hexdigest()}"
    return f"{root.rstrip('/')}/tables/type-{name}"


def column_names(fields: Sequence[str]) -> dict[str, str]:
    """Column of each field: its own name, numbered if another column has it in other case.

    Most readers ignore case, so ``Health`` and ``health`` could not be told apart.
    """
    taken, names = set(KEYS), {}
    for field in sorted(fields):
        name, n = field or "(empty)", 1
        while name.lower() in taken:
            n += 1
            name = f"{field or '(empty)'}~{n}"
        taken.add(name.lower())
        names[field] = name
    return names


def _count_fields(events: DataFrame) -> DataFrame:
    """Per event type and field: events of the type, filled values, their kind and the column type that keeps them."""
    letter, n = F.col("letter"), F.col("n")
    kinds = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])
    # One row per field and letter leaves a task, however many events it read.
    lettered = events.select("event_type", F.explode("fields").alias("field", "value")).groupBy("event_type", "field", F.left("value", F.lit(1)).alias("letter"))
    counted = (
        lettered.agg(F.count("*").alias("n"))
        .groupBy("event_type", "field")
        .agg(
            F.sum(F.when(letter.isNull(), 0).otherwise(n)).alias("filled"),
            F.collect_set(kinds[letter]).alias("kinds"),
            F.sum(F.when(letter.isin(SHORT, LONG), n).otherwise(0)).alias("longs"),
            F.sum(F.when(letter.isin(LONG, HUGE), n).otherwise(0)).alias("wide"),
        )
    )
    kind = F.when(F.size("kinds") > 1, "mixed").otherwise(F.get("kinds", F.lit(0)))
    stored_as = (
        F.when((kind == "number") & (F.col("longs") == F.col("filled")), "bigint")
        .when((kind == "number") & (F.col("wide") == 0), "double")
        .when(kind == "boolean", "boolean")
        .otherwise("string")
    )
    totals = events.groupBy("event_type").agg(F.count("*").alias("events"))
    return counted.join(totals, "event_type").select("event_type", "field", "events", "filled", kind.alias("kind"), stored_as.alias("stored_as"))


def _value(field: Row) -> Column:
    """A field's value from the map, in the type of its column; a field of mixed kinds is kept as JSON."""
    tagged = F.col("fields")[F.lit(field.field)]
    value = F.substr(tagged, F.lit(2))
    if field.kind == "mixed":
        in_array = F.to_json(F.array(value))
        value = F.when(F.left(tagged, F.lit(1)) == "s", F.substr(in_array, F.lit(2), F.length(in_array) - 2)).otherwise(value)
    return value.cast(field.stored_as)


def write_event_tables(raw_telemetry: DataFrame, root: str) -> DataFrame:
    """Write a table per event type and return its fields.

    Columns: event_type, field, events (rows of the type's table), filled (rows
    where the field has a value) and kind of its values (``text``, ``number``,
    ``boolean``, ``array``, ``mixed``, or NULL without values).

    Redelivered events are stored once; payloads that are no JSON object or have
    no ``_T`` belong to no table. Only names of types and fields reach the driver.
    """
    spark, root = raw_telemetry.sparkSession, root.rstrip("/")
    parsed = raw_telemetry.select(*KEYS, "payload").mapInArrow(payload_fields, FIELDS_SCHEMA)
    delivery = F.row_number().over(Window.partitionBy(*KEYS).orderBy("event_type"))
    once = parsed.withColumn("_delivery", delivery).where("_delivery = 1").drop("_delivery")
    once.sortWithinPartitions("event_type", *KEYS).write.parquet(f"{root}/events")
    events = spark.read.schema(FIELDS_SCHEMA).parquet(f"{root}/events")

    by_type: dict[str, list[Row]] = {}
    for row in _count_fields(events).collect():
        by_type.setdefault(row.event_type, []).append(row)

    def write(event_type: str, fields: list[Row]) -> None:
        names = column_names([f.field for f in fields])
        columns = [_value(f).alias(names[f.field]) for f in sorted(fields, key=lambda f: f.field)]
        events.where(F.col("event_type") == F.lit(event_type)).select(*KEYS, *columns).write.parquet(table_path(root, event_type))

    run_concurrently([lambda t=t, f=f: write(t, f) for t, f in by_type.items()], WRITERS)
    listed = []
    for fields in by_type.values():
        names = column_names([f.field for f in fields])
        listed += [(f.event_type, f.field, names[f.field], f.events, f.filled, f.kind) for f in fields]
    catalogue = spark.createDataFrame(listed, "event_type string, field string, column_name string, events long, filled long, kind string")
    catalogue.coalesce(1).write.parquet(f"{root}/fields")
    return spark.read.schema(catalogue.schema).parquet(f"{root}/fields").drop("column_name")


def read_event_table(
    spark: SparkSession, root: str, event_type: str, wanted: Sequence[str] | None = None, prefixes: Sequence[str] = ()
) -> DataFrame:
    """A type's table: all columns or those of ``wanted`` that exist, their names without ``prefixes``."""
    table = spark.read.parquet(table_path(root, event_type))
    if wanted is not None:
        table = select_present(table, [*KEYS, *wanted])
    return strip_prefixes(table, prefixes)
