"""Conform silver rows to the typed warehouse tables.

A warehouse row is its silver row with lineage (``match_id``, ``ingest_date``)
first, every zone array turned into JSON text, NaN turned into NULL, and an
``ingested_at`` timestamp: the run's load time for player positions and game
state, the event time (``_D``) read as a UTC instant everywhere else. The
whole conversion is one projection of built-in expressions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake.datasets import BY_NAME, SilverDataset
from matchlake.functions.columns import (
    ingest_date_of,
    nan_to_null,
    timestamp_literal,
    utc_instant,
    zone_text,
)

# Named frame-to-frame transforms a dataset may ask for, applied in order.
TRANSFORMS: dict[str, Callable[[DataFrame], DataFrame]] = {}


def register_transform(name: str):
    def wrap(fn: Callable[[DataFrame], DataFrame]):
        TRANSFORMS[name] = fn
        return fn

    return wrap


def apply_transforms(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Apply named transforms in order; an unknown name is an error."""
    unknown = [name for name in names if name not in TRANSFORMS]
    if unknown:
        raise KeyError(f"unknown transform: {', '.join(unknown)}")
    for name in names:
        df = df.transform(TRANSFORMS[name])
    return df


@register_transform("normalize_zone")
def normalize_zone(df: DataFrame) -> DataFrame:
    """Every zone array column present becomes JSON text (NULL for NULL or empty)."""
    zones = [f.name for f in df.schema.fields if f.name.endswith("zone") and isinstance(f.dataType, T.ArrayType)]
    return df.withColumns({name: zone_text(F.col(name)) for name in zones}) if zones else df


def warehouse_schema(dataset: SilverDataset) -> T.StructType:
    """Declared column types of a dataset's warehouse table, in order."""
    fields = [T.StructField("match_id", T.StringType()), T.StructField("ingest_date", T.StringType())]
    for name, dtype in _conformed_columns(dataset):
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


def _conformed_columns(dataset: SilverDataset) -> list[tuple[str, T.DataType]]:
    silver = dataset.silver_schema()
    out: list[tuple[str, T.DataType]] = []
    if not dataset.load_time_ingested_at:
        out.append(("ingested_at", T.TimestampType()))
    for field in silver.fields[1:]:
        if field.name == "ingested_at":
            continue
        if field.name in dataset.zone_columns:
            out.append((field.name, T.StringType()))
        else:
            out.append((field.name, field.dataType))
    if dataset.load_time_ingested_at:
        out.append(("ingested_at", T.TimestampType()))
    return out


def with_lineage(silver_rows: DataFrame, dataset: SilverDataset, run_ts: dt.datetime) -> DataFrame:
    """Silver rows with ``match_id``, ``ingest_date`` and a typed ``ingested_at``; NaN becomes NULL."""
    loaded_at = timestamp_literal(run_ts) if dataset.load_time_ingested_at else utc_instant(F.col("ingested_at"))
    exprs: list[Column] = [F.lit(ingest_date_of(run_ts)).alias("ingest_date"), loaded_at.alias("ingested_at")]
    for field in dataset.silver_schema():
        if field.name != "ingested_at":
            value = F.col(field.name)
            exprs.append((nan_to_null(value) if isinstance(field.dataType, T.DoubleType) else value).alias(field.name))
    return silver_rows.select(*exprs)


def conform(
    silver_rows: DataFrame,
    dataset: SilverDataset | str,
    run_ts: dt.datetime,
    transforms: Sequence[str] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Silver rows of one dataset -> warehouse rows.

    Applies the named transforms in order, then keeps the listed columns in
    their order; both default to the dataset's own.
    """
    if isinstance(dataset, str):
        dataset = BY_NAME[dataset]
    rows = apply_transforms(
        with_lineage(silver_rows, dataset, run_ts), dataset.transforms if transforms is None else transforms
    )
    return rows.select(*(warehouse_schema(dataset).fieldNames() if columns is None else columns))
