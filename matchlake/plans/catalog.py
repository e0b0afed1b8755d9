"""Catalog run: game records to Parquet with platform and engine arrays as JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from matchlake import schemas
from matchlake.operators.catalog import serialize_nested
from matchlake.sinks.snapshots import SnapshotTable

CATALOG_OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("updated_at", T.LongType()),
        T.StructField("platforms_json", T.StringType()),
        T.StructField("game_engines_json", T.StringType()),
    ]
)


def catalog_output(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(spark, root, CATALOG_OUTPUT_SCHEMA)


def run_catalog(spark: SparkSession, catalog: DataFrame, root: str) -> DataFrame | None:
    """Replace the catalog output with the serialized records; keep it when there are none.

    The output is a snapshot table: a run writes a new version and switches
    to it after the write commits. The emptiness probe reads at most one row.
    Returns the current output, or None when nothing was ever written.
    """
    output = catalog_output(spark, root)
    records = catalog.select(*schemas.GAME_CATALOG_SCHEMA.fieldNames())
    if not records.isEmpty():
        output.commit(serialize_nested(records))
    return output.read() if output.exists() else None
