"""Bronze manifests as JSON objects under ingest date and match, and the staged-manifest upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake import schemas
from matchlake.functions.columns import ingest_date_of, timestamp_literal
from matchlake.operators.matches import MANIFEST_COLUMNS, latest_update_per_match
from matchlake.sinks.silver import write_partitioned

def manifest_object_path(ingest_date, match_id):
    return F.concat(F.lit("bronze/"), ingest_date, F.lit("/matches/"), match_id, F.lit("/manifest.json"))


def write_manifests(valid: DataFrame, root: str, run_ts: dt.datetime) -> DataFrame:
    """Write each valid manifest once as a JSON object under (ingest_date, match_id).

    The object holds the five manifest keys with nulls kept. Only the written
    partitions are replaced. Returns the (match_id, ingest_date, path) of each
    written object.
    """
    ingest_date = ingest_date_of(run_ts)
    body = F.to_json(F.struct(*MANIFEST_COLUMNS), {"ignoreNullFields": "false"})
    one_each = (
        valid.withColumn("_json", body)
        .groupBy("match_id")
        .agg(F.max("_json").alias("value"))
        .select("value", F.lit(ingest_date).alias("ingest_date"), "match_id")
    )
    write_partitioned(one_each, root, fmt="text")
    return one_each.select(
        "match_id",
        "ingest_date",
        manifest_object_path(F.col("ingest_date"), F.col("match_id")).alias("path"),
    )


def scan_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Read written manifests with an explicit schema; partition keys stay text.

    A missing folder raises, rather than reading as an empty table.
    """
    schema = T.StructType(
        list(schemas.MANIFEST_SCHEMA.fields)
        + [T.StructField("ingest_date", T.StringType())]
    )
    return spark.read.schema(schema).json(root).select(*MANIFEST_COLUMNS, "ingest_date")


def upsert_manifests(target: DataFrame, updates: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Insert or update by match_id: an update replaces all columns, NULLs included.

    One update per key is kept (latest extracted_at, then greatest raw
    manifest text) and stamped with ``ingested_at = run_ts``; keys without an
    update keep their row unchanged.
    """
    cols = schemas.STAGED_MANIFEST_SCHEMA.fieldNames()
    chosen = latest_update_per_match(updates.select(*[c for c in cols if c != "ingested_at"])).withColumn(
        "ingested_at", timestamp_literal(run_ts)
    )
    kept = target.select(*cols).join(chosen.select("match_id"), "match_id", "left_anti")
    return kept.unionByName(chosen.select(*cols))
