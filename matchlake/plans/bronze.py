"""Bronze run: sampled, fetched match documents to validated, written and staged manifests."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake import schemas
from matchlake.functions.columns import ingest_date_of
from matchlake.operators import matches as m
from matchlake.sinks.manifests import upsert_manifests, write_manifests
from matchlake.sinks.snapshots import SnapshotTable
from matchlake.sources.documents import current_match_documents


def staged_table(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{root.rstrip('/')}/manifest_stage", schemas.STAGED_MANIFEST_SCHEMA)


def run_bronze(
    spark: SparkSession,
    sample_docs: DataFrame,
    match_docs: DataFrame,
    initial_stage: DataFrame,
    root: str,
    run_ts: dt.datetime,
    *,
    strict: bool = False,
) -> DataFrame:
    """Build, validate, write and stage one manifest per sampled match with a current document.

    Under ``root``: ``manifests/`` (JSON per ingest date and match),
    ``rejected/`` (quarantined manifests with their reason), ``manifest_stage/``
    (the staged table, created from ``initial_stage`` when absent, then
    upserted) and ``report/`` (sampled, fetched, rejected and upserted counts).
    Returns the staged table after the upsert.
    """
    ingest_date = ingest_date_of(run_ts)
    sampled = (
        m.sample_match_ids(sample_docs)
        .where(F.col("match_id").isNotNull())
        .select("match_id")
        .distinct()
    )
    current = current_match_documents(match_docs).join(
        sampled, F.col("requested_id") == sampled["match_id"], "left_semi"
    )
    # Narrow manifest rows (five short columns per match) are kept so that the
    # four outputs below do not parse the response bodies four times.
    validated = m.validate_manifests(m.build_manifests(current), strict=strict).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    rejected = m.rejected_manifests(validated).withColumn("ingest_date", F.lit(ingest_date))
    rejected.write.mode("append").parquet(f"{root.rstrip('/')}/rejected")
    valid = m.valid_manifests(validated)
    write_manifests(valid, f"{root.rstrip('/')}/manifests", run_ts)
    staged_rows = m.stage_manifests(valid, run_ts)

    table = staged_table(spark, root)
    table.create_if_absent(initial_stage)
    before = table.read()
    table.commit(upsert_manifests(before, staged_rows, run_ts))

    def metric(df: DataFrame, name: str, value) -> DataFrame:
        return df.agg(value.alias("value")).select(
            F.lit(ingest_date).alias("ingest_date"), F.lit(name).alias("metric"), "value"
        )

    report = (
        metric(sampled, "sampled", F.count("*"))
        .unionByName(metric(validated, "fetched", F.count("*")))
        .unionByName(metric(rejected, "rejected", F.count("*")))
        .unionByName(metric(staged_rows, "upserted", F.count_distinct("match_id")))
    )
    report.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/report")
    validated.unpersist()
    return table.read()
