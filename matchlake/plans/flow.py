"""The whole flow for the sampled matches: manifests, silver datasets and warehouse tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.datasets import SILVER_DATASETS
from matchlake.operators import matches as m
from matchlake.operators.warehouse import warehouse_schema
from matchlake.plans.bronze import run_bronze
from matchlake.plans.silver import run_silver
from matchlake.plans.warehouse import run_warehouse, table_path
from matchlake.session import checkpoint_root, new_workspace
from matchlake.sinks.warehouse import read_table
from matchlake.sources.documents import current_match_documents


def run_match_flow(
    spark: SparkSession,
    sample_docs: DataFrame,
    match_docs: DataFrame,
    initial_stage: DataFrame,
    raw_telemetry: DataFrame,
    root: str,
    run_ts: dt.datetime,
) -> DataFrame:
    """Take every sampled match from its manifest to the warehouse; report how far each got.

    Manifests are staged and rejected ones set aside (``bronze/``), then only
    matches with a valid manifest go on to ``silver/`` and ``warehouse/``.
    Returns match_id, outcome (``not_fetched``, ``rejected``, ``no_telemetry``
    or ``loaded``), reject_reason, events and rows_loaded. A second run over the
    same root adds no warehouse rows.
    """
    root = root.rstrip("/")
    checkpoint_root(spark)
    run_bronze(spark, sample_docs, match_docs, initial_stage, f"{root}/bronze", run_ts)
    fetched = current_match_documents(match_docs).select(
        F.col("requested_id").alias("match_id"),
        F.lit(True).alias("fetched"),
        m.reject_reason_of(F.col("doc.data.id"), m.telemetry_url_column(F.col("doc"))).alias("reject_reason"),
    )
    # A few short columns per sampled match, read by every later step.
    sampled = m.sampled_matches(sample_docs).select("match_id").distinct().join(fetched, "match_id", "left").checkpoint()

    accepted = sampled.where("fetched AND reject_reason IS NULL").select("match_id")
    totals_path = new_workspace(spark, "match-events")
    run_silver(spark, raw_telemetry, f"{root}/silver", run_ts, accepted, totals_path)
    run_warehouse(spark, f"{root}/silver", f"{root}/warehouse", run_ts)

    tables = [read_table(spark, table_path(f"{root}/warehouse", d.name), warehouse_schema(d)) for d in SILVER_DATASETS]
    rows = reduce(DataFrame.unionByName, [t.select("match_id") for t in tables])
    loaded = rows.groupBy("match_id").agg(F.count("*").alias("rows_loaded"))
    totals = spark.read.schema("match_id string, events bigint").parquet(totals_path)
    outcome = (
        F.when(F.col("fetched").isNull(), "not_fetched")
        .when(F.col("reject_reason").isNotNull(), "rejected")
        .when(F.col("events").isNull(), "no_telemetry")
        .otherwise("loaded")
    )
    return (
        sampled.join(totals, "match_id", "left")
        .join(loaded, "match_id", "left")
        .select(
            "match_id",
            outcome.alias("outcome"),
            "reject_reason",
            F.coalesce("events", F.lit(0)).alias("events"),
            F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded"),
        )
    )
