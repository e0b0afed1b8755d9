"""Run totals across sources, as one (metric, value) row each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.events import telemetry_totals
from matchlake.operators.matches import sample_match_ids


def _metric(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count("*").alias("value")).select(F.lit(name).alias("metric"), "value")


def row_count_audit(sample_docs: DataFrame, raw_telemetry: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match references sampled, events, unparseable rows, games and rows per silver dataset.

    Each source is counted by its own global aggregation and the one-row
    results are stacked with a union, so no source waits on another.
    """
    totals = telemetry_totals(raw_telemetry)
    long_totals = totals.unpivot([], totals.columns, "metric", "value").select(
        "metric", F.col("value").cast("bigint").alias("value")
    )
    return (
        _metric(sample_match_ids(sample_docs), "sampled_match_refs")
        .unionByName(long_totals)
        .unionByName(_metric(catalog, "games"))
    )
