"""Warehouse load: the eight silver datasets into typed tables with lineage."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.datasets import SILVER_DATASETS
from matchlake.operators.ledger import missing_sources
from matchlake.operators.warehouse import conform, warehouse_schema
from matchlake.sinks import silver as store
from matchlake.session import run_concurrently
from matchlake.sinks.warehouse import append_rows, ensure_table, read_table


class MissingSourcesError(RuntimeError):
    pass


def check_sources(spark: SparkSession, silver_root: str) -> None:
    """Refuse to load when any (match, dataset) silver source was never written.

    Only whether a missing pair exists reaches the driver (a one-row probe).
    """
    ledger = store.read_ledger(spark, silver_root)
    missing = missing_sources(ledger.select("match_id", "dataset", "ingest_date", "state", "updated_at"))
    if missing.limit(1).count() > 0:
        raise MissingSourcesError(f"silver sources missing under {silver_root}")


def table_path(warehouse_root: str, dataset: str) -> str:
    return f"{warehouse_root.rstrip('/')}/{dataset}"


def load_dataset(
    spark: SparkSession,
    silver_root: str,
    warehouse_root: str,
    dataset: str,
    run_ts: dt.datetime,
    *,
    skip_loaded: bool = True,
) -> int:
    """Conform one silver dataset and append it to its warehouse table; returns rows added.

    With ``skip_loaded`` the matches to load are decided first, from the
    ledger and the table's match ids, and only their silver partitions are
    read: a repeated load scans no silver data for matches already loaded.
    """
    d = next(x for x in SILVER_DATASETS if x.name == dataset)
    path = table_path(warehouse_root, dataset)
    schema = warehouse_schema(d)
    ensure_table(spark, path, schema)
    match_ids = None
    if skip_loaded:
        written = (
            store.latest_writes(store.read_ledger(spark, silver_root))
            .where((F.col("dataset") == dataset) & (F.col("row_count") > 0))
            .select("match_id")
            .distinct()
        )
        loaded = read_table(spark, path, schema).select("match_id").distinct()
        match_ids = written.join(loaded, "match_id", "left_anti")
    silver_rows = store.scan_silver(spark, silver_root, dataset, match_ids=match_ids).drop("ingest_date")
    return append_rows(spark, conform(silver_rows, d, run_ts), path, schema, skip_loaded=False)


def load_configured(
    spark: SparkSession,
    silver_rows: DataFrame,
    path: str,
    dataset: str,
    run_ts: dt.datetime,
    transforms: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Append silver rows to the table at ``path`` as a configuration says; returns the table.

    The configuration names transforms (see ``register_transform``), applied in
    order, and the columns to keep. An unknown name is an error before anything
    is written. The table is created with the rows' column types if absent.
    """
    rows = conform(silver_rows, dataset, run_ts, transforms, columns)
    append_rows(spark, rows, path, rows.schema)
    return read_table(spark, path, rows.schema)


def run_warehouse(spark: SparkSession, silver_root: str, warehouse_root: str, run_ts: dt.datetime) -> dict[str, int]:
    """Check every source, then load each dataset, skipping matches already loaded.

    The eight loads write to separate tables and run as concurrent jobs.
    Returns rows added per dataset.
    """
    check_sources(spark, silver_root)
    loaded = run_concurrently(
        [lambda d=d: load_dataset(spark, silver_root, warehouse_root, d.name, run_ts) for d in SILVER_DATASETS]
    )
    return {d.name: n for d, n in zip(SILVER_DATASETS, loaded)}


def load_report(spark: SparkSession, first: dict[str, int], second: dict[str, int]) -> DataFrame:
    """Rows added per dataset by a load and by a repeated load."""
    rows = [(name, first[name], second.get(name, 0)) for name in first]
    return spark.createDataFrame(rows, "dataset string, rows_loaded bigint, rows_reloaded bigint").select(
        "dataset", F.col("rows_loaded"), F.col("rows_reloaded")
    )
