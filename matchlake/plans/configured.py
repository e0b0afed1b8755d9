"""Warehouse loads of several datasets as an outside configuration says, all or none.

The configuration is a JSON file::

    {"datasets": {"log_item_pickup": {"transforms": ["normalize_zone"], "columns": ["match_id", "zone"]}}}

Each load writes files of its own under ``{root}/{dataset}/load=...``. They count
once the load's line stands in ``{root}/_loads``, which is added after the last
table is written, so a load that fails leaves no new rows in any table.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.datasets import BY_NAME, SILVER_DATASETS
from matchlake.operators.warehouse import conform, warehouse_schema
from matchlake.plans.warehouse import check_sources
from matchlake.session import run_concurrently
from matchlake.sinks import silver as store


def default_configuration() -> dict:
    """All silver datasets with every column of their warehouse tables."""
    datasets = {}
    for dataset in SILVER_DATASETS:
        entry = {"columns": warehouse_schema(dataset).fieldNames()}
        datasets[dataset.name] = entry | ({"transforms": ["normalize_zone"]} if dataset.zone_columns else {})
    return {"datasets": datasets}


def read_configuration(spark: SparkSession, path: str) -> dict[str, dict]:
    """The configured datasets, from a JSON file that Spark can read; unknown dataset names are an error."""
    datasets = json.loads(spark.read.text(path, wholetext=True).first().value)["datasets"]
    unknown = sorted(set(datasets) - set(BY_NAME))
    if unknown:
        raise KeyError(f"unknown dataset: {', '.join(unknown)}")
    return datasets


def loaded_rows(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """A table's rows from all loads that were completed."""
    try:
        loads = [r.value for r in spark.read.text(f"{root.rstrip('/')}/_loads").collect()]
    except AnalysisException:
        loads = []
    return spark.read.option("mergeSchema", True).parquet(f"{root.rstrip('/')}/{dataset}").where(F.col("load").isin(loads)).drop("load")


def load_from_configuration(spark: SparkSession, silver_root: str, root: str, configuration: str, run_ts: dt.datetime) -> DataFrame:
    """Load every configured dataset from silver; returns how far each column of the tables is filled.

    Sources, transforms and columns are checked for all datasets before anything
    is written. Columns returned: dataset, position (from 1), column_name, rows
    and filled, over the whole table.
    """
    datasets = read_configuration(spark, configuration)
    check_sources(spark, silver_root)
    writes = store.latest_writes(store.read_ledger(spark, silver_root))
    tables = {}
    for name, entry in datasets.items():
        silver = store.scan_silver(spark, silver_root, name, writes=writes).drop("ingest_date")
        tables[name] = conform(silver, name, run_ts, entry.get("transforms", []), entry["columns"])

    load, root = f"load-{uuid.uuid4().hex}", root.rstrip("/")
    run_concurrently([lambda n=n, rows=rows: rows.write.parquet(f"{root}/{n}/load={load}") for n, rows in tables.items()])
    spark.createDataFrame([(load,)], "value string").coalesce(1).write.mode("append").text(f"{root}/_loads")

    def filled(name: str) -> DataFrame:
        columns = datasets[name]["columns"]
        counts = loaded_rows(spark, root, name).agg(F.count("*").alias("rows"), F.array(*[F.count(c) for c in columns]).alias("filled"))
        named = counts.select("rows", F.posexplode(F.arrays_zip(F.lit(columns).alias("column_name"), "filled")).alias("at", "c"))
        return named.select(F.lit(name).alias("dataset"), (F.col("at") + 1).alias("position"), "c.column_name", "rows", "c.filled")

    return reduce(DataFrame.unionByName, [filled(name) for name in datasets])
