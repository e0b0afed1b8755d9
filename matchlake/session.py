"""Session settings and shared working folders for the match jobs."""

from __future__ import annotations

import tempfile
import uuid
import warnings
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from threading import Lock
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

R = TypeVar("R")

# The most tasks that list the folders of a table; the setting belongs to the session, so one table is listed at a time.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING = Lock()

# For writes with a folder per match. On local disks Hadoop keeps a checksum file beside every file and starts a process
# for each new file and folder to set its permissions, which takes longer than writing small files. These options
# write the files alone, with the permissions that the system gives them. They do nothing on other stores.
MANY_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}

# Settings the jobs are designed for. Adaptive execution coalesces small
# shuffle partitions and splits skewed ones at run time; dynamic partition
# overwrite lets a rerun replace only the (ingest_date, match_id) partitions
# it writes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming deduplication keeps one key per event; RocksDB holds such state
    # on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "matchlake", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a store every executor can reach (HDFS, S3, ...).
    Only when nothing is configured, as in a local session, a scratch folder is
    created and registered so that lineage can still be cut.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="matchlake-checkpoints-")
        warnings.warn(f"spark.checkpoint.dir is unset; using local scratch folder {root}")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/matchlake/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that later steps start from files.

    A table used several times is then made once, and a lost executor costs only its own tasks.
    """
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_folders(spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet", **options: str) -> DataFrame:
    """A table with a folder per match, listed by a few tasks.

    Spark would start a task for each folder, which takes longer than reading the files in them.
    """
    with _LISTING:
        before = spark.conf.get(LISTING_TASKS)
        spark.conf.set(LISTING_TASKS, min(int(before), 2 * spark.sparkContext.defaultParallelism))
        try:
            return spark.read.schema(schema).options(**options).format(fmt).load(path)
        finally:
            spark.conf.set(LISTING_TASKS, before)


def spread_for_files(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal keys in one task, for a write with a folder per key.

    Opening many small files takes longer than filling them. The fixed number of
    partitions keeps adaptive execution, which sees only bytes, from leaving them all to one task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def run_concurrently(actions: Sequence[Callable[[], R]], max_workers: int | None = None) -> list[R]:
    """Submit independent Spark actions from driver threads so their jobs share the cluster.

    The actions must write to different folders. Results come back in order;
    the first failure is raised after all actions have finished.
    """
    if not actions:
        return []
    with ThreadPoolExecutor(max_workers=max_workers or len(actions)) as pool:
        futures = [pool.submit(action) for action in actions]
        return [f.result() for f in futures]
