"""Shared helpers: stored intermediate tables, ordered storage with exact positions, and word counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.session import new_workspace

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of a folder that holds ``<name>.parquet`` per table."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own tasks, and a table used twice is made once.
    """
    path = new_workspace(df.sparkSession, f"llm-{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hashed_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, those whose key has the smallest hash; the same rows on every run.

    A bound on the hash leaves about twice the rows needed, so tasks return
    their share of the sample and not ``limit`` rows each.
    """
    share = 2 * limit / max(df.count(), 1)
    if share < 1:
        df = df.where(F.xxhash64(key) < F.lit(int(share * 2.0**64) - 2**63))
    return df.orderBy(F.xxhash64(key), key).limit(limit)


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def stored_in_order(df: DataFrame, group: str, keys: list[str], purpose: str) -> DataFrame:
    """Store ``df`` sorted by ``group`` and ``keys`` over range partitions; adds ``_part`` and ``_pos``.

    ``_pos`` is the row's place within its partition. Equal keys are told apart
    by scan position, so many identical rows still spread over partitions.
    """
    order = [group, *keys, "_scan"]
    rows = (
        df.withColumn("_scan", F.monotonically_increasing_id())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .drop("_scan")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    )
    return stored(rows, purpose)


def group_offsets(ordered: DataFrame, group: str, total: Column) -> DataFrame:
    """Per (group, partition): the sum of ``total`` over the group's earlier partitions, and its first row.

    Rows are stored by group, so this table has about one row per partition
    plus one per group, whatever the number of input rows.
    """
    parts = ordered.groupBy(group, "_part").agg(total.alias("_total"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(
        F.col(group).alias("_group"),
        F.col("_part").alias("_in"),
        "_first",
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"),
    )
