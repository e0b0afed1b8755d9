"""Warehouse tables: typed Parquet tables loaded by append, with lineage columns.

``ensure_table`` creates a table with its declared column types only when it
does not exist yet (a write in ``ignore`` mode), and ``append_rows`` appends
conformed rows; with ``skip_loaded`` it leaves out matches the table already
holds, so a repeated load adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table with the declared schema unless one already exists at ``path``."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def append_rows(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    schema: T.StructType,
    *,
    skip_loaded: bool = False,
) -> int:
    """Append rows in the table's column order; returns the number of rows appended.

    A plain append by default, so a repeated load adds its rows again. With
    ``skip_loaded`` the rows of matches already present are left out
    (an anti-join on match_id against the table's current content). The
    count is observed during the write itself, not by a second pass.
    """
    ensure_table(spark, path, schema)
    out = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if skip_loaded:
        loaded = read_table(spark, path, schema).select("match_id").distinct()
        out = out.join(loaded, "match_id", "left_anti").select(*schema.fieldNames())
    observed = Observation()
    out.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
    return int(observed.get.get("rows", 0))


def jdbc_column_types(schema: T.StructType) -> str:
    """Declared column types for a JDBC table created by Spark (``createTableColumnTypes``)."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def append_rows_jdbc(
    spark: SparkSession,
    rows: DataFrame,
    url: str,
    table: str,
    schema: T.StructType,
    properties: dict[str, str],
    *,
    skip_loaded: bool = False,
    batch_size: int = 10_000,
) -> None:
    """Append conformed rows to a database table through Spark's JDBC writer.

    The table is created with the declared column types when absent. With
    ``skip_loaded`` (for a table that exists) only matches the table does not
    hold yet are written; the loaded ids are read as one distinct-id query.
    """
    out = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if skip_loaded:
        loaded = spark.read.jdbc(url, f"(SELECT DISTINCT match_id FROM {table}) loaded", properties=properties)
        out = out.join(loaded, "match_id", "left_anti").select(*schema.fieldNames())
    (
        out.write.mode("append")
        .option("batchsize", batch_size)
        .option("createTableColumnTypes", jdbc_column_types(schema))
        .jdbc(url, table, properties=properties)
    )
