"""Readers for the landed input tables.

Each table is one Parquet dataset named after it inside a folder. The readers
declare the schema instead of inferring it, so a missing column is an error at
plan time rather than a silently different result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlake import schemas

TABLE_SCHEMAS = {
    "telemetry": schemas.TELEMETRY_SCHEMA,
    "match_docs": schemas.MATCH_DOCS_SCHEMA,
    "sample_docs": schemas.SAMPLE_DOCS_SCHEMA,
    "manifest_stage": schemas.STAGED_MANIFEST_SCHEMA,
    "write_ledger": schemas.WRITE_LEDGER_SCHEMA,
    "game_catalog": schemas.GAME_CATALOG_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "telemetry")


def read_match_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "match_docs")


def read_sample_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sample_docs")


def read_manifest_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "manifest_stage")


def read_write_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "write_ledger")


def read_game_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "game_catalog")
