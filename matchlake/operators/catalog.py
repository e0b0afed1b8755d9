"""Game catalog: latest records, platform counts, requested fields and JSON-text output."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATALOG_COLUMNS = ["id", "name", "summary", "updated_at", "platforms", "game_engines"]


def catalog_latest(catalog: DataFrame) -> DataFrame:
    """One record per id: greatest updated_at (NULL lowest), then greatest summary, then name.

    ``max_by`` keeps one candidate per id in each task before the shuffle, so
    identical repeated rows and older versions never travel.
    """
    others = [c for c in CATALOG_COLUMNS if c != "id"]
    return (
        catalog.groupBy("id")
        .agg(F.max_by(F.struct(*others), F.struct("updated_at", "summary", "name")).alias("r"))
        .select("id", *[F.col(f"r.{c}").alias(c) for c in others])
    )


def catalog_platform_counts(latest: DataFrame) -> DataFrame:
    """Games listing each platform, over the latest records; smallest name seen per platform."""
    listed = latest.select("id", F.explode("platforms").alias("p")).where(F.col("p.id").isNotNull())
    return listed.groupBy(F.col("p.id").alias("platform_id")).agg(
        F.min("p.name").alias("platform_name"),
        F.count_distinct("id").alias("games"),
    )


def select_game_fields(catalog: DataFrame, limit: int = 100) -> DataFrame:
    """The fields the catalog job requests, names only for platforms and engines, first rows by id.

    The ordering plus limit plans as a take-ordered (a bounded top-k per task),
    not a full sort.
    """
    ordered = catalog.orderBy(
        F.col("id").asc_nulls_last(),
        F.col("updated_at").desc_nulls_last(),
        F.col("name").asc_nulls_last(),
        F.col("summary").asc_nulls_last(),
    ).limit(limit)
    return ordered.select(
        "id",
        "name",
        "summary",
        "updated_at",
        F.transform("platforms", lambda x: x["name"]).alias("platform_names"),
        F.transform("game_engines", lambda x: x["name"]).alias("engine_names"),
    )


def serialize_nested(catalog: DataFrame) -> DataFrame:
    """Replace the platform and engine arrays, when present, by trailing JSON text columns."""
    out = catalog
    for name in ("platforms", "game_engines"):
        if name in out.columns:
            out = out.withColumn(f"{name}_json", F.to_json(F.col(name), {"ignoreNullFields": "false"})).drop(name)
    return out


def catalog_history(catalog: DataFrame) -> DataFrame:
    """Every version of each game record, with the period in which it was valid and what changed.

    Adds version (from 1, by updated_at with NULL first), valid_from, valid_to
    (NULL for the latest) and changed, the names of the fields that differ from
    the version before. Rows equal in id and updated_at are one version.
    """
    versions = Window.partitionBy("id").orderBy(F.col("updated_at").asc_nulls_first())
    number = F.row_number().over(versions)
    fields = ["name", "summary", "platforms", "game_engines"]
    differs = [F.when((number > 1) & ~F.col(f).eqNullSafe(F.lag(f).over(versions)), F.lit(f)) for f in fields]
    return catalog.dropDuplicates(["id", "updated_at"]).select(
        "id",
        number.alias("version"),
        *fields,
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(versions).alias("valid_to"),
        F.array_compact(F.array(*differs)).alias("changed"),
    )
