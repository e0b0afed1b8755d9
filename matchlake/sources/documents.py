"""Sample and match API responses decoded with explicit schemas.

Bodies are parsed on the executors where they land (a map-side projection),
so only the typed fields needed downstream ever cross a shuffle. The
"current" document of a match is its latest successful fetch; it is chosen
with an aggregation (``max_by``), which combines partially on each input
split before the shuffle instead of sorting every fetch of a match together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlake import schemas
from matchlake.functions.columns import rows_where
from matchlake.sources.telemetry import is_json_object


def _parse(body: Column, schema) -> Column:
    return F.from_json(
        body,
        schemas.with_corrupt_column(schema),
        schemas.STRICT_JSON,
    )


def decode(df: DataFrame, schema) -> DataFrame:
    """Adds ``doc`` (the parsed body) and ``is_object`` (the body is a JSON object)."""
    return df.withColumn("doc", _parse(F.col("body"), schema)).withColumn(
        "is_object", is_json_object(F.col("body"), F.col("doc"))
    )


def problem_column() -> Column:
    """Why a response is not usable, by the first failing rule; NULL when usable."""
    return (
        F.when(F.col("status") != F.lit(200), F.lit("status"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .when(~F.col("is_object"), F.lit("unparseable"))
        .when(F.col("doc.data").isNull(), F.lit("no_data"))
    )


def parse_documents(sample_docs: DataFrame, match_docs: DataFrame) -> DataFrame:
    """One row per sample and match response: kind, id, status, problem and ``data.id``."""

    def report(df: DataFrame, kind: str, id_col: str, schema) -> DataFrame:
        d = decode(df.select(id_col, "status", "body"), schema)
        return d.select(
            F.lit(kind).alias("kind"),
            F.col(id_col).alias("doc_id"),
            "status",
            problem_column().alias("problem"),
            F.when(F.col("is_object"), F.col("doc.data.id")).alias("data_id"),
        )

    return report(sample_docs, "sample", "sample_id", schemas.SAMPLE_DOC_SCHEMA).unionByName(
        report(match_docs, "match", "request_id", schemas.MATCH_DOC_SCHEMA)
    )


def usable_samples(sample_docs: DataFrame) -> DataFrame:
    """Sample responses with status 200 whose body is a JSON object."""
    d = decode(sample_docs.where(F.col("status") == 200), schemas.SAMPLE_DOC_SCHEMA)
    return rows_where(d, F.col("is_object"), ["sample_id", "shard", "fetched_at", "doc"])


def usable_matches(match_docs: DataFrame, schema: T.StructType = schemas.MATCH_DOC_SCHEMA) -> DataFrame:
    """Match responses with status 200 whose body is a JSON object holding a data object."""
    d = decode(match_docs.where(F.col("status") == 200), schema)
    return rows_where(
        d,
        F.col("is_object") & F.col("doc.data").isNotNull(),
        ["request_id", "match_id", "shard", "fetched_at", "doc"],
    )


def current_match_documents(match_docs: DataFrame, schema: T.StructType = schemas.MATCH_DOC_SCHEMA) -> DataFrame:
    """The latest usable fetch per requested match id (ties: larger request_id).

    Columns: ``requested_id``, ``request_id``, ``shard``, ``fetched_at``, ``doc``.
    ``schema`` names the fields of ``doc`` to read, ``data`` among them.
    """
    usable = usable_matches(match_docs, schema)
    order = F.struct("fetched_at", "request_id")
    best = usable.groupBy("match_id").agg(
        F.max_by(F.struct("request_id", "shard", "fetched_at", "doc"), order).alias("best")
    )
    return best.select(
        F.col("match_id").alias("requested_id"),
        "best.request_id",
        "best.shard",
        "best.fetched_at",
        "best.doc",
    )


def parse_catalog_bodies(responses: DataFrame) -> DataFrame:
    """Catalog responses (a JSON array of game records per ``body``) -> one row per record.

    Uses the explicit catalog schema; ids stay numeric and the platform and
    engine arrays stay arrays of structs. Bodies that are not JSON arrays give
    no rows.
    """
    records = F.from_json(F.col("body"), T.ArrayType(schemas.GAME_CATALOG_SCHEMA))
    return responses.select(F.inline_outer(records)).where(F.col("id").isNotNull())
