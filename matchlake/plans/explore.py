"""Exploration report for the first sampled matches.

For the first n match references of every sample, one long table gathers
the match header, participants, rosters, assets, the most frequent event
types, the first kills and the structure sketch of the documents, each row
tagged with its section and carrying its detail as JSON text. The chosen
documents and events are parsed once and stored for all sections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators import combat, events, matches, profile
from matchlake.operators.silver import KILL_PATHS
from matchlake.session import stored
from matchlake.sources.documents import current_match_documents
from matchlake.sources.telemetry import events as parse_events


def _section(df: DataFrame, name: str, item: str) -> DataFrame:
    detail = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    return df.select(
        F.lit(name).alias("section"),
        F.col("match_id"),
        F.col(item).cast("string").alias("item"),
        detail.alias("detail"),
    )


def explore_matches(sample_docs: DataFrame, match_docs: DataFrame, raw_telemetry: DataFrame, n: int = 2) -> DataFrame:
    """Report rows (section, match_id, item, detail) for the first n matches of every sample."""
    chosen = matches.first_matches(sample_docs, n).select("match_id").where(F.col("match_id").isNotNull()).distinct()
    chosen = stored(chosen, "chosen-matches")
    docs = match_docs.join(chosen, "match_id", "left_semi")
    current = stored(current_match_documents(docs), "chosen-documents")
    telemetry = stored(parse_events(raw_telemetry.join(chosen, "match_id", "left_semi"), KILL_PATHS), "chosen-events")
    header = current.select(
        F.col("doc.data.id").alias("match_id"),
        F.col("doc.data.type").alias("type"),
        F.col("doc.data.attributes.*"),
    )
    structure = profile.json_structure(docs).withColumn("match_id", F.lit(None).cast("string"))
    return (
        _section(header, "match", "match_id")
        .unionByName(_section(matches.match_participants(current), "participant", "id"))
        .unionByName(_section(matches.match_rosters(current), "roster", "id"))
        .unionByName(_section(matches.match_assets(current), "asset", "id"))
        .unionByName(_section(events.top_types_of(telemetry), "top_event_type", "event_type"))
        .unionByName(_section(combat.first_kills_of(telemetry), "kill", "rank"))
        .unionByName(_section(structure, "structure", "path"))
    )
