"""Mixing sources to target weights along a curriculum.

Each source has a share of all training words and a weight schedule over the
training run: its weight changes linearly from ``1 - ramp`` at the start to
``1 + ramp`` at the end. The integral of the schedule is the source's
cumulative demand; a document takes the place in the run at which that demand
reaches it, and documents are range-sorted by this place.

Documents of a source are read in a shuffled order that depends only on their
id and text, over again when the target exceeds the source. The last document
is taken in part, so the words taken equal the target to within one word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.llm.storage import group_offsets, read_table, stored, stored_in_order, word_count

# The most times a source may be read.
MAX_REPEATS = 3
# Sources in name order get these weights and ramps in turn: early, steady and late sources.
WEIGHTS = (1, 2, 3)
RAMPS = (-0.5, 0.0, 0.5)


def source_targets(sizes: DataFrame, weights=WEIGHTS, ramps=RAMPS) -> DataFrame:
    """Target words per source from (source, source_size); adds weight, ramp and target.

    All sizes together are shared by weight. A source whose share exceeds
    ``MAX_REPEATS`` times its size stops there and the rest is shared anew.
    Sources are taken by their limit per weight: one stops exactly if the level
    left by those before it is above its own limit. The table has one row per
    source, so its windows are small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    ranked = sizes.withColumns(
        {
            "weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")),
            "ramp": F.element_at(F.array(*[F.lit(float(r)) for r in ramps]), turn.cast("int")),
            "_most": F.col("source_size").cast("double") * MAX_REPEATS,
        }
    )
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("_most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levelled = ranked.withColumn("_level", left / weight_left).withColumn("_rank", F.row_number().over(by_limit))
    stops = F.col("_level") * F.col("weight") > F.col("_most")
    level = F.min_by(F.when(~stops, F.col("_level")), F.when(~stops, F.col("_rank"))).over(everything)
    return levelled.select(
        "source",
        "source_size",
        "weight",
        "ramp",
        F.when(stops, F.col("_most")).otherwise(level * F.col("weight")).alias("target"),
    )


def run_position(share: Column, ramp: Column) -> Column:
    """Where in the run (0 to 1) a source's cumulative demand reaches ``share`` of its target.

    The inverse of ``(1 - ramp) t + ramp t^2``, the integral of the linear schedule.
    """
    start = F.lit(1.0) - ramp
    return F.lit(2.0) * share / (start + F.sqrt(start * start + F.lit(4.0) * ramp * share))


def plan_mix(sized: DataFrame, key: str, weights=WEIGHTS, ramps=RAMPS) -> DataFrame:
    """Place documents (source, size and any other columns) in their source's stream.

    ``key`` names a column that shuffles the documents of a source. Adds
    source_size, target, ramp and offset (words of the source before the
    document). Documents of size 0 (null and empty texts) are listed too;
    repeated rows are each placed, and null sources form one source.
    """
    ordered = stored_in_order(sized, "source", [key], "mix")
    totals = ordered.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(totals, weights, ramps), "mix-targets")
    offsets = group_offsets(ordered, "source", F.sum("size"))
    so_far = Window.partitionBy("source", "_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    here = F.col("source").eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_in"))
    placed = (
        ordered.withColumn("_sum", F.coalesce(F.sum("size").over(so_far), F.lit(0)))
        .join(offsets, here)
        .withColumn("offset", F.col("_before") + F.col("_sum"))
        .drop("_group", "_in", "_first", "_before", "_sum", "_part", "_pos")
    )
    return placed.join(targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of"))).drop("_of")


def _taken(repeat: Column) -> Column:
    """Words taken of a document in one reading of its source."""
    left = F.round(F.col("target")).cast("bigint") - F.col("source_size") * repeat - F.col("offset")
    return F.greatest(F.least(left, F.col("size")), F.lit(0)).cast("bigint")


# Readings in this order are the training run.
RUN_ORDER = ["_at", "_key", "_repeat"]


def curriculum(planned: DataFrame) -> DataFrame:
    """Every reading of the documents of ``plan_mix``, shuffled by ``_key``, with its place in the run.

    Adds ``_repeat`` (0 for the first reading), ``_words`` (taken in it) and
    ``_at`` (0 to 1). What takes no words is in no demand and has no reading.
    """
    readings = (
        planned.withColumn("_repeat", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1))))
        .withColumn("_words", _taken(F.col("_repeat")))
        .where("_words > 0")
    )
    middle = F.col("source_size") * F.col("_repeat") + F.col("offset") + F.col("_words") / 2
    return readings.withColumn("_at", run_position(F.least(middle / F.col("target"), F.lit(1.0)), F.col("ramp")))


def mix_documents(docs: DataFrame, weights=WEIGHTS, ramps=RAMPS) -> DataFrame:
    """The training mix itself: every taken copy of every document, sorted by its place in the run.

    Returns the columns of ``docs``, with ``n_chars`` brought up to date if it
    exists. A copy taken in part keeps its first words. Documents without words
    are in no demand and are left out; null sources form one source. Columns
    named like the planning columns are carried untouched.
    """
    carried = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    narrow = docs.select("source", carried, word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("_key"))
    copies = curriculum(plan_mix(narrow, "_key", weights, ramps))
    words = F.regexp_extract_all(F.col("doc.text"), F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    first_words = F.array_join(F.slice(words, F.lit(1), F.col("_words").cast("int")), "")
    text = F.when(F.col("_words") < F.col("size"), first_words).otherwise(F.col("doc.text"))
    out = {c: F.col(f"doc.`{c}`") for c in docs.columns} | {"text": text}
    if "n_chars" in out:
        out["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return copies.repartitionByRange(*RUN_ORDER).sortWithinPartitions(*RUN_ORDER).select(*[c.alias(n) for n, c in out.items()])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the training run reads every document, and how many words it takes of it.

    The readings of all documents are sorted into the run. ``readings`` lists
    those of a document: run_position (0 to 1), start (words of the run before
    it) and words. ``taken`` adds up their words. Rows are sorted by their first
    reading's ``run_position``; documents that are never read come last.
    """
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("_key"), F.monotonically_increasing_id().alias("_row")
    )
    planned = plan_mix(docs, "_key")
    readings = curriculum(planned).select("_row", *RUN_ORDER, "_words", F.lit(0).alias("_run"))
    run = stored_in_order(readings, "_run", RUN_ORDER, "mix-run")
    earlier = group_offsets(run, "_run", F.sum("_words")).select(F.col("_in").alias("_part"), "_before")
    here = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_before") + F.coalesce("_here", F.lit(0))
    reading = F.struct(F.col("_at").alias("run_position"), start.alias("start"), F.col("_words").alias("words"))
    read = run.withColumn("_here", F.sum("_words").over(here)).join(earlier, "_part").groupBy("_row").agg(
        F.sum("_words").alias("taken"), F.sort_array(F.collect_list(reading)).alias("readings")
    )
    listed = planned.join(read, "_row", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"),
        F.get("readings", F.lit(0))["run_position"].alias("run_position"),
        "source",
        "readings",
    )
    order = [F.col("run_position").asc_nulls_last(), F.col("doc_id")]
    return listed.repartitionByRange(*order).sortWithinPartitions(*order)
