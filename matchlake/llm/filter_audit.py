"""How five text filters interact: what each removes in every order they could run in.

A document is known by its mask, the set of filters that it fails. In any order
it is removed by the first filter of its mask. The 120 orders are ranked
lexicographically, so all orders that begin alike are neighbours, and the ranks
at which a mask is removed at a given step are a few intervals. Counts are
added where an interval begins and subtracted where it ends, and one running
sum over the ranks gives the removals of all orders at once.

Documents are counted by source and mask first; the rest works on these counts.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.llm.storage import read_table, stored

FILTERS = "ABCDE"
ORDERS = ["".join(p) for p in permutations(FILTERS)]
COUNTED = ("removed", "good_lost", "toxic_lost")


def rank(prefix: str) -> int:
    """Rank of the first order that begins with ``prefix``, from its Lehmer code."""
    left, total = FILTERS, 0
    for letter in prefix:
        total += left.index(letter) * factorial(len(left) - 1)
        left = left.replace(letter, "")
    return total


def removal_intervals() -> list[tuple[int, int, int, int]]:
    """(mask, step, first rank, end rank) of every stretch of orders in which a mask goes at a step."""
    out = []
    for mask in range(1, 2 ** len(FILTERS)):
        failed = [f for i, f in enumerate(FILTERS) if mask >> i & 1]
        passed = [f for f in FILTERS if f not in failed]
        for step in range(1, len(passed) + 2):
            for before in permutations(passed, step - 1):
                for letter in failed:
                    first = rank("".join(before) + letter)
                    out.append((mask, step, first, first + factorial(len(FILTERS) - step)))
    return out


def with_text_failures(docs: DataFrame) -> DataFrame:
    """Adds ``mask`` with bits 0 to 3: too short, repetitive, shouting, symbols. Expects texts that aren't null."""
    inner = F.btrim("text", F.lit(" \t\n\v\f\r"))
    # A column of its own, so that each text is split once.
    split = docs.withColumn("_words", F.split(inner, r"[\x20\x09-\x0D]+"))
    blank = F.element_at("_words", 1) == ""
    short = (F.size("_words") < 50) | blank
    repetitive = F.size(F.array_distinct("_words")).cast("long") * 100 < F.size("_words").cast("long") * 65
    shouting = F.regexp_count("text", F.lit("[A-Z]")).cast("long") * 100 > F.length("text").cast("long") * 5
    symbols = F.col("text").rlike(r"[#$%&*|]")
    bits = [F.when(bad, 1 << i).otherwise(0) for i, bad in enumerate([short, repetitive, shouting, symbols])]
    return split.withColumn("mask", reduce(lambda a, b: a + b, bits)).drop("_words")


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and mask: part, mask, removed, good_lost, toxic_lost (as if all of them were removed).

    A text met at a smaller doc_id sets the last bit. Equal texts are told by
    their SHA-256 and counted by part and label before they meet, so thousands
    of copies are a few rows.
    """
    marks = labels.groupBy(F.col("doc_id").alias("_id")).agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).alias("good"), F.coalesce(F.max("toxic") == 1, F.lit(False)).alias("toxic")
    )
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_text_failures(texts).withColumn("digest", F.unhex(F.sha2("text", 256))).drop("text")
    known = ["part", "mask", "digest", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")]
    per_id = rows.join(marks, F.col("doc_id") == F.col("_id"), "left").groupBy("doc_id", *known).count()
    copies = per_id.groupBy("digest", "part", "mask", "good", "toxic").agg(
        F.sum("count").alias("n"), F.min(F.struct("doc_id", "count")).alias("first")
    )
    # In a struct a null doc_id comes first.
    smallest = F.min(F.struct("first.doc_id")).over(Window.partitionBy("digest"))
    firsts = F.when(F.col("first.doc_id").eqNullSafe(F.col("smallest.doc_id")), F.col("first.count")).otherwise(0)
    split = copies.withColumn("smallest", smallest).select(
        "part",
        "good",
        "toxic",
        F.inline(F.array(F.struct("mask", firsts.alias("n")), F.struct((F.col("mask") + 16).alias("mask"), (F.col("n") - firsts).alias("n")))),
    )
    return split.groupBy("part", "mask").agg(
        F.sum("n").alias("removed"),
        F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good_lost"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic_lost"),
    )


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (source), filter order and step with what that filter does there.

    Columns: part, filter_order, step, and the part's documents kept (after the
    step), removed (by it), redundant (fail the filter but went earlier),
    unique_fails (fail this filter only), good_lost and toxic_lost (removed here
    with such a label) and shapley (the filter's removals summed over all 120
    orders).

    Null texts count as empty ones, null sources as the part ``""``. An empty
    text fails only the first filter, and the last if an earlier one exists.
    Documents with one id are no copies of each other, and a null id comes before
    all others. Of repeated labels the greatest counts. Other columns are ignored.
    Without documents there are no rows.
    """
    counts = stored(mask_counts(docs.select("doc_id", "text", "source"), labels.select("doc_id", "quality", "toxic")), "filter-audit")
    spark = docs.sparkSession
    intervals = spark.createDataFrame(removal_intervals(), "mask int, step int, first int, end int")
    # A few hundred rows, whatever the data.
    met = counts.join(F.broadcast(intervals), "mask")
    ends = F.array(F.struct(F.col("first").alias("rank"), F.lit(1).alias("sign")), F.struct(F.col("end").alias("rank"), F.lit(-1).alias("sign")))
    changes = met.select("part", "step", *COUNTED, F.inline(ends)).select("part", "step", "rank", *[(F.col(c) * F.col("sign")).alias(c) for c in COUNTED])

    fails = [F.sum(F.when(F.col("mask").bitwiseAND(1 << i) > 0, F.col("removed")).otherwise(0)) for i in range(len(FILTERS))]
    alone = [F.sum(F.when(F.col("mask") == 1 << i, F.col("removed")).otherwise(0)) for i in range(len(FILTERS))]
    parts = counts.groupBy("part").agg(F.sum("removed").alias("total"), F.array(*fails).alias("fails"), F.array(*alone).alias("alone"))
    every = parts.select("part", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")).select(
        "part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(ORDERS) - 1))).alias("rank"), *[F.lit(0).cast("long").alias(c) for c in COUNTED]
    )
    summed = changes.unionByName(every).groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in COUNTED])
    along = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    totals = summed.select("part", "step", "rank", *[F.sum(c).over(along).alias(c) for c in COUNTED]).where(F.col("rank") < len(ORDERS))

    order = F.element_at(F.lit(ORDERS), F.col("rank") + 1)
    placed = totals.withColumn("filter_order", order).withColumn("letter", F.substring("filter_order", F.col("step"), F.lit(1)))
    so_far = Window.partitionBy("part", "rank").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("gone", F.sum("removed").over(so_far)).withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter")))
    at = F.instr(F.lit(FILTERS), F.col("letter"))
    return placed.join(parts, "part").select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.col("gone")).alias("kept"),
        "removed",
        (F.element_at("fails", at) - F.col("removed")).alias("redundant"),
        F.element_at("alone", at).alias("unique_fails"),
        "good_lost",
        "toxic_lost",
        "shapley",
    )


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five filters over all documents, by source."""
    return filter_interactions(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
