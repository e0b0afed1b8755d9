"""Deletion of repeated line runs by distributed prefix doubling.

Every line starts a suffix of its document. Lines are named by their hash, and
in round ``k`` the name of the first ``2^k`` lines of a suffix is made from the
names of its two halves, as when a suffix array is sorted; only suffixes whose
beginning occurs elsewhere stay in play. Two such names, one from each end of
a run, tell runs of any length apart. Suffixes that share one are an interval of
the suffix order with that common prefix; its first place keeps the run, and all
others lose it.

It is enough to look at the shortest runs with ``min_words`` words from every
start and to every end: together they cover each line of every longer run that
repeats, so there are only as many rounds as the longest of them needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.llm.storage import read_table, stored, word_count

# Repeated runs of fewer words are left: short lines repeat by chance or are part of a layout.
MIN_WORDS = 20


def _shared(names: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key also stands at another place, with the first such place."""
    first = names.groupBy(*key).agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first != last")
    # Read from files, so that Spark can split the join of a very common name.
    first = stored(first.drop("last"), "line-firsts").withColumnsRenamed({k: f"_{k}" for k in key})
    same = [F.col(k) == F.col(f"_{k}") for k in key]
    return names.join(first, same).drop(*[f"_{k}" for k in key])


def _moved(place: Column, lines: Column) -> Column:
    """The place so many lines further down."""
    return F.struct(place["doc_id"].alias("doc_id"), place["text_hash"].alias("text_hash"), (place["line"] + lines).cast("int").alias("line"))


def _shortest_runs(repeated: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of repeated lines with enough words, from every start and to every end: place and length."""
    text = ["doc_id", "text_hash"]
    lines = repeated.select("place.*", "words")
    unbroken = F.col("line") - F.row_number().over(Window.partitionBy(*text).orderBy("line"))
    lines = lines.withColumn("stretch", unbroken)
    within = [*text, "stretch"]
    up_to = F.sum("words").over(Window.partitionBy(*within).orderBy("line"))
    last = F.row_number().over(Window.partitionBy(*within).orderBy(F.desc("line"))) == 1
    # Words before every line of a stretch, and before the line after it.
    before = F.struct("line", (F.col("up_to") - F.col("words")).alias("before"))
    after = F.when(F.col("last"), F.struct((F.col("line") + 1).alias("line"), F.col("up_to").alias("before")))
    bounds = lines.withColumns({"up_to": up_to, "last": last}).select(*within, F.inline(F.array_compact(F.array(before, after))))
    enough = (Window.unboundedPreceding, -min_words)
    end = F.min("line").over(Window.partitionBy(*within).orderBy(F.desc("before")).rangeBetween(*enough))
    start = F.max("line").over(Window.partitionBy(*within).orderBy("before").rangeBetween(*enough))
    runs = F.array(F.struct(F.col("line").alias("from"), end.alias("to")), F.struct(start.alias("from"), F.col("line").alias("to")))
    runs = bounds.withColumn("runs", runs).select(*text, F.inline("runs")).where("from IS NOT NULL AND to IS NOT NULL").distinct()
    return runs.select(F.struct(*text, F.col("from").alias("line")).alias("place"), (F.col("to") - F.col("from")).alias("length"))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Line ranges to delete: doc_id, text_hash, and ranges (from, to) of line numbers, ``to`` exclusive."""
    lines = docs.where("text IS NOT NULL").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n", -1)).alias("line", "content")
    )
    place = F.struct("doc_id", "text_hash", "line")
    named = lines.select(F.xxhash64("content").alias("name"), place.alias("place"), word_count(F.col("content")).alias("words"))
    level = stored(_shared(named, ["name"]).drop("first").dropDuplicates(["place"]), "lines")
    runs = stored(_shortest_runs(level, min_words), "line-runs")
    longest = runs.agg(F.max("length")).first()[0] or 0

    names, span = [level.select("place", "name", F.lit(1).alias("span"))], 1
    while 2 * span <= longest:
        tail = level.select(_moved(F.col("place"), F.lit(-span)).alias("_place"), F.col("name").alias("_tail"))
        doubled = level.join(tail, F.col("place").eqNullSafe(F.col("_place"))).select(F.xxhash64("name", "_tail").alias("name"), "place")
        level = stored(_shared(doubled, ["name"]).drop("first"), "line-names")
        span *= 2
        names.append(level.select("place", "name", F.lit(span).alias("span")))
    names = reduce(DataFrame.unionByName, names)

    # A run is known by its length and the names of its first and last 2^k lines, which overlap or meet.
    span = F.pow(F.lit(2), F.floor(F.log2("length") + 1e-9)).cast("int")
    head = names.select(F.col("place").alias("_p"), F.col("span").alias("_s"), F.col("name").alias("head"))
    tail = names.select(F.col("place").alias("_q"), F.col("span").alias("_t"), F.col("name").alias("tail"))
    known = runs.withColumn("span", span).withColumn("end", _moved(F.col("place"), F.col("length") - F.col("span")))
    known = known.join(head, F.col("place").eqNullSafe(F.col("_p")) & (F.col("span") == F.col("_s"))).drop("_p", "_s")
    known = known.join(tail, F.col("end").eqNullSafe(F.col("_q")) & (F.col("span") == F.col("_t"))).select("place", "length", "head", "tail")
    later = _shared(stored(known, "line-runs-known"), ["length", "head", "tail"]).where("first < place")
    later = later.select("place.doc_id", "place.text_hash", F.col("place.line").alias("from"), (F.col("place.line") + F.col("length")).alias("to"))

    # Runs of one document overlap: join them into separate ranges.
    by_start = Window.partitionBy("doc_id", "text_hash").orderBy("from", "to")
    before = F.max("to").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    merged = later.withColumn("_new", F.when(before >= F.col("from"), 0).otherwise(1)).withColumn("_range", F.sum("_new").over(by_start))
    ranges = merged.groupBy("doc_id", "text_hash", "_range").agg(F.min("from").alias("from"), F.max("to").alias("to"))
    return ranges.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("ranges"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents without the line runs that an earlier document (or an earlier place in it) already has.

    Returns the columns of ``docs`` with ``text`` cut (and ``n_chars`` brought
    up to date if it exists), and a last column ``deleted_lines``. "Earlier"
    goes by doc_id, then line. Null and empty texts come back as they are; a
    text all of whose lines are later copies becomes empty. Rows equal in id and
    text are one document delivered again and come back the same. Rows with one
    id and different texts are different documents.
    """
    runs = repeated_runs(docs, min_words).withColumnsRenamed({"doc_id": "_run_doc", "text_hash": "_run_text", "ranges": "_run_ranges"})
    joined = docs.join(
        runs, docs["doc_id"].eqNullSafe(F.col("_run_doc")) & (F.xxhash64(docs["text"]) == F.col("_run_text")), "left"
    )
    kept = F.filter(
        F.split(docs["text"], "\n", -1),
        lambda _, i: ~F.exists(F.col("_run_ranges"), lambda r: (i >= r["from"]) & (i < r["to"])),
    )
    text = F.when(F.col("_run_ranges").isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    deleted = F.aggregate(
        F.coalesce(F.col("_run_ranges"), F.array().cast("array<struct<from:int,to:int>>")),
        F.lit(0),
        lambda n, r: n + r["to"] - r["from"],
    )
    out = {c: docs[f"`{c}`"] for c in docs.columns} | {"text": text}
    if "n_chars" in out:
        out["n_chars"] = F.when(F.col("_run_ranges").isNull(), docs["n_chars"]).otherwise(
            F.length(text).cast(docs.schema["n_chars"].dataType)
        )
    return joined.select(*[c.alias(n) for n, c in out.items() if n != "deleted_lines"], deleted.alias("deleted_lines"))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without later copies of repeated line runs."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
