"""Near-duplicate documents: banded MinHash candidates, odd sketches, and a check on full shingle sets.

1. Every text becomes its set of distinct four-word shingles (as 64-bit hashes).
   Documents with equal sets form one class and are handled once.
2. MinHash samples in bands bring classes together that may be similar: at a
   similarity of 0.8 all 25 bands of 5 differ with a probability of 5e-5.
   Classes joined by bands form candidate families.
3. The samples are folded into an odd sketch, a bitmap of parities. The count of
   ones in the XOR of two sketches estimates their similarity; pairs that lie
   far below the threshold (six standard deviations) are not looked at further.
4. Remaining pairs of a family are compared on their full sets. A class already
   linked to the component being grown is not compared again, so a family of
   copies costs about one comparison per member and emits one link per member.

A family too large for one task is split into blocks, and every pair of blocks
is compared in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.components import connected_components
from matchlake.llm.storage import read_table, stored

SHINGLE_WORDS = 4
SIMILARITY_PERCENT = 80
BANDS, BAND_ROWS = 25, 5
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 512
# Estimates this low are six standard deviations from a true similarity of 0.8.
LEAST_ESTIMATE = 0.5
# Shingles of the classes compared in one task, at most about twice this many.
TASK_SHINGLES = 2_000_000

_RANDOM = np.random.default_rng(20)
_MULTIPLIERS = _RANDOM.integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _RANDOM.integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """Hash of each word, remembered up to a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < 400_000:
            self[word] = value
        return value


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def shingles(text: str | None, width: int, known: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles, A-Z in lower case.

    A text with fewer words than ``width`` is one shingle; without words there is none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(width, len(words))
    out = np.full(len(h) - size + 1, size, np.uint64)
    for k in range(size):
        out = _mix(out + h[k : len(h) - size + 1 + k])
    return np.unique(out)


def min_samples(hashes: np.ndarray) -> np.ndarray:
    """The MinHash samples of a shingle set."""
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(hashes), 2048):
        np.minimum(least, (hashes[k : k + 2048, None] * _MULTIPLIERS).min(axis=0), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> bytes:
    """Parity bitmap of the samples: each flips one bit chosen by its number and value."""
    bits = (_mix(samples * _PLACES) % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits((np.bincount(bits, minlength=SKETCH_BITS) & 1).astype(np.uint8)).tobytes()


def estimated_similarity(differing_bits: np.ndarray) -> np.ndarray:
    """Similarity estimated from the number of bits in which two odd sketches differ."""
    share = np.minimum(2.0 * differing_bits / SKETCH_BITS, 1 - 1e-9)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log1p(-share)


def _describe(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    known = WordHashes()
    for batch in batches:
        rows = []
        for text in batch["text"]:
            found = shingles(text, width, known)
            if not len(found):
                rows.append((0, None, None, None))
                continue
            samples = min_samples(found)
            bands = [xxhash.xxh64_intdigest(samples[k : k + BAND_ROWS].tobytes(), seed=k) for k in range(0, SAMPLES, BAND_ROWS)]
            rows.append((len(found), xxhash.xxh128_digest(found.tobytes()), np.array(bands, np.uint64).view(np.int64), odd_sketch(samples)))
        out = pd.DataFrame(rows, columns=["n_shingles", "set_id", "bands", "sketch"])
        yield pd.concat([batch[["doc_id", "text_id"]].reset_index(drop=True).astype({"doc_id": "Int64"}), out], axis=1)


def link_sets(sets: list[np.ndarray], sketches: np.ndarray, percent: int = SIMILARITY_PERCENT) -> list[tuple[int, int]]:
    """Links that connect all sets of similarity ``percent`` or more, one per set that joins a component."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    flags = np.zeros(int(codes.max()) + 1, bool)
    links, waiting, grown = [], np.arange(len(sets)), []
    while len(waiting):
        if grown:
            x = grown.pop()
        else:
            x, waiting = int(waiting[0]), waiting[1:]
        own = codes[starts[x] : starts[x + 1]]
        # Sets of too different a size, then those of too different a sketch, can't be similar enough.
        fits = 100 * np.minimum(sizes[waiting], sizes[x]) >= percent * np.maximum(sizes[waiting], sizes[x])
        near = np.flatnonzero(fits)
        differing = np.bitwise_count(sketches[waiting[near]] ^ sketches[x]).sum(axis=1)
        near = near[estimated_similarity(differing) >= LEAST_ESTIMATE]
        if not len(near):
            continue
        flags[own] = True
        shared = np.array([np.count_nonzero(flags[codes[starts[y] : starts[y + 1]]]) for y in waiting[near]])
        flags[own] = False
        linked = near[100 * shared >= percent * (sizes[x] + sizes[waiting[near]] - shared)]
        links += [(x, int(y)) for y in waiting[linked]]
        grown += [int(y) for y in waiting[linked]]
        waiting = np.delete(waiting, linked)
    return links


def _verify(group: pd.DataFrame, width: int) -> pd.DataFrame:
    known, links = WordHashes(), []
    for _, family in group.groupby(["family", "pair"], sort=False):
        if len(family) > 1:
            nodes = family["node"].to_numpy()
            sketches = np.frombuffer(b"".join(family["sketch"]), np.uint64).reshape(len(family), -1)
            found = link_sets([shingles(t, width, known) for t in family["text"]], sketches)
            links += [(nodes[x], nodes[y]) for x, y in found]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents of similar word shingles.

    Returns doc_id, text_id (hash of the text), n_shingles, component_id (the
    smallest doc_id in the group), kept (whether it is this document's own) and
    group (identifies the group even where ids repeat; null without words).
    Null, empty and blank texts link with nothing. Repeated rows are all
    returned, in one group; a null doc_id takes part but never names a group.
    An empty table gives an empty result; other columns are ignored.
    """
    source = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.md5(F.col("text").cast("binary")).alias("text_id"), "text")
    described = stored(
        source.mapInPandas(
            lambda b: _describe(b, width),
            "doc_id long, text_id string, n_shingles long, set_id binary, bands array<long>, sketch binary",
        ),
        "near-shingles",
    )
    classes = (
        described.where("set_id IS NOT NULL")
        .groupBy("set_id")
        .agg(F.min(F.struct("text_id", "n_shingles", "bands", "sketch")).alias("c"))
        .select(F.monotonically_increasing_id().alias("node"), "set_id", "c.*")
    )
    classes = stored(classes, "near-classes")

    # Classes that share a band form a candidate family.
    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("_last")).where("b != _last").drop("_last")
    families = connected_components(banded.join(shared, "band").select(F.col("node").alias("a"), "b"))
    members = stored(classes.join(families, "node").select("node", F.col("root").alias("family"), "text_id", "n_shingles", "sketch"), "near-members")

    links = connected_components(_confirmed_links(source, members, width))
    named = described.join(classes.select("set_id", "node"), "set_id", "left").select("doc_id", "text_id", "n_shingles", "node")
    rooted = named.join(links, "node", "left").select("doc_id", "text_id", "n_shingles", F.coalesce("root", "node").alias("group"))
    smallest = rooted.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return rooted.join(smallest, "group", "left").select(
        "doc_id",
        "text_id",
        "n_shingles",
        F.coalesce("smallest", "doc_id").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("smallest", "doc_id"), F.lit(False)).alias("kept"),
        "group",
    )


def _confirmed_links(source: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """Links between classes of a family, confirmed on full shingle sets."""
    sizes = members.groupBy("family").agg(F.sum("n_shingles").alias("_size"))
    total = sizes.agg(F.sum("_size")).first()[0] or 0
    tasks = max(members.sparkSession.sparkContext.defaultParallelism, 1 + total // TASK_SHINGLES)
    blocks = F.ceil(F.col("_size") / F.lit(TASK_SHINGLES)).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int")
    placed = (
        members.join(sizes, "family")
        .withColumn("_blocks", blocks)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("pair", F.least("_own", "_other").cast("bigint") * F.col("_blocks") + F.greatest("_own", "_other"))
        .select("family", "pair", "node", "text_id", "sketch", F.pmod(F.xxhash64("family", "pair"), F.lit(tasks)).alias("task"))
    )
    # One text per class: repeated texts are equal, so any row of the text will do.
    wanted = members.select("text_id").distinct()
    texts = source.join(wanted, "text_id", "left_semi").groupBy("text_id").agg(F.any_value("text").alias("text"))
    return placed.join(texts, "text_id").groupBy("task").applyInPandas(lambda g: _verify(g, width), "a long, b long")


def keep_one_of_each(docs: DataFrame, width: int = 5) -> DataFrame:
    """The documents with one of each near-duplicate group; columns as given.

    The smallest doc_id stays (then the smallest text hash), once even if its
    row is repeated. Documents without words all stay.
    """
    found = near_duplicates(docs, width)
    stay = found.where("group IS NOT NULL").groupBy("group").agg(F.min(F.struct("doc_id", "text_id")).alias("s"))
    stay = stay.select(F.col("s.doc_id").alias("_doc"), F.col("s.text_id").alias("_text"))
    blank = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    keys = {"_doc_key": F.col("doc_id"), "_text_key": F.md5(F.col("text").cast("binary"))}
    worded = docs.where(~blank).withColumns(keys)
    same = F.col("_doc_key").eqNullSafe(F.col("_doc")) & (F.col("_text_key") == F.col("_text"))
    single = worded.join(stay, same, "left_semi").dropDuplicates(["_doc_key", "_text_key"]).select(*[f"`{c}`" for c in docs.columns])
    return single.unionByName(docs.where(blank))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")
