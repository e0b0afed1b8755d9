"""Stable sharding of documents by jump consistent hashing.

A key's shard is found by jumping through ever larger shard numbers: from
shard ``b`` the key's next jump goes to ``floor((b + 1) / r)``, with ``r`` drawn
uniformly by hashing the key with ``b``. The last jump below the shard count is
the shard. Appending a shard changes no draw, so a key either stays or moves
into the new shard, and no table of ring positions is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.storage import group_offsets, read_table, stored_in_order

# A key makes about ln(shards) jumps; the rare key that needs more runs the longer fold.
USUAL_JUMPS = 48


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 .. ``shards`` - 1 of a key, as built-in expressions. A null key counts as a key."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(at: Column, _: Column) -> Column:
        # A value >= 0 is a jump still going; -(b + 1) marks a key that has come to rest in b.
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + F.lit(1)) / F.lit(float(1 << 53))
        target = (at + F.lit(1)).cast("double") / draw
        return (
            F.when(at < 0, at)
            .when(target >= F.lit(float(shards)), -(at + F.lit(1)))
            .otherwise(F.least(target, F.lit(float(shards))).cast("bigint"))
        )

    def fold(start: Column, steps: int) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, jump)

    at = fold(F.lit(0).cast("bigint"), min(shards, USUAL_JUMPS))
    if shards > USUAL_JUMPS:
        at = F.when(at < 0, at).otherwise(fold(at, shards))
    return (-at - F.lit(1)).cast("int")


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Place every document in a shard by its ``doc_id``, with a gapless slot in that shard.

    Returns doc_id, size (UTF-8 bytes of the text plus one for its end mark),
    text_crc32, law (``key``: id and shard count decide), shard, slot and
    grown_shard (the shard once one more is appended). Slots follow doc_id.
    Null texts count as empty, repeated rows each get a slot, rows with the same
    id (null too) share a shard, and an empty table gives an empty result. Other
    columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    ordered = stored_in_order(placed, "shard", ["doc_id", "text_crc32", "size"], "shards")
    offsets = group_offsets(ordered, "shard", F.count(F.lit(1)))
    here = (F.col("shard") == F.col("_group")) & (F.col("_part") == F.col("_in"))
    return ordered.join(offsets, here).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        (F.col("_before") + F.col("_pos") - F.col("_first")).cast("bigint").alias("slot"),
        "grown_shard",
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents over eight shards that can grow without reshuffling."""
    return shard_documents(read_table(spark, tables_dir, "documents"), 8)
