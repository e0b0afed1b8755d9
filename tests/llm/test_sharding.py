import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from matchlake.llm.sharding import USUAL_JUMPS, jump_shard, shard_documents
from tests.llm.rows import documents, empty


def test_slots_sizes_and_checksums_with_odd_rows(spark):
    texts = ["é a", None, "", "same", "same"] + [f"text {i}" for i in range(200)]
    ids = [1, 2, None, 7, 7] + list(range(10, 210))
    rows = shard_documents(documents(spark, texts, ids).withColumn("shard", F.lit("x")), 8).collect()
    assert len(rows) == len(texts)
    want = sorted((i if i is not None else -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in zip(ids, texts))
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.size, r.text_crc32) for r in rows) == want
    slots, shard_of = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        shard_of[r.doc_id].add(r.shard)
        assert r.law == "key" and r.grown_shard in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())
    assert shard_documents(empty(spark), 8).count() == 0


def test_growing_moves_a_fair_share_into_the_new_shard_only(spark):
    for shards in (1, 2, 9, USUAL_JUMPS + 60):
        keys = spark.range(20000).select(jump_shard(F.col("id"), shards).alias("a"), jump_shard(F.col("id"), shards + 1).alias("b"))
        rows = keys.groupBy("a", "b").count().collect()
        assert {r.a for r in rows} == set(range(shards))
        assert all(r.b in (r.a, shards) for r in rows)
        moved = sum(r["count"] for r in rows if r.b == shards)
        expected = 20000 / (shards + 1)
        assert abs(moved - expected) < 6 * expected**0.5 + 1
