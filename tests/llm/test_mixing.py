import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from matchlake.llm.mixing import mix_documents, run_position, source_mix, source_targets
from tests.llm.rows import documents, empty, prose


def targets_by_hand(sizes):
    """Share by weight, stop the sources above their limit, and share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    fixed, total = {}, sum(sizes.values())
    while True:
        left = total - sum(fixed.values())
        open_ = [s for s in names if s not in fixed]
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = [s for s in open_ if share[s] > 3 * sizes[s]]
        if not above:
            return fixed | share
        fixed |= {s: 3.0 * sizes[s] for s in above}


def test_targets_match_repeated_sharing(spark):
    for sizes in ({"a": 1000, "b": 10, "c": 20, "d": 3000, None: 5}, {"a": 5, "b": 0}, {"only": 7}):
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r.source: r.target for r in source_targets(rows).collect()}
        assert found == pytest.approx(targets_by_hand(sizes))


def test_run_position_inverts_the_integrated_schedule(spark):
    for ramp in (-1.0, -0.5, 0.0, 0.5, 1.0):
        t = run_position(F.col("id") / 100, F.lit(ramp))
        for r in spark.range(1, 101).select("id", t.alias("t")).collect():
            assert (1 - ramp) * r.t + ramp * r.t**2 == pytest.approx(r.id / 100)


def test_mix_takes_the_target_of_each_source(spark):
    texts = [prose(i, 5 + i % 40) for i in range(300)] + [None, "", " \n ", "one"]
    sources = [("big", "big", "big", "mid", "tiny" if i % 10 == 0 else "big")[i % 5] for i in range(300)] + [None, "mid", None, None]
    docs = documents(spark, texts, sources=sources).withColumn("size", F.lit("kept"))
    out = mix_documents(docs)
    assert out.columns == docs.columns
    rows = out.collect()
    sizes = defaultdict(int)
    for t, s in zip(texts, sources):
        sizes[s] += len((t or "").split())
    taken = Counter()
    for r in rows:
        taken[r.source] += len(r.text.split())
        assert r.n_chars == len(r.text) and r["size"] == "kept" and (texts[r.doc_id]).startswith(r.text)
    for source, target in targets_by_hand(sizes).items():
        assert taken[source] == round(target)
    assert max(Counter(r.doc_id for r in rows).values()) <= 3
    assert sorted(map(tuple, mix_documents(docs.repartition(7)).collect())) == sorted(map(tuple, rows))
    assert mix_documents(empty(spark)).count() == 0


def test_a_very_long_text_can_be_cut(spark):
    docs = documents(spark, [prose(1, 60000), prose(2, 30)], sources=["a", "b"])
    taken = sum(len(re.findall(r"\S+", r.text)) for r in mix_documents(docs).collect())
    assert taken == 60030


def test_planned_words_match_targets(spark, tables_root):
    for tables in ("sf0.001", "sf0.01"):
        rows = source_mix(spark, f"{tables_root}/{tables}").collect()
        taken, sizes, target = Counter(), Counter(), {}
        for r in rows:
            taken[r.source] += r.taken
            sizes[r.source] += r.size
            target[r.source] = r.target
            assert 0 <= r.taken <= 3 * r.size
        assert target == pytest.approx(targets_by_hand(sizes))
        assert all(abs(taken[s] - target[s]) <= 1 for s in target)


def test_documents_are_listed_along_the_run(spark, tables_root):
    rows = source_mix(spark, f"{tables_root}/sf0.001").collect()
    run = sorted((r.start, r.run_position, r.words) for row in rows for r in row.readings or [])
    end = 0
    for start, _, words in run:
        assert start == end
        end += words
    assert [at for _, at, _ in run] == sorted(at for _, at, _ in run)
    assert any(len(row.readings or []) > 1 for row in rows)
    for row in rows:
        assert row.taken == sum(r.words for r in row.readings or [])
    firsts = [row.run_position for row in rows]
    read = [at for at in firsts if at is not None]
    assert read == sorted(read) and firsts[len(read):] == [None] * (len(rows) - len(read))
