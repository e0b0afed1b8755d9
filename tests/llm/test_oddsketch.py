import random

import numpy as np
from pyspark.sql import functions as F

from matchlake.llm import oddsketch
from matchlake.llm.oddsketch import WordHashes, keep_one_of_each, near_duplicates
from tests.llm.rows import documents, empty, prose


def shingle_set(text, width):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def groups_by_hand(texts, width):
    sets, label = [shingle_set(t, width) for t in texts], list(range(len(texts)))
    find = lambda x: x if label[x] == x else find(label[x])
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[b]:
                x, y = sorted((find(a), find(b)))
                label[y] = x
    return [find(a) for a in range(len(texts))]


def variants(seed, copies, changes, words=150):
    rng = random.Random(seed)
    base = prose(seed, words, 5000).split()
    for _ in range(copies):
        changed = list(base)
        for _ in range(rng.randrange(changes)):
            changed[rng.randrange(len(changed))] = f"new{rng.random()}"
        yield " ".join(changed)


def corpus():
    texts = [t for s in range(12) for t in variants(s, 12, 9)]
    return texts + ["A b C", "a B c", "a b d", "", None, " \n", "one", "One", "é x", "É x", "x " * 50000]


def test_groups_match_all_pairs(spark):
    texts = corpus()
    rows = {r.doc_id: r for r in near_duplicates(documents(spark, texts).withColumn("node", F.lit(0))).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == groups_by_hand(texts, 4)
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(shingle_set(t, 4)) for t in texts]
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows.values())
    assert near_duplicates(empty(spark)).count() == 0


def test_families_in_blocks_lose_no_link(spark, monkeypatch):
    texts = corpus()
    monkeypatch.setattr(oddsketch, "TASK_SHINGLES", 500)
    rows = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == groups_by_hand(texts, 4)


def test_one_of_each_group_stays(spark):
    text = prose(1, 50)
    docs = documents(spark, [text, text, text, prose(2, 50), None, "", None], [5, 5, 3, 3, 9, 9, None])
    rows = keep_one_of_each(docs).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in rows) == sorted([(3, text), (3, prose(2, 50)), (9, ""), (9, ""), (0, "")])
    assert keep_one_of_each(empty(spark)).count() == 0


def test_odd_sketches_estimate_similarity():
    rng, errors = np.random.default_rng(0), []
    for _ in range(60):
        pool = rng.integers(0, 2**63, 1100, dtype=np.uint64)
        a, b = np.unique(pool[:1000]), np.unique(pool[100:])
        bits = [np.frombuffer(oddsketch.odd_sketch(oddsketch.min_samples(x)), np.uint64) for x in (a, b)]
        errors.append(oddsketch.estimated_similarity(np.bitwise_count(bits[0] ^ bits[1]).sum()) - 900 / 1100)
    assert abs(np.mean(errors)) < 0.03 and np.max(np.abs(errors)) < 0.8 - oddsketch.LEAST_ESTIMATE


def test_short_texts_are_one_shingle():
    known = WordHashes()
    assert len(oddsketch.shingles("a b", 4, known)) == 1
    assert not np.array_equal(oddsketch.shingles("a b", 4, known), oddsketch.shingles("b a", 4, known))
