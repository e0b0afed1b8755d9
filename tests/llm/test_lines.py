import random

import pytest
from pyspark.sql import functions as F

from matchlake.llm.lines import drop_repeated_lines
from tests.llm.rows import documents, empty, prose


def by_hand(texts, min_words):
    """Delete lines that lie in a run of enough words which also stands at an earlier place."""
    docs = [t.split("\n") for t in texts]
    places = [(d, i) for d, lines in enumerate(docs) for i in range(len(lines))]
    out = []
    for d, lines in enumerate(docs):
        drop = set()
        for i in range(len(lines)):
            for e, j in places:
                if (e, j) >= (d, i):
                    break
                n = 0
                while i + n < len(lines) and j + n < len(docs[e]) and lines[i + n] == docs[e][j + n]:
                    n += 1
                if sum(len(x.split()) for x in lines[i : i + n]) >= min_words:
                    drop |= set(range(i, i + n))
        out.append("\n".join(x for i, x in enumerate(lines) if i not in drop))
    return out


def test_later_copies_of_runs_go(spark):
    line = {k: prose(k, 8) for k in "abcdefghij"}
    build = lambda keys: "\n".join(line.get(k, k) for k in keys)
    texts = [
        build("abcde"),
        build("xabcy"),  # a run of three lines
        build("zaqbq"),  # single repeated lines are too short
        build("abcde"),  # all of it repeated
        build("fgfgfgfgfg"),  # repeats itself
        build("cdeabc"),  # two runs side by side
        build("hij"),
        build("ijk"),  # two lines of eight words: under the limit
        "short\nshort\nshort",
        "",
    ]
    docs = documents(spark, texts).withColumn("ranges", F.lit(1))
    rows = {r.doc_id: r for r in drop_repeated_lines(docs, 20).collect()}
    assert [rows[i].text for i in range(len(texts))] == by_hand(texts, 20)
    assert all(r.n_chars == len(r.text) and r.ranges == 1 for r in rows.values())
    assert rows[3].deleted_lines == 5 and rows[1].deleted_lines == 3 and rows[2].deleted_lines == 0


def test_odd_rows(spark):
    long = prose(1, 30)
    docs = documents(spark, [None, long, long, long, "x\n" * 3000, None], [1, 2, 2, None, 5, None])
    rows = drop_repeated_lines(docs).collect()
    assert len(rows) == 6
    # A null id comes first in the order of documents; the rows repeated in full come back the same.
    assert sorted((r.doc_id or 0, r.text) for r in rows if r.text and r.text.startswith("w")) == [(0, long)]
    assert [r.text for r in rows if r.doc_id == 2] == ["", ""]
    assert drop_repeated_lines(empty(spark)).count() == 0


def test_a_run_whose_parts_have_different_first_copies_goes_whole(spark):
    line = {k: prose(ord(k), 4) for k in "abcde"}
    texts = ["\n".join(line[k] for k in keys) for keys in ("bcde", "abcde", "abcde")]
    rows = {r.doc_id: r for r in drop_repeated_lines(documents(spark, texts), 20).collect()}
    assert [rows[i].text for i in range(3)] == [*texts[:2], ""]


@pytest.mark.parametrize("seed", range(3))
def test_random_documents_equal_a_plain_scan(spark, seed):
    rng = random.Random(seed)
    lines = ["", " ", "a", "b c", "d e f g", "h i j k l m n", prose(1, 12), prose(2, 25)]
    texts = []
    for _ in range(40):
        parts = [rng.choice(lines) if rng.random() < 0.8 else f"own {rng.random()}" for _ in range(rng.randrange(1, 25))]
        if texts and rng.random() < 0.5:
            other = rng.choice(texts).split("\n")
            at = rng.randrange(len(other))
            parts[rng.randrange(len(parts)) :] = other[at : at + rng.randrange(1, 20)]
        texts.append("\n".join(parts))
    rows = {r.doc_id: r.text for r in drop_repeated_lines(documents(spark, texts), 20).collect()}
    assert [rows[i] for i in range(40)] == by_hand(texts, 20)
