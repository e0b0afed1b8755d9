import random
import re
from collections import defaultdict
from itertools import permutations

from matchlake.llm.filter_audit import filter_interactions
from tests.llm.rows import documents, empty, prose

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LABELS = "doc_id long, quality int, toxic int, source string"


def failures(rows):
    """The letters that each (doc_id, text, source) fails."""
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(first.get(text or "", i), i)
    for i, text, _ in rows:
        text = text or ""
        words = WORDS.findall(text)
        bad = "A" * (len(words) < 50) + "B" * (100 * len(set(words)) < 65 * len(words))
        bad += "C" * (100 * len(re.findall("[A-Z]", text)) > 5 * len(text)) + "D" * bool(re.search("[#$%&*|]", text))
        yield bad + "E" * (first[text] < i)


def by_hand(rows, good, toxic):
    failed = list(failures(rows))
    shapley, out = defaultdict(int), {}
    for part in {s or "" for _, _, s in rows}:
        here = [(i, f) for (i, _, s), f in zip(rows, failed) if (s or "") == part]
        for order in permutations("ABCDE"):
            left = here
            for step, letter in enumerate(order, 1):
                gone = [i for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                shapley[part, letter] += len(gone)
                redundant = sum(letter in f for _, f in here) - len(gone)
                unique = sum(f == letter for _, f in here)
                out[part, "".join(order), step] = [len(left), len(gone), redundant, unique, len(good & set(gone)), len(toxic & set(gone))]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_equals_running_every_order(spark):
    rng = random.Random(8)
    texts = [None, "", "", "A", "\t\n", "x" * 200_000]
    for i in range(150):
        text = prose(i // 2 if i % 3 else 1, rng.choice([20, 49, 50, 90]), rng.choice([15, 4000]))
        texts.append(rng.choice(["", "ABCDEFGHIJ KLMNOPQ ", "# ", "É "]) + text)
    ids = rng.sample(range(1000), len(texts))
    sources = [rng.choice(["a", "b", None, ""]) for _ in texts]
    good, toxic = {i for i in ids if i % 3 == 0}, {i for i in ids if i % 5 == 0}
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic), "x") for i in ids if i % 2 or i in good | toxic], LABELS)
    docs = documents(spark, texts, ids, sources).withColumnRenamed("n_chars", "mask")
    got = filter_interactions(docs, labels.unionByName(labels)).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == by_hand(list(zip(ids, texts, sources)), good, toxic)
    assert len(got) == 3 * 600


def test_odd_rows(spark):
    none = spark.createDataFrame([], LABELS)
    long = prose(1, 60, 4000)
    # Equal ids are no copies of each other; a null id comes before all others.
    docs = documents(spark, [long, long, long, "x", "x"], [4, 4, 5, None, 7], ["s"] * 5)
    first = {r.filter_order[0]: r.removed for r in filter_interactions(docs, none).where("step = 1").collect()}
    assert first == {"A": 2, "B": 0, "C": 0, "D": 0, "E": 2}
    assert filter_interactions(empty(spark), none).count() == 0
