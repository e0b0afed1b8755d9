"""Small made-up document and vector tables for the tests."""

import random

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=60, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def documents(spark, texts, ids=None, sources=None):
    ids = ids or range(len(texts))
    sources = sources or ["src"] * len(texts)
    rows = [(i, t, "en", s, None if t is None else len(t)) for i, t, s in zip(ids, texts, sources)]
    return spark.createDataFrame(rows, DOCUMENT)


def empty(spark):
    return spark.createDataFrame([], DOCUMENT)
