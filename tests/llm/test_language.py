import itertools

import numpy as np
from pyspark.sql import functions as F

from matchlake.llm.language import WordScores, document_languages, fit, forward_backward, identify_language, label_words, predict
from matchlake.llm.storage import read_table
from tests.llm.rows import documents


def test_forward_backward_matches_all_labelings():
    rng = np.random.default_rng(1)
    lengths, move = np.array([3, 1, 4]), rng.normal(size=(3, 3))
    scores = rng.normal(size=(8, 3))
    chance, moved = forward_backward(scores, lengths, move)
    total, at = np.zeros((3, 3)), 0
    for n in lengths:
        paths = np.array(list(itertools.product(range(3), repeat=int(n))))
        weight = np.exp([scores[np.arange(at, at + n), p].sum() + move[p[:-1], p[1:]].sum() for p in paths])
        weight /= weight.sum()
        for t in range(n):
            assert np.allclose(chance[at + t], np.bincount(paths[:, t], weight, 3))
            if t:
                np.add.at(total, (paths[:, t - 1], paths[:, t]), weight)
        at += n
    assert np.allclose(moved, total)


def test_held_out_documents_are_labelled(spark, tables_root):
    tables = f"{tables_root}/sf0.01"
    known = read_table(spark, tables, "documents").select("doc_id", "lang")
    rows = document_languages(spark, tables).join(known, "doc_id").where("held_out").toPandas()
    assert (rows["lang"] == rows["lang_pred"]).mean() > 0.98
    assert rows["score"].between(0, 1).all()


def test_code_switched_text_is_labelled_word_by_word():
    one = "the house and the garden with the other thing".split()
    two = "das haus und der garten mit dem anderen ding".split()
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(w, 30)) for _ in range(40) for w in (one, two)]
    model = fit(texts, ["en", "de"] * 40)
    labels = [lang for _, lang, _ in label_words(model, "The house with the garden, und das andere haus")]
    assert labels == ["en"] * 5 + ["de"] * 4
    assert [lang for lang, _ in predict(model, [None, "", "12 3!", "→ …", "garten"], WordScores(model))] == ["und"] * 4 + ["de"]


def test_nothing_to_learn_from(spark):
    model = fit([], [])
    rows = documents(spark, ["some text", None]).select(identify_language(F.col("text"), model).alias("l")).collect()
    assert [r.l.lang for r in rows] == ["und", "und"]
