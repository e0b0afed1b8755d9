import numpy as np
from pyspark.sql import functions as F

from matchlake.llm.storage import read_table
from matchlake.llm.toxicity import CLAUSES, Reader, ToxicityModel, document_toxicity, drop_toxic, fit
from tests.llm.rows import documents, empty, prose


def clause_kinds(text):
    reader = Reader(ToxicityModel({"rotter": 2.0}))
    return {c: w for c, w in zip(CLAUSES, reader.clauses(text)) if w}


def test_clauses_are_told_apart():
    assert clause_kinds("a rotter") == {"insult": 2.0}
    assert clause_kinds("You rotter!") == {"insult+target": 2.0}
    assert clause_kinds("You, a rotter") == {"insult": 2.0}
    assert clause_kinds("He said you are not a rotter.") == {"insult+target+negation+report": 2.0}
    assert clause_kinds("you said no. Nothing else") == {}
    assert clause_kinds(None) == clause_kinds("") == {}


def test_held_out_labels_are_predicted(spark, tables_root):
    tables = f"{tables_root}/sf0.1"
    scored = document_toxicity(spark, tables).join(read_table(spark, tables, "labels"), "doc_id").where("held_out").toPandas()
    assert scored["score"].between(0, 1).all()
    toxic = scored["toxic"] == 1
    assert scored.loc[toxic, "predicted"].mean() > 0.85
    assert scored.loc[~toxic, "predicted"].mean() < 0.01


def test_fit_without_toxic_texts_rejects_nothing():
    model = fit(["fine", None, ""], np.array([0, 0, 0]))
    assert not model.insults


def test_toxic_rows_go_and_odd_rows_stay(spark):
    bad = [prose(i, 30) + " rotter " + prose(-i, 9) + " swine." for i in range(1, 60)]
    good = [prose(1000 + i, 40) for i in range(60)]
    texts = bad + good + [None, "", "x " * 100000]
    docs = documents(spark, texts).withColumn("toxic", F.lit("column"))
    labels = spark.createDataFrame([(i, int(i < len(bad)), 1) for i in range(119)], "doc_id long, toxic int, quality int")
    left = drop_toxic(docs, labels)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == list(range(len(bad), len(texts)))
    assert drop_toxic(empty(spark), labels).count() == 0
    assert drop_toxic(docs, labels.limit(0)).count() == len(texts)
