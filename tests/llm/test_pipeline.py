"""The stages from raw documents to packed sequences on a small made-up corpus."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents, empty, prose


def test_decisions_of_every_stage_take_effect(spark, tmp_path):
    bad, good = [prose(i, 30) + " rotter." for i in range(60)], [prose(1000 + i, 60) for i in range(60)]
    notice = "\n" + prose(7, 55)
    near = prose(5000, 80)
    texts = bad + good + [good[0], near, near + " more", None, "", prose(6000, 40) + notice, prose(6001, 40) + notice]
    docs = documents(spark, texts).withColumns({"size": F.lit("kept"), "deleted_lines": F.lit("kept"), "group": F.lit("kept")})
    labels = spark.createDataFrame([(i, int(i < 60), 1) for i in range(120)], "doc_id long, toxic int, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    left = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, str(tmp_path))
        if name != "packing":
            assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        left[name] = {r.doc_id for r in docs.select("doc_id").distinct().collect()}
        if name == "line_dedup":
            text = {r.doc_id: r.text for r in docs.collect()}
            assert text[125] == texts[125] and text[126] == texts[126].removesuffix(notice)
    everything = set(range(60, len(texts)))
    assert left["toxicity"] == everything
    assert left["line_dedup"] == everything - {120}
    assert left["near_dedup"] == everything - {120, 122}
    assert left["source_mix"] == left["packing"] == everything - {120, 122, 123, 124}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    empty(spark).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
