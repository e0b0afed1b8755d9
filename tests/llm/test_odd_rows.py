"""Repeated rows, very long texts, empty tables and clashing column names. All texts and keys are made up."""

import os
import zlib

import pytest
from pyspark.sql import functions as F

from matchlake.llm.forest import nearest_neighbours
from matchlake.llm.language import document_languages
from matchlake.llm.mixing import mix_documents
from matchlake.llm.packing import pack_documents
from matchlake.llm.secret_scan import scan_secrets
from matchlake.llm.sharding import shard_documents
from matchlake.llm.toxicity import drop_toxic
from matchlake.llm.vectorgraph import near_vectors
from tests.llm.rows import documents, prose


def with_columns(df, *names):
    return df.withColumns({n: F.lit("kept") for n in names})


def test_vectors_with_repeated_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, [5.0, 5.0]), (2, [1.0, 0.01]), (3, [-1.0, 4.0])]
    table = with_columns(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "leaves", "score", "rank", "k1", "n_links")
    near = nearest_neighbours(table.where("vec_id = 3"), table).collect()
    assert [(r.rank, r.vec_id) for r in sorted(near, key=lambda r: r["rank"])] == [(1, 2), (2, 1)]
    links = sorted(tuple(r) for r in near_vectors(table).collect())
    assert links == [(1, 0, 1, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True)]


def test_sharding_a_very_long_text(spark):
    text = "é" * 3_000_000
    row = shard_documents(documents(spark, [text]), 8).collect()[0]
    assert (row["size"], row.text_crc32) == (6_000_001, zlib.crc32(text.encode()))


def test_secrets_of_repeated_rows(spark):
    docs = with_columns(documents(spark, ["token = abcdef123456", "token = abcdef123456", None], [4, 4, 5]), "spans", "n_hex")
    rows = sorted((r.doc_id, r.n_assign, r.spans) for r in scan_secrets(docs).collect())
    assert rows[0] == rows[1] and rows[0][:2] == (4, 1) and rows[2] == (5, 0, "")


def test_toxicity_of_repeated_rows(spark):
    bad, good = [prose(i, 30) + " rotter." for i in range(60)], [prose(1000 + i, 40) for i in range(60)]
    docs = documents(spark, bad + good)
    labels = spark.createDataFrame([(i, int(i < 60), 1) for i in range(120)], "doc_id long, toxic int, quality int")
    left = drop_toxic(docs.unionByName(docs), labels).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in left} == dict.fromkeys(range(60, 120), 2)


def test_languages_of_odd_documents(spark, tmp_path):
    words = {"en": "the house and the tree", "de": "das haus und der baum"}
    texts = [f"{words[lang]} {i}" for i in range(40) for lang in words] + [words["de"] + " ", (words["en"] + " ") * 40_000, None, "12 34"]
    langs = ["en", "de"] * 40 + [None] * 4
    docs = documents(spark, texts).drop("lang").join(spark.createDataFrame(list(enumerate(langs)), "doc_id long, lang string"), "doc_id")
    with_columns(docs.unionByName(docs), "score", "lang_pred", "held_out").write.parquet(f"{tmp_path}/some/documents.parquet")
    rows = document_languages(spark, f"{tmp_path}/some").collect()
    found = {r.doc_id: r.lang_pred for r in rows}
    assert len(rows) == 2 * len(texts) and [found[i] for i in range(80, 84)] == ["de", "en", "und", "und"]
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert document_languages(spark, f"{tmp_path}/none").count() == 0


def test_mixing_repeated_rows(spark):
    docs = documents(spark, [prose(1, 30)] * 4 + [prose(2, 50)], [1, 1, 1, 1, 2])
    taken = mix_documents(docs).groupBy("doc_id").agg(F.sum(F.size(F.split("text", " "))).alias("words")).collect()
    assert {r.doc_id: r.words for r in taken} == {1: 120, 2: 50}


@pytest.mark.parametrize("copies", [1, 2])
def test_packing_with_clashing_columns(spark, copies):
    docs = documents(spark, [prose(i, 50) for i in range(5)] * copies, list(range(5)) * copies)
    plain, clashing = docs, with_columns(docs, "ids", "start", "length", "sequence_id", "route", "offset")
    counts = [
        sorted((r.doc_id, r.tokens) for r in pack_documents(d, os.environ["TOKENIZER_DIR"]).groupBy("doc_id").agg(F.sum("length").alias("tokens")).collect())
        for d in (plain, clashing)
    ]
    assert counts[0] == counts[1] and len(counts[0]) == 5
