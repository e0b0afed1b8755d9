"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is
written as Parquet and read as the next stage's documents. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.lines import drop_repeated_lines
from matchlake.llm.mixing import mix_documents
from matchlake.llm.oddsketch import keep_one_of_each
from matchlake.llm.packing import pack_documents
from matchlake.llm.storage import read_table, stored
from matchlake.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text does not read as toxic; the scorer learns from the table of labels."""
    return drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without later copies of repeated line runs; one that consisted of copies only goes."""
    cut = drop_repeated_lines(docs)
    emptied = (F.col("deleted_lines") > 0) & ~F.col("text").rlike(r"\S")
    return cut.where(~F.coalesce(emptied, F.lit(False))).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out to meet the source weights, in training order."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of related pieces."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, tables_dir)
