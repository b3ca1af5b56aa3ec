"""Cleaning and packing of a document corpus, stage by stage.

Every stage takes (spark, docs, folder) and returns a table that is written and read
again as the next stage's documents. All stages but the last keep the columns of
the documents:

1. language: drops documents whose language cannot be recognised; if no document has a
   language label to learn from, only those without a letter;
2. near_duplicates: keeps one document (the smallest id) of each group of near copies;
3. decontamination: drops documents that hold a passage of a benchmark item;
4. secrets: replaces secrets in the texts by a mark;
5. packing: places the documents' tokens in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentpulse.llm import decontamination, language_id, ngram_join, packing, secret_scan
from contentpulse.llm.queries import table
from contentpulse.llm.words import stored

# Texts below this share of words in one language are rejected; with few languages even short texts are above it.
LEAST_LANGUAGE_SCORE = 0.35


def language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return language_id.recognised(docs, language_id.train(docs.select("doc_id", "text", "lang")), LEAST_LANGUAGE_SCORE)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    groups = ngram_join.near_duplicate_components(spark, docs)
    dropped = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return decontamination.without_benchmark_texts(docs, table(spark, folder, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return secret_scan.without_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack_documents(docs.select(F.col("doc_id"), "text"), packing.default_tokenizer())


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("decontamination", benchmark_passages),
    ("secrets", secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), name)
    return docs
