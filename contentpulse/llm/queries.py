"""Jobs over a folder of corpus tables: each takes (spark, folder) and returns one row per result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentpulse.llm import (
    decontamination,
    html_text,
    language_id,
    language_model,
    ngram_join,
    packing,
    secret_scan,
    sharding,
    token_alignment,
    topk_search,
    toxicity,
    whitening,
)
from contentpulse.runtime import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(folds: int) -> Column:
    """Number of the document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside fold 0 of 5."""
    docs = table(spark, folder, "documents")
    tagger = language_id.train(docs.where(fold(5) != 0).select("doc_id", "text", "lang"))
    found = language_id.identify(docs, tagger)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 1 of 3."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    found = toxicity.score(docs, toxicity.train(docs.where(fold(3) != 1), labels.where(fold(3) != 1)))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "score",
                        (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document under links of at least 90 % common 3-word shingles."""
    return ngram_join.near_duplicate_components(spark, table(spark, folder, "documents"), n=3, percent=90)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in training sequences of 1,024 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), packing.default_tokenizer())


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of benchmark items, with a digest of the items."""
    found = decontamination.benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to shards of at most 64 MiB of text, and returns where each was stored."""
    docs = table(spark, folder, "documents")
    shards = sharding.write_shards(spark, docs, new_work_dir(spark, "shards"))
    return shards.select("doc_id", "shard_id", "n_bytes", "shard_bytes")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector by inner product."""
    vectors = topk_search.whole_vectors(table(spark, folder, "embeddings"))
    return topk_search.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every web page."""
    return html_text.extract(table(spark, folder, "pages"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of known forms, and the places of all."""
    found = secret_scan.scan(table(spark, folder, "documents"))
    counts = [secret_scan.number_of("known", kind).alias(f"n_{kind}") for kind in secret_scan.KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(secret_scan.named(F.col("known")), 256).alias("base_sha256"),
                        secret_scan.named(F.col("secrets")).alias("spans"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of overlapping tokens of two vocabularies in every document, and how common their links are in the corpus."""
    ours, theirs = packing.default_tokenizer(), packing.default_tokenizer(token_alignment.PIECE_FILE)
    aligned = token_alignment.align(table(spark, folder, "documents"), ours, theirs)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    digested = aligned.withColumn("groups_sha256", digest).drop("groups")
    counted = token_alignment.with_link_counts(spark, digested, token_alignment.vocabulary_size(theirs))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the 16 leading principal components, scaled to equal variance."""
    found = whitening.whiten(spark, table(spark, folder, "embeddings"), 16)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from the documents outside fold 1 of 5."""
    found = language_model.score_texts(spark, table(spark, folder, "documents"), fold(5) != 1)
    return found.withColumn("held_out", ~F.col("learn")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
