"""Language of texts from labels of their words, also where a text switches languages.

A linear-chain conditional random field labels every word with a language. It is
fitted to a bounded sample of labelled texts (TEXTS_PER_LANGUAGE texts of each language, and
WORDS_PER_TEXT words in a row of each): runs of words from texts of
different languages are joined into training sequences, so that it learns how
often languages change. A text's language is the one with the largest expected
share of words, and that share is its score.

Texts that are null or have no letter get `und` with score 0. Repeated rows are
labelled alike. Other columns are passed by.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentpulse.llm.word_tagger import Reader, Tagger, core, fit
from contentpulse.llm.words import small_batches

UNKNOWN = "und"
# The sample that the tagger is fitted to.
TEXTS_PER_LANGUAGE = 150
WORDS_PER_TEXT = 300
RANKED_SHARE = 8
LONGEST_RUN = 40


def sample_per_label(texts: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """One text for each of at most `size` ids (doc_id, label) of each label: those with the smallest hashes.

    Labels are sampled before their texts are looked up, so no text but the sample is shuffled.
    Only ids whose hash is small for the size of their label are ranked, a few times `size` of each.
    """
    known = labels.where(F.col(label).isNotNull()).select("doc_id", label)
    counts = known.groupBy(label).agg(F.count("*").alias("_rows"))
    place = F.xxhash64("doc_id").cast("double") / 2.0**64 + 0.5
    # One row per label, fewer than the sample itself: rows are dropped before any of them is shuffled.
    few = known.join(F.broadcast(counts), label).where(place * F.col("_rows") <= RANKED_SHARE * size).select("doc_id", label).distinct()
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = few.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= size).select("doc_id", label)
    found = texts.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return found.groupBy("doc_id", label).agg(F.min("text").alias("text"))


def train(labelled: DataFrame) -> Tagger | None:
    """A tagger from rows (doc_id, text, lang); None without any labelled text."""
    sample = sample_per_label(labelled, labelled.where(F.col("text").isNotNull()), "lang", TEXTS_PER_LANGUAGE)
    rows = sorted(sample.collect(), key=lambda r: (r["doc_id"], r["text"]))
    labels = sorted({r["lang"] for r in rows})
    chance, runs = random.Random(1), []
    for row in rows:
        words = [w for w in map(core, row["text"].split()) if w]
        at = chance.randrange(max(1, len(words) - WORDS_PER_TEXT))
        words = words[at:at + WORDS_PER_TEXT]
        while words:
            size = chance.randint(1, LONGEST_RUN)
            runs.append((words[:size], labels.index(row["lang"])))
            words = words[size:]
    if not runs:
        return None
    chance.shuffle(runs)
    sequences, words, own = [], [], []
    for run, label in runs:
        words, own = words + run, own + [label] * len(run)
        if len(words) >= LONGEST_RUN:
            sequences.append((words, own))
            words, own = [], []
    return fit(labels, sequences + [(words, own)] * bool(words))


def labelled_languages(reader: Reader | None, texts: list[str | None]) -> tuple[list[str], list[float]]:
    if reader is None:
        return [UNKNOWN] * len(texts), [0.0] * len(texts)
    names, scores = [], []
    for chances, letters in reader.read(texts):
        if not letters.any():
            names.append(UNKNOWN), scores.append(0.0)
            continue
        shares = chances[letters].mean(axis=0, dtype=np.float64)
        best = int(shares.argmax())
        names.append(reader.tagger.labels[best])
        scores.append(min(1.0, float(shares[best])))
    return names, scores


def identify(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """(doc_id, lang_pred, score) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value) if shared.value else None
        for batch in small_batches(batches):
            names, scores = labelled_languages(reader, batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(label, "doc_id bigint, lang_pred string, score double")


def recognised(docs: DataFrame, tagger: Tagger | None, least: float) -> DataFrame:
    """The documents, with all columns, whose language has at least this score.

    Without a tagger no language can be told, and all documents with a letter are kept.
    """
    if tagger is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    shared, place = docs.sparkSession.sparkContext.broadcast(tagger), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value)
        for batch in small_batches(batches):
            names, scores = labelled_languages(reader, batch.column(place).to_pylist())
            yield batch.filter(pa.array([name != UNKNOWN and score >= least for name, score in zip(names, scores)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
