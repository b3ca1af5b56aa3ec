"""Toxic words in texts, and a score for the whole text.

A linear-chain conditional random field tags every word as toxic or not. Labels
exist for whole texts only, so the words of the training texts are labelled
first: a word of a toxic text counts as toxic when it has a feature (the word, a
prefix or a suffix) that is common among toxic texts and practically absent from
the others. Of texts that are copies of each other, only one is used. The tagger is fitted to
about TOXIC_SEQUENCES stretches with toxic words and CALM_SEQUENCES without, spread evenly over
a sample of TEXTS_PER_LABEL texts of each label.

A text's score is the probability that at least one of its offending words (those
that are more likely toxic than not) is toxic; without such words it is the
largest probability of any word. Null and empty texts score 0. Repeated rows are
scored alike. Other columns are passed by.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentpulse.llm.language_id import sample_per_label
from contentpulse.llm.word_tagger import Reader, Tagger, core, fit
from contentpulse.llm.words import small_batches

# The sample that the tagger is fitted to.
TEXTS_PER_LABEL = 2000
SEQUENCE = 60
TOXIC_SEQUENCES = CALM_SEQUENCES = 3000
# A telling feature occurs in this share of toxic texts, and is this much rarer in others.
LEAST_SHARE = 0.008
LEAST_RATIO = 30
# Of so many features without a meaning, one at most may pass for telling by chance.
TRIED_FEATURES = 1e4
# With too few toxic texts to tell by these limits, a feature must occur in this share of them and in no other text.
FEW_SHARE = 0.5
WORD = re.compile(r"\S+")
SPANS = "array<struct<start:int,end:int>>"


def one_of_copies(texts: list[str]) -> list[list[str]]:
    """The words of each text, leaving out texts that share their smallest word triple's checksum."""
    seen, kept = set(), []
    for text in texts:
        words = [core(w) for w in text.split()]
        key = min((zlib.crc32(" ".join(words[k:k + 3]).encode("utf-8", "surrogatepass")) for k in range(max(1, len(words) - 2))))
        if key not in seen:
            seen.add(key)
            kept.append(words)
    return kept


def parts(word: str) -> list[str]:
    return [word, *(word[:k] + "-" for k in range(3, min(len(word), 7))), *("-" + word[-k:] for k in range(4, min(len(word), 7)))]


def telling_parts(toxic: list[list[str]], calm: list[list[str]]) -> set[str]:
    """Features that mark toxic texts."""
    with_toxic, with_calm = (Counter(p for words in texts for p in {p for w in set(words) if w for p in parts(w)})
                             for texts in (toxic, calm))
    if not toxic or not calm:
        return set()
    least = max(LEAST_SHARE * len(toxic), math.log(TRIED_FEATURES) / math.log(1 + len(calm) / len(toxic)))
    found = {part for part, n in with_toxic.items()
             if n >= least and n / len(toxic) >= LEAST_RATIO * with_calm[part] / max(1, len(calm))}
    # Too few toxic texts for this: the next best are features of several of them and of no other text.
    return found or {part for part, n in with_toxic.items() if n >= max(2, FEW_SHARE * len(toxic)) and not with_calm[part]}


def train(texts: DataFrame, labels: DataFrame) -> Tagger | None:
    """A tagger from texts (doc_id, text) and labels (doc_id, toxic); None when no word tells toxic texts apart."""
    with_text = texts.where(F.col("text").isNotNull()).select("doc_id")
    labelled = labels.select("doc_id", "toxic").join(with_text, "doc_id", "left_semi")
    rows = sorted(sample_per_label(texts, labelled, "toxic", TEXTS_PER_LABEL).collect(), key=lambda r: (r["doc_id"], r["text"]))
    toxic, calm = (one_of_copies([r["text"] for r in rows if r["toxic"] == label]) for label in (1, 0))
    telling = telling_parts(toxic, calm)
    sequences = []
    for words in toxic:
        own = [int(any(p in telling for p in parts(w))) if w else 0 for w in words]
        for at in range(0, len(words), SEQUENCE):
            if any(own[at:at + SEQUENCE]):
                sequences.append((words[at:at + SEQUENCE], own[at:at + SEQUENCE]))
    if not sequences:
        return None
    peaceful = [words[at:at + SEQUENCE] for words in calm for at in range(0, len(words), SEQUENCE)]
    step = max(1, len(peaceful) // CALM_SEQUENCES)
    sequences = sequences[::-(-len(sequences) // TOXIC_SEQUENCES)]
    return fit([0, 1], sequences + [(words, [0] * len(words)) for words in peaceful[::step]])


def offending_spans(text: str, toxic: np.ndarray) -> list[dict[str, int]]:
    """Character ranges of the marked words; neighbouring words make one range."""
    spans: list[dict[str, int]] = []
    last = -2
    places = [(m.start(), m.end()) for m in WORD.finditer(text)] if toxic.any() else []
    for k in np.flatnonzero(toxic).tolist():
        if k == last + 1:
            spans[-1]["end"] = places[k][1]
        else:
            spans.append({"start": places[k][0], "end": places[k][1]})
        last = k
    return spans


def score(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """(doc_id, score, spans) of every document; spans are the character ranges of toxic words."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value) if shared.value else None
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in small_batches(batches):
            texts = batch.column(1).to_pylist()
            scores, spans = [0.0] * len(texts), [[] for _ in texts]
            for k, (chances, letters) in enumerate(reader.read(texts) if reader else ()):
                toxic = np.where(letters, chances[:, 1], 0).astype(np.float64)
                likely = toxic > 0.5
                if likely.any():
                    scores[k] = float(1 - np.prod(1 - toxic[likely]))
                    spans[k] = offending_spans(texts[k], likely)
                elif len(toxic):
                    scores[k] = float(toxic.max())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(spans, kind)],
                                             names=["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tag, f"doc_id bigint, score double, spans {SPANS}")
