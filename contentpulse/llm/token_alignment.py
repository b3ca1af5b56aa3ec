"""Alignment of two tokenizers' tokens over the same texts, and how often their ids meet.

Both tokenizations of a text cover the same bytes. Tokens that overlap belong to one
group, and groups end where tokens of both sides end. They are found by pointer jumping:
every token points to the farthest-right token of the other side that it overlaps, or to
itself if that does not reach further; all pointers are then followed at once, doubling
their reach each time, until every token points to the last token of its group.

Neither tokenizer joins a word to the space after it, so texts are aligned by stretches
that begin with a space, and a task aligns a stretch that repeats only once.

Every token of one side is linked with every token of the other side in its group. The
count of a pair of ids is the number of rows that hold it linked. Frequent pairs are
known to every task; the others are looked up through a join.

Null and empty texts, and texts that a tokenizer does not give back byte for byte, have no
tokens: zeros and no groups. Repeated rows count each. Other columns are passed by.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentpulse.llm.packing import BETWEEN_WORDS, TokenBytes, byte_letters
from contentpulse.llm.sums import most_frequent
from contentpulse.llm.words import small_batches, stored

PIECE_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
SPACES = re.compile(r"\s\s")
CACHED_STRETCHES = 300_000
# Pairs that every task holds with their counts.
FREQUENT_PAIRS = 1_000_000
ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, pairs array<bigint>, times array<int>"


def vocabulary_size(path: str) -> int:
    return sentencepiece.SentencePieceProcessor(model_file=path).get_piece_size()


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For each token of A, then of B, the A token that ends its group; tokens are given by their byte ends."""
    starts_a, starts_b = (np.concatenate([[0], ends[:-1]]) for ends in (ends_a, ends_b))
    overlapped_b = np.searchsorted(starts_b, ends_a) - 1
    overlapped_a = np.searchsorted(starts_a, ends_b) - 1
    own = np.arange(len(ends_a))
    pointers = np.concatenate([np.where(ends_b[overlapped_b] > ends_a, len(ends_a) + overlapped_b, own), overlapped_a])
    while True:
        further = pointers[pointers]
        if np.array_equal(further, pointers):
            return pointers
        pointers = further


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_counts=True)


def expanded(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of each run, all in a row."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Aligner:
    """Alignments of stretches of text, each worked out once."""

    def __init__(self, path_a: str, path_b: str):
        self.a = TokenBytes(path_a)
        self.a.exact.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        letters, vocabulary = byte_letters(), self.a.exact.get_vocab()
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.bytes_a[number] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace(SPACE_MARK, " ").encode()
                        for k, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in known]) for known in (self.bytes_a, self.bytes_b))
        self.space = self.b.piece_to_id(SPACE_MARK)
        # Only if no piece continues after a word's end with a space can words be aligned on their own.
        self.by_word = not any(SPACE_MARK in p.lstrip(SPACE_MARK) for p in pieces)
        self.forget()

    def forget(self) -> None:
        aligner = self

        class Numbers(dict):
            def __missing__(self, stretch: str) -> int:
                number = self[stretch] = len(self)
                aligner.new.append(stretch)
                return number

        self.numbers, self.new = Numbers(), []
        self.groups: list[str | None] = []
        # Per stretch: tokens of A and B, groups, links, and the run of its pairs.
        self.facts = np.zeros((0, 4), np.int64)
        self.starts = np.zeros(1, np.int64)
        self.pairs, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def stretches(self, text: str) -> list[int]:
        """Numbers of the text's stretches; each is named without the space it begins with."""
        if not self.by_word:
            return [self.numbers[text]]
        if SPACES.search(" " + text):
            return [self.numbers[part[1:]] for part in BETWEEN_WORDS.split(" " + text)]
        return list(map(self.numbers.__getitem__, text.split(" ")))

    def learn(self) -> None:
        """Align the stretches met since the last call."""
        new, self.new = self.new, []
        if not new:
            return
        ids_a = [np.frombuffer(self.a[" " + x], np.uint32).tolist() for x in new]
        self.a.clear()
        ids_b = [own if x else [self.space] for x, own in zip(new, self.b.encode(new, num_threads=1))]
        for k, text in enumerate(new):
            whole = (" " + text).encode("utf-8", "surrogatepass")
            if b"".join(map(self.bytes_a.__getitem__, ids_a[k])) != whole or b"".join(map(self.bytes_b.__getitem__, ids_b[k])) != whole:
                ids_a[k] = ids_b[k] = []
        counts_a, counts_b = (np.array([len(x) for x in ids]) for ids in (ids_a, ids_b))
        flat_a, flat_b = (np.array([i for own in ids for i in own], np.int64) for ids in (ids_a, ids_b))
        last = last_of_group(np.cumsum(self.sizes_a[flat_a]), np.cumsum(self.sizes_b[flat_b])) if len(flat_a) else np.zeros(0, np.int64)
        closing, group = np.unique(last, return_inverse=True)
        group_a, group_b = group[:len(flat_a)], group[len(flat_a):]
        owner = np.repeat(np.arange(len(new)), counts_a)[closing]
        self.groups += self.written(ids_a, ids_b, group_a, group_b)
        # Pairs of a group from its distinct ids on both sides, each with the number of its tokens.
        (keys_a, times_a), (keys_b, times_b) = tally(group_a * len(self.bytes_a) + flat_a), tally(group_b * len(self.bytes_b) + flat_b)
        of_a, of_b = keys_a // len(self.bytes_a), keys_b // len(self.bytes_b)
        first_b = np.searchsorted(of_b, np.arange(len(closing) + 1))
        partners = np.diff(first_b)[of_a]
        left, right = np.repeat(np.arange(len(keys_a)), partners), expanded(first_b[of_a], partners)
        pairs = keys_a[left] % len(self.bytes_a) * len(self.bytes_b) + keys_b[right] % len(self.bytes_b)
        times = times_a[left] * times_b[right]
        of_stretch = owner[of_a[left]]
        self.pairs, self.times = np.concatenate([self.pairs, pairs]), np.concatenate([self.times, times])
        held = np.bincount(of_stretch, minlength=len(new))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(held)])
        links = np.bincount(of_stretch, times, len(new)).astype(np.int64)
        self.facts = np.concatenate([self.facts, np.stack([counts_a, counts_b, np.bincount(owner, minlength=len(new)), links], axis=1)])

    @staticmethod
    def written(ids_a: list[list[int]], ids_b: list[list[int]], group_a: np.ndarray, group_b: np.ndarray) -> list[str | None]:
        """Each stretch as a1,a2|b1;a3|b2,b3; None if it cannot be aligned."""
        texts, at_a, at_b = [], 0, 0
        marks_a, marks_b = group_a.tolist(), group_b.tolist()
        for a, b in zip(ids_a, ids_b):
            if len(a) == 1 or len(b) == 1:
                texts.append(f"{','.join(map(str, a))}|{','.join(map(str, b))}")
            elif a:
                sides: dict[int, tuple[list[str], list[str]]] = {}
                for k, token in enumerate(a, at_a):
                    sides.setdefault(marks_a[k], ([], []))[0].append(str(token))
                for k, token in enumerate(b, at_b):
                    sides[marks_b[k]][1].append(str(token))
                texts.append(";".join(f"{','.join(x)}|{','.join(y)}" for x, y in sides.values()))
            else:
                texts.append(None)
            at_a, at_b = at_a + len(a), at_b + len(b)
        return texts

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], pa.Array, pa.Array]:
        """Counts, groups, distinct pairs and their numbers of links for each text."""
        if len(self.numbers) > CACHED_STRETCHES:
            self.forget()
        found = [self.stretches(text) if text else [] for text in texts]
        self.learn()
        written = [[self.groups[k] for k in own] for own in found]
        found = [own if None not in groups else [] for own, groups in zip(found, written)]
        groups = [";".join(own) if None not in own else "" for own in written]
        sizes, flat = np.array([len(own) for own in found], np.int64), np.array([k for own in found for k in own], np.int64)
        text_of = np.repeat(np.arange(len(found)), sizes)
        sums = np.stack([np.bincount(text_of, self.facts[flat, k], len(found)) for k in range(3)], axis=1).astype(np.int64)
        held = np.diff(self.starts)[flat]
        at = expanded(self.starts[flat], held)
        pair_text, pairs, times = np.repeat(text_of, held), self.pairs[at], self.times[at]
        order = np.lexsort((pairs, pair_text))
        pair_text, pairs, times = pair_text[order], pairs[order], times[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1) | np.diff(pair_text, prepend=-1))
        ends = np.concatenate([[0], np.cumsum(np.bincount(pair_text[first], minlength=len(found)))]).astype(np.int32)
        times = np.add.reduceat(times, first) if len(first) else times
        return (sums, groups, pa.ListArray.from_arrays(pa.array(ends), pa.array(pairs[first])),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(times.astype(np.int32))))


def align(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """The groups of every text of docs (doc_id, text) as `a1,a2|b1;a3|b2,b3`, and its distinct pairs of linked ids.

    A is a byte-level vocabulary and reads each text with a space before it; B is a
    vocabulary of pieces that adds this space itself. A pair is the id of A times the size
    of B's vocabulary, plus the id of B; `times` holds its links in the text.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(path_a, path_b)
        for batch in small_batches(batches, size=1 << 20):
            sums, groups, pairs, times = aligner.read(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(sums[:, k]) for k in range(3)), pa.array(groups, pa.string()), pairs, times],
                names=["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, ALIGNED)


def with_link_counts(spark: SparkSession, aligned: DataFrame, size_b: int) -> DataFrame:
    """Aligned rows with n_links, n_best and count_sum in place of `pairs` and `times`.

    count_sum adds up the counts of all links; n_best is the number of links whose count is the
    highest of their A id. All rows of `aligned` are counted; size_b is the size of B's vocabulary.
    """
    rows = stored(spark, aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = stored(spark, rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pair_counts")
    # One row for each id of A's vocabulary at most.
    highest = counts.groupBy(F.expr(f"pair div {size_b}").alias("a")).agg(F.max("n").alias("highest")).toPandas()
    best = np.zeros(int(highest["a"].max()) + 1 if len(highest) else 1, np.int64)
    best[highest["a"].to_numpy(np.int64)] = highest["highest"]
    known = most_frequent(counts, FREQUENT_PAIRS).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast((best, known["pair"].to_numpy(np.int64), known["n"].to_numpy(np.int64)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, known, numbers = shared.value
        for batch in batches:
            pairs, times = (batch.column(k).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for k in (1, 2))
            row = np.repeat(np.arange(batch.num_rows), batch.column(1).value_lengths().to_numpy(zero_copy_only=False))
            place = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
            there = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
            count = np.where(there, numbers[place], 0) if len(known) else np.zeros(len(pairs), np.int64)
            highest = best[pairs // size_b]
            sums = [np.zeros(batch.num_rows, np.int64) for _ in range(3)]
            for total, added in zip(sums, (times, times * (count == highest), times * count)):
                np.add.at(total, row, added)
            ends = np.concatenate([[0], np.cumsum(np.bincount(row[~there], minlength=batch.num_rows))]).astype(np.int32)
            rare = pa.StructArray.from_arrays([pa.array(x[~there]) for x in (pairs, times, highest)], ["pair", "times", "highest"])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(ends), rare)],
                                             names=["row", "n_links", "n_best", "count_sum", "rare"])

    found = stored(spark, rows.select("row", "pairs", "times").mapInArrow(
        look_up, "row bigint, n_links bigint, n_best bigint, count_sum bigint, rare array<struct<pair:bigint,times:bigint,highest:bigint>>"),
        "frequent_links")
    rare = found.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("n") == F.col("highest"), F.col("times")).otherwise(0)).alias("_best"),
        F.sum(F.col("times") * F.col("n")).alias("_sum"))
    return rows.drop("pairs", "times").join(found.drop("rare"), "row").join(rare, "row", "left").withColumns({
        "n_best": F.col("n_best") + F.coalesce("_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("_sum", F.lit(0))}
    ).drop("row", "_best", "_sum")
