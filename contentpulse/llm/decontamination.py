"""Benchmark passages inside documents: an exact join of item windows with whole texts.

A window is a run of `window` consecutive words of a benchmark item; a shorter
item is one window. Document words inside any occurrence of a window are hits.

The join is prefix-filtered. Every window is a set of word shingles, all of which
a document must contain, so one necessary shingle is enough to find candidates:
the window's rarest, by counts over all documents. A candidate place must leave
room for the window's other words on both sides (length and position bounds), and
is then compared word by word.

The benchmark is joined in blocks of a limited number of words; each block is
small enough to be sent to every task. With one block, documents are not
shuffled. With more, hits are merged by document id.

Words are runs of ASCII letters, ASCII digits and all non-ASCII characters, with
A-Z lower-cased. Null and empty texts have no words and no hits. Benchmark rows
without an id or without words take no part; items may repeat. Of both tables,
only the columns named here are read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentpulse.llm.words import WordHashes, ngrams, small_batches, utf8

WINDOW = 10
SHINGLE = 3
BLOCK_WORDS = 1_000_000
FOUND = "doc_id bigint, text_hash bigint, n_words bigint, hits array<int>, items array<string>"
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return utf8(text).translate(WORD_BYTES).split()


class Shingles:
    """Shingle values of benchmark items, found fast in documents."""

    def __init__(self, keys: np.ndarray, size: int):
        self.keys, self.size = np.unique(keys), size
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.keys & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in a document that hold one of the keys, and which key it is."""
        values = ngrams(hashes, self.size)
        maybe = np.flatnonzero(self.seen[(values & np.uint64((1 << 20) - 1)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.keys, values[maybe]), len(self.keys) - 1)
        sure = self.keys[at] == values[maybe]
        return maybe[sure], at[sure]


def shingles_by_size(items: list[list[bytes]]) -> dict[int, Shingles]:
    """Shingles of SHINGLE words; an item with fewer words is one shingle of its own size."""
    hashes, keys = WordHashes(), defaultdict(list)
    for words in items:
        size = min(SHINGLE, len(words))
        keys[size].append(ngrams(hashes.of(words), size))
    return {size: Shingles(np.concatenate(values), size) for size, values in keys.items()}


def occurrences(docs: DataFrame, shared) -> dict[tuple[int, int], int]:
    """How often each benchmark shingle (size, number) occurs in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, tables = WordHashes(), shared.value
        totals = {size: np.zeros(len(table.keys), np.int64) for size, table in tables.items()}
        for batch in small_batches(batches):
            for text in batch.column(0).to_pylist():
                values = hashes.of(words_of(text))
                for size, table in tables.items():
                    np.add.at(totals[size], table.places(values)[1], 1)
        for size, total in totals.items():
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), size), pa.int32()), pa.array(found, pa.int64()), pa.array(total[found])],
                names=["size", "number", "n"])

    rows = docs.select("text").mapInArrow(count, "size int, number bigint, n bigint").groupBy("size", "number").agg(F.sum("n").alias("n"))
    return {(r["size"], r["number"]): r["n"] for r in rows.collect()}


def necessary_places(items: list[list[bytes]], tables: dict[int, Shingles], counts: dict[tuple[int, int], int],
                     window: int) -> dict[tuple[int, int], list[tuple[int, int, int, int]]]:
    """For each window its rarest shingle: (size, number) -> [(item, window start, window end, place in the window)]."""
    hashes, found = WordHashes(), defaultdict(list)
    for item, words in enumerate(items):
        size, length = min(SHINGLE, len(words)), min(window, len(words))
        table = tables[size]
        numbers = np.searchsorted(table.keys, ngrams(hashes.of(words), size)).tolist()
        for start in range(len(words) - length + 1):
            inside = range(start, start + length - size + 1)
            rarest = min(inside, key=lambda p: (counts.get((size, numbers[p]), 0), numbers[p]))
            found[size, numbers[rarest]].append((item, start, start + length, rarest - start))
    return dict(found)


def hits_of_block(docs: DataFrame, block: list[tuple[str, list[bytes]]], window: int) -> DataFrame:
    """FOUND rows of every document against one block of items."""
    context = docs.sparkSession.sparkContext
    names, items = [name for name, _ in block], [words for _, words in block]
    tables = shingles_by_size(items)
    counts = occurrences(docs, context.broadcast(tables)) if items else {}
    shared = context.broadcast((names, items, tables, necessary_places(items, tables, counts, window)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        names, items, tables, necessary = shared.value
        for batch in small_batches(batches):
            sizes, hits, found = [], [], []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                values = hashes.of(words)
                hit, inside = np.zeros(len(words), bool), set()
                for size, table in tables.items():
                    for place, number in zip(*(x.tolist() for x in table.places(values))):
                        for item, start, end, shift in necessary.get((size, number), ()):
                            first = place - shift
                            last = first + end - start
                            if first >= 0 and last <= len(words) and words[first:last] == items[item][start:end]:
                                hit[first:last] = True
                                inside.add(names[item])
                sizes.append(len(words))
                hits.append(np.flatnonzero(hit).astype(np.int32))
                found.append(sorted(inside))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(hits, pa.list_(pa.int32())),
                 pa.array(found, pa.list_(pa.string()))], names=["doc_id", "text_hash", "n_words", "hits", "items"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(find, FOUND)


def benchmark_blocks(benchmark: DataFrame, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items with their words, in blocks of about block_words words."""
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text").where("id IS NOT NULL AND text IS NOT NULL").distinct()
    letters = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + letters // (4 * block_words)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()
        yield [(r["id"], words) for r in sorted(rows) if (words := words_of(r["text"]))]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Per document: a hash of its text, number of words, places of hit words, and ids of the items that it has windows of.

    Every document has its own row, also if its id is null or repeated.
    """
    found = [hits_of_block(docs, block, window) for block in benchmark_blocks(benchmark, block_words)]
    if len(found) == 1:
        return found[0]
    merged = found[0]
    for more in found[1:]:
        merged = merged.union(more)
    # Rows with one id and text have the same result, and return as often as each block has found them.
    together = merged.groupBy("doc_id", "text_hash", "n_words").agg(
        F.array_distinct(F.flatten(F.collect_set("hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"), F.count("*").alias("_rows"))
    copies = F.explode(F.sequence(F.lit(1), (F.col("_rows") / len(found)).cast("int")))
    return together.select("doc_id", "text_hash", "n_words", "hits", "items", copies.alias("_copy")).drop("_copy")


def without_benchmark_texts(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no window of the benchmark, with all their columns."""
    hit = benchmark_hits(docs, benchmark, window).where(F.size("hits") > 0).select(F.col("text_hash").alias("_hit")).distinct()
    return docs.join(hit, F.xxhash64(docs["text"]) == hit["_hit"], "left_anti")

