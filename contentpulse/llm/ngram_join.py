"""Documents whose sets of word n-grams overlap by a Jaccard share: an exact self-join.

Documents with the same set form one class; only classes are compared. Every
class orders its n-grams from rare to frequent by a corpus-wide order. Two sets
that reach the threshold must share at least m n-grams within their first
n - ceil(threshold * n) + m. How many matches m a class asks for follows from the
candidates that its prefix is expected to bring: frequent n-grams make the prefix
longer, and a pair must then share more of it before it is verified. A pair
shares at least the smaller m of its two classes.

The corpus-wide order comes from counts of all n-grams in a table of fixed size.
N-grams that fall on the same entry share a count, which affects speed only.

Large groups of near copies are not paired up. First every class is verified
against one hub, the class with the fewest rarer n-grams among those it shares a
prefix n-gram with. Linked classes form components; all remaining candidates
between different components are then verified, so no link that could join two
components is missed.

Definitions: words are runs of characters other than ASCII white space, with A-Z
lower-cased; n-grams are compared by 64-bit hashes. A text with fewer words than
n has all its words as one n-gram. Null, empty and blank texts have no n-grams
and link with nothing. Rows that share an id are one document. A row without an
id has no component. Only the id and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentpulse.llm.components import connected_components
from contentpulse.llm.words import WordHashes, mixed, ngrams, small_batches, stored, utf8

# Entries of the count table (4 bytes each) and the most matches that a pair is asked for.
COUNT_ENTRIES = 1 << 21
MOST_MATCHES = 5
# Candidates that one match more is asked for, doubled for each further one.
CANDIDATES_PER_MATCH = 8
# Bits of the filter that tells which documents have candidates.
FILTER_BITS = 1 << 26
CHUNK = 1 << 12


def ngram_set(hashes: WordHashes, text: str | None, n: int) -> np.ndarray:
    """The distinct n-grams of a text, sorted by hash."""
    words = utf8(text).lower().split()
    if not words:
        return np.empty(0, np.uint64)
    values = hashes.of(words)
    if len(words) < n:
        return mixed(ngrams(values, len(words)) + np.uint64(len(words)))
    return np.unique(ngrams(values, n))


def corpus_counts(docs: DataFrame, n: int, entries: int = COUNT_ENTRIES) -> np.ndarray:
    """Number of documents with an n-gram on each entry of a table of fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = WordHashes(), np.zeros(entries, np.int32)
        for batch in small_batches(batches):
            for text in batch.column(0).to_pylist():
                np.add.at(counts, (ngram_set(hashes, text, n) & np.uint64(entries - 1)).astype(np.int64), 1)
        if counts.any():
            parts = counts.reshape(-1, CHUNK)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts])],
                                             names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[part] = total.get(part, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(total), pa.int32()), pa.array([np.minimum(x, 2**31 - 1).astype(np.int32).tobytes() for x in total.values()])],
                names=["part", "counts"])

    schema = "part int, counts binary"
    summed = docs.select("text").mapInArrow(count, schema).repartition(entries // CHUNK, "part").mapInArrow(add, schema)
    table = np.zeros((entries // CHUNK, CHUNK), np.int32)
    for row in summed.collect():
        table[row["part"]] = np.frombuffer(row["counts"], np.int32)
    return table.reshape(-1)


def prefixes(docs: DataFrame, counts, n: int, percent: int) -> DataFrame:
    """Per document: the size and digest of its set, the matches it asks for, and its prefix."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, table = WordHashes(), counts.value
        usual = int(np.median(table))
        for batch in small_batches(batches):
            sizes, keys, sums, matches, starts = [], [], [], [], []
            for text in batch.column(1).to_pylist():
                grams = ngram_set(hashes, text, n)
                size = len(grams)
                if not size:
                    for column, value in ((sizes, 0), (keys, None), (sums, None), (matches, 0), (starts, None)):
                        column.append(value)
                    continue
                count = table[(grams & np.uint64(len(table) - 1)).astype(np.int64)]
                base = size - -(-percent * size // 100) + 1
                first = min(size, base + MOST_MATCHES - 1)
                order = np.lexsort((grams, count))[:first] if first < size else np.lexsort((grams, count))
                expected = int(np.maximum(count[order[:base]].astype(np.int64) - usual - 1, 0).sum())
                asked = 1 + min(MOST_MATCHES - 1, (expected // CANDIDATES_PER_MATCH).bit_length(), first - base)
                sizes.append(size)
                keys.append(np.bitwise_xor.reduce(mixed(grams)).astype(np.int64))
                sums.append(grams.sum().astype(np.int64))
                matches.append(asked)
                starts.append(grams[order[:base + asked - 1]].astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(sums, pa.int64()), pa.array(matches, pa.int32()),
                 pa.array(starts, pa.list_(pa.int64()))], names=["doc_id", "size", "key", "total", "matches", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id bigint, size bigint, key bigint, total bigint, matches int, prefix array<bigint>")


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has a bit for every given id, and for few others."""
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    parts = ids.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number(F.col("bit") + 1).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(F.col("bit") + 1)).alias("bits"))
    table = np.zeros((FILTER_BITS // 32768 + 1, 4096), np.uint8)
    for row in parts.collect():
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return table


def sets_of(spark: SparkSession, docs: DataFrame, ids: DataFrame, n: int) -> DataFrame:
    """(id, grams) of the given documents, and of few others."""
    bits = spark.sparkContext.broadcast(id_filter(ids))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, table = WordHashes(), bits.value
        for batch in small_batches(batches):
            bit = batch.column(2).to_numpy()
            # Bucket numbers start at 1 and hold 32768 bits each.
            inside = table[bit // 32768 + 1, bit % 32768 // 8] >> (bit % 8).astype(np.uint8) & 1
            kept = batch.filter(pa.array(inside.astype(bool)))
            grams = [ngram_set(hashes, text, n).astype(np.int64) for text in kept.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([kept.column(0), pa.array(grams, pa.list_(pa.int64()))], names=["id", "grams"])

    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    return docs.where("doc_id IS NOT NULL").select("doc_id", "text", bit.alias("bit")).mapInArrow(
        read, "id bigint, grams array<bigint>")


def verified(spark: SparkSession, docs: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the threshold."""
    pairs = stored(spark, pairs, "candidates")
    sets = sets_of(spark, docs, pairs.select(F.col("a").alias("id")).union(pairs.select("b")), n)
    left = pairs.join(sets.select(F.col("id").alias("a"), F.col("grams").alias("x")), "a")
    both = left.join(sets.select(F.col("id").alias("b"), F.col("grams").alias("y")), "b")
    shared = F.size(F.array_intersect("x", "y"))
    return both.select("a", "b", F.size("x").alias("nx"), F.size("y").alias("ny"), shared.alias("shared")).where(
        F.col("shared") * 100 >= percent * (F.col("nx") + F.col("ny") - F.col("shared"))).select("a", "b")


def least_common(percent: int) -> Column:
    """Common n-grams that sets x and y need to reach the threshold."""
    return F.floor((percent * (F.col("x.size") + F.col("y.size")) + 99 + percent) / (100 + percent)).cast("int")


def within_reach(percent: int) -> Column:
    """Length and position bounds of entries x and y that share an n-gram.

    A pair whose first common n-gram lies further back has too few left.
    """
    return ((F.col("x.size") * 100 >= F.col("y.size") * percent) & (F.col("y.size") * 100 >= F.col("x.size") * percent)
            & (F.col("x.place") <= F.col("x.size") - least_common(percent))
            & (F.col("y.place") <= F.col("y.size") - least_common(percent)))


def with_enough_matches(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that share as many prefix n-grams as their expected candidates ask for."""
    side = F.struct("size", "matches", "prefix")
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), side.alias("x")), "a").join(
        sets.select(F.col("doc_id").alias("b"), side.alias("y")), "b")
    asked = F.least("x.matches", "y.matches")
    shared = F.array_intersect(F.slice("x.prefix", F.lit(1), F.col("x.size").cast("int") - least_common(percent) + asked),
                               F.slice("y.prefix", F.lit(1), F.col("y.size").cast("int") - least_common(percent) + asked))
    return both.where(F.size(shared) >= asked).select("a", "b")


def near_duplicate_components(spark: SparkSession, docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) per document; components join documents through links.

    Two documents link when 100 * common n-grams >= percent * all n-grams of both.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = spark.sparkContext.broadcast(corpus_counts(docs, n))
    described = stored(spark, prefixes(docs, counts, n, percent), "prefixes")
    classes = stored(spark, described.where("size > 0 AND doc_id IS NOT NULL").groupBy("key", "total")
                     .agg(F.min("doc_id").alias("class")), "classes")
    own = described.join(classes.select(F.col("class").alias("doc_id")).distinct(), "doc_id", "left_semi")
    entries = own.select(F.col("doc_id").alias("id"), "size", F.posexplode(
        F.slice("prefix", F.lit(1), F.size("prefix") - F.col("matches") + 1)).alias("place", "gram"))
    hubs = entries.groupBy("gram").agg(F.count("*").alias("n"), F.min(F.struct("place", "id", "size")).alias("hub")).where("n > 1")
    entries = stored(spark, entries.join(hubs, "gram"), "shared_prefixes")

    near = entries.select("id", F.struct("size", "place").alias("x"), F.col("hub").alias("y")).where(
        (F.col("id") != F.col("y.id")) & within_reach(percent))
    best = near.groupBy("id", F.col("y.id").alias("hub_id")).agg(F.count("*").alias("n")).groupBy(F.col("id").alias("a")).agg(
        F.max_by("hub_id", "n").alias("b"))
    links = stored(spark, verified(spark, docs, best, n, percent), "links")
    component = connected_components(spark, links)

    placed = entries.join(component.withColumnRenamed("node", "id"), "id", "left").select(
        "gram", "id", "size", "place", F.coalesce("component", "id").alias("component"))
    divided = placed.groupBy("gram").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    placed = stored(spark, placed.join(divided.select("gram"), "gram", "left_semi"), "divided_prefixes")
    apart = placed.alias("x").join(
        placed.alias("y"), (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") < F.col("y.component")) & within_reach(percent))
    rest = stored(spark, apart.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct(), "pairs")
    more = verified(spark, docs, with_enough_matches(rest, described, percent), n, percent)
    component = connected_components(spark, links.union(more))

    by_class = classes.join(component.withColumnRenamed("node", "class"), "class", "left").select(
        "key", "total", F.coalesce("component", "class").alias("component"))
    return described.join(by_class, ["key", "total"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.least(F.coalesce("component", "doc_id"), "doc_id")).alias("component_id"))
