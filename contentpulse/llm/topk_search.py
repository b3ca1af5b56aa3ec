"""Exact nearest vectors by inner product, with an impact-ordered index.

Each task indexes its vectors by component: a component's values fall into a few
levels, and the vectors of one level form a posting segment. For a query, a
segment's impact is the most that its component can add to a score. Segments are
processed by descending impact, each adding its impact to the bounds of its
vectors. What the segments not yet processed can still add is known, so a vector
whose bound stays below the best scores found is proven out. Processing stops
when few possible members are left (or no segment); these are scored exactly.

Queries are stored once and taken in blocks of a limited number, each small enough
to be sent to every task; each task returns its best k per query. The answers to a
block are stored before the next one starts.

Components are floor(scale * x). Vectors that are null, empty, or hold a null or
non-finite component take no part; shorter vectors count as filled up with zeros.
Ties go to the smaller id. A query does not find rows of its own id. If a query id
repeats, its smallest vector counts; repeated candidates are returned each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contentpulse.llm.words import stored

SCALE = 1024
LEVELS = 8
QUERY_BLOCK = 2000
INDEXED_TOGETHER = 50_000
FOUND = "query_id bigint, vec_id bigint, score bigint"


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, v) with integer components, without vectors that take no part."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(usable).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"))


def matrix(vectors: list[np.ndarray], width: int) -> np.ndarray:
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[:min(width, len(vector))] = vector[:width]
    return rows


class ImpactIndex:
    """Posting segments of a set of vectors: per component, rows by level of their value."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.segments: list[np.ndarray] = []
        parts, lows, highs = [], [], []
        for part in range(rows.shape[1]):
            column = rows[:, part]
            least = column.min()
            level = (column - least) // ((column.max() - least) // LEVELS + 1)
            order = np.argsort(level, kind="stable")
            for members in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
                self.segments.append(members)
                parts.append(part), lows.append(column[members].min()), highs.append(column[members].max())
        self.parts, self.lows, self.highs = np.array(parts), np.array(lows), np.array(highs)

    def best(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows, all ties at the end included."""
        weights = query[self.parts]
        impact = np.maximum(weights * self.lows, weights * self.highs)
        least = np.full(len(query), np.iinfo(np.int64).max)
        np.minimum.at(least, self.parts, impact)
        gain = impact - least[self.parts]
        order = np.argsort(-gain, kind="stable")
        # The most that segments from each place of the order on can add, over all components.
        ahead = np.zeros(len(order) + 1, np.int64)
        top = np.zeros(len(query), np.int64)
        for place in range(len(order) - 1, -1, -1):
            segment = order[place]
            ahead[place] = ahead[place + 1] + gain[segment] - top[self.parts[segment]]
            top[self.parts[segment]] = gain[segment]
        bounds = np.full(len(self.ids), least.sum(), np.int64)
        others = self.ids != own
        possible, floor = np.flatnonzero(others), None
        for place, segment in enumerate(order):
            bounds[self.segments[segment]] += gain[segment]
            if place % 32 == 31 and len(possible) > k:
                # Exact scores of the rows that look best so far bound the k-th best score from below.
                leading = possible[np.argpartition(-bounds[possible], k)[:k + 1]]
                scores = np.partition(self.rows[leading] @ query, -k)[-k]
                floor = scores if floor is None else max(floor, scores)
                possible = possible[bounds[possible] + ahead[place + 1] >= floor]
                if len(possible) <= 8 * k:
                    break
        scores = self.rows[possible] @ query
        if len(scores) > k:
            kept = scores >= np.partition(scores, -k)[-k]
            possible, scores = possible[kept], scores[kept]
        first = np.lexsort((self.ids[possible], -scores))[:k]
        return self.ids[possible][first], scores[first]


def search_block(vectors: DataFrame, queries: list, k: int) -> DataFrame:
    """The best k rows of every task for each query (id, v)."""
    width = max(len(q["v"]) for q in queries)
    shared = vectors.sparkSession.sparkContext.broadcast(
        (np.array([q["vec_id"] for q in queries]), matrix([np.array(q["v"]) for q in queries], width)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, wanted = shared.value
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def answers() -> Iterator[pa.RecordBatch]:
            if not waiting:
                return
            index = ImpactIndex(*(np.concatenate(x) for x in zip(*waiting)))
            waiting.clear()
            for own, query in zip(query_ids.tolist(), wanted):
                ids, scores = index.best(own, query, k)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), own)), pa.array(ids), pa.array(scores)],
                                                 names=["query_id", "vec_id", "score"])

        for batch in batches:
            if batch.num_rows:
                column = batch.column(1)
                parts = np.split(column.flatten().to_numpy(zero_copy_only=False), np.cumsum(column.value_lengths().to_numpy())[:-1])
                waiting.append((batch.column(0).to_numpy(zero_copy_only=False), matrix(parts, wanted.shape[1])))
            if sum(len(ids) for ids, _ in waiting) >= INDEXED_TOGETHER:
                yield from answers()
        yield from answers()

    return vectors.where("vec_id IS NOT NULL").mapInArrow(search, FOUND)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = QUERY_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k vectors with the highest inner products, for each query."""
    spark = vectors.sparkSession
    wanted = stored(spark, queries.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("v").alias("v")), "queries")
    blocks = -(-wanted.count() // block)
    if blocks > 1:
        # Sorted by block, so that reading one skips the files' other parts.
        numbered = wanted.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
        wanted = stored(spark, numbered.repartitionByRange("block").sortWithinPartitions("block"), "query_blocks")
    found = spark.createDataFrame([], FOUND)
    for number in range(blocks):
        rows = (wanted.where(F.col("block") == number) if blocks > 1 else wanted).collect()
        if rows:
            found = found.union(stored(spark, search_block(vectors, rows, k), "found"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
