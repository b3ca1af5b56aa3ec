"""Shards of a corpus under a byte limit, by extendible hashing.

A directory maps the leading bits of a document's hash to shards. It starts with
one shard of no bits. A shard over the limit splits on its next bit, and only such
shards do, until all fit. Shards therefore have different depths.

The directory is decided on sums of bytes per hash prefix, which Spark adds up
before it shuffles them. Bytes only fall when a prefix gets longer, so a
document's shard is its shortest prefix that fits.

The hash covers id and text. A document larger than the limit, or rows that agree
in both, cannot be split by bits: they end in a shard of full depth, the only kind
that may exceed the limit. Null texts have no bytes. Other columns of the
documents are kept in the shard files; `shard_id`, `n_bytes` and `shard_bytes` are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentpulse.llm.words import stored

SHARD_BYTES = 64 << 20
# Bits that one round looks at; only shards that are still too large go to the next round.
ROUND_BITS = 12
ALL_BITS = 60
# A directory of at most so many shards (some MB) is sent to every task; a larger one is joined by a shuffle.
BROADCAST_SHARDS = 100_000


def hashed(docs: DataFrame) -> DataFrame:
    """The documents, each as one value `doc`, with their hash as text of 0 and 1, and their size."""
    bits = F.substring(F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0"), 1, ALL_BITS)
    kept = docs.drop("shard_id", "n_bytes", "shard_bytes")
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in kept.columns]).alias("doc"), bits.alias("shard_id"),
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))


def directory(spark: SparkSession, sizes: DataFrame, limit: int) -> DataFrame:
    """(prefix, shard_bytes) of every shard, from rows (shard_id, n_bytes) with full hashes."""
    shards = spark.createDataFrame([], "prefix string, shard_bytes bigint")
    left = sizes.groupBy("shard_id").agg(F.sum("n_bytes").alias("n_bytes"))
    for start in range(0, ALL_BITS + 1, ROUND_BITS + 1):
        end = min(start + ROUND_BITS, ALL_BITS)
        cells = stored(spark, left.groupBy(F.substring("shard_id", 1, end).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes")), "cells")
        depths = cells.select("cell", "n_bytes", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("depth"))
        sums = depths.groupBy(F.substring("cell", F.lit(1), F.col("depth")).alias("prefix"), "depth").agg(F.sum("n_bytes").alias("shard_bytes"))
        fits = sums.where((F.col("shard_bytes") <= limit) | (F.col("depth") == ALL_BITS))
        # A prefix is a shard when it fits and its parent, one bit shorter, does not.
        parents = fits.select(F.col("prefix").alias("parent"), F.col("depth").alias("above"))
        own = (F.substring("prefix", F.lit(1), F.col("depth") - 1) == F.col("parent")) & (F.col("depth") - 1 == F.col("above"))
        shards = shards.union(fits.join(parents, own, "left_anti").select("prefix", "shard_bytes"))
        large = stored(spark, sums.where((F.col("depth") == end) & (F.col("shard_bytes") > limit)).select("prefix"), "large_cells")
        if end == ALL_BITS or large.isEmpty():
            break
        left = left.join(large, F.substring("shard_id", 1, end) == F.col("prefix"), "left_semi")
    return stored(spark, shards, "directory")


def located(rows: DataFrame, shards: DataFrame) -> DataFrame:
    """Hashed documents with the shard that holds them, its size in bytes, and their own."""
    depths = sorted(r[0] for r in shards.select(F.length("prefix")).distinct().collect())
    if shards.count() <= BROADCAST_SHARDS:
        # One lookup per depth in use; texts stay where they are.
        found = rows.withColumns({"prefix": F.lit(None).cast("string"), "shard_bytes": F.lit(None).cast("long")})
        for depth in depths:
            known = shards.where(F.length("prefix") == depth).select(F.col("prefix").alias("at"), F.col("shard_bytes").alias("of"))
            found = found.join(F.broadcast(known), F.substring("shard_id", 1, depth) == F.col("at"), "left").withColumns(
                {"prefix": F.coalesce("prefix", "at"), "shard_bytes": F.coalesce("shard_bytes", "of")}).drop("at", "of")
    else:
        keys = F.explode(F.array(*(F.substring("shard_id", 1, depth) for depth in depths)))
        found = rows.join(rows.select("shard_id").distinct().select("shard_id", keys.alias("prefix")).join(shards, "prefix"), "shard_id")
    return found.select("doc.*", F.concat(F.lit("shard-"), "prefix").alias("shard_id"), "n_bytes", "shard_bytes")


def placed(spark: SparkSession, docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """The documents with the shard that holds them, its size in bytes, and their own."""
    rows = hashed(docs)
    return located(rows, directory(spark, rows.select("shard_id", "n_bytes"), limit))


def write_shards(spark: SparkSession, docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Writes every shard to a folder of its own under path, and returns the stored table.

    There are more writing tasks than shards, so a task writes one or a few, however large the corpus is.
    """
    hashes = hashed(docs)
    shards = directory(spark, hashes.select("shard_id", "n_bytes"), limit)
    rows = located(hashes, shards)
    rows.repartition(max(1, 2 * shards.count()), "shard_id").write.partitionBy("shard_id").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
