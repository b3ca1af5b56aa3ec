"""Words and word n-grams of texts as 64-bit hashes, and the folder for tables kept within a run."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame, SparkSession

from contentpulse.runtime import checkpoint_root

# Odd multipliers that tell the places of an n-gram's words apart.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                   0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)
CACHED_WORDS = 300_000


class WordHashes(dict):
    """Hash of each word; frequent words come from the cache, which stops growing at CACHED_WORDS."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < CACHED_WORDS:
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """One value for each run of n consecutive words."""
    if not 1 <= n <= len(PLACES):
        raise ValueError(f"n-grams have 1 to {len(PLACES)} words")
    if len(hashes) < n:
        return hashes[:0]
    last = len(hashes) - n + 1
    total = hashes[:last] * PLACES[0]
    for k in range(1, n):
        total = total + hashes[k:k + last] * PLACES[k]
    return mixed(total)


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def sliced(batch: pa.RecordBatch, lengths: pa.Array, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in slices whose lengths sum up to about `size`; a longer row has a slice of its own."""
    ends = np.cumsum(pa.compute.fill_null(lengths, 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(at, to - at)
        at = to


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of text, so that word lists stay small."""
    for batch in batches:
        yield from sliced(batch, pa.compute.binary_length(batch.column(batch.schema.get_field_index(text))), size)


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """df written once to the folder that the cluster shares, and read from there."""
    path = f"{checkpoint_root(spark)}/contentpulse/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
