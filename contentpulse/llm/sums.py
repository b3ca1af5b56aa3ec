"""Sums of large vectors that the tasks of a job return, and the most frequent entries of a table of counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VECTOR = "vector binary"
# So many tasks add up the vectors of all others; only their sums reach the driver.
ADDERS = 8


def vector_row(vector: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([vector.astype(np.float64).tobytes()], pa.binary())], names=["vector"])


def total(vectors: DataFrame, size: int) -> np.ndarray:
    """The sum of all vectors (one column of 64-bit floats as bytes); zeros if there are none."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running = np.zeros(size)
        for batch in batches:
            for vector in batch.column(0):
                running += np.frombuffer(vector.as_buffer(), np.float64)
        yield vector_row(running)

    sums = vectors.repartition(ADDERS).mapInArrow(add, VECTOR).collect()
    return np.sum([np.frombuffer(row[0], np.float64) for row in sums], axis=0) if sums else np.zeros(size)


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows with the largest `n`: all above a level that at most `limit` rows reach."""
    level = F.floor(F.log2("n") * 8)
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("rows")).orderBy(F.col("level").desc()).collect()
    held, least = 0, None
    for row in levels:
        held += row["rows"]
        if held > limit:
            break
        least = row["level"]
    return counts.where(level >= least) if least is not None else counts.limit(0)
