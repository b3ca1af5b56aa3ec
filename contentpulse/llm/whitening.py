"""Whitening of embeddings: their leading principal components, scaled to equal variance.

The components are found by Chebyshev-filtered subspace iteration. One pass over the
vectors multiplies a small block of directions with the covariance matrix, which is never
built. A Chebyshev polynomial of such products damps all directions below the block's
smallest eigenvalue; orthogonalisation (QR) and a Rayleigh-Ritz step then give the next
estimate. This goes on until the residual of every wanted component is certified small, or
cannot fall further in 64-bit arithmetic.

Components are integers, floor(scale * c) + offset, so that counts, sums and deviations are
exact. The fit uses each distinct vector once. Vectors that are null or hold a null or
non-finite entry are left out; shorter vectors count as filled up with zeros. Components
without variance are not returned, so a table with one distinct vector, or none, gives no
rows. Repeated rows and null ids are returned as they are. Other columns are passed by.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentpulse.llm.sums import VECTOR, total, vector_row
from contentpulse.llm.words import sliced, stored

SCALE, OFFSET = 64, 1_000_000
# The block holds more directions than are wanted; the others bound the spectrum to damp.
SPARE = 16
DEGREE = 8
CERTIFIED = 1e-14
MOST_ROUNDS = 200
READ_TOGETHER = 1 << 20
WHITENED = "vec_id bigint, deviation decimal(38,0), component int, whitened double"


def integer_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """(vec_id, x) of the vectors that take part, all filled up to the width of the longest, and that width."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    taking_part = vectors.where(F.col("embedding").isNotNull() & F.coalesce(usable, F.lit(False)))
    width = taking_part.agg(F.max(F.size("embedding"))).first()[0] or 0
    whole = F.transform("embedding", lambda c: (F.floor(c.cast("double") * SCALE) + OFFSET).cast("long"))
    filling = F.array_repeat(F.lit(OFFSET).cast("long"), F.lit(width) - F.size("embedding"))
    return taking_part.select(F.col("vec_id").cast("long").alias("vec_id"), F.concat(whole, filling).alias("x")), width


def matrices(batches: Iterator[pa.RecordBatch], column: int, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for whole in batches:
        for batch in sliced(whole, whole.column(column).value_lengths(), READ_TOGETHER):
            yield batch, batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass
class Fit:
    """Distinct vectors with their number and sums, and what was learned from them."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    trace: float
    identity_error: float


class Covariance:
    """Products of the covariance matrix with blocks of directions; each is one pass over the vectors."""

    def __init__(self, rows: DataFrame, n: int, sums: np.ndarray):
        self.rows, self.n, self.sums, self.trace = rows, n, sums, 0.0

    def times(self, block: np.ndarray) -> np.ndarray:
        n, sums, (width, count) = self.n, self.sums, block.shape

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part, squares = np.zeros((width, count)), 0.0
            for _, x in matrices(batches, 0, width):
                centred = (n * x - sums) / n
                part += centred.T @ (centred @ block)
                squares += float((centred * centred).sum())
            yield vector_row(np.append(part, squares))

        found = total(self.rows.mapInArrow(multiply, VECTOR), block.size + 1) / n
        self.trace = float(found[-1])
        return found[:-1].reshape(block.shape)


def leading(covariance: Covariance, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of the covariance matrix."""
    size = min(width, wanted + SPARE)
    block = np.linalg.qr(np.random.default_rng(1).normal(size=(width, size)))[0]
    least = np.inf
    for _ in range(MOST_ROUNDS):
        product = covariance.times(block)
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        if size == width or values[0] <= 0:
            break
        residual = np.linalg.norm(product - block * values, axis=0)[:wanted].max() / values[0]
        # Rounding stops the fall of residuals that are already small.
        if residual <= CERTIFIED or (residual < 1e-11 and residual > least / 2):
            break
        least = min(least, residual)
        # Eigenvalues from 0 to the block's smallest map to -1..1, where the polynomial stays small.
        middle = max(values[-1], 1e-12 * values[0]) / 2
        before, now = block, (product - middle * block) / middle
        for _ in range(DEGREE - 1):
            before, now = now, 2 * (covariance.times(now) - middle * now) / middle - before
            largest = np.abs(now).max()
            before, now = before / largest, now / largest
        block = np.linalg.qr(now)[0]
    return values[:wanted], block[:, :wanted]


def fit(spark: SparkSession, vectors: DataFrame, width: int, wanted: int) -> Fit | None:
    """Components of the distinct vectors `x`; None if there are none."""
    rows = stored(spark, vectors.select("x").distinct(), "distinct_vectors")
    n = rows.count()
    if not n or not width:
        return None
    counted = rows.agg(*[F.sum(F.col("x")[k]).alias(f"s{k}") for k in range(width)]).first()
    covariance = Covariance(rows, n, np.array(counted, np.int64))
    variances, directions = leading(covariance, width, min(wanted, width))
    varied = variances > 1e-12 * max(covariance.trace, 1e-300)
    variances, directions = variances[varied], directions[:, varied]
    error = 0.0
    if len(variances):
        scaled = directions / np.sqrt(variances)
        error = float(np.abs(scaled.T @ covariance.times(scaled) - np.eye(len(variances))).max())
    return Fit(n, covariance.sums, directions, variances, covariance.trace, error)


def squared_lengths(away: np.ndarray) -> pa.Array:
    """Exact sums of squares of the rows, also where they exceed 64 bits."""
    if away.size and float(np.abs(away).max()) ** 2 * away.shape[1] < 2 ** 62:
        return pa.array((away * away).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([Decimal(sum(c * c for c in row)) for row in away.tolist()], pa.decimal128(38, 0))


def whiten(spark: SparkSession, vectors: DataFrame, wanted: int = 16) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) of every vector and component.

    deviation is the exact squared distance of n * x from the sum of the distinct vectors.
    """
    rows, width = integer_vectors(vectors)
    found = fit(spark, rows, width, wanted)
    schema = "component int, n bigint, explained double, identity_error double"
    if found is None:
        found = Fit(1, np.zeros(width, np.int64), np.zeros((width, 0)), np.zeros(0), 0.0, 0.0)
    scaled, count = found.directions / np.sqrt(found.variances), len(found.variances)
    n, sums = found.n, found.sums

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in matrices(batches, 1, width) if count else ():
            away = n * x - sums
            each = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(each)), squared_lengths(away).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))), pa.array((away / n @ scaled).ravel())],
                names=["vec_id", "deviation", "component", "whitened"])

    facts = spark.createDataFrame(
        [(k + 1, n, float(v / found.trace), found.identity_error) for k, v in enumerate(found.variances)], schema)
    return rows.mapInArrow(project, WHITENED).join(F.broadcast(facts), "component").select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")
