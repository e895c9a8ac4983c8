"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Let X be the table of centred vectors.  Starting from random directions v, each
pass over the table forms u = Xv and then X'u, for a few directions at once.
Every new u and v is made orthogonal to all earlier ones, so in these bases X
shrinks to a small band matrix.  Its singular value decomposition gives the
principal components and the standard deviations along them.

The long vectors u have one number per row of the table.  They are never
stored: each is X times a short vector w, and tasks compute their part anew.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodmill.llm.staging import stage
from moodmill.llm.sums import sum_arrays

#: Numbers in one stored block of vectors.
BLOCK_NUMBERS = 1 << 19
#: Directions that one pass over the vectors multiplies.
DIRECTIONS = 16
#: Components count as found when what is missing of them is smaller than this part of the largest deviation.
TOLERANCE = 1e-13
#: Directions of a pass with less than this part of the variance of its largest are made orthogonal once more.
WELL_APART = 1e-4


@dataclass(frozen=True)
class Whitening:
    """Principal components of ``count`` distinct vectors.

    ``components`` has a unit vector per column, by falling ``variances``;
    ``total_variance`` is that of all directions.  ``identity_error`` is the
    largest difference between the whitened vectors' covariance and the
    identity, measured on the vectors.
    """
    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def whiten(self, vector: Column) -> Column:
        """The vector along each component in standard deviations; null along components without variance."""
        mean, parts, spread = self.sums / self.count, self.components, np.sqrt(self.variances)

        def apply(column: pa.Array) -> pa.Array:
            known = column.is_valid().to_numpy(zero_copy_only=False)
            scores = np.zeros((len(column), len(spread)))
            with np.errstate(divide="ignore", invalid="ignore"):
                scores[known] = (_matrix(column.drop_null(), len(mean)) - mean) @ parts / spread
            values = pa.array(scores.ravel(), mask=np.tile(spread == 0, len(column)))
            ends = np.arange(len(column) + 1, dtype=np.int32) * len(spread)
            return pa.ListArray.from_arrays(pa.array(ends), values, mask=pa.array(~known))

        return F.arrow_udf(apply, "array<double>")(vector)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def is_whole(vector: Column) -> Column:
    """True for vectors with at least one entry, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _orthonormal(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to ``basis``."""
    size = np.linalg.norm(vectors, axis=0).max(initial=0)
    for _ in range(2):
        vectors = vectors - basis @ (basis.T @ vectors)
        left, values, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = left[:, values > 1e-10 * size]
        size = 1.0
    return vectors


def fit_whitening(vectors: DataFrame, vector_col: str, components: int = 4) -> Whitening | None:
    """The leading ``components`` of the distinct vectors of a table; None if it has none.

    Vectors that ``is_whole`` rejects are left out, and so are those whose
    length is not the most common one.  Repeated vectors count once.  There
    are never more components than entries in a vector.
    """
    whole = vectors.select(F.col(vector_col).alias("vector")).where(is_whole(F.col("vector")))
    common = whole.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return None
    width = common["width"]
    exact = isinstance(whole.schema["vector"].dataType.elementType, T.IntegralType)
    dtype = np.int64 if exact else np.float64
    rows_at_once = max(BLOCK_NUMBERS // width, 1)

    def blocks(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, rows_at_once):
                rows = _matrix(batch.column(0).slice(at, rows_at_once), width).astype(dtype)
                yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary())], ["rows"])

    stored = stage(whole.where(F.size("vector") == width).distinct().mapInArrow(blocks, "rows binary"), "vectors")

    def read(batch: pa.RecordBatch):
        for blob in batch.column(0):
            yield np.frombuffer(blob.as_buffer(), dtype).reshape(-1, width)

    totals = sum_arrays(stored, lambda batch: sum(np.r_[len(rows), rows.sum(0)] for rows in read(batch)), width + 1, dtype)
    count, sums = int(totals[0]), totals[1:]
    mean = sums / count

    def multiply(known: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """For u = X new: X'u, its products with X known and with itself, and the sum of X's squares."""
        every = np.concatenate([known, new], 1)
        first, last = new.shape[1], every.shape[1]

        def value(batch: pa.RecordBatch) -> np.ndarray:
            total = np.zeros((width + last) * first + 1)
            for rows in read(batch):
                centred = rows - mean
                long = centred @ every
                own = long[:, last - first:]
                total += np.r_[(centred.T @ own).ravel(), (long.T @ own).ravel(), np.square(centred).sum()]
            return total

        total = sum_arrays(stored, value, (width + last) * first + 1)
        return (total[:width * first].reshape(width, first), total[width * first:-1].reshape(last, first), float(total[-1]))

    rng = np.random.default_rng(3)
    right = np.zeros((width, 0))  # all v so far
    short = np.zeros((width, 0))  # the w of all u so far
    back = np.zeros((width, 0))  # X'u of all u so far
    new = _orthonormal(rng.standard_normal((width, min(DIRECTIONS, width))), right)
    while True:
        right = np.concatenate([right, new], 1)
        w = new - short @ (back.T @ new)
        while True:
            product, inner, squares = multiply(short, w)
            again = inner[:short.shape[1]]
            values, turn = np.linalg.eigh(inner[short.shape[1]:] - again.T @ again)
            keep = values > 1e-13 * max(values.max(), 1e-13 * squares)
            turn = turn[:, keep] / np.sqrt(values[keep])
            w, product = (w - short @ again) @ turn, (product - back @ again) @ turn
            if not keep.any() or values[keep].min() > WELL_APART * values.max():
                break
        short, back = np.concatenate([short, w], 1), np.concatenate([back, product], 1)

        left, deviations, axes = np.linalg.svd(back.T @ right)  # of the band matrix U'XV
        missing = back - right @ (right.T @ back)
        lead = min(components, len(deviations))
        found = lead == components and np.linalg.norm(missing @ left[:, :lead]) <= TOLERANCE * deviations[0]
        if found or right.shape[1] == width:
            break
        new = _orthonormal(product, right)
        if not new.shape[1]:  # nothing leads out of the known directions: go on from others
            new = _orthonormal(rng.standard_normal((width, min(DIRECTIONS, width - right.shape[1]))), right)

    lead = min(components, width)
    deviations = np.r_[deviations, np.zeros(width)][:lead]
    deviations[deviations ** 2 <= 1e-13 * squares] = 0
    parts = (right @ axes.T)[:, :lead]
    variances = deviations ** 2 / count
    real = variances > 0
    error = 0.0
    if real.any():
        scaled = parts[:, real] / np.sqrt(variances[real])
        _, inner, _ = multiply(np.zeros((width, 0)), scaled)
        error = float(np.abs(inner / count - np.eye(int(real.sum()))).max())
    return Whitening(count, sums, parts, variances, squares / count, error)
