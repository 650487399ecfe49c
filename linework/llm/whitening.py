"""Whiten embeddings: project them on their principal components and give each the same variance.

Components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred rows X.  It
turns one direction v after the other into a direction u = Xv of the rows and from there
into the next v = X'u, always orthogonal to all before.  What links the two sets is
a small matrix, bidiagonal but for rounding, whose singular values and vectors give those of X.

u has an entry for each row, but is a combination of the columns of X.  So the
driver keeps its few coefficients w, with u = Xw, and never its entries: a task multiplies
its rows by v and the result by its rows again, and only sums of one vector's size leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values below this share of the largest count as zero.
ZERO = 1e-12
# The driver adds up the sums of at most so many tasks, else other tasks do.
SUMMED_BY_DRIVER = 500
# Entries of vectors in a partition.
VALUES_AT_ONCE = 4_000_000


class Whitening(NamedTuple):
    """A fitted transformation; components are rows, by falling variance."""

    count: int  # rows that it was fitted on
    centre: tuple[np.ndarray, np.ndarray]  # to be subtracted one after the other, for full precision
    components: np.ndarray
    deviations: np.ndarray  # standard deviation along each component
    explained: np.ndarray  # share of each in the variance of all dimensions

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.centre[0]) - self.centre[1]) @ (self.components / self.deviations[:, None]).T


def usable(vector: Column) -> Column:
    """True for a vector with entries, all of which are finite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (
        F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(vectors), -1)


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of ``part`` over all blocks of rows; it gives ``size`` numbers for each."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                total += part(_matrix(batch["embedding"]))
        yield pa.RecordBatch.from_pydict({"place": np.arange(size), "total": total})

    sums = rows.mapInArrow(add, "place long, total double")
    if rows.rdd.getNumPartitions() > SUMMED_BY_DRIVER:
        sums = sums.groupBy("place").agg(F.sum("total").alias("total"))
    found = sums.toArrow()
    return np.bincount(found["place"].to_numpy(), weights=found["total"].to_numpy(), minlength=size)


def _fitted(vectors: DataFrame) -> DataFrame:
    """The different usable vectors, in partitions of some size, since every pass costs time for each partition."""
    rows = vectors.where(usable(F.col("embedding"))).select(F.col("embedding").cast("array<double>").alias("embedding"))
    values = rows.agg(F.sum(F.size("embedding"))).first()[0] or 0
    return rows.distinct().coalesce(1 + values // VALUES_AT_ONCE)


def _orthogonal(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    """What is left of a vector without its parts along others, taken off twice against rounding."""
    for _ in range(2):
        vector = vector - (others @ vector) @ others
    return vector


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], size: int, energy: float,
                  wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``wanted`` singular values of X and their right singular vectors, as rows.

    ``product`` gives X'(Xv) for a direction v of ``size`` entries, and ``energy`` is the sum of
    squares of X.  Stops once the wanted values are exact and nothing outside of the
    directions seen so far has energy for a larger one, after ``size`` products at the latest.
    """
    random = np.random.default_rng(0)
    seen, coefficients, images = (np.zeros((0, size)) for _ in range(3))  # v, w and X'Xw = X'u
    links = np.zeros((0, 0))  # one row for each u, one column for each v
    following = random.normal(size=size)
    while True:
        following = _orthogonal(following / np.linalg.norm(following), seen)
        following /= np.linalg.norm(following)
        seen = np.vstack([seen, following])
        w, image, along = following, product(following), np.zeros(len(coefficients))
        for _ in range(2):
            parts = coefficients @ image
            w, image, along = w - parts @ coefficients, image - parts @ images, along + parts
        links = np.column_stack([links, along])
        norm = np.sqrt(max(w @ image, 0.0))
        rest = np.zeros(size)
        if norm > ZERO * np.sqrt(energy):
            coefficients, images = np.vstack([coefficients, w / norm]), np.vstack([images, image / norm])
            links = np.vstack([links, np.append(np.zeros(len(seen) - 1), norm)])
            rest = _orthogonal(images[-1], seen)
        left, values, right = np.linalg.svd(links, full_matrices=False)
        beyond = np.linalg.norm(rest)
        if len(seen) == size:
            break
        found = len(values) >= wanted and (not len(values) or (
            (beyond * np.abs(left[-1, :wanted]) <= 1e-14 * values[0]).all()
            and energy - (values ** 2).sum() < values[wanted - 1] ** 2))
        if found or energy - (values ** 2).sum() <= ZERO ** 2 * energy:
            break
        # Without a next direction the search goes on in what is left.
        following = rest if beyond > ZERO * np.sqrt(energy) else _orthogonal(random.normal(size=size), seen)
    return values[:wanted], right[:wanted] @ seen


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on the different vectors of the column ``embedding``; copies count once.

    Vectors that are NULL or empty or have a NULL or non-finite entry are left out; the
    others must have the same length, and None is returned if there are none.  There are
    fewer components if the vectors vary in fewer directions.  Takes a pass over the
    vectors for each dimension, or less if few directions hold most of the variance.
    """
    rows = _fitted(vectors).persist()
    try:
        lengths = rows.agg(F.min(F.size("embedding")), F.max(F.size("embedding")), F.count(F.lit(1))).first()
        if not lengths[2]:
            return None
        if lengths[0] != lengths[1]:
            raise ValueError(f"vectors have {lengths[0]} to {lengths[1]} entries")
        size, count = lengths[1], lengths[2]
        first = _total(rows, lambda x: x.sum(axis=0), size) / count
        second = _total(rows, lambda x: (x - first).sum(axis=0), size) / count

        def centred(x: np.ndarray) -> np.ndarray:
            return (x - first) - second

        energy = _total(rows, lambda x: (centred(x) ** 2).sum(axis=0), size).sum()
        values, directions = np.zeros(0), np.zeros((0, size))
        if energy > 0:
            values, directions = bidiagonalise(
                lambda v: _total(rows, lambda x: (own := centred(x)).T @ (own @ v), size), size, energy, components)
        some = values > 1e-8 * values.max(initial=0)
        return Whitening(count, (first, second), directions[some], values[some] / np.sqrt(count),
                         values[some] ** 2 / max(energy, 1e-300))
    finally:
        rows.unpersist()


def whiten(vector: Column, model: Whitening) -> Column:
    """Coordinates along the components, each with mean 0 and variance 1 over the fitted vectors.

    NULL for a vector that :func:`fit_whitening` leaves out.
    """
    @F.arrow_udf("array<double>")
    def whitened(vectors: pa.Array) -> pa.Array:
        out = model.apply(_matrix(vectors.drop_null())) if vectors.null_count < len(vectors) else np.zeros((0, 0))
        ends = np.append(0, np.cumsum(vectors.is_valid().to_numpy(zero_copy_only=False) * len(model.deviations)))
        empty = pa.array(np.append(vectors.is_null().to_numpy(zero_copy_only=False), False))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32), mask=empty.to_numpy(zero_copy_only=False)), pa.array(out.ravel()))

    return whitened(F.when(usable(vector), vector).cast("array<double>"))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors, copies counted once, is from the identity, at its worst entry."""
    size = len(model.deviations)
    if not size:
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        own = model.apply(x)
        return np.append(own.T @ own, own.sum(axis=0))

    total = _total(_fitted(vectors), moments, size * size + size) / model.count
    means = total[size * size:]
    return float(np.abs(total[:size * size].reshape(size, size) - np.outer(means, means) - np.eye(size)).max())
