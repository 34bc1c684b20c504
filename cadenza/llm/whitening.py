"""Whitening of embedding vectors by shifted Cholesky QR.

The centred vectors are a tall matrix that stays in Spark. A pass over it adds up its Gram
matrix, whose Cholesky factor R makes the columns nearly orthogonal: each row is solved
against R. The next pass does the same to what the first has left. The first factor is
shifted a little so that it exists for badly conditioned vectors too. The product of the
factors is the R of a QR factorisation, exact to rounding, and its singular vectors are
the principal components, without the loss of digits that comes with an eigen-decomposition
of the covariance. Only sums and small square matrices reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSES = 3
# Directions with less than this share of the largest spread count as having none.
FLAT = 1e-10


@dataclass
class Whitening:
    """What whitens a vector: number and exact sums of the fitted vectors, unit components
    by falling variance, the variance along each and in total, and the largest entry by
    which the covariance of the whitened vectors differs from the identity."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Whole numbers less their mean, rounded once."""
        whole, part = zip(*(divmod(s, self.n) for s in self.sums))
        return (x - np.array(whole)) - np.array(part) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.variances)[:, None]).T

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The sum of ``(n * x - sum) ** 2`` over the dimensions, exactly; None beyond 64 bits."""
        whole, part = (np.array(v) for v in zip(*(divmod(s, self.n) for s in self.sums)))
        off, rest = x - whole, sum(int(p) ** 2 for p in part)
        squares, mixed = (off * off).sum(1).tolist(), (off @ part).tolist()
        exact = [self.n * (self.n * s - 2 * m) + rest for s, m in zip(squares, mixed)]
        return [v if v < 1 << 63 else None for v in exact]


def usable_vectors(rows: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has neither null nor non-finite entries and as many entries as most
    of them (the larger number if two are as frequent). Empty vectors are left out."""
    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))
    rows = rows.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)
    most = rows.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size(column) == (most["size"] if most else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _totals(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``part`` over blocks of the vectors. Every task adds up its own first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column(0))).ravel()
                own = found if own is None else own + found
        if own is not None:
            yield pa.RecordBatch.from_arrays([pa.array([own])], ["part"])

    entries = vectors.mapInArrow(run, f"part array<{kind}>").select(F.posexplode("part").alias("at", "value"))
    return entries.groupBy("at").agg(F.sum("value").alias("value")).toArrow().sort_by("at")["value"].to_numpy()


def _factor(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """Upper Cholesky factor; of a slightly larger matrix if asked, or if there is none."""
    size = len(gram)
    shift = 11 * size * (size + 1) * np.finfo(float).eps * np.linalg.norm(gram, 2)
    try:
        return np.linalg.cholesky(gram + shifted * shift * np.eye(size)).T
    except np.linalg.LinAlgError:
        return _factor(gram + shift * np.eye(size), True)


def _solved(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """The Q of ``rows = Q @ factor``, column by column from the left."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def fit_whitening(rows: DataFrame, column: str, components: int = 32) -> Whitening:
    """Learns from all vectors of whole numbers in ``column``, which must be of one length.

    Directions in which the vectors don't differ get no component, so there may be fewer
    than asked for, and none for fewer than two different vectors. Entries may be as large
    as 2**53 but should lie within 2**28 of their mean. Vectors are read once for each pass.
    """
    vectors = rows.select(F.col(column).cast("array<long>"))
    sums = _totals(vectors, lambda x: np.append(x.sum(0), len(x)), "long")
    if not len(sums):
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    *sums, n = map(int, sums)
    size = len(sums)
    model = Whitening(n, sums, np.zeros((0, size)), np.zeros(0), 0.0)
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        x = model.centred(x)
        for factor in factors:
            x = _solved(x, factor)
        return x.T @ x

    for _ in range(PASSES):
        found = _totals(vectors, gram, "double").reshape(size, size)
        if not found.any():
            return model
        factors.append(_factor(found, shifted=not factors))
    _, spread, axes = np.linalg.svd(np.linalg.multi_dot(factors[::-1]))
    kept = min(components, int((spread > FLAT * spread[0]).sum()))
    # The largest entry of a component is positive, so that a new fit gives the same signs.
    axes = axes[:kept] * np.sign(np.take_along_axis(axes, np.abs(axes).argmax(1)[:, None], 1))[:kept]
    model = replace(model, components=axes, variances=spread[:kept] ** 2 / n, total=float((spread**2).sum() / n))

    def spread_out(x: np.ndarray) -> np.ndarray:
        x = model.whitened(x)
        return x.T @ x

    covariance = _totals(vectors, spread_out, "double").reshape(kept, kept) / n
    return replace(model, identity_error=float(np.abs(covariance - np.eye(kept)).max()))


def whitened(rows: DataFrame, column: str, model: Whitening, key: str) -> DataFrame:
    """``key, deviation, whitened`` for each row: its exact squared distance from the mean times
    n squared (null beyond 64 bits), and its whitened vector with an entry per component."""
    kind = rows.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                out = model.whitened(x)
                ends = np.arange(len(x) + 1, dtype=np.int32) * out.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel()))
                deviations = pa.array(model.deviations(x), pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0), deviations, lists], [key, "deviation", "whitened"])

    vectors = rows.select(key, F.col(column).cast("array<long>"))
    return vectors.mapInArrow(run, f"`{key}` {kind}, deviation long, whitened array<double>")
