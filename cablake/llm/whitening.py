"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

**Fit.** Every partition keeps the eigendecomposition of its vectors' scatter about
their mean and updates it by one vector at a time: an update of rank one moves the
eigenvalues to the roots of a secular equation, and components that the vector does
not touch, or that share an eigenvalue, are deflated first. As many vectors have the
same scatter as a triangular matrix with one row for each dimension, a partition's
vectors are folded into such rows before the updates; the solver then runs once for
each dimension instead of once for each vector. The partitions' spectra are combined
in the same way, each by successive updates with the other's scaled eigenvectors.

**Refinement.** The vectors are projected on the result once more and the covariance
there, summed over all partitions, is diagonalised (Rayleigh-Ritz). That removes the
rounding errors that the updates have gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cablake.llm.workspace import Workspace

# Spectra that one task combines, and rows that are folded at once.
FAN, FOLD_ROWS = 8, 4096
_EPS = float(np.finfo(np.float64).eps)


def secular_roots(poles: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``diag(poles) + z z'``, where ``squares`` are those of z, and their distances from all poles.

    Poles ascend and differ, no square is 0. Each root lies between its pole and the
    next. It is sought as a distance from the nearer of the two, because the
    difference of two large numbers would lose its digits.
    """
    upper = np.append(poles[1:], poles[-1] + squares.sum())
    gap = upper - poles
    with np.errstate(divide="ignore"):
        middle = 1 + (squares / (poles - (poles + gap / 2)[:, None])).sum(1)
    right = (middle < 0) & (np.arange(len(poles)) < len(poles) - 1)
    origin = np.where(right, upper, poles)
    away = poles - origin[:, None]
    sign = np.where(right, -1.0, 1.0)
    low, high = gap * 1e-40, np.where(middle < 0, gap, gap / 2)
    high = np.where(right, gap / 2, high)
    for _ in range(70):
        step = np.where(high > 4 * low, np.sqrt(low) * np.sqrt(high), (low + high) / 2)
        below = (1 + (squares / (away - (sign * step)[:, None])).sum(1) < 0) != right
        low, high = np.where(below, step, low), np.where(below, high, step)
    found = sign * (low + high) / 2
    return origin + found, found[:, None] - away


@dataclass
class Spectrum:
    """Eigenvalues (ascending) and eigenvectors (columns) of the scatter of ``n`` vectors about their mean."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, n: int, mean: np.ndarray) -> Spectrum:
        """The spectrum of ``n`` vectors whose scatter about ``mean`` is that of the given rows about 0."""
        found = cls(n, mean, np.zeros(len(mean)), np.eye(len(mean)))
        for row in rows:
            found.update(row)
        return found

    def update(self, row: np.ndarray) -> None:
        """Add ``row row'`` to the scatter."""
        z = self.axes.T @ row
        scale = _EPS * (self.values[-1] + z @ z)
        kept: list[int] = []
        for k in np.flatnonzero(z * z > scale * _EPS).tolist():
            if kept:
                j = kept[-1]
                size = np.hypot(z[j], z[k])
                c, s = z[k] / size, z[j] / size
                gap = self.values[k] - self.values[j]
                if gap * abs(c * s) <= scale:
                    # As good as one eigenvalue: turn the two axes so that the row touches only one.
                    self.axes[:, [j, k]] = self.axes[:, [j, k]] @ np.array([[c, s], [-s, c]])
                    self.values[j] += s * s * gap
                    self.values[k] -= s * s * gap
                    z[j], z[k] = 0.0, size
                    kept.pop()
            kept.append(k)
        if not kept:
            return
        poles = self.values[kept]
        roots, distances = secular_roots(poles, z[kept] ** 2)
        # The row that has exactly these roots; eigenvectors worked out from it are orthogonal.
        apart = poles - poles[:, None]
        np.fill_diagonal(apart, 1.0)
        exact = np.sqrt(np.abs(np.prod(distances.T / apart, axis=1)))
        turn = -np.copysign(exact, z[kept])[:, None] / distances.T
        self.axes[:, kept] = self.axes[:, kept] @ (turn / np.linalg.norm(turn, axis=0))
        self.values[kept] = roots
        order = np.argsort(self.values, kind="stable")
        self.values, self.axes = self.values[order], self.axes[:, order]

    def add(self, other: Spectrum) -> None:
        """Combine with the spectrum of other vectors."""
        for value, axis in zip(other.values, other.axes.T):
            if value > 0:
                self.update(np.sqrt(value) * axis)
        shift = other.mean - self.mean
        self.update(np.sqrt(self.n / (self.n + other.n) * other.n) * shift)
        self.n += other.n
        self.mean = self.mean + shift * (other.n / self.n)

    def batch(self, part: int) -> pa.RecordBatch:
        columns = [pa.array([part], pa.int32()), pa.array([self.n]), *(pa.array([x.astype("<f8").tobytes()]) for x in (self.mean, self.values, self.axes))]
        return pa.RecordBatch.from_arrays(columns, ["part", "n", "mean", "spectrum", "axes"])

    @classmethod
    def from_row(cls, row: dict) -> Spectrum:
        mean, values, axes = (np.frombuffer(row[c], "<f8").copy() for c in ("mean", "spectrum", "axes"))
        return cls(row["n"], mean, values, axes.reshape(len(mean), -1))


_SPECTRUM = "part int, n long, mean binary, spectrum binary, axes binary"


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spectrum of a partition's vectors."""
    n, mean, rows = 0, None, None
    for batch in batches:
        for k in range(0, batch.num_rows, FOLD_ROWS):
            new = _matrix(batch.column(0).slice(k, FOLD_ROWS))
            middle = new.mean(0)
            new -= middle
            if rows is None:
                mean, rows = middle, new
            else:
                shift = middle - mean
                rows = np.vstack((rows, new, np.sqrt(n / (n + len(new)) * len(new)) * shift))
                mean = mean + shift * (len(new) / (n + len(new)))
            n += min(FOLD_ROWS, batch.num_rows - k)
            if len(rows) > rows.shape[1]:
                rows = np.linalg.qr(rows, mode="r")
    if n:
        yield Spectrum.of(rows, n, mean).batch(TaskContext.get().partitionId())


def _combine(rows: pa.Table) -> pa.Table:
    first, *others = map(Spectrum.from_row, rows.to_pylist())
    for other in others:
        first.add(other)
    return pa.Table.from_batches([first.batch(rows.column("part")[0].as_py())])


def _moments(vectors: DataFrame, centre: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of the vectors' coordinates ``(x - centre) axes``, over all rows."""
    shared = vectors.sparkSession.sparkContext.broadcast((centre, axes))
    width = axes.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        middle, turn = shared.value
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            for k in range(0, batch.num_rows, FOLD_ROWS):
                at = (_matrix(batch.column(0).slice(k, FOLD_ROWS)) - middle) @ turn
                at = np.column_stack((at, np.ones(len(at))))
                total += at.T @ at
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["sums"])

    cells = vectors.mapInArrow(add_up, "sums array<double>").select(F.posexplode("sums").alias("cell", "value"))
    # One number for each two components.
    cells = cells.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toPandas()
    total = cells["value"].to_numpy().reshape(width + 1, width + 1)
    total /= total[-1, -1]
    return total[-1, :-1], total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1])


@dataclass
class Whitening:
    """What :func:`fit` learned: the mean, and by falling eigenvalue the unit axes (columns) and the variances along them.

    ``trace`` is the variance over all dimensions; ``n`` is the number of vectors.
    """

    n: int
    mean: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    trace: float

    def apply(self, vectors: DataFrame, vector_col: str = "embedding", output: str = "whitened") -> DataFrame:
        """``vectors`` with their whitened components; all must be usable and of the length that was fitted."""
        shared = vectors.sparkSession.sparkContext.broadcast((self.mean, self.axes / np.sqrt(self.variances)))

        @F.arrow_udf("array<double>")
        def turned(batch: pa.Array) -> pa.Array:
            middle, turn = shared.value
            found = (_matrix(batch) - middle) @ turn
            return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * turn.shape[1], found.ravel())

        return vectors.withColumn(output, turned(F.col(vector_col)))

    def identity_error(self, vectors: DataFrame, vector_col: str = "embedding") -> float:
        """The largest deviation of the whitened vectors' covariance from the identity."""
        if not len(self.variances):
            return 0.0
        covariance = _moments(vectors.select(vector_col), self.mean, self.axes / np.sqrt(self.variances))[1]
        return float(np.abs(covariance - np.eye(len(covariance))).max())


def usable(vector: Column) -> Column:
    """Whether a vector is there, has entries, and all of them are finite and below 10^12."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.abs(x) < 1e12), F.lit(False))


def fit(vectors: DataFrame, components: int = 32, vector_col: str = "embedding") -> Whitening | None:
    """Learn the whitening of ``vectors``, all usable and of one length; ``None`` if there are none.

    At most ``components`` axes are kept. Axes along which the vectors do not
    vary cannot be scaled to unit variance and are left out, so equal vectors have no axes at all.
    """
    work = Workspace(vectors.sparkSession, "whitening")
    vectors = vectors.select(vector_col)
    spectra = work.save(vectors.mapInArrow(_spectra, _SPECTRUM))
    while (count := spectra.count()) > 1:
        spectra = work.save(spectra.withColumn("part", F.expr(f"part div {FAN}").cast("int")).groupBy("part").applyInArrow(_combine, _SPECTRUM))
    if not count:
        return None
    rough = Spectrum.from_row(spectra.first().asDict())
    shift, covariance = _moments(vectors, rough.mean, rough.axes)
    values, turn = np.linalg.eigh(covariance)
    kept = np.flatnonzero(values > 10 * len(values) * _EPS * max(values[-1], 0))[::-1][:components]
    return Whitening(rough.n, rough.mean + rough.axes @ shift, values[kept], rough.axes @ turn[:, kept], float(np.trace(covariance)))
