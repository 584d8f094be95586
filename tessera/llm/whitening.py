"""Whitening of embeddings: uncorrelated components of variance one.

Tasks add up the sums and the centred scatter of their vectors; only one matrix
of dimension by dimension reaches the driver. Its pivoted Cholesky factor shows
the rank, and one-sided Jacobi rotations of that factor's columns make them
orthogonal: their squared lengths are the eigenvalues, their directions the
components. The covariance is never squared, so small eigenvalues stay accurate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stage

#: Parts of the largest variance below which a direction counts as constant.
RANK_TOLERANCE = 1e-12


def pivoted_cholesky(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``factor, order`` with ``matrix[order][:, order] = factor @ factor.T``; the factor has a column per rank."""
    rest = np.array(matrix, np.float64)
    size = len(rest)
    order, factor = np.arange(size), np.zeros((size, size))
    limit = RANK_TOLERANCE * max(rest.diagonal().max(initial=0), 0)
    for k in range(size):
        pivot = k + int(np.argmax(rest.diagonal()[k:]))
        if rest[pivot, pivot] <= limit:
            return factor[:, :k], order
        swap = [pivot, k]
        order[[k, pivot]] = order[swap]
        rest[[k, pivot]] = rest[swap]
        rest[:, [k, pivot]] = rest[:, swap]
        factor[[k, pivot]] = factor[swap]
        factor[k:, k] = rest[k:, k] / np.sqrt(rest[k, k])
        rest[k + 1:, k + 1:] -= np.outer(factor[k + 1:, k], factor[k + 1:, k])
    return factor, order


def one_sided_jacobi(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal.

    A round-robin order pairs every column with every other once a sweep; the
    pairs of one round are disjoint and rotate together.
    """
    columns = np.array(factor, np.float64)
    count = columns.shape[1]
    seats = list(range(count)) + [-1] * (count % 2)
    half = len(seats) // 2
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(len(seats) - 1):
            pairs = [(a, b) for a, b in zip(seats[:half], reversed(seats[half:])) if min(a, b) >= 0]
            left, right = np.array(pairs).T
            p, q = columns[:, left], columns[:, right]
            pp, qq, pq = (p * p).sum(axis=0), (q * q).sum(axis=0), (p * q).sum(axis=0)
            cosine = np.abs(pq) / np.sqrt(pp * qq)
            largest = max(largest, cosine.max())
            turn = cosine > 1e-16
            ratio = (qq - pp) / np.where(turn, 2 * pq, 1)
            tangent = np.where(turn, np.copysign(1, ratio) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            c = 1 / np.hypot(1, tangent)
            s = c * tangent
            columns[:, left], columns[:, right] = c * p - s * q, s * p + c * q
            seats = [seats[0], seats[-1], *seats[1:-1]]
        if largest < 1e-15:
            break
    return columns


@dataclass
class Whitening:
    """What a fit found: ``components`` has a unit column per eigenvalue, largest first."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    variance: float
    identity_error: float | None = None

    def offsets(self, vectors: np.ndarray) -> np.ndarray:
        """``count`` times each vector's difference from the mean, exactly."""
        return vectors * self.count - self.sums

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.offsets(vectors) / self.count @ (self.components / np.sqrt(self.eigenvalues))


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _add_up(vectors: DataFrame, part: Callable[[pa.Array], np.ndarray], width: int, kind: str = "double") -> np.ndarray:
    """Sum over all batches of the matrix that ``part`` makes of each, ``width`` numbers of type ``kind`` a row.

    Each task sends one copy of the matrix, and rows are added up by tasks of their own.
    """

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(batch.column(0))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(list(total))], ["i", "row"])

    def of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch.column(0).to_pylist(), _matrix(batch.column(1), width) if batch.num_rows else ()):
                rows[i] = rows[i] + row if i in rows else row
        if rows:
            yield pa.record_batch([pa.array(list(rows)), pa.array(list(rows.values()))], ["i", "row"])

    ddl = f"i long, row array<{kind}>"
    summed = vectors.mapInArrow(of_task, ddl).repartition("i").mapInArrow(of_rows, ddl).orderBy("i").toArrow()
    return _matrix(summed.column("row").combine_chunks(), width)


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Fit on the integer vectors of column ``x``, all of one length; None for an empty table.

    The scatter is taken around the integer next to the mean, and its sums are
    exact as long as they stay below 2**53; the rest of the mean is then taken
    off. Results do not depend on how rows are spread over tasks. Directions
    without variance give no component.
    """
    first = vectors.select(F.size("x")).first()
    if first is None:
        return None
    dim = first[0]

    def sums(column: pa.Array) -> np.ndarray:
        block = _matrix(column, dim)
        return np.vstack([block.sum(axis=0), np.full(dim, len(block))])

    total, count = _add_up(vectors.select("x"), sums, dim, "long")
    count = int(count[0])
    centre = total // count

    def scatter(column: pa.Array) -> np.ndarray:
        block = (_matrix(column, dim) - centre).astype(np.float64)
        return block.T @ block

    rest = (total - centre * count) / count
    covariance = _add_up(vectors.select("x"), scatter, dim) / count - np.outer(rest, rest)
    factor, order = pivoted_cholesky(covariance)
    turned = one_sided_jacobi(factor) if factor.shape[1] > 1 else factor
    lengths = np.sqrt((turned**2).sum(axis=0))
    best = np.argsort(-lengths, kind="stable")[:components]
    axes = np.empty((dim, len(best)))
    axes[order] = turned[:, best] / lengths[best]
    fit = Whitening(count, total, axes, lengths[best] ** 2, float(covariance.trace()))
    if not len(best):
        return fit

    def spread(column: pa.Array) -> np.ndarray:
        block = fit.project(_matrix(column, dim))
        return np.vstack([block.T @ block, block.sum(axis=0)])

    measured = _add_up(vectors.select("x"), spread, len(best)) / count
    measured = measured[:-1] - np.outer(measured[-1], measured[-1])
    fit.identity_error = float(np.abs(measured - np.eye(len(best))).max())
    return fit


def integer_vector(vector: Column, scale: int = 64, shift: int = 1_000_000) -> Column:
    """Entries scaled, rounded down and shifted to whole numbers, on which sums are exact."""
    return F.transform(vector.cast("array<double>"), lambda c: F.floor(c * scale) + shift)


def sound_vector(vector: Column) -> Column:
    """Whether a vector is there, not empty, and all its entries are finite numbers."""
    number = vector.cast("array<double>")
    bad = F.exists(number, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce((F.size(number) > 0) & ~bad, F.lit(False))


def whiten(vectors: DataFrame, components: int = 16, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key, n, deviation, whitened, explained, identity_error`` of every sound vector.

    Vectors become whole numbers by ``integer_vector``; the fit counts each
    distinct one once. ``n`` is their number, and ``deviation`` the squared
    length of the vector's difference from the mean, times ``n`` squared (exact;
    an error if it does not fit a ``long``). ``whitened`` and ``explained`` hold
    a number per component: the projection over the component's standard
    deviation, and its share of the variance. Fewer components are given if the
    vectors span fewer. ``identity_error`` is the largest entry by which the
    fitted vectors' covariance misses the identity.

    Vectors that are null, empty or hold a null or a non-finite number take no
    part, nor do those whose length is not the most common one (the smaller of
    equally common ones). Repeated rows stay; other columns are left out.
    """
    value = F.col(vector)
    rows = stage(vectors.where(sound_vector(value)).select(F.col(key).alias("key"), integer_vector(value).alias("x")))
    result = "n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    names = [field.split()[0] for field in result.split(", ")]
    sizes = rows.groupBy(F.size("x").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    if sizes is None:
        kinds = [F.lit(None).cast(field.split()[1]).alias(field.split()[0]) for field in result.split(", ")]
        return rows.select(F.col("key").alias(key), *kinds)
    dim = sizes["dim"]
    rows = rows.where(F.size("x") == dim)
    fit = fit_whitening(stage(rows.select("x").distinct()), components)

    @F.arrow_udf(f"struct<{result.replace(' ', ':').replace(',:', ',')}>")
    def of_batch(column: pa.Array) -> pa.Array:
        block = _matrix(column, dim)
        count = len(block)
        away = fit.offsets(block)
        if np.abs(away.astype(np.float64)).max(initial=0) ** 2 * dim < 2**62:
            deviation = pa.array((away * away).sum(axis=1))
        else:
            deviation = pa.array([sum(int(v) ** 2 for v in row) for row in away], pa.int64())
        explained = fit.eigenvalues / fit.variance if len(fit.eigenvalues) else fit.eigenvalues
        listed = lambda rows: pa.array(list(rows), pa.list_(pa.float64()))
        columns = [
            pa.array(np.full(count, fit.count)), deviation, listed(fit.project(block)), listed([explained] * count),
            pa.array([fit.identity_error] * count, pa.float64()),
        ]
        return pa.StructArray.from_arrays(columns, names)

    return rows.select(F.col("key").alias(key), of_batch("x").alias("found")).select(key, "found.*")
