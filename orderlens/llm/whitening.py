"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

The covariance is never built up from its entries. Each partition keeps the
spectrum (eigenvalues and eigenvectors) of the vectors it has seen and takes in
one more by a centred rank-one update. The spectra of partitions are combined in
stages, again by rank-one updates, one for each eigenvector. A last pass over all
vectors measures the covariance along the eigenvectors found and turns them by
the little that rounding has left (Rayleigh-Ritz).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.exchange import stored

#: Entries become whole numbers: floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Partial results that one task combines.
COMBINED = 16
SPECTRA = "part long, n long, sums array<long>, scatter array<double>, vectors array<double>"
MOMENTS = "part long, sums array<double>"
WHITENED = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray, rho: float) -> np.ndarray:
    """Where 1 + rho * sum(weights / (poles - x)) is 0: one root above each pole.

    ``poles`` rise strictly and ``weights`` are positive. Returns poles - root, a row for each root, exact also where a
    root lies close to a pole. Each step solves the equation of the two neighbouring poles and stays between its bounds.
    """
    k = len(poles)
    following = np.append(poles[1:], poles[-1] + 2 * rho * weights.sum())
    gap, own = following - poles, np.arange(k)
    half = 1 / rho + (weights / (poles - (poles + gap / 2)[:, None])).sum(1)
    right = (half < 0) & (own < k - 1)  # nearer to the following pole
    distance = poles - np.where(right, following, poles)[:, None]
    low, high = np.where(right, -gap / 2, 0), np.where(right, 0, np.where(own < k - 1, gap / 2, gap))
    x, below = (low + high) / 2, own[None, :] <= own[:, None]
    for _ in range(60):
        left = distance - x[:, None]
        part = weights / left
        f, slope = 1 / rho + part.sum(1), part / left
        low, high = np.where(f < 0, x, low), np.where(f < 0, high, x)
        a, psi, phi = left[own, own], (slope * below).sum(1), (slope * ~below).sum(1)
        b = a + gap
        c, p, q = f - a * psi - b * phi, (a + b) * f - a * b * (psi + phi), a * b * f
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
            new = x + np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        # Below this, f is nothing but rounding.
        done = (np.abs(f) <= 4 * EPS * (1 / rho + np.abs(part).sum(1))) | (np.abs(new - x) <= 4 * EPS * np.abs(new))
        x = np.where(done, x, new)
        if done.all():
            break
    return distance - x[:, None]


def rank_one_update(values: np.ndarray, vectors: np.ndarray, rho: float, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spectrum of a matrix after adding ``rho * step * step'``; ``values`` rise, ``vectors`` are columns."""
    z = vectors.T @ step
    size = np.sqrt(z @ z)
    tolerance = 8 * EPS * max(values[-1], rho * size * size)
    starts = np.flatnonzero(np.append(True, np.diff(values) > tolerance))
    for a, b in zip(starts, np.append(starts[1:], len(values))):
        if b - a > 1 and (norm := np.sqrt(z[a:b] @ z[a:b])):  # of equal values, one takes the whole step
            mirror = z[a:b].copy()
            mirror[0] += np.copysign(norm, mirror[0])
            mirror /= np.sqrt(mirror @ mirror)
            vectors = vectors.copy()
            vectors[:, a:b] -= 2 * np.outer(vectors[:, a:b] @ mirror, mirror)
            z[a:b] = np.append(-np.copysign(norm, z[a]), np.zeros(b - a - 1))
    moved = np.flatnonzero(rho * size * np.abs(z) > tolerance)
    if not len(moved):
        return values, vectors
    poles = values[moved]
    left = secular_roots(poles, z[moved] ** 2, rho)  # poles - new values
    k = len(moved)
    # The step for which these roots are exact, so that the new vectors are orthogonal.
    between = np.where(np.arange(k)[:, None] < np.arange(k), poles[:, None], np.append(poles[1:], 0)[:, None]) - poles
    between[-1] = -1
    exact = np.sqrt(np.abs(np.prod(left / between, axis=0)) / rho) * np.sign(z[moved])
    turned = (exact / left).T
    turned /= np.sqrt((turned * turned).sum(0))
    values, vectors = values.copy(), vectors.copy()
    values[moved] = poles - left[np.arange(k), np.arange(k)]
    values[moved] = np.maximum(values[moved], poles)
    vectors[:, moved] = vectors[:, moved] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def partition_spectrum(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The spectrum of all vectors of a partition around their mean."""
    n, sums, values, vectors = 0, np.zeros(width, np.int64), np.zeros(width), np.eye(width)
    for batch in batches:
        for x in matrix(batch.column("x"), width):
            if n:
                values, vectors = rank_one_update(values, vectors, n / (n + 1), x - sums / n)
            n, sums = n + 1, sums + x
    if n:
        yield spectrum_row(TaskContext.get().partitionId(), n, sums, values, vectors)


def spectrum_row(part: int, n: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"part": [part], "n": [n], "sums": [sums], "scatter": [values], "vectors": [vectors.ravel()]}, ROW_TYPES)


ROW_TYPES = pa.schema([("part", pa.int64()), ("n", pa.int64()), ("sums", pa.list_(pa.int64())), ("scatter", pa.list_(pa.float64())), ("vectors", pa.list_(pa.float64()))])


def combined_spectrum(table: pa.Table) -> pa.Table:
    """One spectrum for several groups of vectors: an update for each eigenvector and one for the way between the means."""
    rows = table.sort_by("part").to_pylist()
    arrays = [(r["n"], np.array(r["sums"], np.int64), np.array(r["scatter"]), np.array(r["vectors"]).reshape(len(r["sums"]), -1)) for r in rows]
    n, sums, values, vectors = arrays[0]
    for more, others, scatter, ways in arrays[1:]:
        for size, way in zip(scatter, ways.T):
            if size > 0:
                values, vectors = rank_one_update(values, vectors, size, way)
        values, vectors = rank_one_update(values, vectors, n * more / (n + more), others / more - sums / n)
        n, sums = n + more, sums + others
    return pa.Table.from_batches([spectrum_row(rows[0]["part"] // COMBINED, n, sums, values, vectors)])


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors without their mean. n * x - sums is exact in whole numbers, however far from 0 the vectors lie."""
    return (n * x - sums) / n


def partition_moments(batches: Iterator[pa.RecordBatch], n: int, sums: np.ndarray, basis: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of products of the vectors' parts along each two columns of ``basis``."""
    total = np.zeros((basis.shape[1], basis.shape[1]))
    for batch in batches:
        along = centred(matrix(batch.column("x"), len(sums)), n, sums) @ basis
        total += along.T @ along
    yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "sums": [total.ravel()]},
                                     pa.schema([("part", pa.int64()), ("sums", pa.list_(pa.float64()))]))


def combined_moments(table: pa.Table) -> pa.Table:
    rows = table.sort_by("part")
    total = np.array(rows.column("sums").to_pylist()).sum(0)
    return pa.table({"part": pa.array([rows.column("part")[0].as_py() // COMBINED], pa.int64()), "sums": pa.array([total], pa.list_(pa.float64()))})


def gathered(parts: DataFrame, combine: Callable[[pa.Table], pa.Table], name: str) -> dict | None:
    """Combine one row from each partition, ``COMBINED`` at a time, until a single row of fixed size is left."""
    parts = stored(parts, name)
    while parts.count() > 1:
        parts = stored(parts.groupBy(F.floor(F.col("part") / COMBINED).alias("group")).applyInArrow(combine, parts.schema), name)
    row = parts.first()
    return row and row.asDict()


def covariance(fit: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of the fitted vectors along the columns of ``basis``, measured over all of them."""
    found = gathered(fit.mapInArrow(lambda batches: partition_moments(batches, n, sums, basis), MOMENTS), combined_moments, "moments")
    return np.array(found["sums"]).reshape(basis.shape[1], basis.shape[1]) / n


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Exact sums of (n * x - sums) ** 2 over each vector's entries."""
    away = n * x - sums
    if float(np.abs(away).max(initial=0)) ** 2 * max(len(sums), 1) < 2.0 ** 62:
        return pa.array((away * away).sum(1)).cast(pa.decimal128(38, 0))
    return pa.array([str(sum(v * v for v in row)) for row in away.tolist()]).cast(pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector's parts along the strongest ``components`` directions, in units of their standard deviation.

    Entries become ``floor(SCALE * entry) + SHIFT``. Mean and covariance are those of all different vectors, so repeated
    ones don't pull; n counts them. Returns a row for each vector and component (from 1, by falling variance): vec_id, n,
    ``deviation`` (exact sum of (n * x - sums) ** 2 over the entries x), whitened, ``explained`` (the component's share of
    all variance) and ``identity_error``, the largest difference between the covariance of the result and the identity.

    Vectors that are null or hold a null or non-finite entry are left out; shorter ones count as if they ended in zeros.
    Directions without spread have no component, so an empty table or one repeated vector gives no rows. Only sums, the
    mean and two square matrices of the vectors' width come to the driver.
    """
    good = F.forall(vector_col, lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) < float("inf")))
    whole = F.transform(F.col(vector_col), lambda v: F.floor(v.cast("double") * SCALE).cast("long") + SHIFT)
    rows = stored(vectors.where(F.coalesce(good, F.lit(False))).select(F.col(id_col).cast("long").alias("vec_id"), whole.alias("x")), "whole-vectors")
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(SHIFT).cast("long"), F.lit(width) - F.size("x"))))
    fit = stored(rows.select("x").distinct(), "different-vectors")
    found = gathered(fit.mapInArrow(lambda batches: partition_spectrum(batches, width), SPECTRA), combined_spectrum, "spectra") if width else None
    if not found:
        return rows.sparkSession.createDataFrame([], WHITENED)
    n, sums = found["n"], np.array(found["sums"], np.int64)
    basis = np.array(found["vectors"]).reshape(width, width)
    along = covariance(fit, n, sums, basis)
    variance, turned = np.linalg.eigh((along + along.T) / 2)
    strong = np.flatnonzero(variance > max(variance[-1], 0) * width * EPS * 16)[::-1][:components]
    ways = basis @ turned[:, strong] / np.sqrt(variance[strong])
    share = variance[strong] / np.trace(along) if len(strong) else variance[:0]
    error = float(np.abs(covariance(fit, n, sums, ways) - np.eye(len(strong))).max(initial=0))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(strong)
        for batch in batches:
            x = matrix(batch.column("x"), width)
            count, row = len(x), pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), count)), pa.array(np.full(count * k, n)),
                deviations(x, n, sums).take(row), pa.array((centred(x, n, sums) @ ways).ravel()), pa.array(np.tile(share, count)),
                pa.array(np.full(count * k, error))], [c.split()[0] for c in WHITENED.split(", ")])

    return rows.mapInArrow(apply, WHITENED)


def whiten_job(spark: SparkSession, root: str) -> DataFrame:
    """The sixteen strongest whitened components of all embeddings."""
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet")).withColumn("deviation", F.col("deviation").cast("long"))
