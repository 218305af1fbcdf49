"""Whitened principal components of an embedding table.

The covariance matrix is summed up by Spark; its size depends on the dimensions
only. Its components are found by spectral divide and conquer: the polar factor of
the shifted matrix is 1 on the subspace of larger eigenvalues and -1 on the
other, which gives a projector for each, and the matrix falls apart into two smaller
ones until single components are left. The polar factor comes from the
dynamically weighted Halley iteration in its QR form (QDWH), which uses nothing
but factorisations that keep their accuracy for any matrix. The few components
asked for then go to all tasks, which whiten their rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.session import ship_package
from keyfold.sources.paths import ensure_checkpoint_dir

_EPS = np.finfo(float).eps
_SCALE = 256


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvalues replaced by their signs."""
    n = len(a)
    x = a / np.linalg.norm(a)
    # A lower bound of the smallest singular value; too small a bound only costs a step.
    low = max(_EPS, 1 / (np.linalg.cond(np.linalg.qr(x, mode="r") + np.eye(n) * _EPS, 1) * n))
    for _ in range(30):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        alpha = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        beta = (alpha - 1) ** 2 / 4
        gamma = alpha + beta - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(gamma) * x, np.eye(n)]))
        before = x
        x = beta / gamma * x + (alpha - beta / gamma) / np.sqrt(gamma) * q[:n] @ q[n:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (alpha + beta * low**2) / (1 + gamma * low**2))
        if 1 - low < 10 * _EPS and np.linalg.norm(x - before) < np.cbrt(_EPS):
            break
    return x


def _subspaces(projector: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal columns that span the range of a projector, and others for the rest of the space."""
    start = np.random.default_rng(0).standard_normal((len(projector), size))
    for _ in range(2):
        start, _ = np.linalg.qr(projector @ start)
    both, _ = np.linalg.qr(start, mode="complete")
    return start, both[:, size:]


def _shifts(a: np.ndarray) -> Iterator[float]:
    """Values between the eigenvalues of a symmetric matrix; the later ones in case the first are eigenvalues."""
    diagonal = np.diag(a)
    mean = diagonal.mean()
    yield np.median(diagonal)
    yield mean
    radius = np.linalg.norm(a - mean * np.eye(len(a))) / len(a)
    for k in range(1, 20):
        yield mean + radius * (-0.7) ** k


def components(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and unit eigenvectors as columns."""
    rounding = 8 * len(a) * _EPS * np.linalg.norm(a)

    def split(part: np.ndarray, k: int) -> np.ndarray:
        """Eigenvectors of ``part`` for its ``k`` largest eigenvalues."""
        n, diagonal = len(part), np.diag(part)
        if n == 1 or np.linalg.norm(part - np.diag(diagonal)) <= rounding:
            return np.eye(n)[:, np.argsort(-diagonal, kind="stable")[:k]]
        for shift in _shifts(part):
            sign = polar_factor(part - shift * np.eye(n))
            upper = round((n + np.trace(sign)) / 2)
            if 0 < upper < n:
                high, low = _subspaces((np.eye(n) + sign) / 2, upper)
                if np.linalg.norm(high.T @ part @ low) <= rounding:
                    found = [high @ split(high.T @ part @ high, min(k, upper))]
                    if k > upper:
                        found.append(low @ split(low.T @ part @ low, k - upper))
                    return np.hstack(found)
        raise ArithmeticError("no shift separates the eigenvalues")

    vectors = split((a + a.T) / 2, min(k, len(a)))
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


# --- the table ---------------------------------------------------------------------
def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _added(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of ``part``, which gives a matrix for the vectors ``x`` of a batch.

    Each task adds up its own rows, Spark adds up the tasks' matrices line by line, and
    only the sum reaches the driver.
    """
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(b.column(0))) for b in batches if b.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["line", "values"])

    def of_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = defaultdict(int)
        for batch in batches:
            for line, values in zip(batch.column(0).to_pylist(), _matrix(batch.column(1))):
                total[line] = total[line] + values
        if total:
            yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(list(total.values()))], ["line", "values"])

    schema = f"line int, values array<{kind}>"
    lines = rows.select("x").mapInArrow(of_task, schema).repartition("line").mapInArrow(of_lines, schema)
    return np.array([r["values"] for r in sorted(lines.collect())])


def whitened_components(
    table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 4,
) -> DataFrame:
    """Whiten the ``k`` largest principal components of a table's vectors.

    Entries are rounded down to steps of 1/256 and kept as whole numbers x. Left out
    are vectors that are null, empty, or hold an entry that is null or not finite, and
    those whose length is not the table's most frequent one (of equally frequent, the
    greatest). The covariance is that of the different vectors, each taken once,
    however many rows repeat it. Components are numbered from 1 by falling variance;
    those without any are left out, so equal vectors give no rows.

    Returns a row for each row kept and component: ``id_col``, ``component``, ``n``
    (different vectors), ``deviation`` (sum of squares of n*x less the sum of all
    vectors; null if beyond 64 bits), ``whitened``, ``explained`` (share of the
    variance) and ``identity_error`` (how far the whitened vectors' covariance is from
    the identity, at most).
    """
    spark = table.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    finite = F.forall(vector_col, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    valid = table.where(F.coalesce(finite & (F.size(vector_col) > 0), F.lit(False)))
    rows = valid.select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda c: F.floor(c.cast("double") * _SCALE)).alias("x"))
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, component int, n bigint, deviation bigint, "
              "whitened double, explained double, identity_error double")
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    rows = rows.where(F.size("x") == lengths["size"])
    different = rows.select("x").distinct().checkpoint()
    n = different.count()
    total = _added(different, lambda x: x.sum(0, keepdims=True), "bigint")[0]

    def centred(x: np.ndarray) -> np.ndarray:
        return x - total / n

    covariance = _added(different, lambda x: centred(x).T @ centred(x), "double") / n
    variances, vectors = components(covariance, k)
    some = variances > len(covariance) * _EPS * np.trace(covariance)
    variances, vectors = variances[some], vectors[:, some]
    if not len(variances):
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    whitening = vectors / np.sqrt(variances)
    after = _added(different, lambda x: (centred(x) @ whitening).T @ (centred(x) @ whitening), "double") / n
    error = float(np.abs(after - np.eye(len(after))).max())
    explained = variances / np.trace(covariance)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            size, width = len(x), len(explained)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(size), width))),
                pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), size)),
                pa.array(np.full(size * width, n)),
                pa.array([d for d in _deviations(x, n, total) for _ in range(width)], pa.int64()),
                pa.array((centred(x) @ whitening).ravel()),
                pa.array(np.tile(explained, size)),
                pa.array(np.full(size * width, error)),
            ], ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(whiten, schema).withColumnRenamed("id", id_col)


def _deviations(x: np.ndarray, n: int, total: np.ndarray) -> list[int | None]:
    """For each row the exact sum of squares of n*x - total; None if it does not fit into 64 bits."""
    largest = np.abs(x).max(initial=0).astype(float) * n + np.abs(total).max().astype(float)
    if len(total) * largest**2 < 2.0**62:
        return ((n * x - total) ** 2).sum(1).tolist()
    exact = ((n * x.astype(object) - total.astype(object)) ** 2).sum(1)
    return [int(d) if d < 1 << 63 else None for d in exact]
