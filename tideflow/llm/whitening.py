"""Whitening of embeddings: uncorrelated components of variance 1.

The scatter matrix of all different vectors, centred before it is multiplied, is summed up in
the tasks.  A Cholesky factorisation with pivots turns it into a triangular factor.
Rotations of pairs of that factor's columns (one-sided Jacobi) make all columns
orthogonal.  Their squared norms then are the eigenvalues and the normalised
columns the components.  Working on the factor keeps small eigenvalues precise, as their squares
never meet the large ones.

Only sums by dimension and pair of dimensions reach the driver; their number doesn't grow with the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.llm.vectors import is_finite, matrix, whole_vectors, widest
from tideflow.sinks import fs
from tideflow.sources.tables import read_table

#: Components are multiplied by this and rounded down.
SCALE = 256
_LONG = (1 << 63) - 1
#: Columns count as orthogonal below this cosine.
_PRECISION = 1e-15


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T equal to ``scatter``, with as many columns as the matrix has rank."""
    rest = np.diag(scatter).copy()
    factor = np.zeros((len(scatter), 0))
    least = len(scatter) * np.finfo(float).eps * rest.max(initial=0)
    while factor.shape[1] < len(scatter):
        pivot = int(rest.argmax())
        if rest[pivot] <= least:
            break
        column = (scatter[:, pivot] - factor @ factor[pivot]) / np.sqrt(rest[pivot])
        factor = np.column_stack([factor, column])
        rest = rest - column**2
        rest[pivot] = 0
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` after rotations of column pairs that leave factor @ factor.T as it is.

    In each round every column is paired with one other; a sweep brings all pairs together.
    """
    columns = np.column_stack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    order = np.arange(columns.shape[1])
    for _ in range(sweeps):
        turned = False
        for _ in range(len(order) - 1):
            left, right = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            a, b = columns[:, left], columns[:, right]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            todo = np.abs(ab) > _PRECISION * np.sqrt(aa * bb)
            turned |= bool(todo.any())
            ratio = (bb - aa) / np.where(todo, 2 * ab, 1)
            tangent = np.where(todo, np.where(ratio < 0, -1, 1) / (np.abs(ratio) + np.hypot(1, ratio)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, left], columns[:, right] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if not turned:
            break
    return columns


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero of a scatter matrix, falling, and their unit eigenvectors as columns."""
    columns = orthogonal_columns(pivoted_cholesky(scatter))
    values = (columns**2).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    order = order[values[order] > 0]
    return values[order], columns[:, order] / np.sqrt(values[order])


def _sum_up(rows: DataFrame, summed: Callable[[np.ndarray], np.ndarray], width: int) -> list:
    """The sums over all rows of what ``summed`` makes of up to 512 vectors; whole numbers are summed exactly."""
    probe = summed(np.zeros((1, width)))
    inner = pa.decimal128(38, 0) if probe.dtype == np.int64 else pa.float64()

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(probe.size, object if probe.dtype == np.int64 else np.float64)
        for batch in batches:
            vectors = batch.column("x").to_pylist()
            for at in range(0, len(vectors), 512):
                total = total + summed(matrix(vectors[at : at + 512], width)).ravel()
        sums = [Decimal(int(x)) for x in total] if total.dtype == object else total.tolist()
        yield pa.RecordBatch.from_arrays([pa.array([sums], pa.list_(inner))], names=["sums"])

    kind = "double" if inner == pa.float64() else "decimal(38,0)"
    sums = rows.select("x").mapInArrow(partial, f"sums array<{kind}>").select(F.posexplode("sums"))
    return [row["total"] for row in sums.groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()]


def _differences(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * x - sums, exactly: as 64-bit integers where they fit, else as Python's."""
    largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0)
    whole = np.int64 if largest <= _LONG else object
    return n * x.astype(np.int64).astype(whole) - np.array(sums, whole)


def _deviations(differences: np.ndarray) -> np.ndarray:
    """Each row's sum of squares, at most the largest 64-bit integer."""
    if differences.dtype == object or differences.shape[1] * float(np.abs(differences).max(initial=0)) ** 2 > _LONG / 2:
        return np.array([min(sum(int(d) ** 2 for d in row), _LONG) for row in differences], np.int64)
    return (differences * differences).sum(axis=1)


def whiten(vectors: DataFrame, components: int = 4, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error`` of every row and component.

    The components are fitted on the ``n`` different vectors, each counted once.
    ``deviation`` is the sum over all dimensions of (n * x - sum of x)**2, or the largest
    64-bit integer if that is less.  ``explained`` is the component's share of the variance.
    ``identity_error`` tells how far the whitened vectors' covariance is off the identity.

    Rows whose vector is null or holds a null or non-finite component are left out; rows with a null or
    repeated key each get their results; shorter vectors count as if they ended in zeros.  There are
    no more components than the variance has directions, so equal vectors alone give no rows.
    """
    clean = vectors.where(is_finite(vector)).select(F.col(key).alias("key"), F.col(vector).alias("x"))
    rows = fs.stage(whole_vectors(clean, "x", SCALE), "whole-vectors")
    fit, folder = fs.stage_at(rows.select("x").distinct(), "different-vectors")
    width, n = widest(fit, "x"), fit.count()
    sums = [int(s) for s in _sum_up(fit, lambda x: x.astype(np.int64).sum(axis=0), width)] or [0] * width

    def centred(x: np.ndarray) -> np.ndarray:
        return (_differences(x, n, sums) / max(n, 1)).astype(np.float64)

    def covariance(project: np.ndarray) -> np.ndarray:
        """Covariance of the centred fit list after a projection."""
        size = project.shape[1]
        total = _sum_up(fit, lambda x: (y := centred(x) @ project).T @ y, width)
        return np.array(total or [0.0] * size**2).reshape(size, size) / max(n, 1)

    spread = covariance(np.eye(width))
    values, directions = principal_components(spread)
    project = directions[:, :components] / np.sqrt(values[:components])
    error = float(np.abs(covariance(project) - np.eye(project.shape[1])).max(initial=0)) if project.size else 0.0
    fs.remove(vectors.sparkSession, folder)
    explained = values[:components] / max(np.trace(spread), np.finfo(float).tiny)

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = project.shape[1]
        for batch in batches:
            x = matrix(batch.column("x").to_pylist(), width)
            differences = _differences(x, n, sums)
            columns = [
                batch.column("key").take(pa.array(np.repeat(np.arange(len(x)), count))),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.repeat(_deviations(differences), count)),
                pa.array(((differences / n).astype(np.float64) @ project).ravel()),
                pa.array(np.tile(explained, len(x))),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "component", "deviation", "whitened", "explained"])

    kind = rows.schema["key"].dataType.simpleString()
    out = rows.mapInArrow(whitened, f"key {kind}, component int, deviation bigint, whitened double, explained double")
    return out.select(
        F.col("key").alias(key), "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error")
    )


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    return whiten(read_table(spark, folder, "embeddings"))
