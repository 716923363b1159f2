"""Whitening of embeddings: project centred vectors on the leading components and scale these to unit variance.

The covariance is summed up by tasks over centred vectors. The driver then solves a problem whose size depends only on
the number of dimensions: Householder reflections make the matrix tridiagonal, bisection on Sturm counts finds
its largest eigenvalues, and inverse iteration their vectors. Tasks project all vectors with the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sftforge.llm.common import stored

EPS = np.finfo(float).eps


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal ``q`` with ``a = q t q^T``, by Householder reflections."""
    a, n = a.astype(float), len(a)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
            q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, x: float) -> int:
    """How many eigenvalues of a tridiagonal matrix lie below ``x``: the sign changes of its Sturm sequence."""
    tiny = EPS * (abs(x) + np.abs(diagonal).max() + np.abs(off).max(initial=0)) + np.finfo(float).tiny
    count, pivot = 0, 1.0
    for d, e in zip(diagonal.tolist(), [0.0, *(off**2).tolist()]):
        pivot = d - x - e / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot < 0
    return count


def largest_values(diagonal: np.ndarray, off: np.ndarray, most: int) -> list[float]:
    """The largest eigenvalues, falling, each by bisection down to neighbouring numbers."""
    n, reach = len(diagonal), np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    found = []
    for k in range(min(most, n)):
        low, high = float((diagonal - reach).min()), float((diagonal + reach).max())
        margin = EPS * n * max(abs(low), abs(high)) + np.finfo(float).tiny
        low, high = low - margin, high + margin
        while low < (middle := (low + high) / 2) < high:
            if count_below(diagonal, off, middle) > n - 1 - k:
                high = middle
            else:
                low = middle
        found.append((low + high) / 2)
    return found


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, x: float, b: np.ndarray) -> np.ndarray:
    """Solve ``(t - x) y = b`` for a tridiagonal ``t`` by elimination with row exchanges."""
    n = len(diagonal)
    tiny = EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) + np.finfo(float).tiny
    one, two, three = (diagonal - x).tolist(), [*off.tolist(), 0.0], [0.0] * n
    below, y = off.tolist(), b.tolist()
    for i in range(n - 1):
        if abs(below[i]) > abs(one[i]):
            (one[i], two[i], three[i]), (below[i], one[i + 1], two[i + 1]) = (below[i], one[i + 1], two[i + 1]), (one[i], two[i], 0.0)
            y[i], y[i + 1] = y[i + 1], y[i]
        share = below[i] / (one[i] or tiny)
        one[i + 1] -= share * two[i]
        two[i + 1] -= share * three[i]
        y[i + 1] -= share * y[i]
    for i in range(n - 1, -1, -1):
        after = two[i] * y[i + 1] if i + 1 < n else 0.0
        beyond = three[i] * y[i + 2] if i + 2 < n else 0.0
        y[i] = (y[i] - after - beyond) / (one[i] if abs(one[i]) > tiny else tiny)
    return np.array(y)


def leading_components(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns.

    Vectors of close values are kept orthogonal to each other in every step of the iteration.
    """
    scale = np.abs(a).max()
    if not scale:
        return np.zeros(min(most, len(a))), np.eye(len(a))[:, :most]
    diagonal, off, q = tridiagonal(a / scale)
    values = largest_values(diagonal, off, most)
    near, draw = 1e-3 * np.abs(values).max(initial=0), np.random.default_rng(1)
    vectors: list[np.ndarray] = []
    for k, value in enumerate(values):
        cluster = [v for v, other in zip(vectors, values[:k]) if other - value <= near]
        y = draw.standard_normal(len(diagonal))
        for _ in range(5):
            y = solve_shifted(diagonal, off, value, y / np.linalg.norm(y))
            for _ in range(2):
                for v in cluster:
                    y = y - (v @ y) * v
        vectors.append(y / np.linalg.norm(y))
    return scale * np.array(values), q @ np.array(vectors).T


@dataclass
class Whitening:
    """What was learned from ``n`` distinct vectors with the sums ``sums``; one column of ``components`` for each value."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates; NaN for components without any variance."""
        scale = np.where(self.explained > EPS * len(self.sums), self.values, np.nan)
        return (x - self.sums / self.n) @ self.components / np.sqrt(scale)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The exact squared distance of each vector from the mean, times ``n`` squared; None beyond 64 bits."""
        reach = self.n * int(np.abs(x).max(initial=0)) + int(np.abs(self.sums).max())
        exact = np.int64 if reach * reach * x.shape[1] < 1 << 63 else object
        found = ((x.astype(exact) * self.n - self.sums.astype(exact)) ** 2).sum(1).tolist()
        return [v if v < 1 << 63 else None for v in found]


def as_matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of ``part``, a matrix for each batch: summed up within tasks first, then by entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(as_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], names=["i", "j", "v"])

    rows = vectors.mapInArrow(run, f"i long, j long, v {kind}").groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    found = np.zeros((1 + max((r.i for r in rows), default=-1), 1 + max((r.j for r in rows), default=-1)), np.int64 if kind == "long" else float)
    for r in rows:
        found[r.i, r.j] = r.v
    return found


def whole_steps(vectors: DataFrame, vector: str = "embedding", steps: int = 256) -> DataFrame:
    """Replace ``vector`` by whole numbers of steps of ``1/steps``, rounded down.

    Rows go whose vector is null or holds an entry that is null, NaN or infinite.
    """
    good = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.filter(F.coalesce(good, F.lit(False))).withColumn(vector, F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long")))


def fit_whitening(vectors: DataFrame, vector: str = "embedding", most: int = 4) -> Whitening | None:
    """Learn up to ``most`` components from the distinct vectors, given as :func:`whole_steps` returns them.

    Returns None where there is no vector. Vectors of different lengths raise ValueError.
    """
    distinct = stored(vectors.select(F.col(vector).alias("x")).distinct(), "distinct-vectors")
    sizes = distinct.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    n, shortest, longest = sizes
    if not n or not longest:
        return None
    if shortest != longest:
        raise ValueError(f"vectors have {shortest} to {longest} dimensions")
    sums = summed(distinct, lambda x: x.sum(0, keepdims=True), "long")[0]
    mean = sums / n
    covariance = summed(distinct, lambda x: (x - mean).T @ (x - mean), "double") / n
    values, components = leading_components((covariance + covariance.T) / 2, most)
    trace = np.trace(covariance)
    model = Whitening(n, sums, values, components, np.clip(values / trace, 0, 1) if trace > 0 else np.zeros(len(values)))
    spread = summed(distinct, lambda x: model.project(x).T @ model.project(x), "double") / n
    model.identity_error = float(np.nanmax(np.abs(spread - np.eye(len(values))), initial=0))
    return model


def whiten(vectors: DataFrame, model: Whitening | None, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``key, deviation, whitened`` of every vector that :func:`whole_steps` kept; repeated rows stay.

    ``whitened`` has one entry for each component, null where the component has no variance. ``deviation``
    is the exact squared distance from the mean, times the square of the number of distinct vectors.
    """
    kind = vectors.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = as_matrix(batch.column(1))
                whitened = pa.array([[None if np.isnan(v) else v for v in row] for row in model.project(x).tolist()], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.deviations(x), pa.int64()), whitened], names=[key, "deviation", "whitened"])

    rows = vectors.select(key, vector) if model else vectors.select(key, vector).limit(0)
    return rows.mapInArrow(run, f"`{key}` {kind}, deviation long, whitened array<double>")
