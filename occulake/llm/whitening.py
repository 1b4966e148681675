"""Whitening of embeddings by an accurate bidiagonal singular value solver.

The centred distinct vectors are reduced to one small triangle R by QR, block by
block on the executors. On the driver, reflections turn R into a bidiagonal
matrix, the differential qd algorithm finds its singular values to high relative
accuracy, and twisted factorisations give the direction of each. Covariances are
never formed, so small variances keep their digits.

Vectors are whole numbers, which makes sums and distances from the mean exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from occulake.llm.staging import written

#: Rows reduced at once, and tasks that merge the triangles of all others.
BLOCK_ROWS, MERGE_TASKS = 4096, 16

#: Singular values closer than this share of the larger one get directions that
#: are made orthogonal to each other.
CLOSE = 1e-3

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny / EPS


# --- singular values and directions of a small matrix -----------------------------------

def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right reflections q of r = p b q^T."""
    a, n = r.copy(), len(r)
    q = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for i in range(n):
        v = reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i < n - 2:
            v = reflector(a[i, i + 1:])
            a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ v, v)
            q[:, i + 1:] -= 2 * np.outer(q[:, i + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd transform; the third list has a negative entry if the
    shift was above the smallest value."""
    d, new_q, new_e, seen = q[0] - shift, [], [], []
    for k in range(len(q) - 1):
        seen.append(d)
        new_q.append(d + e[k] or TINY)
        ratio = q[k + 1] / new_q[k]
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, [*seen, d]


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """All squared singular values of a bidiagonal matrix, in falling order."""
    q, e = (np.asarray(x, float) ** 2 for x in (diagonal, above))
    q, e, total, found = np.maximum(q, TINY).tolist(), e.tolist(), 0.0, []
    while q:
        if len(q) > 1 and q[0] < q[-1]:
            q, e = q[::-1], e[::-1]  # small values leave at the end
        while len(q) > 1 and e[-1] > EPS ** 2 * (q[-1] + total):
            plain_q, plain_e, d = _qd_step(q, e, 0.0)
            # The inverse of this sum is a lower bound of the smallest value,
            # the least d an upper one.
            safe, shift = 1 / sum(1 / max(x, TINY) for x in d), min(d)
            for _ in range(3):
                next_q, next_e, d = _qd_step(plain_q, plain_e, shift)
                if min(d) >= 0:
                    break
                # If only the last entry fell below zero, it says by how much.
                shift = max(safe, (shift + d[-1]) * (1 - 4 * EPS)) if min(d[:-1]) >= 0 else safe
            else:
                shift = safe * (1 - len(q) * EPS)
                next_q, next_e, d = _qd_step(plain_q, plain_e, shift)
                if min(d) < 0:
                    shift, next_q, next_e = 0.0, plain_q, plain_e
            q, e, total = next_q, next_e, total + shift
        found.append(q.pop() + total)
        if e:
            e.pop()
    return np.sort(np.maximum(found, 0))[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float):
    """Factor b^T b - value from both ends; they meet where the rest is least."""
    n, big = len(diagonal), diagonal ** 2
    lower = above / diagonal[:-1]
    down, up, rest_down, rest_up = np.empty(n - 1), np.empty(n - 1), np.empty(n), np.empty(n)
    pivots_down, pivots_up = np.empty(n - 1), np.empty(n - 1)
    least = EPS * value
    apart = lambda pivot: pivot if abs(pivot) > least else least
    s = -value
    for i in range(n - 1):
        rest_down[i] = s
        pivots_down[i] = apart(s + big[i])
        down[i] = big[i] * lower[i] / pivots_down[i]
        s = down[i] * lower[i] * s - value
    rest_down[-1] = s
    p = big[-1] - value
    for i in range(n - 2, -1, -1):
        rest_up[i + 1] = p
        pivots_up[i] = apart(big[i] * lower[i] ** 2 + p)
        ratio = big[i] / pivots_up[i]
        up[i] = lower[i] * ratio
        p = (pivots_up[i] - big[i] * lower[i] ** 2) * ratio - value
    rest_up[0] = p
    rest = rest_down + rest_up + value
    k = int(np.argmin(np.abs(rest)))
    return k, apart(rest[k]), down, up, pivots_down, pivots_up


def _solve(factors, right: np.ndarray) -> np.ndarray:
    """Solve with a twisted factorisation: inwards, then outwards."""
    k, rest, down, up, pivots_down, pivots_up = factors
    x = right.copy()
    for i in range(k):
        x[i + 1] -= down[i] * x[i]
    for i in range(len(x) - 2, k - 1, -1):
        x[i] -= up[i] * x[i + 1]
    x[:k] /= pivots_down[:k]
    x[k + 1:] /= pivots_up[k:]
    x[k] /= rest
    return _outwards(factors, x)


def _outwards(factors, x: np.ndarray) -> np.ndarray:
    k, _, down, up, _, _ = factors
    for i in range(k - 1, -1, -1):
        x[i] -= down[i] * x[i + 1]
    for i in range(k, len(x) - 1):
        x[i + 1] -= up[i] * x[i]
    return x / np.linalg.norm(x)


def directions(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors of a bidiagonal matrix as columns, for squared
    singular values in falling order."""
    floor = np.abs(diagonal).max(initial=0) * EPS ** 2 or TINY
    diagonal = np.where(np.abs(diagonal) < floor, floor, diagonal)
    found = np.zeros((len(diagonal), len(values)))
    for i, value in enumerate(values):
        factors = _twisted(diagonal, above, value)
        x = np.zeros(len(diagonal))
        x[factors[0]] = 1.0
        x = _outwards(factors, x)
        close = found[:, :i][:, values[:i] - value < CLOSE * values[:i]]
        for _ in range(3 if close.shape[1] else 0):
            x -= close @ (close.T @ x)
            if np.linalg.norm(x) < 0.1:  # nearly the direction of an equal value
                x = np.random.default_rng(i).normal(size=len(x))
                x -= close @ (close.T @ x)
            x = _solve(factors, x / np.linalg.norm(x))
            x -= close @ (close.T @ x)
            x /= np.linalg.norm(x)
        found[:, i] = x
    return found


# --- over Spark ------------------------------------------------------------------------

@dataclass
class Whitening:
    """n distinct vectors with per-dimension sums; directions as columns with the
    variance along each, and the variance over all dimensions."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (self.n * vectors - self.sums) / self.n

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (n x - sum) ** 2, exact; null beyond 64 bits."""
        apart = self.n * vectors - self.sums
        if vectors.size and (apart.astype(float) ** 2).sum(axis=1).max() > 2.0 ** 62:
            exact = [sum(v * v for v in row) for row in apart.tolist()]
            return [v if v < 1 << 63 else None for v in exact]
        return (apart ** 2).sum(axis=1).tolist()

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.directions / np.sqrt(self.variances)


def as_whole_numbers(vector: str | Column, scale: int = 64, shift: int = 1_000_000) -> Column:
    """floor(scale * entry) + shift for every entry, as longs; null for vectors
    that are null, empty or hold an entry that is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + shift))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def _triangles(rows: DataFrame, centre=None) -> DataFrame:
    """Reduce the rows of each partition to the rows of one triangle."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = matrix(batch.column(0)[at:at + BLOCK_ROWS])
                block = centre(block) if centre else block
                held = np.linalg.qr(block if held is None else np.concatenate([held, block]), mode="r")
        if held is not None:
            yield pa.RecordBatch.from_arrays([pa.array(held.tolist(), pa.list_(pa.float64()))], names=["row"])
    return rows.mapInArrow(reduce, "row array<double>")


def _summed(rows: DataFrame, function) -> np.ndarray:
    """Sum of ``function`` (an array of numbers for a block of vectors) over all rows."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(function(matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["i", "v"])
    kind = "long" if function is _counts_and_sums else "double"
    return np.array([r["v"] for r in rows.mapInArrow(partial, f"i long, v {kind}").groupBy("i").agg(F.sum("v").alias("v")).orderBy("i").collect()])


def _counts_and_sums(vectors: np.ndarray) -> np.ndarray:
    return np.append(len(vectors), vectors.sum(axis=0))


def fit_whitening(distinct: DataFrame, components: int = 16) -> Whitening | None:
    """Whitening of a table of distinct vectors (one column of equally long lists
    of longs). Directions without variance are left out; None without rows."""
    sums = _summed(distinct, _counts_and_sums)
    if not len(sums):
        return None
    model = Whitening(int(sums[0]), sums[1:], np.zeros((len(sums) - 1, 0)), np.zeros(0), 0.0)
    merged = _triangles(_triangles(distinct, model.centred).repartition(MERGE_TASKS)).collect()
    rows = np.array([r["row"] for r in merged])
    r = np.linalg.qr(np.concatenate([rows, np.zeros((rows.shape[1], rows.shape[1]))]), mode="r")
    if not r.any():
        return model
    diagonal, above, reflections = bidiagonalise(r)
    values = squared_singular_values(diagonal, above)
    model.total_variance = float((r ** 2).sum() / model.n)
    values = values[:components][values[:components] > len(r) ** 2 * EPS ** 2 * values[0]]
    model.variances, model.directions = values / model.n, reflections @ directions(diagonal, above, values)
    return model


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity."""
    k = len(model.variances)
    if not k:
        return 0.0

    def moments(vectors: np.ndarray) -> np.ndarray:
        found = model.whitened(vectors)
        return np.concatenate([found.sum(axis=0), (found.T @ found).ravel()])

    total = _summed(distinct, moments) / model.n
    return float(np.abs(total[k:].reshape(k, k) - np.outer(total[:k], total[:k]) - np.eye(k)).max())


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Project vectors on their main directions, each to variance one.

    ``vectors`` has an id column and a column of lists of longs. The fit counts
    each distinct vector once. One row per vector and component: the id,
    component (from 1, by falling variance), n (distinct vectors), deviation
    (see `Whitening.deviations`), whitened, explained (share of all variance) and
    identity_error. Null vectors, and those of another length than most, are
    left out. Repeated rows give repeated results. Fewer components come back
    where the vectors vary in fewer directions, and no rows where all are equal.
    """
    name, kind = vectors.columns[0], vectors.schema[0].dataType.simpleString()
    vectors = vectors.toDF("id", "x").where("x is not null")
    schema = f"`{name}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usual = vectors.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    vectors = vectors.where(F.size("x") == usual["length"])
    distinct = written(vectors.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(distinct, components)
    error, k = identity_error(distinct, model), len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                rows, n = matrix(part.column(1)), part.num_rows
                each = pa.array(np.repeat(np.arange(n), k))
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), n)), pa.array(np.full(n * k, model.n)),
                    pa.array(model.deviations(rows), pa.int64()).take(each), pa.array(model.whitened(rows).ravel()),
                    pa.array(np.tile(model.variances / model.total_variance, n) if k else np.zeros(0)), pa.array(np.full(n * k, error))],
                    names=[name, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)
