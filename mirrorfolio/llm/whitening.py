"""Whitening of embeddings: centred, turned to their main directions and scaled to unit variance.

The covariance matrix is never formed, since squaring would lose half of the digits. Each task
reduces its centred vectors to a small triangular matrix by QR, and those are reduced together the
same way. The last one is brought to bidiagonal form by Householder reflections. The dqds iteration
finds its singular values, and twisted factorisations give the direction of each.

The directions are fitted on distinct vectors, so copies do not weigh more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorfolio.llm.vectors import SCALE, exact_products, integer_vectors, matrix
from mirrorfolio.session import short_stage

COMPONENTS = 4
FAN_IN = 64
EPS = np.finfo(float).eps


def bidiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reduction of a square matrix: ``a = U B V'`` with B upper bidiagonal.

    Returns B's diagonal, the entries above it, and V.
    """
    a, n = a.astype(float), len(a)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(u)
        return u / size if size else u

    for k in range(n):
        u = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k < n - 2:
            u = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ u, u)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds transform of the squared bidiagonal entries; None if the shift is too large."""
    new_q, new_e, d = [], [], q[0] - shift
    for i, above in enumerate(e):
        if d < 0:
            return None
        new_q.append(d + above)
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e.append(above * ratio)
        d = (d * ratio if new_q[i] else q[i + 1]) - shift
    return (new_q + [d], new_e) if d >= 0 else None


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values by the dqds iteration, largest first."""
    todo, out = [([float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in above], 0.0)], []
    while todo:
        q, e, moved = todo.pop()
        while len(q) > 1:
            split = next((i for i in reversed(range(len(e))) if e[i] <= EPS**2 * (moved + min(q[i], q[i + 1])) or e[i] < 1e-300), None)
            if split is not None:
                todo.append((q[: split + 1], e[:split], moved))
                q, e = q[split + 1 :], e[split + 1 :]
                continue
            # The lower end of the matrix suggests a shift; it shrinks until all values stay above it.
            a, b, c = q[-2], e[-1], q[-1]
            shift = 2 * a * c / (a + b + c + np.sqrt(max(0.0, (a + b + c) ** 2 - 4 * a * c))) if c else 0.0
            while (step := _qd_step(q, e, shift)) is None:
                shift = shift / 4 if shift > EPS * (moved + c) else 0.0
            (q, e), moved = step, moved + shift
        out.append(q[0] + moved)
    return np.sort(out)[::-1]


def _eigenvector(diagonal: np.ndarray, beside: np.ndarray, value: float, earlier: list[np.ndarray]) -> np.ndarray:
    """Unit eigenvector of a symmetric tridiagonal matrix from its twisted factorisations.

    Elimination from both ends meets at the row where the pivot is smallest. Where eigenvalues
    coincide, the next best meeting rows give the vectors that ``earlier`` ones do not hold yet.
    """
    n, tiny = len(diagonal), EPS**2 * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + 1e-300
    shifted = diagonal - value
    down, up = shifted.copy(), shifted.copy()
    for i in range(n - 1):
        down[i] = down[i] or tiny
        down[i + 1] -= beside[i] ** 2 / down[i]
    for i in reversed(range(n - 1)):
        up[i + 1] = up[i + 1] or tiny
        up[i] -= beside[i] ** 2 / up[i + 1]
    best, most = np.eye(n)[0], -1.0
    for twist in np.argsort(np.abs(down + up - shifted), kind="stable"):
        z = np.zeros(n)
        z[twist] = 1
        for i in reversed(range(twist)):
            z[i] = -beside[i] / down[i] * z[i + 1]
        for i in range(twist, n - 1):
            z[i + 1] = -beside[i] / up[i + 1] * z[i]
        z /= np.linalg.norm(z)
        rest = z - sum((v * (v @ z) for v in earlier), np.zeros(n))
        left = np.linalg.norm(rest)
        if left > most:
            best, most = rest / (left or 1), left
        if left > 0.5:
            break
    best = best - sum((v * (v @ best) for v in earlier), np.zeros(n))
    return best / np.linalg.norm(best)


def main_directions(triangle: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of a matrix (zero ones left out) and their right vectors as columns."""
    width = triangle.shape[1]
    square = np.zeros((width, width))
    square[: len(triangle)] = triangle
    diagonal, above, v = bidiagonal(square)
    values = squared_singular_values(diagonal, above)
    values = values[:components][np.sqrt(values[:components]) > 8 * max(16, width) * EPS * np.sqrt(values[0])]
    main, beside = diagonal**2 + np.r_[0, above**2], diagonal[:-1] * above
    vectors: list[np.ndarray] = []
    for value in values:
        vectors.append(_eigenvector(main, beside, value, vectors))
    return values, v @ np.array(vectors).reshape(-1, width).T


@dataclass
class Whitening:
    """What whitens vectors of one length."""

    n: int
    sums: np.ndarray
    values: np.ndarray  # variances along the directions
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.directions / np.sqrt(self.values)

    def deviations(self, x: np.ndarray) -> list[Decimal]:
        """Exact squared distance of each row from the mean, times n squared."""
        sums = self.sums.reshape(-1, 1)
        square = int(exact_products(sums.T, sums)[0, 0])
        return [Decimal(self.n * (self.n * int(a) - 2 * int(b)) + square) for a, b in zip((x.astype(np.int64) ** 2).sum(axis=1), exact_products(x, sums)[:, 0])]


def _by_width(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """The rows of each vector length, and their vectors as a matrix."""
    widths = batch.column("x").value_lengths().to_numpy()
    for width in np.unique(widths):
        rows = batch.take(pa.array(np.flatnonzero(widths == width)))
        yield int(width), rows, matrix(rows.column("x"), width)


def _triangle(parts: list[np.ndarray]) -> np.ndarray:
    return np.linalg.qr(np.concatenate(parts), mode="r")


def _reduce(groups: pa.Table) -> pa.Table:
    """Function for applyInArrow: triangles of one vector length to a single one."""
    width = groups.column("width")[0].as_py()
    whole = _triangle([np.reshape(x, (-1, width)) for x in groups.column("triangle").to_pylist()])
    return pa.table({"width": [width], "part": pa.array([0], pa.int32()), "triangle": [whole.ravel()]})


def fit(x: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """The whitening of each vector length, from the distinct vectors among ``x`` (column x, array<int>)."""
    with short_stage(x.select("x").where(F.size("x") > 0).distinct()) as distinct:
        return _fit(distinct, components)


def _fit(distinct: DataFrame, components: int) -> dict[int, Whitening]:
    sums: dict[int, dict[int, tuple[int, int]]] = {}
    totals = distinct.select(F.size("x").alias("width"), F.posexplode("x")).groupBy("width", "pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n"))
    for width, pos, total, n in totals.collect():  # one row for each component
        sums.setdefault(width, {})[pos] = (total, n)
    models = {w: Whitening(s[0][1], np.array([s[i][0] for i in range(w)], np.int64), np.zeros(0), np.zeros((w, 0)), np.zeros(0)) for w, s in sums.items()}

    def triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for width, _, points in _by_width(batch):
                centred = points - models[width].sums / models[width].n
                held[width] = _triangle([held[width], centred] if width in held else [centred])
        part = TaskContext.get().partitionId()
        for width, triangle in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([width], pa.int64()), pa.array([part], pa.int32()), pa.array([triangle.ravel()])], names=["width", "part", "triangle"])

    schema = "width long, part int, triangle array<double>"
    parts = distinct.mapInArrow(triangles, schema)
    some = parts.groupBy("width", F.pmod("part", F.lit(FAN_IN))).applyInArrow(_reduce, schema)
    for width, _, flat in some.groupBy("width").applyInArrow(_reduce, schema).collect():  # one small matrix for each length
        model, triangle = models[width], np.reshape(flat, (-1, width))
        values, model.directions = main_directions(triangle, components)
        model.values = values / model.n
        model.explained = values / max((triangle**2).sum(), 1e-300)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for width, _, points in _by_width(batch):
                white = np.c_[np.ones(len(points)), models[width].apply(points)]
                held[width] = held.get(width, 0) + white.T @ white
        for width, total in held.items():
            flat = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(flat), width)), pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)], names=["width", "at", "total"])

    checked = distinct.mapInArrow(products, "width long, at int, total double").groupBy("width", "at").agg(F.sum("total"))
    grams = {w: np.zeros((1 + len(m.values)) ** 2) for w, m in models.items()}
    for width, at, total in checked.collect():  # the square of ``components`` rows for each length
        grams[width][at] = total / models[width].n
    for width, flat in grams.items():
        gram = flat.reshape(1 + len(models[width].values), -1)
        off = gram[1:, 1:] - np.outer(gram[0, 1:], gram[0, 1:]) - np.eye(len(gram) - 1)
        models[width].identity_error = float(np.abs(off).max(initial=0))
    return models


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Whitened vectors of a table (vec_id, embedding), one row for each of the first ``components``.

    Components of the embedding are scaled by ``scale`` and rounded down to whole numbers first. Returns vec_id;
    component, from 1 by falling variance; n, the distinct vectors of the fit; deviation, the exact
    squared distance from their mean times n squared; whitened, the coordinate with unit variance;
    explained, the component's share of all variance; and identity_error, how far the whitened
    covariance over the fit is from the identity at most.

    Vectors that are null or hold null or non-finite components are left out. Vectors of different
    lengths are fitted apart. Directions without variance are no components, so equal vectors alone
    or an empty table give no rows. Repeated rows each get their own. Other columns are ignored.
    """
    points = integer_vectors(vectors, F.col("vec_id").cast("long").alias("vec_id"), scale=scale)
    models = fit(points, components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, rows, x in _by_width(batch):
                model = models.get(width)
                k = len(model.values) if model else 0
                if k:
                    each = pa.array(np.repeat(np.arange(len(x)), k))
                    exact = pa.array(model.deviations(x), pa.decimal128(38, 0))
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("vec_id").take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), model.n)),
                         exact.take(each), pa.array(model.apply(x).ravel()), pa.array(np.tile(model.explained, len(x))), pa.array(np.full(len(each), model.identity_error))],
                        names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                    )

    return points.mapInArrow(run, "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
