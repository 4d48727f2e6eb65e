"""Repeated passages, hard negatives and whitening against brute force on rows that the tests make up."""

from __future__ import annotations

import hashlib
import random
import re
from math import floor, inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from mirrorfolio.llm import hard_negatives as mining
from mirrorfolio.llm import substring_dedup, whitening

DOCS = "doc_id long, text string, found string, anchors string"


def passages() -> list[tuple]:
    """Made-up texts that share passages of all lengths, with copies, odd white space and a very long text."""
    rng = random.Random(5)
    word = lambda: rng.choice(["Ein", "straße", "a", "b", "C,", "longer-than-eight", "x\0y", "été été"]) + str(rng.randrange(60))
    shared = [[word() for _ in range(n)] for n in (11, 12, 13, 14, 20, 26, 60)]
    rows = []
    for n in range(90):
        words = [word() for _ in range(rng.randrange(0, 30))]
        for _ in range(rng.randrange(0, 4)):
            piece = rng.choice(shared)
            start = rng.randrange(0, 6)
            words += piece[start:] + [word() for _ in range(rng.randrange(0, 3))]
        rows.append((n, rng.choice([" ", "  ", "\n", "\t \r"]).join(words), "x", None))
    long = [word() for _ in range(20_000)]
    rows += [(90, " ".join(long), None, "x"), (91, " ".join(long[7000:7012] + ["new"] + long[100:5000] + long[50:70]), "x", "x")]
    rows += [(92, None, None, None), (93, "", None, None), (94, " \n ", None, None), (95, "same " * 40, None, None), (96, "same " * 30 + "end", None, None)]
    return rows + [rows[3], (7, "another text " * 20, None, None), (97, "another text " * 20, None, None), (None, rows[90][1], None, None)]


def test_repeated_passages_equal_all_windows(spark):
    rows, split = passages(), lambda text: re.findall("[^\x20\x09-\x0d]+", text or "")
    first: dict[tuple, int] = {}
    for doc, text, *_ in rows:
        words = split(text)
        for i in range(len(words) - 12):
            if doc is not None:
                key = tuple(words[i : i + 13])
                first[key] = min(doc, first.get(key, doc))
    want = []
    for doc, text, *_ in rows:
        words, gone = split(text), set()
        for i in range(len(words) - 12):
            if doc is not None and first[tuple(words[i : i + 13])] < doc:
                gone.update(range(i, i + 13))
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        want.append((str(doc), len(words), len(gone), hashlib.sha256(left.encode()).hexdigest(), left))
    got = substring_dedup.repeated_passages(spark.createDataFrame(rows, DOCS).repartition(5)).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_sha256, r.kept_text) for r in got) == sorted(want)
    assert sum(x[2] > 0 for x in want) > 30
    texts = {doc: [" ".join(split(r[1])) for r in rows if r[0] == doc] for doc in set(first.values())}
    for doc, text, *_ in rows[8:90]:
        for start, end, source in next(r.spans for r in got if r.doc_id == doc):
            assert source < doc and end - start >= 13
            assert any(" ".join(split(text)[start:end]) in t for t in texts[source])


def test_repeated_passages_of_an_empty_table(spark):
    assert substring_dedup.repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


VECTORS = "vec_id long, embedding array<float>, label int, score long, x string"


def vectors(n: int = 260) -> list[tuple]:
    """Made-up vectors in loose groups, with many copies of one, ties, and unusable rows."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 5))
    rows = []
    for i in range(n):
        point = centres[i % 6] + rng.normal(size=5) * 0.4 if i % 3 else np.round(centres[i % 4])
        rows.append((i, [float(np.float32(x)) for x in point], int(rng.integers(0, 4)), i, "x"))
    odd = [None, [], [1.0, None, 0.0, 0.0, 1.0], [nan] * 5, [inf, 0.0, 0.0, 0.0, 0.0], [0.0] * 5, [1.0, 2.0], [2.0, 1.0], [1.5, 1.0]]
    return rows + [(n + i, v, 1 + i % 2, None, None) for i, v in enumerate(odd)] + [(1000, rows[0][1], None, 0, None), rows[0], rows[20]]


def whole(vector: list | None) -> tuple | None:
    return None if vector is None or any(x is None or not np.isfinite(x) for x in vector) else tuple(floor(256 * x) for x in vector)


@pytest.mark.parametrize("block_rows", [8192, 60])
def test_hard_negatives_equal_all_pairs(spark, block_rows):
    rows = {r[0]: (whole(r[1]), r[2]) for r in vectors() if whole(r[1]) is not None and r[2] is not None}
    want = []
    for anchor, (point, label) in rows.items():
        if anchor % 20 and anchor < 260:
            continue
        scored = sorted((-sum(a * b for a, b in zip(point, x)), i, own) for i, (x, own) in rows.items() if i != anchor and len(x) == len(point))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(n, i) for n, i, own in scored if own != label and -80 * p <= -100 * n <= -100 * p][:5]
            want += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(near, 1)]
    table = spark.createDataFrame(vectors(), VECTORS)
    got = mining.hard_negatives(table, (F.col("vec_id") % 20 == 0) | (F.col("vec_id") >= 260), block_rows=block_rows)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert len(want) > 100


def test_hard_negatives_without_rows(spark):
    table = spark.createDataFrame([], VECTORS)
    assert mining.hard_negatives(table, F.lit(True)).count() == 0
    assert mining.hard_negatives(spark.createDataFrame(vectors(), VECTORS), F.lit(False)).count() == 0


def test_whitening_equals_direct_eigenvectors(spark):
    table = spark.createDataFrame(vectors(), VECTORS)
    got = {(r.vec_id, r.component): r for r in whitening.whiten(table).collect()}
    usable = {r[0]: whole(r[1]) for r in vectors() if whole(r[1])}
    for width in (5, 2):
        points = {i: x for i, x in usable.items() if len(x) == width}
        fitted = np.array(sorted(set(points.values())), float)
        n, sums = len(fitted), [sum(int(x) for x in column) for column in fitted.T]
        centred = fitted - fitted.mean(axis=0)
        values, directions = np.linalg.eigh(centred.T @ centred / n)
        for component in range(1, min(4, width) + 1):
            value, direction = values[-component], directions[:, -component]
            rows = {i: got.pop((i, component)) for i in points}
            along = {i: (np.array(x) - fitted.mean(axis=0)) @ direction / np.sqrt(value) for i, x in points.items()}
            sign = np.sign(sum(rows[i].whitened * along[i] for i in points))
            for i, row in rows.items():
                assert row.whitened == pytest.approx(sign * along[i], abs=1e-9)
                assert row.explained == pytest.approx(value / values.sum()) and row.n == n and row.identity_error < 1e-12
                assert int(row.deviation) == sum((n * x - s) ** 2 for x, s in zip(points[i], sums))
    assert not got


def test_whitening_without_variance(spark):
    same = [(i, [1.0, 2.0], 0, None, None) for i in range(4)]
    assert whitening.whiten(spark.createDataFrame(same, VECTORS)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0


@pytest.mark.parametrize("shape", ["random", "halves", "equal values", "steep"])
@pytest.mark.parametrize("width", [1, 2, 5, 40])
def test_singular_values_and_directions(width, shape):
    a = np.random.default_rng(width).normal(size=(3 * width, width))
    if shape == "halves":
        a[:, (width + 1) // 2 :] = 0
    elif shape == "equal values":
        a = np.linalg.qr(a)[0] * 3
    elif shape == "steep":
        a = a * np.logspace(0, -8, width)
    triangle = np.linalg.qr(a, mode="r")
    diagonal, above, _ = whitening.bidiagonal(triangle)
    exact = np.linalg.svd(a, compute_uv=False)
    np.testing.assert_allclose(np.sqrt(whitening.squared_singular_values(diagonal, above)), exact, rtol=1e-12, atol=1e-14 * exact[0])
    values, directions = whitening.main_directions(triangle, 4)
    white = a @ directions / np.sqrt(values)
    np.testing.assert_allclose(white.T @ white, np.eye(len(values)), atol=1e-11)
