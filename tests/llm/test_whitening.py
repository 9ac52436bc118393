"""Whitened vectors against the same computation in NumPy."""

import math

import numpy as np
import pytest
from paystream.llm.whitening import whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, x int, size int, place int"


def _expected(vectors):
    x = np.floor(np.asarray(vectors, dtype=np.float32).astype(float) * 256)
    fit = np.unique(x, axis=0)
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    n, sums = len(fit), fit.sum(axis=0)
    return n, ((n * x - sums) ** 2).sum(axis=1), variances[::-1], (x - sums / n) @ directions[:, ::-1] / np.sqrt(np.abs(variances[::-1]))


def test_equals_numpy_with_copies(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(700, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]
    vectors = np.concatenate([vectors, vectors[:50], np.repeat(vectors[:1], 300, axis=0)])
    rows = spark.createDataFrame([(i, v.tolist(), 0, 0, 0) for i, v in enumerate(vectors)], SCHEMA)
    n, deviation, variances, whitened = _expected(vectors)
    got = whiten_vectors(rows).collect()
    assert len(got) == 4 * len(vectors)
    signs = {}
    for r in sorted(got, key=lambda r: -abs(r.whitened)):
        want = whitened[r.vec_id, r.component - 1]
        sign = signs.setdefault(r.component, math.copysign(1, want * r.whitened))
        assert r.whitened * sign == pytest.approx(want, abs=1e-9)
        assert (r.n, r.deviation) == (n, deviation[r.vec_id]) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(variances[r.component - 1] / variances.sum(), rel=1e-9)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (None, [0.0, 1.0]), (2, None), (3, []), (4, [None, 1.0]), (5, [1.0]), (6, [math.nan, 0.0]), (7, [math.inf, 0.0])]
    vectors = spark.createDataFrame([(*r, 0, 0, 0) for r in rows], SCHEMA)
    got = sorted((r.vec_id or 0, r.component, r.n, r.deviation, r.whitened and round(abs(r.whitened), 9), r.explained) for r in whiten_vectors(vectors).collect())
    # Two distinct points lie on one line, half their distance from the mean.
    key_1, key_none = [(1, 1, 2, 2 * 256**2, 1.0, 1.0)] * 2 + [(1, 2, 2, 2 * 256**2, None, 0.0)] * 2, [(0, 1, 2, 2 * 256**2, 1.0, 1.0), (0, 2, 2, 2 * 256**2, None, 0.0)]
    assert [g[:5] for g in got] == [g[:5] for g in key_none + key_1]
    assert [g[5] for g in got] == pytest.approx([g[5] for g in key_none + key_1])
    assert whiten_vectors(vectors.limit(0)).count() == 0


def test_equal_and_very_large_vectors(spark):
    alone = whiten_vectors(spark.createDataFrame([(1, [0.5, 1.0], 0, 0, 0), (2, [0.5, 1.0], 0, 0, 0)], SCHEMA)).collect()
    assert {(r.n, r.deviation, r.whitened, r.explained) for r in alone} == {(1, 0, None, None)} and len(alone) == 4
    far = whiten_vectors(spark.createDataFrame([(1, [2.0**30], 0, 0, 0), (2, [0.0], 0, 0, 0), (3, [1.0], 0, 0, 0)], SCHEMA)).collect()
    assert {r.deviation for r in far} == {None}  # about 1.7e23, 4e23 and 1.7e23
