"""Whitened embeddings against numpy."""

import math
from fractions import Fraction

import numpy as np
import pytest

from railpulse.llm.whitening import whiten

COLUMNS = "vec_id long, embedding array<double>, n long, x string"


def _plain(vectors, components):
    whole = [[math.floor(256 * c) for c in v] for v in vectors]
    distinct = sorted(set(map(tuple, whole)))
    n, size = len(distinct), len(distinct[0])
    sums = [sum(v[d] for v in distinct) for d in range(size)]
    cov = np.array([[float(Fraction(sum((n * v[a] - sums[a]) * (n * v[b] - sums[b])
                                        for v in distinct), n ** 3)) for b in range(size)]
                    for a in range(size)])
    values, axes = np.linalg.eigh(cov)
    order = np.argsort(-values)[:components]
    centred = np.array([[(n * x - s) / n for x, s in zip(v, sums, strict=True)] for v in whole])
    return (n, [sum((n * x - s) ** 2 for x, s in zip(v, sums, strict=True)) for v in whole],
            centred @ axes[:, order] / np.sqrt(values[order]), values[order] / values.sum())


@pytest.mark.parametrize("shift", [0.0, 1e9, 1e15])
def test_matches_numpy(spark, shift):
    rng = np.random.default_rng(4)
    mixed = rng.normal(size=(60, 6)) * [5, 3, 2, 1, 0.7, 0.5] @ rng.normal(size=(6, 6))
    vectors = [[float(c + shift) for c in v] for v in mixed]
    vectors += [vectors[0]] * 30
    odd = [None, [], [1.0, None] + [1.0] * 4, [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    table = spark.createDataFrame(
        [(k, v, 1, "x") for k, v in enumerate(vectors)] + [(900 + k, v, 1, "x")
                                                            for k, v in enumerate(odd)], COLUMNS)
    rows = whiten(table).orderBy("vec_id", "component").collect()
    n, deviation, white, explained = _plain(vectors, 4)
    assert [(r.vec_id, r.component) for r in rows] == [(k, c) for k in range(90)
                                                       for c in (1, 2, 3, 4)]
    assert {r.n for r in rows} == {n}
    assert [int(r.deviation) for r in rows[::4]] == deviation
    found = np.array([r.whitened for r in rows]).reshape(-1, 4)
    found *= np.sign(found[0]) * np.sign(white[0])
    # Doubles near 1e15 are 1/8 apart, so these vectors have few different values.
    assert np.allclose(found, white, atol=1e-6)
    assert np.allclose([r.explained for r in rows[:4]], explained, rtol=1e-9)
    assert {r.identity_error for r in rows} == {rows[0].identity_error}
    assert rows[0].identity_error < 1e-9


def test_one_distinct_vector_has_no_spread(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 1, ""), (1, [1.0, 2.0], 1, "")], COLUMNS)
    rows = whiten(table).collect()
    assert len(rows) == 4
    assert {tuple(r)[2:] for r in rows} == {(1, 0, None, 0.0, None)}


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None, 1, "")], COLUMNS)
    assert whiten(table).count() == 0
    assert whiten(table).columns == ["vec_id", "component", "n", "deviation", "whitened",
                                     "explained", "identity_error"]
