import numpy as np
import pytest

from courselake.llm.common import read_table
from courselake.llm.spectrum import count_above, leading_eigenpairs
from courselake.llm.whitening import whiten


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1, 0.5], [3, 3, 3, 3, 3, 1], [1] * 6, [7, 0, 0, 0, 0, 0], [1e9, 1, 1e-6, 0, 0, 0],
                                    [2, 1.9999999, 1.9999998, -1, -2, -3]])
def test_eigenpairs_of_known_spectra(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(6, 6)))[0]
    matrix = (turn * values) @ turn.T
    found, axes = leading_eigenpairs(matrix, 4)
    assert np.allclose(found, values[:4], atol=1e-14 * max(values), rtol=1e-12)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-13 * max(values)) and np.allclose(axes.T @ axes, np.eye(4))
    assert [count_above(matrix, s) for s in (-4, 0.75, 2.5, 1e10)] == [sum(v > s for v in values) for s in (-4, 0.75, 2.5, 1e10)]


def check(spark_rows, vectors):
    """Compare with plain numpy over the same vectors (id, list)."""
    good = [(i, np.floor(256 * np.array(v, float)).astype(int)) for i, v in vectors]
    fit = np.unique(np.array([v for _, v in good]), axis=0)
    n, total = len(fit), fit.sum(0)
    centred = (n * fit - total) / n
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    found = {}
    for r in spark_rows:
        found.setdefault(r.component, []).append(r)
    assert sorted(found) == [k + 1 for k in range(min(4, len(values))) if values[k] > 1e-9]
    for k, rows in found.items():
        plain = sorted((i, float(((n * v - total) / n) @ axes[:, k - 1] / np.sqrt(values[k - 1])), int(((n * v - total) ** 2).sum()))
                       for i, v in good)
        rows = sorted(rows, key=lambda r: (r.vec_id, r.whitened))
        assert [(r.vec_id, r.deviation, r.n) for r in rows] == [(i, d, n) for i, _, d in plain]
        sign = np.sign(sum(r.whitened * w for r, (_, w, _) in zip(rows, plain)))
        assert np.allclose([r.whitened for r in rows], [sign * w for _, w, _ in plain], atol=1e-9)
        assert all(abs(r.explained - values[k - 1] / values.sum()) < 1e-9 and r.identity_error < 1e-9 for r in rows)


def test_odd_vectors_equal_plain_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, (rng.normal(size=6) * [9, 5, 3, 2, 1, 0.5] + 100).tolist()) for i in range(400)]
    vectors += [(500 + i, vectors[0][1]) for i in range(300)] + [(7, vectors[7][1])]
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [1.0] * 5 + [float("inf")]), (904, []), (905, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in vectors + odd], "vec_id long, embedding array<double>, n int, x string")
    check(whiten(table).collect(), vectors)
    assert whiten(table.limit(0)).count() == 0
    assert whiten(table.where("vec_id >= 500")).count() == 0


def test_stored_embeddings_equal_plain_numpy(spark, sf001):
    table = read_table(spark, sf001, "embeddings")
    check(whiten(table).collect(), [(r.vec_id, r.embedding) for r in table.collect()])
