"""Whitened vectors have the identity as covariance, worked out without rounding."""

import numpy as np
import pytest

from hourglass.llm import whitening
from hourglass.llm.whitening import cross_products, whiten


@pytest.mark.parametrize("low, high", [(0, 1), (-7, 9), (99_000, 101_000), (-2**40, 2**40)])
def test_cross_products_are_exact(low, high):
    x = np.random.default_rng(2).integers(low, high, (77, 5))
    assert (cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_vectors_far_from_zero(spark, monkeypatch):
    monkeypatch.setattr(whitening, "ROWS", 100)
    rng = np.random.default_rng(3)
    x = (10**9 + rng.normal(size=(450, 6)) @ np.diag([900, 500, 300, 200, 90, 40]) @ rng.normal(size=(6, 6))).astype(int)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(None, [1, None, 2, 3, 4, 5], None), (7, None, None)]
    got = whiten(spark.createDataFrame(rows + odd, "id long, vector array<long>, n string").repartition(3), components=4).collect()
    assert sorted(r.id for r in got) == list(range(450))
    exact = 450 * x - x.sum(axis=0)
    covariance = (exact / 450).T @ (exact / 450) / 450
    values, axes = (v[..., ::-1][..., :4] for v in np.linalg.eigh(covariance))
    want = exact / 450 @ axes / np.sqrt(values)
    found = np.array([r.whitened for r in sorted(got, key=lambda r: r.id)])
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-9)
    assert {r.id: int(r.deviation) for r in got} == {i: int(v) for i, v in enumerate((exact.astype(object) ** 2).sum(axis=1))}
    assert np.allclose(got[0].explained, values / np.trace(covariance)) and got[0].identity_error < 1e-9 and got[0].n == 450


def test_deviation_beyond_64_bits(spark):
    got = whiten(spark.createDataFrame([([2**40],), ([0],), ([0],)], "vector array<long>")).collect()
    assert sorted(int(r.deviation) for r in got) == [2**80, 2**80, 2**82]


def test_vectors_that_vary_in_few_directions(spark):
    table = lambda rows: spark.createDataFrame([(v,) for v in rows], "vector array<long>")
    got = whiten(table([[1, 5, 2], [3, 5], [1, 5, 2], [3, 5]])).collect()
    assert {tuple(r.vector): abs(round(r.whitened[0], 9)) for r in got} == {(1, 5, 2): 1, (3, 5): 1} and len(got[0].whitened) == 1
    assert [(r.whitened, r.n, r.identity_error) for r in whiten(table([[4, 4], [4, 4]])).collect()] == [([], 2, None)] * 2
    assert [r.whitened for r in whiten(table([[]])).collect()] == [[]]
    assert whiten(table([None])).count() == whiten(table([])).count() == 0
