"""Hard negatives equal a comparison of each anchor with all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourglass.llm import negatives
from hourglass.llm.negatives import exact_products, hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, anchor_id string"


def slow_negatives(rows, is_anchor, positives=5, negatives=3):
    """All rows must have different ids, labels and vectors."""
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for anchor, label, vector in rows:
        if is_anchor(anchor):
            ranked = sorted((-score(vector, v), i, other) for i, other, v in rows if i != anchor)
            for top, positive, _ in [r for r in ranked if r[2] == label][:positives]:
                far = [r for r in ranked if r[2] != label and 50 * -top <= 100 * -r[0] <= 95 * -top][:negatives]
                out |= {(anchor, positive, k + 1, i, -top, -s) for k, (s, i, _) in enumerate(far)}
    return out


@pytest.mark.parametrize("size", [3, 300, 2**24])
@pytest.mark.parametrize("width", [1, 64, 2500])
def test_products_are_exact(size, width):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-size, size + 1, (9, width)), rng.integers(-size, size + 1, (20, width))
    a[0], b[0], b[1] = size, size, -size
    assert (exact_products(a, b, size * size * width) == a @ b.T).all()


def test_too_large_scores_are_refused():
    with pytest.raises(ValueError):
        exact_products(np.ones((1, 1), int), np.ones((1, 1), int), 2**62)


@pytest.mark.parametrize("sizes", [(512, 4096), (3, 7)])
def test_equals_all_pairs(spark, monkeypatch, sizes):
    monkeypatch.setattr(negatives, "ANCHORS", sizes[0])
    monkeypatch.setattr(negatives, "ROWS", sizes[1])
    rng = np.random.default_rng(4)
    centre = rng.integers(0, 40, 6)
    # Few different values, so that many scores are ties, and one vector that a third of all rows have.
    rows = [(i * 3, int(rng.integers(3)), (centre if i % 3 == 0 else centre + rng.integers(-9, 9, 6)).tolist()) for i in range(150)]
    odd = [(None, 1, centre.tolist()), (1000, None, centre.tolist()), (1005, 1, None), (1010, 1, [1, None, 2])]
    table = spark.createDataFrame([(*r, "x") for r in [*rows, *odd, rows[0], rows[7]]], SCHEMA).repartition(5)
    got = hard_negatives(table, F.col("vec_id") % 5 == 0)
    found = [tuple(r) for r in got.collect()]
    assert set(found) == slow_negatives(rows, lambda i: i % 5 == 0) and len(found) == len(set(found)) > 50


def test_few_rows_short_vectors_and_empty_tables(spark):
    rows = [(1, 0, [4, 4]), (2, 0, [4, 4, 9]), (3, 1, [2, 3]), (4, 1, [-4, -4]), (5, 1, []), (6, 2, [4, 4]), (7, 3, [4, 0])]
    table = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    got = hard_negatives(table, F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 3, 32, 20), (1, 2, 2, 7, 32, 16)]
    assert hard_negatives(table, F.lit(None).cast("boolean")).count() == 0
    assert hard_negatives(table.where("false"), F.lit(True)).count() == 0
