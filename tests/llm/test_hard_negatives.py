"""Hard negatives and the integer product against plain versions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seriesflow.llm import hard_negatives

SCHEMA = "vec_id long, label int, v array<long>"


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (100, 37, 129), (64, 64, 64), (200, 200, 3)])
def test_product_equals_the_direct_one(monkeypatch, shape):
    monkeypatch.setattr(hard_negatives, "DIRECT", 8)
    rng = np.random.default_rng(sum(shape))
    a, b = rng.integers(-1000, 1000, shape[:2]), rng.integers(-1000, 1000, shape[1:])
    assert np.array_equal(hard_negatives.multiply(a, b), a @ b)


def test_product_is_exact_where_only_its_steps_overflow():
    a = np.full((64, 64), 0, dtype=np.int64)
    a[0, 0] = a[40, 40] = 2**61
    b = np.zeros((64, 64), dtype=np.int64)
    b[0, 0] = b[40, 40] = 3
    assert np.array_equal(hard_negatives.multiply(a, b), a @ b)


def expected(rows, every=50, n_positives=5, n_negatives=3):
    best = {}
    for vec, label, v in rows:
        if None not in (vec, label, v) and v and None not in v:
            best[vec] = max(best.get(vec, (label, v)), (label, v))
    found = []
    for anchor in (i for i in best if i % every == 0):
        label, own = best[anchor]
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, (other, v) in best.items() if i != anchor)
        for up, positive, _ in [s for s in scored if s[2] == label][:n_positives]:
            window = [(i, -s) for s, i, other in scored if other != label and -50 * up <= -100 * s <= -95 * up]
            found += [(anchor, positive, n + 1, i, -up, s) for n, (i, s) in enumerate(window[:n_negatives])]
    return sorted(found)


@pytest.mark.parametrize("tile", [(512, 4096), (3, 50)])
def test_negatives_equal_those_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", tile[0])
    monkeypatch.setattr(hard_negatives, "CANDIDATE_ROWS", tile[1])
    rng = random.Random(3)
    vector = lambda: [rng.randrange(-9, 12) for _ in range(6)]
    rows = [(i, rng.choice([0, 0, 0, 1, 2, -3]), vector()) for i in range(0, 1500, 5)]
    rows += [(50, 1, [1, 2]), (7, None, vector()), (None, 1, vector()), (9, 1, None), (11, 0, [1, None]), (12, 1, []), (100, 77, [1] * 9)]
    rows += [(2001, 0, rows[4][2]), (2002, 0, rows[4][2]), (2003, 1, rows[4][2]), (2004, 1, rows[4][2]), (2050, 5, [0] * 6), (2051, 5, [1])]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as part", "'x' as tile", "2 as rank")
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 50 == 0)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows)


def test_empty_table_and_no_anchors(spark):
    table = spark.createDataFrame([(1, 0, [1]), (2, 0, [2])], SCHEMA)
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 50 == 0).collect() == []
    assert hard_negatives.hard_negatives(table, F.col("vec_id") % 50 == 0).collect() == []


def test_vectors_are_scaled_and_unusable_ones_left_out(spark):
    rows = [(0, 1, [0.5, -0.001]), (1, 1, [1.0, 0.0]), (2, 2, [0.6, 0.0]), (3, 2, [float("nan"), 1.0]), (4, 2, [float("inf"), 1.0]), (5, 2, None)]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    got = hard_negatives.embedding_negatives(table).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 128 * 256, 128 * 153)]
