"""Hard negatives against scoring every pair in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, id string, score string, row int"


def plain_negatives(rows):
    """``rows`` of (id, vector, label) with unique ids; anchors are the ids divisible by 10."""
    kept = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (vector, label) in kept.items():
        if a % 10:
            continue
        ranked = sorted((-sum(map(lambda p, q: p * q, vector, v)), i, own == label)
                        for i, (v, own) in kept.items() if i != a)
        for falling, positive, _ in [r for r in ranked if r[2]][:5]:
            near = [r for r in ranked if not r[2] and 80 * -falling <= 100 * -r[0] <= 100 * -falling][:5]
            out |= {(a, positive, k + 1, r[1], -falling, -r[0]) for k, r in enumerate(near)}
    return out


def mined(spark, rows):
    frame = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], SCHEMA)
    found = [tuple(r) for r in hn.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()]
    assert len(set(found)) == len(found)
    return set(found)


@pytest.mark.parametrize("cells", [(4096, 16_384), (3, 20)])
def test_negatives_equal_scoring_all_pairs(spark, monkeypatch, cells):
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", cells[0])
    monkeypatch.setattr(hn, "ROW_GROUP", cells[1])
    rng = random.Random(5)
    rows = [(i, [rng.choice([-.4, .1, .3, .5]) + .2 for _ in range(4)], rng.randrange(3)) for i in range(120)]
    rows += [(200 + i, [.5, .5, .5, .5], i % 2) for i in range(40)]  # ties
    rows += [(300, None, 1), (301, [None, 1., 1., 1.], 1), (302, [math.nan, 1., 1., 1.], 0),
             (303, [math.inf, 1., 1., 1.], 0), (310, [1., 1., 1., 1.], None), (320, [0.] * 4, 1)]
    expected = plain_negatives(rows)
    assert len(expected) > 300 and mined(spark, rows) == expected


def test_nothing_and_repeated_rows(spark):
    assert mined(spark, []) == set()
    rows = [(0, [1.], 0), (1, [.9], 0), (2, [.8], 1), (2, [.8], 1), (2, [.8], 1)]
    assert mined(spark, rows) == {(0, 1, 1, 2, 256 * 230, 256 * 204)}


def test_products_beyond_doubles_are_exact():
    a = np.array([[2 ** 40 + 1, 3], [1, 1]])
    b = np.array([[2 ** 20 + 1, 5], [2 ** 62, 2 ** 62], [2, 3]])
    assert hn.inner_products(a, b).tolist() == [
        [(2 ** 40 + 1) * (2 ** 20 + 1) + 15, 2 ** 63 - 1, 2 * (2 ** 40 + 1) + 9], [2 ** 20 + 6, 2 ** 63 - 1, 5]]
