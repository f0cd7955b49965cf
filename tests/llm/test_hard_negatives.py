"""Hard negatives against plain Python.  All vectors are made up for these tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsekit.llm import hard_negatives
from pulsekit.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string, bucket string"


def brute_force(rows, anchor, positives=5, negatives=3):
    sound = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if None not in (i, v, label) and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for a, (label, v) in sound.items():
        if anchor(a):
            scores = sorted((-sum(map(lambda x, y: x * y, v, w)), i, other) for i, (other, w) in sound.items() if i != a)
            for score, positive, _ in [s for s in scores if s[2] == label][:positives]:
                fits = [s for s in scores if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score][:negatives]
                found += [(a, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(found)


def vectors(draw, n, spread):
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    return [[np.float32(c * s + draw.gauss(0, spread)).item() for c in draw.choice(centres)]
            for s in (draw.choice([0.2, 1, 3]) for _ in range(n))]


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_brute_force(spark, monkeypatch, spread):
    # Small buckets, so that anchors visit several.
    monkeypatch.setattr(hard_negatives, "BUCKET_NUMBERS", 8 * 120)
    draw = random.Random(11)
    rows = [(i, v, draw.randint(0, 3)) for i, v in enumerate(vectors(draw, 700, spread))]
    rows += [(i, rows[3][1], rows[3][2]) for i in range(700, 740)]
    rows += [(750, [0.0] * 8, 1), (751, None, 1), (752, [None] * 8, 1), (753, [float("nan")] * 8, 1), (754, [1.0] * 8, None),
             (755, [1.0], 1), (None, [1.0] * 8, 1), (756, [float("inf")] * 8, 1), (757, [], 1), (800, [1e7] * 8, 2), (801, [1e7] * 8, 3)]
    table = spark.createDataFrame([(*r, "clash", "clash") for r in [*rows, rows[0]]], SCHEMA)
    got = sorted(map(tuple, mine_hard_negatives(table, F.col("vec_id") % 25 == 0).collect()))
    assert got and got == brute_force(rows, lambda i: i % 25 == 0)


def test_ranges_leave_out_most_of_a_bucket():
    draw = random.Random(2)
    points = np.array(vectors(draw, 2000, 0.05))
    points = np.floor(256 * points / np.linalg.norm(points, axis=1)[:, None]).astype(int)
    bucket = hard_negatives.Bucket(np.arange(2000), np.zeros(2000, np.int64), points)
    scores = points @ points[7]
    rows = bucket.feasible(points[7], int(np.sort(scores)[-20]))
    assert set(np.argsort(-scores)[:20]) <= set(rows.tolist()) and len(rows) < 600


def test_nothing_to_mine(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none, F.col("vec_id") % 2 == 0).count() == 0
