"""Hard negatives against all pairs, on vectors made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, positive_id string, score int"


def brute(rows, is_anchor, scale=256):
    fit = {(i, tuple(v), l): None for i, v, l in rows if None not in (i, v, l) and all(x is not None and math.isfinite(x) for x in v)}
    rows = [(i, [math.floor(scale * float(np.float32(x))) for x in v], l) for i, v, l in fit]
    out = []
    for a, v, label in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, l) for i, w, l in rows if i != a or l != label)
        for p, i, l in [s for s in scored if s[2] == label and s[1] != a][:5]:
            near = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out += [(a, i, k + 1, j, -p, -s) for k, (s, j, _) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize("spread, parts", [(1.0, (2048, 16384)), (0.0, (3, 40)), (3000.0, (7, 90))])
def test_negatives_match_all_pairs(spark, monkeypatch, spread, parts):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_PART", parts[0])
    monkeypatch.setattr(hard_negatives, "ROWS_PER_PART", parts[1])
    r = random.Random(5)
    middles = [[r.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for k in range(300):
        c = r.randrange(4)
        # Few different values, so that many scores are equal.
        rows.append((k, [round(x + r.gauss(0, 0.4), 1) * (spread or 1) for x in middles[c]], (c + (r.random() < 0.2)) % 4))
    rows += [rows[10], rows[7], (None, rows[0][1], 1), (400, None, 1), (410, [1.0, None] + [0.0] * 4, 1), (420, [float("nan")] * 6, 1),
             (430, [float("inf")] * 6, 1), (440, rows[0][1], None), (450, [1.0, 1.0], 2), (460, [], 2), (470, rows[3][1] + [5.0], 3)]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    got = hard_negatives.mine_hard_negatives(docs, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute(rows, lambda i: i % 10 == 0)


@pytest.mark.parametrize("size", [1, 256, 60_000, 2**24, 2**35])
def test_products_are_exact(size):
    r = np.random.default_rng(3)
    a, b = (r.integers(-size, size + 1, (n, 17)) for n in (5, 23))
    want = a.astype(object) @ b.astype(object).T
    limit = hard_negatives.LARGEST
    assert (hard_negatives.exact_products(a.astype(float), b.astype(float)) == np.clip(want, -limit, limit).astype(np.int64)).all()


def test_tables_without_anchors_or_rows(spark):
    one = spark.createDataFrame([(1, [1.0], 1, "x", 1)], SCHEMA)
    for rows in (one, one.limit(0)):
        assert hard_negatives.mine_hard_negatives(rows, F.col("vec_id") == 0).count() == 0
