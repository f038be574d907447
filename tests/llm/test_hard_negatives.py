"""Hard negatives against brute force."""

import math

import numpy as np
import pytest

from ionospark.llm import hard_negatives


def brute(rows, anchors, k=5):
    """All results by scoring every pair of distinct ids; ``rows`` are (id, label, vector)."""
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    product = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1], strict=True))
    out = set()
    for a in anchors:
        scored = sorted((-product(a, b), b) for b in whole if b != a)
        positives = [(-s, b) for s, b in scored if whole[b][0] == whole[a][0]][:k]
        for top, positive in positives:
            band = [(-s, b) for s, b in scored if whole[b][0] != whole[a][0] and 80 * top <= -100 * s <= 100 * top][:k]
            out |= {(a, positive, n, b, top, s) for n, (s, b) in enumerate(band, 1)}
    return out


@pytest.mark.parametrize("block_rows", [8192, 150])
def test_equals_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 40)
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 64)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    x = centres[rng.integers(12, size=900)] + rng.choice([0.1, 1.0], (900, 1)) * rng.normal(size=(900, 8))
    x *= rng.choice([0.05, 1, 3], (900, 1))  # lengths of several scales
    x[300:600] = x[7]  # a third of all rows are ties
    x[600] = 0
    rows = [(i, int(rng.integers(3)), v.astype(np.float32).tolist()) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    got = [tuple(r) for r in hard_negatives.mine(df, df.where("vec_id % 10 = 0")).collect()]
    want = brute(rows, range(0, 900, 10))
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 1000


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    # made up for the test: rows that take no part, repeated rows, and scores beyond exact doubles
    good = [(1, 0, [1.0, 2.0]), (2, 0, [1.0, 1.9]), (3, 1, [1.0, 1.8]), (4, 1, [0.9, 1.9]), (5, 0, [0.0, 0.0]),
            (6, 1, [-1.0, -2.0]), (7, 0, [3e5, 3e5]), (8, 1, [3e5, 2.9e5 + 1 / 256]),
            (15, 0, [3e5 + 1 / 256, 3e5])]
    odd = [(9, None, [1.0, 2.0]), (10, 1, None), (11, 1, [nan, 2.0]), (12, 1, [inf, 2.0]), (13, 1, [None, 2.0]),
           (14, 1, [2.0]), (None, 1, [1.0, 2.0]), (3, 1, [1.0, 1.8])]
    df = spark.createDataFrame([(*r, 0) for r in good + odd], "vec_id long, label int, embedding array<double>, rank int")
    got = [tuple(r) for r in hard_negatives.mine(df, df).collect()]
    assert len(got) == len(set(got)) and set(got) == brute(good, [*range(1, 9), 15])
    assert hard_negatives.mine(df.limit(0), df).count() == 0
    assert hard_negatives.mine(df, df.limit(0)).count() == 0
