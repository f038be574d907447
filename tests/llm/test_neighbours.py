"""Nearest neighbours against brute force."""

import numpy as np

from ionospark.llm import neighbours


def brute(rows, queries, k):
    out = {}
    for q, v in queries:
        near = sorted({(-float(np.dot(np.float64(v), np.float64(x))), i) for i, x in rows if i != q})
        out[q] = near[:k]
    return out


def test_recall_on_clustered_vectors_of_many_lengths(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 24))
    x = (centres[rng.integers(30, size=6000)] + 0.6 * rng.normal(size=(6000, 24))) * rng.uniform(0.5, 2, (6000, 1))
    x[100:2100] = x[7]  # a third of all rows are copies
    rows = [(i, v.tolist()) for i, v in enumerate(x.astype(np.float32))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    queries = [r for r in rows if r[0] % 100 == 0]
    got = neighbours.nearest(df, df.where("vec_id % 100 = 0"), k=20).collect()
    want = brute(rows, queries, 20)
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(found) == set(want)
    hits = sum(len({i for _, i in want[q]} & {i for _, i, _ in found[q]}) for q in want)
    assert hits / (20 * len(want)) >= 0.9
    for q, near in found.items():
        assert [n for n, _, _ in sorted(near)] == list(range(1, 21))
        for _, i, score in near:
            assert abs(score - np.dot(np.float64(rows[q][1]), np.float64(rows[i][1]))) < 1e-9


def test_one_wide_cell_is_searched_exactly(spark):
    nan, inf = float("nan"), float("inf")
    # made up for the tests: vectors that take no part, ties and repeated rows
    odd = [(50, None), (51, [0.0, 0.0]), (52, [nan, 1.0]), (53, [inf, 1.0]), (54, [None, 1.0]), (55, []), (56, [1.0]),
           (None, [1.0, 1.0])]
    rows = [(i, [float(i % 5), 1.0]) for i in range(12)] + [(3, [3.0, 1.0]), (20, [-1.0, 0.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, key string")
    got = neighbours.nearest(df, df, k=5, width=1e9).collect()
    want = brute(rows, rows, 5)
    assert {(r.query_id, r["rank"], r.vec_id) for r in got} == {
        (q, n, i) for q, near in want.items() for n, (_, i) in enumerate(near, 1)}
    assert len(got) == sum(map(len, want.values()))
    few = neighbours.nearest(df.where("vec_id < 3"), df.where("vec_id < 3"), k=5)
    assert few.count() == 6
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0
