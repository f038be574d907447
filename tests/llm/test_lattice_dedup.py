"""Near-duplicate vectors against brute force."""

import numpy as np

from ionospark.llm import lattice_dedup


def brute(rows, least=0.9):
    """(n_links, component) of every distinct vector row by comparing all pairs."""
    x = np.array([v for _, v in rows], np.float64)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= least
    np.fill_diagonal(linked, False)
    label = np.arange(len(rows))
    while True:
        new = np.minimum(label, [label[row].min(initial=len(rows)) for row in linked])
        if (new == label).all():
            break
        label = new
    names = {c: min(rows[i][0] for i in np.flatnonzero(label == c)) for c in set(label)}
    return {rows[i][0]: (int(linked[i].sum()), names[label[i]]) for i in range(len(rows))}


def test_every_link_is_real_and_few_are_missed(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(300, 32))
    spread = rng.uniform(0.02, 0.45, 300)  # from tight copies to vectors about the threshold
    own = rng.integers(300, size=2500)
    own[:800] = 5  # a third of all rows are copies of one vector
    x = centres[own] + spread[own][:, None] * rng.normal(size=(2500, 32))
    x *= rng.uniform(0.1, 10, (2500, 1))
    rows = [(i * 3 + 1, v.astype(np.float32).tolist()) for i, v in enumerate(x)]
    got = {r.vec_id: r for r in lattice_dedup.similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    want = brute(rows)
    assert set(got) == set(want)
    assert all(got[i].n_links <= n for i, (n, _) in want.items())
    assert sum(r.n_links for r in got.values()) >= 0.97 * sum(n for n, _ in want.values())
    assert np.mean([got[i].component_id == c for i, (_, c) in want.items()]) > 0.97
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_balls_of_close_vectors_count_exactly(spark):
    rng = np.random.default_rng(8)
    a = rng.normal(size=16)
    b = rng.normal(size=16)
    b -= a * (a @ b) / (a @ a)
    b *= np.linalg.norm(a) / np.linalg.norm(b)
    turns = np.linspace(0, 0.9, 40)  # an arc: neighbours are linked, its ends are not
    rows = [(100 - i, (a * np.cos(t) + b * np.sin(t)).tolist()) for i, t in enumerate(turns)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in lattice_dedup.similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), n_tables=12, cell_width=3.0).collect()}
    assert got == brute(rows)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    # made up for the test: vectors that can't be compared, repeated rows, rows without an id
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]),
            (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, []), (10, [1.0]), (None, [0.0, 3.0]),
            (None, [-1.0, 0.0]), (11, [-0.0, -5e-200]), (12, [0.0, -1e200])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, node string")
    got = sorted(((r.vec_id, r.n_links, r.component_id, r.kept) for r in lattice_dedup.similar_vectors(df).collect()),
                 key=str)
    alone = [(i, 0, i, True) for i in (4, 5, 6, 7, 8, 9, 10)]
    assert got == sorted([(1, 1, 1, True), (2, 1, 1, False), (2, 1, 1, False), (3, 1, 3, True), (None, 1, 3, False),
                          (None, 0, None, True), (11, 1, 11, True), (12, 1, 11, False), *alone], key=str)
    kept = lattice_dedup.keep_one_of_each_group(df)
    assert kept.columns == df.columns
    assert sorted(r.vec_id for r in kept.collect() if r.vec_id) == [1, 3, 4, 5, 6, 7, 8, 9, 10, 11]
    assert lattice_dedup.similar_vectors(df.limit(0)).count() == 0
