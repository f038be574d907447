"""Series cut into blocks give what a whole series gives."""

import numpy as np

from ionospark.operators import kernels as K
from ionospark.operators.long_series import detrend_in_blocks
from ionospark.operators.phase import detrend_series, with_series_parameters
from ionospark.tables import load


def test_filter_state_carries_over():
    x = np.cumsum(np.random.default_rng(1).normal(size=5000))
    whole = K.highpass_direct(x, 20.0)
    state, parts = np.zeros(K.FILTER_STATE), []
    for part in np.split(x, [1, 3, 700, 4000]):
        y, last = K.highpass_from(part, 20.0, state)
        from_rest = K.highpass_from(part, 20.0, np.zeros(K.FILTER_STATE))[1]
        assert np.allclose(from_rest + K.state_after(state, len(part), 20.0), last, atol=1e-7)
        state = last
        parts.append(y)
    assert np.allclose(np.concatenate(parts), whole, atol=1e-7)


def test_blocks_equal_whole_series(spark, sf001):
    obs = load(spark, sf001, "long_observations").unionByName(load(spark, sf001, "observations"))
    rows = with_series_parameters(obs)
    keys = ["recording", "seq"]
    want = detrend_series(rows, keep=["elev"]).toPandas().sort_values(keys, ignore_index=True)
    got = detrend_in_blocks(rows, keep=["elev"], block_rows=1500).toPandas().sort_values(keys, ignore_index=True)
    assert len(got) == len(want) > 10_000 and set(got.columns) == set(want.columns)
    for c in want.columns:
        if c.startswith("detrended"):
            assert want[c].notna().any() and np.allclose(got[c], want[c], atol=1e-5, equal_nan=True), c
        else:
            assert got[c].equals(want[c]), c


def test_minute_product_in_blocks(spark, sf001):
    from ionospark.plans import products as P

    obs = load(spark, sf001, "long_observations")
    keys = ["recording", "prn", "minbin"]
    want, got = (P.process(obs, "lvl3", block_rows=n).toPandas().sort_values(keys, ignore_index=True) for n in (None, 2000))
    assert list(got.columns) == list(want.columns) and len(want)
    for c in want.columns:
        same = got[c].equals(want[c]) if want[c].dtype.kind not in "f" else np.allclose(got[c], want[c], atol=1e-5, equal_nan=True)
        assert same, c
