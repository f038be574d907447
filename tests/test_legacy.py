"""Legacy chain: binned slip repair known answers and the minute summary's shape."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ionospark.operators import kernels as K
from ionospark.plans import legacy_jobs as L


def test_binned_repair_removes_a_jump():
    t = 1_000_000_000_000_000 + np.arange(600, dtype=np.int64) * 100_000  # 10 Hz, 60 s
    y = 3.0 * np.arange(600)
    y[300:] += 100.0
    rep, slip = K.repair_slips_binned(t, y, threshold=10)
    assert slip[300]
    good = ~np.isnan(rep)
    steps = np.diff(rep[good])
    assert np.allclose(steps, 3.0)


def test_binned_repair_single_bin_is_unchanged():
    t = 1_000_000_000_000_000 + np.arange(50, dtype=np.int64) * 100_000
    y = np.arange(50, dtype=float)
    rep, slip = K.repair_slips_binned(t, y)
    assert np.array_equal(rep, y) and not slip.any()


def test_binned_repair_rows_before_first_knot_are_slips():
    t = 1_000_000_000_000_000 + np.arange(300, dtype=np.int64) * 100_000
    rep, slip = K.repair_slips_binned(t, np.arange(300, dtype=float))
    first_knot = np.flatnonzero(t % K.BIN_MICROS == K.BIN_MICROS // 2)[0]
    assert slip[:first_knot].all() and not slip[first_knot + 1:].any()


def test_minute_summary_covers_every_minute_of_each_satellite(spark, sf001):
    out = L.minute_summary(spark, sf001).toPandas()
    assert len(out) > 0
    for (_, _), g in out.groupby(["recording", "prn"]):
        minutes = pd.to_datetime(g["minbin"]).sort_values()
        expected = pd.date_range(minutes.iloc[0], minutes.iloc[-1], freq="min")
        assert len(minutes) == len(expected)
    assert (out["count"] >= 0).all()


def test_legacy_detrend_maps_shared_stamps_to_one_result(spark, sf001):
    rows = L.detrend_phase_legacy(spark, sf001).toPandas()
    same = rows.groupby(["recording", "prn", "datetime"])["dphi"].nunique(dropna=False)
    assert (same <= 1).all()
    assert rows["cycleslip"].isin([0, 1]).all()
    assert (rows["snr_linear"] > 0).all()


def test_level1_from_raw_logs(spark, sf001):
    out = L.process_level1(spark, sf001)
    assert out.filter(F.col("PRN").isNull()).count() == 0
    assert set(out.columns) >= {"Datetime", "PRN", "Sig_Phi_L1", "cycleslips", "SNR", "az", "el"}
