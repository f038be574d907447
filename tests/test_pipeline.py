"""End-to-end checks of the phase chain against a brute-force pandas model."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ionospark.operators import kernels as K
from ionospark.plans import observation_jobs as O
from ionospark.plans import products as P
from ionospark.tables import load

CODES = {0: ("G", 1575.42, 1227.60), 1: ("S", None, None), 2: ("E", 1575.42, 1176.45),
         3: ("C", 1561.098, 1207.14), 6: ("R", 1602.0, 1246.60)}


def brute_detrend(obs: pd.DataFrame) -> pd.DataFrame:
    """Model of the detrend chain in plain pandas, one recording at a time."""
    obs = obs.drop_duplicates(["recording", "seq"])
    obs = obs[obs["cons"].isin(CODES) & ~((obs["cons"] == 6) & (obs["svid"] == 255))].copy()
    obs["prn"] = [CODES[c][0] + f"{s:02d}" for c, s in zip(obs["cons"], obs["svid"])]
    obs["f1"] = [CODES[c][1] for c in obs["cons"]]
    obs["minbin"] = obs["datetime"].dt.floor("min")
    out = []
    for rec, g in obs.groupby("recording"):
        fs_count = g.groupby(["prn", "minbin"]).size().max()
        fs = next((hz for rows, hz in [(600, 10), (1200, 20), (2400, 40), (3000, 50)] if abs(fs_count - rows) < 10), None)
        thr = g["f1"].dropna().median() / 1575.42
        for prn, s in g.groupby("prn"):
            s = s.sort_values(["datetime", "seq"])
            phase = s["cph1"].replace(0, np.nan).to_numpy(dtype=float)
            det = np.full(len(s), np.nan)
            if fs is not None and np.isfinite(phase).any():
                y = 2 * np.pi * pd.Series(phase).interpolate(limit_direction="both").to_numpy()
                rep, _ = K.repair_slips(y, fs, thr)
                det = K.highpass_direct(rep, fs)
                det[np.isnan(phase)] = np.nan
            out.append(pd.DataFrame({"recording": rec, "seq": s["seq"].to_numpy(), "det": det,
                                     "t": s["datetime"].to_numpy()}))
    return pd.concat(out)


def test_detrend_matches_brute_force(spark, sf001):
    got = O.detrend_phase(spark, sf001).select("recording", "seq", "detrended_cph1").toPandas()
    obs = load(spark, sf001, "observations").toPandas()
    exp = brute_detrend(obs)
    m = got.merge(exp, on=["recording", "seq"])
    assert len(m) == len(got) == len(exp)
    t0 = m.groupby("recording")["t"].transform("min")
    settled = (m["t"] - t0).dt.total_seconds() > 240
    a, b = m["detrended_cph1"].to_numpy(), m["det"].to_numpy()
    both = settled & np.isfinite(a) & np.isfinite(b)
    assert (np.isnan(a) == np.isnan(b)).all()
    assert np.allclose(a[both], b[both], atol=1e-4, rtol=1e-6)


def test_recordings_never_mix(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    obs = load(spark, folder, "observations")
    first = obs.select(F.min("recording")).first()[0]
    both = P.level3(obs).filter(F.col("recording") == first)
    alone = P.level3(obs.filter(F.col("recording") == first))
    cols = ["recording", "prn", "minbin", "s4_1", "sigma_phi_1", "n_1", "n_cycleslip_1", "quality_1"]
    a = both.select(*cols).toPandas().sort_values(cols[:3]).reset_index(drop=True)
    b = alone.select(*cols).toPandas().sort_values(cols[:3]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_exact=False, rtol=1e-9)


def test_level3_sbas_has_no_phase_index(spark, sf001):
    l3 = O.process_level3(spark, sf001).filter(F.col("prn").startswith("S")).toPandas()
    assert len(l3) > 0
    assert (l3["n_1"] == 0).all() and l3["sigma_phi_1"].isna().all() and l3["s4_1"].notna().any()


def test_unknown_level_is_rejected_before_work(spark, sf001):
    with pytest.raises(ValueError):
        P.process(load(spark, sf001, "observations"), level="lvl9")


def test_level3_write_replaces_only_processed_recordings(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.1")
    obs = load(spark, folder, "observations")
    recs = sorted(r[0] for r in obs.select("recording").distinct().collect())
    out = str(tmp_path / "lvl3")
    P.process(obs, "lvl3", out)
    before = spark.read.parquet(out).filter(F.col("recording") == recs[1]).count()
    P.process(obs.filter(F.col("recording") == recs[0]), "lvl3", out)
    stored = spark.read.parquet(out)
    assert stored.filter(F.col("recording") == recs[1]).count() == before
    assert stored.select("recording").distinct().count() == 2
