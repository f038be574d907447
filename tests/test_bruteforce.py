"""Queries without a SQL statement, checked against plain pandas/NumPy computations
written directly from their definitions."""

import math

import numpy as np
import pandas as pd
import pytest

from ionospark.plans import observation_jobs as O
from ionospark.plans import reference_jobs as R
from ionospark.tables import load

CODES = {0: "G", 1: "S", 2: "E", 3: "C", 6: "R"}


def labelled(spark, folder):
    obs = load(spark, folder, "observations").toPandas().drop_duplicates(["recording", "seq"])
    obs = obs[obs["cons"].isin(CODES) & ~((obs["cons"] == 6) & (obs["svid"] == 255))].copy()
    obs["prn"] = [CODES[c] + f"{s:02d}" for c, s in zip(obs["cons"], obs["svid"])]
    obs["minbin"] = obs["datetime"].dt.floor("min")
    return obs.sort_values(["recording", "prn", "datetime", "seq"])


def slow_repair(y, fs, thr):
    """Slip repair written out loop by loop."""
    n = len(y)
    d = np.full(n, np.nan)
    d[1:] = y[1:] - y[:-1]
    w = int(10 * fs)
    need = max(3, w // 10)
    trend = np.full(n, np.nan)
    for p in range(n):
        win = d[max(0, p - w // 2): min(n, p + w // 2)]
        win = win[~np.isnan(win)]
        if len(win) >= need:
            trend[p] = np.median(win)
    trend = pd.Series(trend).bfill().ffill().to_numpy()
    slip = ~(np.abs(d - trend) <= thr)
    if slip.sum() / n > 0.2 and n > 10:
        return y.copy(), slip
    dc = np.where(slip, np.nan, d)
    if n > 1:
        dc[0] = dc[1]
    dc = pd.Series(dc).interpolate(limit_direction="both").to_numpy()
    return y[0] + np.cumsum(dc), slip


def test_repair_slips_matches_loop(spark, sf001):
    got = O.repair_slips(spark, sf001).toPandas().set_index(["recording", "seq"])
    rates = O.sampling_rate(spark, sf001).toPandas().set_index("recording")["fs"]
    obs = labelled(spark, sf001)
    thr = 1575.42 / 1575.42  # band 1 median frequency is L1 for this mix of systems
    checked = 0
    for (rec, prn), g in obs.groupby(["recording", "prn"]):
        if prn.startswith("S") or len(g) < 50:
            continue
        phase = g["cph1"].replace(0, np.nan)
        y = 2 * math.pi * phase.interpolate(limit_direction="both").to_numpy()
        rep, slip = slow_repair(y, float(rates[rec]), thr)
        mine = got.loc[[(rec, s) for s in g["seq"]]]
        assert np.array_equal(mine["slip"].to_numpy(), slip), prn
        assert np.allclose(mine["repaired"].to_numpy(), rep, rtol=1e-12, atol=1e-6, equal_nan=True), prn
        checked += 1
    assert checked > 3


def test_clock_and_sigma_phi_match_pandas(spark, sf001):
    phases = O.process_phases(spark, sf001).toPandas()
    norm = labelled(spark, sf001)[["recording", "seq", "datetime", "elev", "cons"]]
    f1 = {0: 1575.42, 2: 1575.42, 3: 1561.098, 6: 1602.0}
    f2 = {0: 1227.60, 2: 1176.45, 3: 1207.14, 6: 1246.60}
    m = phases.merge(norm, on=["recording", "seq"])
    m["v1"] = m["detrended_cph1"] / m["cons"].map(f1)
    m["v2"] = m["detrended_cph2"] / m["cons"].map(f2)
    q = m[(m["elev"] > 0) & (m["elev"] < 90)]
    pooled = pd.concat([q[["recording", "datetime", "v1"]].rename(columns={"v1": "v"}),
                        q[["recording", "datetime", "v2"]].rename(columns={"v2": "v"})]).dropna()
    med = pooled.groupby(["recording", "datetime"])["v"].median().rename("expected")
    m = m.join(med, on=["recording", "datetime"])
    assert np.allclose(m["clock_term"], m["expected"], rtol=1e-12, atol=0, equal_nan=True)

    sig = O.sigma_phi(spark, sf001).toPandas().set_index(["recording", "prn", "minbin"])
    exp = phases.groupby(["recording", "prn", "minbin"])["detrended_noclk_cph1"].agg(lambda s: s.dropna().std(ddof=0))
    joined = sig.join(exp.rename("expected"))
    assert np.allclose(joined["sigma_phi_1"], joined["expected"], rtol=1e-9, equal_nan=True)


def test_decorrelation_time_matches_numpy(spark, sf001):
    got = O.decorrelation_time(spark, sf001).toPandas().set_index(["recording", "prn", "minbin"])
    rates = O.sampling_rate(spark, sf001).toPandas().set_index("recording")["fs"]
    obs = labelled(spark, sf001)
    for key, g in obs.groupby(["recording", "prn", "minbin"]):
        x = 10 ** (g["snr1"].replace(0, np.nan).dropna().to_numpy(dtype=float) / 10)
        row = got.loc[key]
        assert row["n"] == len(x)
        if len(x) < 10:
            assert pd.isna(row["lag"])
            continue
        c = x - x.mean()
        if not np.any(c):
            lag = len(x) - 1
        else:
            c = c / np.linalg.norm(c)
            acf = np.correlate(c, c, mode="full")[len(x) - 1:]
            below = np.flatnonzero(acf < 1 / math.e)
            lag = int(below[0]) if len(below) else len(x) - 1
        assert row["lag"] == lag
        assert row["tau_s"] == pytest.approx(lag / rates[key[0]])
        assert row["tau_legacy"] == lag * (20 if len(x) > 700 else 10)


def test_remove_rate_jumps_matches_definition(spark, sf001):
    got = R.remove_rate_jumps(spark, sf001, threshold=1e3, cutoff=5.0).toPandas().set_index(["file", "line_no"])
    rows = R.measurements(spark, sf001).toPandas()
    rows = rows[rows["phase"].notna()].sort_values("line_no").drop_duplicates(["file", "line"])
    for _, g in rows.groupby(["file", "svid", "sig"]):
        g = g.sort_values(["datetime", "line_no"])
        v = g["phase"].to_numpy()
        t = (g["datetime"] - g["datetime"].iloc[0]).dt.total_seconds().to_numpy()
        w = v.astype(float).copy()
        for p in range(1, len(v)):
            dt = t[p] - t[p - 1]
            c = min(dt, 5.0)
            rate = abs(v[p] - v[p - 1]) / c if c > 0 else math.inf
            if rate > 1e3:
                slope = 0.0 if p == 1 or t[p - 1] - t[p - 2] == 0 else (w[p - 1] - w[p - 2]) / (t[p - 1] - t[p - 2])
                target = w[p - 1] + slope * c
                w[p:] += target - w[p]
        mine = got.loc[[(f, n) for f, n in zip(g["file"], g["line_no"])], "v_out"].to_numpy()
        assert np.allclose(mine, w, rtol=1e-12, atol=1e-6)


def test_regrid_matches_time_interpolation(spark, sf001):
    got = O.regrid(spark, sf001, step_ms=50).toPandas()
    obs = labelled(spark, sf001)
    obs = obs[obs["cph1"].notna() & (obs["cph1"] != 0)]
    for (rec, prn), g in list(obs.groupby(["recording", "prn"]))[:6]:
        first = g.drop_duplicates("datetime", keep="first").set_index("datetime")["cph1"]
        us = ((first.index - first.index[0]) // pd.Timedelta(microseconds=1)).to_numpy()
        grid = np.arange(0, us[-1] + 1, 50_000)
        on_grid = np.isin(us, grid)
        # linear in time between samples that fall on the grid; constant after the last one
        expected = np.interp(grid.astype(float), us[on_grid].astype(float), first.to_numpy()[on_grid])
        mine = got[(got["recording"] == rec) & (got["prn"] == prn)].sort_values("datetime")["cph1"].to_numpy()
        assert len(mine) == len(expected)
        assert np.allclose(mine, expected, rtol=1e-13, atol=1e-6)


def test_add_tec_median_clock_and_interval_sigma(spark, sf001):
    obs = labelled(spark, sf001)
    rates = O.sampling_rate(spark, sf001).toPandas().set_index("recording")["fs"]
    f1 = {0: 1575.42e6, 2: 1575.42e6, 3: 1561.098e6, 6: 1602.0e6}
    f2 = {0: 1227.60e6, 2: 1176.45e6, 3: 1207.14e6, 6: 1246.60e6}

    # carrier TEC in TEC units, slip-repaired per satellite over its non-null rows
    tec = O.add_tec(spark, sf001).toPandas().set_index(["recording", "seq"])
    for (rec, prn), g in obs.groupby(["recording", "prn"]):
        if g["cons"].iloc[0] not in f1 or len(g) < 50:
            continue
        a, b = f1[g["cons"].iloc[0]], f2[g["cons"].iloc[0]]
        k = a * a * b * b / (40.3 * (a * a - b * b))
        c1, c2 = g["cph1"].replace(0, np.nan), g["cph2"].replace(0, np.nan)
        x = (k * (c1 * 299792458.0 / a - c2 * 299792458.0 / b) / 1e16).to_numpy()
        ok = ~np.isnan(x)
        expected = np.full(len(x), np.nan)
        expected[ok], _ = slow_repair(x[ok], float(rates[rec]), 1.0)
        mine = tec.loc[[(rec, s) for s in g["seq"]], "tec_cph12"].to_numpy()
        assert np.allclose(mine, expected, rtol=1e-12, atol=1e-6, equal_nan=True), prn

    # single-band median clock over non-SBAS satellites of each epoch
    det = O.detrend_phase(spark, sf001).toPandas().merge(obs[["recording", "seq", "datetime"]], on=["recording", "seq"])
    clock = O.median_clock_job(spark, sf001).toPandas().merge(det, on=["recording", "seq"])
    med = det[~det["prn"].str.startswith("S")].groupby(["recording", "datetime"])["detrended_cph1"].median()
    clock = clock.join(med.rename("expected"), on=["recording", "datetime"])
    assert np.allclose(clock["clock1"], clock["expected"], rtol=1e-12, equal_nan=True)

    # interval sigma-phi over the whole recording for every satellite
    got = O.sigma_in_range(O.observations(spark, sf001), start="2000-01-01").toPandas().set_index(["recording", "prn"])
    phases = O.process_phases(spark, sf001).toPandas().merge(
        obs[["recording", "seq", "elev", "cph1", "cph2"]], on=["recording", "seq"])
    rows = phases[(phases["elev"] > 0) & phases["cph1"].replace(0, np.nan).notna()
                  & phases["cph2"].replace(0, np.nan).notna()]
    d1 = rows["detrended_cph1"] - rows["clock_term"] * 1574.0
    exp = d1.groupby([rows["recording"], rows["prn"]]).agg(lambda s: s.dropna().std(ddof=0))
    joined = got.join(exp.rename("expected"), how="inner")
    assert len(joined) == len(got) > 0
    assert np.allclose(joined["sigma_phi_1"], joined["expected"], rtol=1e-9, equal_nan=True)
