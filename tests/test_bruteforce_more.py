"""More queries without SQL, checked against direct computations from their definitions."""

import datetime as dt
import math

import numpy as np
import pandas as pd

from ionospark.plans import observation_jobs as O
from ionospark.plans import reference_jobs as R

from .test_bruteforce import labelled


def test_cross_and_auto_correlation_match_numpy(spark, sf001):
    cc = O.cross_correlation(spark, sf001).toPandas()
    ac = O.autocorrelation(spark, sf001).toPandas()
    obs = labelled(spark, sf001)
    for key, g in list(obs.groupby(["recording", "prn", "minbin"]))[:8]:
        both = g[(g["snr1"] != 0) & (g["snr2"] != 0)]
        x = 10 ** (both["snr1"].to_numpy(dtype=float) / 10)
        y = 10 ** (both["snr2"].to_numpy(dtype=float) / 10)
        mine = cc[(cc["recording"] == key[0]) & (cc["prn"] == key[1]) & (pd.to_datetime(cc["minbin"]) == key[2])]
        mine = mine.sort_values("lag")
        assert list(mine["lag"]) == list(range(-(len(x) - 1), len(x)))
        cx, cy = x - x.mean(), y - y.mean()
        if np.any(cx) and np.any(cy):
            cx, cy = cx / np.linalg.norm(cx), cy / np.linalg.norm(cy)
            expected = np.correlate(cx, cy, mode="full")  # c[k] = sum_t x[t+k] y[t]
            assert np.allclose(mine["value"].to_numpy(), expected, atol=1e-12)
        a = ac[(ac["recording"] == key[0]) & (ac["prn"] == key[1]) & (pd.to_datetime(ac["minbin"]) == key[2])]
        a = a.set_index("lag")["value"]
        if a.notna().any():
            assert abs(a.loc[0] - 1) < 1e-12
            assert np.allclose(a.loc[1:].to_numpy(), a.loc[:-1].to_numpy()[::-1])


def test_equalize_matches_direct_filter(spark, sf001):
    got = O.equalize(spark, sf001).toPandas().set_index(["recording", "seq"])["equalized"]
    obs = labelled(spark, sf001)
    k = math.tan(3 * math.pi / 20)
    b0, a1 = 1 / (1 + k), (k - 1) / (k + 1)

    def one_pass(x):
        u = np.zeros(len(x))
        for n in range(1, len(x)):
            u[n] = b0 * (x[n] - x[n - 1]) - a1 * u[n - 1]
        return u

    for (rec, prn), g in list(obs.groupby(["recording", "prn"]))[:5]:
        x = g["cph1"].replace(0, np.nan).to_numpy(dtype=float)
        expected = x.copy()
        ok = ~np.isnan(x)
        start = None
        for i in range(len(x) + 1):
            if i < len(x) and ok[i]:
                start = i if start is None else start
            elif start is not None:
                seg = x[start:i]
                if len(seg) > 600:
                    h = one_pass(one_pass(seg)[::-1])[::-1]
                    expected[start:i] = seg + 11 * h
                start = None
        mine = got.loc[[(rec, s) for s in g["seq"]]].to_numpy()
        assert np.allclose(mine, expected, rtol=1e-12, atol=1e-6, equal_nan=True)


def test_sample_satellites_laws(spark, sf001):
    start, end = dt.datetime(2025, 3, 21, 13, 0, 30), dt.datetime(2025, 3, 21, 13, 1, 30)
    a = O.sample_satellites(spark, sf001, start, end, seed=3).toPandas()
    b = O.sample_satellites(spark, sf001, start, end, seed=3).toPandas()
    assert a.sort_values(["recording", "seq"]).reset_index(drop=True).equals(b.sort_values(["recording", "seq"]).reset_index(drop=True))
    obs = labelled(spark, sf001)
    window = obs[(obs["datetime"] >= pd.Timestamp(start)) & (obs["datetime"] < pd.Timestamp(end))]
    for rec, g in window.groupby("recording"):
        chosen = set(a[a["recording"] == rec]["prn"])
        assert len(chosen) == min(3, g["prn"].nunique())
        expected_rows = g[g["prn"].isin(chosen)]
        assert len(a[a["recording"] == rec]) == len(expected_rows)


def test_long_tec_matches_definition(spark, sf001):
    got = R.long_tec(spark, sf001).toPandas()
    rows = R.measurements(spark, sf001).toPandas().sort_values("line_no").drop_duplicates(["file", "line"])
    pairs = {"G": ("GPS_L1CA", "GPS_L2C", 0.19029367, 0.24421021, 9.529101453519065),
             "S": ("GEO_L1", "GEO_L5", 0.19029367, 0.2548231345, 7.7713726)}

    def jumps(v, t, thres, cutoff=5.0):
        w = v.astype(float).copy()
        for p in range(1, len(v)):
            c = min(t[p] - t[p - 1], cutoff)
            rate = abs(v[p] - v[p - 1]) / c if c > 0 else math.inf
            if rate > thres:
                prev = t[p - 1] - t[p - 2] if p > 1 else 0
                slope = 0.0 if p == 1 or prev == 0 else (w[p - 1] - w[p - 2]) / prev
                w[p:] += w[p - 1] + slope * c - w[p]
        return w

    checked = 0
    for (file, svid), g in rows.groupby(["file", "svid"]):
        if svid[0] not in pairs:
            continue
        s1, s2, w1, w2, c = pairs[svid[0]]
        series = {}
        for sig, wl in ((s1, w1), (s2, w2)):
            s = g[g["sig"] == sig].sort_values(["datetime", "line_no"]).copy()
            s["m"] = np.nan
            ok = s["phase"].notna().to_numpy()
            t = (s["datetime"] - pd.Timestamp("2025-01-01")).dt.total_seconds().to_numpy()
            s.loc[ok, "m"] = jumps(s["phase"].to_numpy()[ok] * wl, t[ok], 5e4)
            series[sig] = s[["datetime", "m", "pr", "line_no"]]
        j = series[s1].merge(series[s2], on="datetime", suffixes=("1", "2")).sort_values(["datetime", "line_no1"])
        raw = (c * (j["m2"] - j["m1"])).to_numpy()
        t = (j["datetime"] - pd.Timestamp("2025-01-01")).dt.total_seconds().to_numpy()
        ok = ~np.isnan(raw)
        ptec = np.full(len(raw), np.nan)
        ptec[ok] = jumps(raw[ok], t[ok], 0.3)
        mine = got[(got["file"] == file) & (got["svid"] == svid)].sort_values(["datetime", "ptec"])
        j = j.assign(ptec=ptec).sort_values(["datetime", "ptec"])
        assert len(mine) == len(j)
        assert np.allclose(mine["ptec"].to_numpy(), j["ptec"].to_numpy(), rtol=1e-9, atol=1e-6, equal_nan=True)
        assert np.allclose(np.sort(mine["ctec"].to_numpy()), np.sort((c * (j["pr1"] - j["pr2"])).to_numpy()), rtol=1e-12)
        checked += 1
    assert checked > 0
