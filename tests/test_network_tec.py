"""Network calibration against one dense least-squares solution, and the map against pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ionospark.operators import network_tec as N
from ionospark.plans import network_jobs as J
from ionospark.tables import load


@pytest.fixture(scope="module")
def samples(spark, sf001):
    return N.slant_samples(load(spark, sf001, "network_observations")).select(
        "recording", "prn", "datetime", "tec", "flat", "elev", "azim").toPandas()


def dense_solution(rows):
    """Every row an equation, every unknown a column; each system's satellite biases sum to zero."""
    system = rows["prn"].str[0]
    window = rows["recording"] + rows["datetime"].dt.floor("15min").astype(str)
    columns = [pd.get_dummies(window, dtype=float).mul(1 / rows["flat"], axis=0), pd.get_dummies(rows["prn"], dtype=float),
               pd.get_dummies(rows["recording"] + system, dtype=float)]
    design = pd.concat(columns, axis=1)
    zero = np.array([[float(c in set(rows["prn"]) and c[0] == s) for c in design.columns] for s in sorted(set(system))])
    found = np.linalg.lstsq(np.r_[design.to_numpy(), zero], np.r_[rows["tec"], np.zeros(len(zero))], rcond=None)[0]
    return dict(zip(design.columns, found, strict=True))


def test_calibration_is_the_least_squares_solution(spark, sf001, samples):
    got = J.calibrate_tec(spark, sf001).toPandas()
    want = dense_solution(samples)
    assert got["n"].sum() == len(samples) > 1000
    assert not got.duplicated(["recording", "prn", "window_start"]).any()
    assert np.allclose(got["satellite_bias"], got["prn"].map(want), atol=1e-3)
    assert np.allclose(got["receiver_bias"], (got["recording"] + got["prn"].str[0]).map(want), atol=1e-3)
    assert np.allclose(got["vtec"], (got["recording"] + got["window_start"].astype(str)).map(want), atol=1e-3)


def test_a_satellites_constant_goes_into_its_bias(spark, sf001):
    rows = N.slant_samples(load(spark, sf001, "network_observations"))
    before, after = (N.calibrate(N.window_sums(r)).toPandas().set_index(["recording", "prn", "window"]).sort_index()
                     for r in (rows, rows.withColumn("tec", F.col("tec") + F.when(F.col("prn") == "G05", 40).otherwise(0))))
    assert np.allclose(before["vtec"], after["vtec"], atol=1e-5)


def test_map_averages_the_unbiased_rows_of_each_cell(spark, sf001, samples):
    got = J.tec_map(spark, sf001).toPandas().set_index(["hour", "lat", "lon"]).sort_index()
    bias = J.calibrate_tec(spark, sf001).toPandas().drop_duplicates(["recording", "prn"])
    rows = samples.merge(bias[["recording", "prn", "satellite_bias", "receiver_bias"]], on=["recording", "prn"])
    place = rows["recording"].str.extract(r"_([\d.]+)([EW])_([\d.]+)([NS])")
    lon, lat = (place[i].astype(float) for i in (0, 2))
    lon = lon.where(lon <= 180, lon / 1e4) * place[1].map({"E": 1, "W": -1})
    lat = lat.where(lat <= 90, lat / 1e4) * place[3].map({"N": 1, "S": -1})
    e, az, la0 = np.radians(rows["elev"].astype(float)), np.radians(rows["azim"].astype(float)), np.radians(lat)
    psi = np.pi / 2 - e - np.arcsin(6371 * np.cos(e) / 6721)
    ipp = np.arcsin(np.sin(la0) * np.cos(psi) + np.cos(la0) * np.sin(psi) * np.cos(az))
    east = np.degrees(np.radians(lon) + np.arcsin(np.sin(psi) * np.sin(az) / np.cos(ipp)))
    rows["hour"] = rows["datetime"].dt.floor("h")
    rows["lat"], rows["lon"] = np.floor(np.degrees(ipp) / 2.5) * 2.5, np.floor(((east + 180) % 360 - 180) / 5) * 5
    rows["value"] = (rows["tec"] - rows["satellite_bias"] - rows["receiver_bias"]) * rows["flat"]
    want = rows.dropna(subset=["lat"]).groupby(["hour", "lat", "lon"]).agg(
        vtec=("value", "mean"), n=("value", "size"), recordings=("recording", "nunique"))
    assert len(got) == len(want) > 10
    assert np.allclose(got["vtec"], want["vtec"], atol=1e-6)
    assert (got["n"] == want["n"]).all() and (got["recordings"] == want["recordings"]).all()


def test_groups_of_satellites_without_shared_recordings_sum_to_zero_each():
    # made up for the test: two receivers that never see the same satellite
    rng = np.random.default_rng(3)
    rows = pd.DataFrame([(r, p, w, 1 / f) for r, prns in (("a", ("G01", "G02", "G03")), ("b", ("G04", "G05")))
                         for p in prns for w in range(6) for f in rng.uniform(0.4, 1, 5)],
                        columns=["recording", "prn", "window", "slope"])
    rows["tec"] = 10 * rows["slope"] + rows["prn"].str[2].astype(int) * 3
    rows = rows.assign(n=1, slope2=rows["slope"] ** 2, slope_tec=rows["slope"] * rows["tec"])
    sums = rows.groupby(["recording", "prn", "window"], as_index=False).sum()
    parts = pd.concat([N.satellite_equations(g) for _, g in sums.groupby("recording")])
    found = N.solve_satellites(parts.groupby(["a", "b"], as_index=False)["value"].sum())
    assert np.allclose([found[f"G0{i}"] for i in range(1, 6)], [-3, 0, 3, -1.5, 1.5])


def test_no_rows_give_an_empty_calibration(spark, sf001):
    none = N.slant_samples(load(spark, sf001, "network_observations").limit(0))
    assert N.calibrate(N.window_sums(none)).count() == 0
