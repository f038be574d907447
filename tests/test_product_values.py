"""Values of the satellite-minute and one-second products, and of geometry, from their definitions."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ionospark.functions import geo
from ionospark.functions.timefn import gps_time
from ionospark.operators import signals, stations
from ionospark.plans import observation_jobs as O

from .test_bruteforce import labelled

MINUTE = ["recording", "prn", "minbin"]


@pytest.fixture(scope="module")
def phases(spark, sf001):
    return O.process_phases(spark, sf001).toPandas()


def test_minute_counts_and_flags(spark, sf001, phases):
    slips = phases["cycleslips_cph1"].fillna(False).astype(bool)
    masked = phases["edgegap_mask_cph1"].fillna(False).astype(bool)
    groups = phases.assign(slips=slips, masked=masked).groupby(MINUTE)
    expected = pd.DataFrame({"n_1": groups["detrended_noclk_cph1"].count(), "n_cycleslip_1": groups["slips"].sum(),
                             "quality_1": groups["masked"].max().astype(int),
                             "sigma_phi_1": groups["detrended_noclk_cph1"].std(ddof=0)})
    for job in (O.sample_count, O.slip_count, O.quality_flag, O.sigma_phi):
        got = job(spark, sf001).toPandas().set_index(MINUTE)
        assert len(got) == len(expected)
        (column,) = set(got.columns) & set(expected.columns)
        np.testing.assert_allclose(got[column].astype(float), expected.loc[got.index, column].astype(float), rtol=1e-6)
    attached = O.attach_products(spark, sf001).toPandas().merge(phases[["recording", "seq", "prn"]], on=["recording", "seq"])
    assert len(attached) == len(phases)
    own = expected.loc[pd.MultiIndex.from_frame(attached[MINUTE])]
    for column in expected:
        np.testing.assert_allclose(attached[column].astype(float), own[column].astype(float), rtol=1e-6)


def test_one_second_rows_hold_first_values(spark, sf001, phases):
    got = O.process_level2(spark, sf001).toPandas().set_index(["recording", "prn", "secbin"]).sort_index()
    rows = labelled(spark, sf001).merge(phases[["recording", "seq", "detrended_noclk_cph1"]], on=["recording", "seq"])
    rows["snr1"] = rows["snr1"].astype(float).replace(0, np.nan)
    rows["secbin"] = rows["datetime"].dt.floor("s")
    first = rows.sort_values(["datetime", "seq"]).groupby(["recording", "prn", "secbin"])[
        ["elev", "snr1", "detrended_noclk_cph1"]].first().sort_index()
    assert len(got) == len(first)
    for column in first:
        np.testing.assert_allclose(got[column].astype(float), first[column].astype(float), rtol=1e-6)


def test_tec_fluctuation_of_gps(spark, sf001, phases):
    got = O.detrended_tec(spark, sf001).toPandas().merge(phases, on=["recording", "seq"])
    got = got[got["prn"].str.startswith("G")]
    f1, f2, c = 1575.42e6, 1227.60e6, 299792458.0
    metres = (got["detrended_cph1"] * c / f1 - got["detrended_cph2"] * c / f2) / (2 * math.pi)
    expected = metres * f1 ** 2 * f2 ** 2 / (40.3 * (f1 ** 2 - f2 ** 2)) / 1e16
    assert expected.notna().any()
    np.testing.assert_allclose(got["tec12"].astype(float), expected.astype(float), rtol=1e-9, atol=1e-12)


def test_third_band_signals(spark, sf001):
    got = O.attach_signals_job(spark, sf001).toPandas().merge(labelled(spark, sf001)[["recording", "seq", "prn"]])
    found = {(r.prn[0], r.sig_3, None if pd.isna(r.freq_3) else r.freq_3) for r in got.itertuples()}
    assert found <= {("G", "GPS_L5", 1176.45), ("R", "GLO_L3", 1202.025), ("E", "GAL_E5b", 1207.14),
                     ("C", "BDS_B3I", 1268.52), ("S", None, None)}
    assert len(found) > 1


def test_gps_time_of_any_week(spark):
    rows = spark.createDataFrame([(2358, 480000.25), (200_000, 1.5), (None, 1.0)], "week int, towe double")
    got = [r[0] for r in rows.select(F.unix_micros(gps_time("week", "towe"))).collect()]
    micros = lambda week, s: ((dt.datetime(1980, 1, 6) - dt.datetime(1970, 1, 1)).days * 86400 + week * 604800 + s) * 1e6
    assert got == [micros(2358, 480000.25), micros(200_000, 1.5), None]


def test_pierce_points(spark):
    sky = spark.createDataFrame([(10.0, 20.0, 90.0, 45.0), (0.0, 20.0, 30.0, 0.0), (0.0, 20.0, 30.0, 90.0)],
                                "lat double, lon double, elev double, azim double")
    got = [tuple(r[0]) for r in sky.select(geo.pierce_point("lat", "lon", "elev", "azim")).collect()]
    away = 60 - math.degrees(math.asin(6371 * math.cos(math.radians(30)) / 6721))
    for found, expected in zip(got, [(10, 20), (away, 20), (0, 20 + away)], strict=True):
        assert found == pytest.approx(expected, abs=1e-9)
    site = spark.createDataFrame([(1, 0.0, 20.0)], "ordinal int, lat double, lon double")
    ring = stations.station_footprint(site).orderBy("k").collect()
    assert len(ring) == 360 and (ring[0].azimuth, ring[-1].azimuth) == (0, pytest.approx(360))
    assert (ring[0].ipp_lat, ring[-1].ipp_lon) == (pytest.approx(away), pytest.approx(20))


def test_most_coherent_satellite(spark):
    minute = dt.datetime(2025, 3, 21, 13)
    rows = spark.createDataFrame([("f", "G02", minute, 0.9), ("f", "G01", minute, 0.9), ("f", "G03", minute, None),
                                  ("f", "G04", minute, 0.1)], "file string, svid string, minbin timestamp, r2 double")
    assert [(r.svid, r.r2) for r in signals.coherent_satellite(rows).collect()] == [("G01", 0.9)]
