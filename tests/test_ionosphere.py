"""Electron content, events, interval scintillation and the archive run against plain pandas versions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ionospark.operators import tec_series as TS
from ionospark.operators.clock import receiver_clock
from ionospark.operators.events import scintillation_events
from ionospark.plans import archive_jobs as A
from ionospark.plans import event_jobs as E
from ionospark.plans import observation_jobs as O
from ionospark.plans import products as P
from ionospark.tables import load


@pytest.fixture(scope="module")
def series(spark, sf001):
    """Slip-repaired TEC of all recordings."""
    return P.tec_series(E.all_observations(spark, sf001)).cache()


@pytest.fixture(scope="module")
def frame(series):
    return series.where("prn NOT LIKE 'R%'").toPandas().sort_values(["recording", "prn", "datetime", "seq"])


def test_vertical_tec(series, frame):
    got = TS.vertical_tec(series).toPandas().set_index(["recording", "prn", "minbin"]).sort_index()
    used = frame.dropna(subset=["tec_cph12"]).copy()
    gap = used.groupby(["recording", "prn"])["datetime"].diff() > pd.Timedelta(seconds=2)
    used["arc"] = gap.cumsum()
    level = (used["tec_rng12"] - used["tec_cph12"]).groupby([used["recording"], used["prn"], used["arc"]]).transform("mean")
    used["slant"] = used["tec_cph12"] + level
    want = used.dropna(subset=["slant"]).groupby(["recording", "prn", "minbin"])["slant"].mean()
    assert len(got) == len(want) > 20
    assert np.allclose(got["stec"], want.sort_index(), rtol=1e-9)
    first = frame.groupby(["recording", "prn", "minbin"])[["elev"]].first().loc[got.index]
    tilt = np.arcsin(6371 * np.cos(np.radians(first["elev"].to_numpy(float))) / 6721)
    assert np.allclose(got["vtec"], got["stec"] * np.cos(tilt), rtol=1e-9)
    moved = TS.vertical_tec(series.withColumn("tec_cph12", F.col("tec_cph12") + F.length("prn") * 7)).toPandas()
    assert np.allclose(moved.set_index(["recording", "prn", "minbin"]).sort_index()["stec"], got["stec"], atol=1e-6)


def test_rate_of_tec(series, frame):
    got = TS.rate_of_tec(series).toPandas().set_index(["recording", "prn", "window_start"]).sort_index()
    rates = {}
    for (recording, prn), rows in frame.dropna(subset=["tec_cph12"]).groupby(["recording", "prn"]):
        at = {}
        for t, value in zip(rows["datetime"], rows["tec_cph12"]):
            if t.microsecond == 0 and t.second % 30 == 0:
                at.setdefault(t, value)
        for t, value in at.items():
            before = t - pd.Timedelta(seconds=30)
            if before in at:
                rates.setdefault((recording, prn, t.floor("5min")), []).append((value - at[before]) * 2)
    assert set(got.index) == set(rates) and len(rates) > 5
    for key, values in rates.items():
        assert got.loc[key, "n"] == len(values)
        assert np.allclose([got.loc[key, "mean_rot"], got.loc[key, "roti"]], [np.mean(values), np.std(values)], atol=1e-9)


def test_scintillation_events(spark):
    # made up for the test: two runs, a pause, a tie of peaks, a low satellite and missing values
    minutes = [("a", "G01", 0, 0.3, 50, 0.5, 0), ("a", "G01", 1, 0.4, 50, 0.9, 1), ("a", "G01", 2, 0.4, 50, 0.2, 0),
               ("a", "G01", 3, 0.2, 50, 0.9, 0), ("a", "G01", 4, 0.3, 50, 0.9, 1), ("a", "G01", 6, 0.3, 50, None, 0),
               ("b", "G01", 5, 0.9, 50, 0.1, 0), ("b", "G02", 5, 0.9, 20, 0.1, 0), ("b", "G02", 6, None, 50, 0.1, 0)]
    df = spark.createDataFrame(minutes, "recording string, prn string, m long, s4_1 double, elev int, "
                                        "sigma_phi_1 double, quality_1 int").withColumn("minbin", F.timestamp_seconds(F.col("m") * 60))
    minute = lambda c: (F.unix_seconds(c) / 60).cast("int").alias(c)
    got = scintillation_events(df).select("recording", "prn", minute("first_minute"), minute("last_minute"), "minutes",
                                          "peak_s4", minute("peak_time"), "peak_sigma_phi")
    assert {tuple(r) for r in got.collect()} == {
        ("a", "G01", 0, 2, 3, 0.4, 1, 0.5), ("a", "G01", 4, 4, 1, 0.3, 4, None), ("a", "G01", 6, 6, 1, 0.3, 6, None),
        ("b", "G01", 5, 5, 1, 0.9, 5, 0.1)}


def test_every_active_minute_is_in_one_event(spark, sf001):
    active = P.level3(E.all_observations(spark, sf001)).where("s4_1 > 0.2 AND elev > 20").count()
    events = E.scintillation_events(spark, sf001).toPandas()
    assert events["minutes"].sum() == active > 0
    span = (events["last_minute"] - events["first_minute"]).dt.total_seconds() / 60 + 1
    assert (span == events["minutes"]).all()


def test_interval_sigma(spark, sf001):
    obs = load(spark, sf001, "long_observations")
    got = O.interval_sigma(spark, sf001).toPandas().set_index(["recording", "prn"]).sort_index()
    begins = obs.groupBy("recording").agg(F.min("datetime")).toPandas().set_index("recording").iloc[:, 0]
    rows = P.phase_products(obs).toPandas()
    rows = rows[(rows["datetime"] >= rows["recording"].map(begins) + pd.Timedelta(seconds=240)) & (rows["elev"] > 0)]
    for b, nominal in ((1, 1574.0), (2, 1227.0)):
        rows[f"d{b}"] = rows[f"detrended_cph{b}"] - rows["clock_term"] * nominal
    rows = rows.dropna(subset=["cph1", "cph2", "d1", "d2"])
    want = rows.groupby(["recording", "prn"]).agg(
        s1=("d1", lambda x: x.std(ddof=0)), s2=("d2", lambda x: x.std(ddof=0)), f1=("freq_1", "median"), n=("d1", "size"))
    assert list(got.index) == list(want.sort_index().index) and len(want) > 2
    assert np.allclose(got[["sigma_phi_1", "sigma_phi_2", "freq1", "n"]], want.sort_index(), rtol=1e-8)
    assert O.interval_sigma(spark, sf001, prn_contains="R").where("prn NOT LIKE 'R%'").count() == 0


def test_clock_pools_all_bands_once_per_epoch(spark):
    # made up for the test: an epoch with an even number of values, one without any, and repeated time stamps
    rows = [("a", 1, 1, "G01", 1.0, 4.0, 30), ("a", 1, 2, "G02", 3.0, None, 30), ("a", 1, 3, "G03", 8.0, 9.0, 30),
            ("a", 1, 4, "G04", 99.0, 99.0, 0), ("a", 1, 5, "G02", 5.0, None, 30), ("a", 2, 6, "G01", None, None, 30)]
    df = spark.createDataFrame(rows, "recording string, datetime long, seq long, prn string, detrended_cph1 double, "
                                     "detrended_cph2 double, elev int").withColumns({"freq_1": F.lit(1.0), "freq_2": F.lit(1.0)})
    got = {r.seq: r.clock_term for r in receiver_clock(df).collect()}
    assert got == {1: 4.5, 2: 4.5, 3: 4.5, 4: 4.5, 5: 4.5, 6: None}


def test_archive_to_product_of_three_bands(spark, sf001, tmp_path):
    paths = {"level0_path": str(tmp_path / "level0"), "output": str(tmp_path / "product")}
    with pytest.raises(ValueError):
        A.process_archive(spark, sf001, end="lvl4", **paths)
    first = A.process_archive(spark, sf001, **paths).toPandas()
    keys = ["recording", "prn", "minbin"]
    assert not first.duplicated(keys).any() and {"s4_3", "sigma_phi_3", "n_3", "tec13"} <= set(first.columns)
    known = set(r[0] for r in load(spark, sf001, "observations").select("recording").distinct().collect())
    converted = set(r[0] for r in spark.read.parquet(paths["level0_path"]).select("recording").distinct().collect())
    assert converted and not converted & known and known <= set(first["recording"]) <= known | converted
    two_bands = first[first["recording"].str.endswith("v326")]
    assert len(two_bands) and (two_bands[["n_3", "quality_3", "n_cycleslip_3"]] == 0).all(axis=None)
    assert two_bands[["s4_3", "sigma_phi_3", "tec13"]].isna().all(axis=None)
    assert first["n_3"].max() > 0 and first["tec13"].notna().any()
    again = A.process_archive(spark, sf001, **paths).toPandas()
    pd.testing.assert_frame_equal(first.sort_values(keys, ignore_index=True), again.sort_values(keys, ignore_index=True))


def test_recording_report(spark, sf001):
    got = E.recording_report(spark, sf001).toPandas().set_index("recording").sort_index()
    obs = E.all_observations(spark, sf001).toPandas()
    assert set(got.index) == set(obs["recording"])
    named = obs[obs["cons"].isin([0, 1, 2, 3, 6]) & ~((obs["cons"] == 6) & (obs["svid"] == 255))]
    for recording, rows in obs.groupby("recording"):
        report, records = got.loc[recording], rows.drop_duplicates("seq").sort_values("seq")
        assert report["records"] == len(records) and report["repeated"] == len(rows) - len(records)
        assert report["late"] == (records["datetime"] < records["datetime"].cummax().shift()).sum()
        assert report["unknown_slot"] == ((records["cons"] == 6) & (records["svid"] == 255)).sum()
        assert (report["first_time"], report["last_time"]) == (rows["datetime"].min(), rows["datetime"].max())
        own = named[named["recording"] == recording].drop_duplicates("seq").sort_values(["datetime", "seq"])
        steps = own.groupby(["cons", "svid"])["datetime"].diff().dt.total_seconds()
        assert report["satellites"] == own.groupby(["cons", "svid"]).ngroups
        assert report["gaps"] == (steps > 2).sum() and np.isclose(report["gap_seconds"], steps[steps > 2].sum())
        assert np.isclose(report["missing_phase"], (own["cph1"] == 0).mean())
        assert report["good_minutes"] <= report["minutes"]


def test_late_records_across_stretches(spark, monkeypatch):
    from ionospark.operators import reports

    monkeypatch.setattr(reports, "STRETCH", 3)
    times = [5, 1, 6, 6, 2, 9, 8, 10, 3]  # made up for the test, in the order of the file
    rows = spark.createDataFrame([("a", i, t, 0, 1) for i, t in enumerate(times)],
                                 "recording string, seq long, t long, cons int, svid int")
    assert reports.record_order(rows.withColumn("datetime", F.timestamp_seconds("t"))).first().late == 4


def test_climatology(spark, sf001):
    from ionospark.operators.events import climatology

    got = E.scintillation_climatology(spark, sf001).toPandas()
    assert len(got) and (got["occurrence"] == got["active"] / got["minutes"]).all()
    # made up for the test: longitudes that shift the hour over midnight, an even and an odd number of minutes
    rows = [(1, "A", 23 * 3600, 30.0, v, 50, 9) for v in (0.1, 0.5, 0.3, 0.2)] + [
        (1, "A", 0, -15.0, 0.4, 50, 9), (1, "A", 0, -15.0, 0.9, 20, 9), (1, "A", 0, -15.0, None, 50, 9), (2, "B", 60, 0.0, 0.1, 50, None)]
    df = spark.createDataFrame(rows, "ordinal int, code string, t long, ipp_lon double, s4_1 double, elev int, azim int")
    found = climatology(df.withColumn("minbin", F.timestamp_seconds("t"))).drop("peak_s4").collect()
    assert {tuple(r) for r in found} == {(1, 1, "A", 4, 2, 0.5, 0.25), (1, 23, "A", 1, 1, 1.0, 0.4)}


def test_slice_observations(spark, sf001):
    obs = load(spark, sf001, "observations").toPandas().drop_duplicates(["recording", "seq"])
    start, end = obs["datetime"].quantile([0.25, 0.75]).dt.floor("s")
    got = O.slice_observations(spark, sf001, start.to_pydatetime(), end.to_pydatetime(), 20, "G").toPandas()
    want = obs[(obs["cons"] == 0) & (obs["elev"] > 20) & (obs["datetime"] >= start) & (obs["datetime"] < end)
               & (obs["cph1"] != 0) & (obs["cph2"] != 0)]
    assert set(zip(got["recording"], got["seq"])) == set(zip(want["recording"], want["seq"])) and len(got) == len(want) > 0
