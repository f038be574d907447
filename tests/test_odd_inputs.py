"""Inputs that real archives hold now and then: short logs, unknown satellites, incomplete lines."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from ionospark.operators import kernels as K
from ionospark.operators import legacy as L
from ionospark.operators import series as S
from ionospark.plans import legacy_jobs, observation_jobs, products, reference_jobs
from ionospark.sources import rawlogs, textlogs


def test_text_log_integers_that_do_not_fit_are_null():
    values = np.array([7.0, 70000.0, -40000.0, 2.5, np.nan, 32767.0])
    out = rawlogs._as_column("svid", values)
    assert [None if pd.isna(v) else int(v) for v in out] == [7, None, None, None, None, 32767]


def test_measurement_texts_are_unchanged(spark):
    # made-up measurement line with spaces round its texts
    lines = spark.createDataFrame([("a", 2, "10.5,2200, G05 ,GPS_L1CA ,0,1.0,2.0,0,40.0")],
                                  "file string, line_no int, line string")
    row = textlogs.read_measurements(lines).first()
    assert (row.svid, row.sig, row.phase) == (" G05 ", "GPS_L1CA ", 2.0)


def test_satellite_numbers_of_lines_without_a_time(spark, tmp_path):
    # made-up lines: one without week and second, one without a satellite
    spark.createDataFrame([("a", 0, ",,38,1"), ("a", 1, "2200,60,1,1"), ("a", 2, "2200,60,,1")],
                          "file string, line_no int, line string").write.parquet(str(tmp_path / "ismr_lines.parquet"))
    out = reference_jobs.ismr_prn(spark, str(tmp_path)).collect()
    assert sorted((r.svid, r.prn) for r in out) == [(1, "G01"), (38, "R01")]


def test_every_recording_has_a_threshold_row(spark, sf001, tmp_path):
    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    known = obs.limit(200)
    unknown = (known.withColumn("recording", known["recording"].substr(1, 0)).withColumn("cons", known["cons"] * 0 + 99))
    known.unionByName(unknown.select(obs.columns)).write.parquet(str(tmp_path / "observations.parquet"))
    out = {r.recording: r.threshold_1 for r in observation_jobs.slip_threshold(spark, str(tmp_path)).collect()}
    assert len(out) == known.select("recording").distinct().count() + 1
    assert out[""] is None


def test_stamp_rate():
    assert L.stamp_rate(np.array([0, 50_000, 50_000, 100_000, 150_000, 900_000])) == pytest.approx(20)
    assert L.stamp_rate(np.array([5])) is None


def test_level1_phase_of_short_logs_equals_the_direct_computation(spark, sf001):
    rows = legacy_jobs.process_level1(spark, sf001).toPandas()
    assert rows["Sig_Phi_L1"].notna().mean() > 0.5
    raw = legacy_jobs.I.decode_level0(spark.read.parquet(f"{sf001}/raw_logs.parquet")).select(
        "recording", "seq", "cph1").dropDuplicates(["recording", "seq"]).toPandas()
    merged = rows.merge(raw, on=["recording", "seq"])
    (_, own) = max(merged.groupby(["recording", "PRN"]), key=lambda g: len(g[1]))
    own = own.sort_values(["Datetime", "seq"]).drop_duplicates("Datetime")
    t = own["Datetime"].astype("datetime64[us]").astype("int64").to_numpy()
    repaired, _ = K.repair_slips_binned(t, 2 * np.pi * own["cph1"].to_numpy(float), 1.0)
    expected = K.highpass(repaired, 1e6 / np.median(np.diff(t)))
    np.testing.assert_allclose(own["Sig_Phi_L1"].to_numpy(float), expected, rtol=1e-9, atol=1e-9)


def test_files_of_a_level_do_not_grow_with_the_partitions(spark, tmp_path):
    rows = [(f"r{i % 2}", dt.datetime(2024, 1, 1, 0, i % 60), i) for i in range(400)]
    df = spark.createDataFrame(rows, "recording string, minbin timestamp, v int").repartition(32, "minbin")
    products.write_level(df, str(tmp_path / "level"))
    assert len(list((tmp_path / "level").rglob("*.parquet"))) == 2
    assert spark.read.parquet(str(tmp_path / "level")).count() == 400


@pytest.mark.parametrize("chunk", [1, 7, 1200])
def test_regrid_across_a_gap_with_repeated_and_off_grid_stamps(spark, chunk):
    # made-up samples: (milliseconds, seq, phase)
    samples = [(0, 1, 5.0), (50, 4, 9.0), (50, 3, 6.0), (70, 5, 99.0), (1050, 6, 26.0), (1180, 7, 99.0)]
    start = dt.datetime(2024, 5, 10)
    rows = spark.createDataFrame([("a", 0, 5, "G05", start + dt.timedelta(milliseconds=ms), seq, phase)
                                  for ms, seq, phase in samples],
                                 "recording string, cons int, svid int, prn string, datetime timestamp, seq long, cph1 double")
    got = S.regrid(rows, chunk=chunk).orderBy("datetime").toPandas()
    at = 50 * np.arange(24)
    assert (got["datetime"] == [start + dt.timedelta(milliseconds=int(ms)) for ms in at]).all()
    assert np.allclose(got["cph1"], np.interp(at, [0, 50, 1050], [5, 6, 26]))
