"""Properties of the product chain: record copies and input order do not matter,
and a clock common to all satellites of an epoch cancels."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ionospark.operators.clock import receiver_clock, remove_clock
from ionospark.plans import products as P
from ionospark.tables import load

COLS = ["recording", "prn", "minbin", "s4_1", "s4_2", "sigma_phi_1", "sigma_phi_2", "n_1", "n_2",
        "n_cycleslip_1", "quality_1", "elev", "azim", "tec12"]


def level3_pdf(df):
    return P.level3(df).select(*COLS).toPandas().sort_values(COLS[:3]).reset_index(drop=True)


def test_copies_and_order_do_not_change_level3(spark, sf001):
    obs = load(spark, sf001, "observations")
    base = level3_pdf(obs)
    copies = obs.filter(F.col("seq") % 7 == 0)
    shuffled = obs.unionByName(copies).repartition(5).orderBy(F.rand(11))
    other = level3_pdf(shuffled)
    pd.testing.assert_frame_equal(base, other, check_exact=False, rtol=1e-9, atol=1e-12)


def test_common_clock_cancels(spark):
    rng = np.random.default_rng(5)
    rows = []
    for k in range(40):
        t = pd.Timestamp("2025-03-21 13:00:00") + pd.Timedelta(milliseconds=100 * k)
        clock = rng.normal() * 1e-3
        for s, (f1, f2) in enumerate([(1575.42, 1227.60), (1602.0, 1246.6), (1561.098, 1207.14), (1575.42, 1176.45)]):
            d1, d2 = rng.normal(), rng.normal()
            rows.append(("r1", s, t.to_pydatetime(), 45, f1, f2, d1, d2, clock))
    schema = "recording string, seq int, datetime timestamp, elev int, freq_1 double, freq_2 double, d1 double, d2 double, k double"
    df = spark.createDataFrame(rows, schema)
    plain = df.withColumns({"detrended_cph1": F.col("d1"), "detrended_cph2": F.col("d2")})
    shifted = df.withColumns({"detrended_cph1": F.col("d1") + F.col("k") * F.col("freq_1"),
                              "detrended_cph2": F.col("d2") + F.col("k") * F.col("freq_2")})
    cols = ["recording", "seq", "datetime", "detrended_noclk_cph1", "detrended_noclk_cph2"]
    a = remove_clock(receiver_clock(plain)).select(*cols).toPandas().sort_values(["datetime", "seq"])
    b = remove_clock(receiver_clock(shifted)).select(*cols).toPandas().sort_values(["datetime", "seq"])
    assert np.allclose(a["detrended_noclk_cph1"], b["detrended_noclk_cph1"], atol=1e-9)
    assert np.allclose(a["detrended_noclk_cph2"], b["detrended_noclk_cph2"], atol=1e-9)


def test_receiver_clock_is_exact_pooled_median(spark):
    # made-up epoch: three satellites, two bands, one below the horizon
    rows = [("r", 0, 10, 1000.0, 2000.0, 1.0, 4.0), ("r", 1, 20, 1000.0, 2000.0, 3.0, 2.0),
            ("r", 2, -3, 1000.0, 2000.0, 500.0, 500.0)]
    df = spark.createDataFrame(rows, "recording string, seq int, elev int, freq_1 double, freq_2 double, "
                                     "detrended_cph1 double, detrended_cph2 double")
    df = df.withColumn("datetime", F.lit("2025-03-21 13:00:00").cast("timestamp"))
    out = receiver_clock(df).select("seq", "clock_term").toPandas()
    # pooled values over qualifying rows: 1/1000, 4/2000, 3/1000, 2/2000 -> median of (0.001, 0.002, 0.003, 0.001)
    assert np.allclose(out["clock_term"], 0.0015)


def test_injected_slip_is_found_and_removed(spark):
    from ionospark.operators.phase import detrend_phase

    # made-up clean 10 Hz log: two GPS satellites with a smooth Doppler ramp, three minutes long
    t0 = pd.Timestamp("2025-03-21 13:00:00")
    k = np.arange(1800)
    frames = []
    for svid, doppler in ((5, 50.0), (12, -30.0)):
        cph1 = 1e6 + doppler * k / 10 + 0.01 * np.sin(k / 50)
        frames.append(pd.DataFrame({
            "recording": "made_up_v325", "seq": k * 2 + (svid == 12), "datetime": t0 + pd.to_timedelta(k * 100, unit="ms"),
            "cons": np.int16(0), "svid": np.int16(svid), "elev": np.int16(45), "azim": 100,
            "snr1": np.int16(45), "snr2": np.int16(42), "cph1": cph1, "cph2": 0.8 * cph1,
            "rng1": 2.2e7, "rng2": 2.2e7 + 3}))
    clean = pd.concat(frames, ignore_index=True)
    jumped = clean.copy()
    hit = (jumped["svid"] == 5) & (jumped["seq"] >= 2 * 900)
    jumped.loc[hit, "cph1"] += 5.0
    schema = ("recording string, seq long, datetime timestamp, cons smallint, svid smallint, elev smallint, azim int, "
              "snr1 smallint, snr2 smallint, cph1 double, cph2 double, rng1 double, rng2 double")
    cols = ["seq", "prn", "detrended_cph1", "cycleslips_cph1"]
    base = detrend_phase(spark.createDataFrame(clean, schema)).select(*cols).toPandas().set_index("seq").sort_index()
    moved = detrend_phase(spark.createDataFrame(jumped, schema)).select(*cols).toPandas().set_index("seq").sort_index()
    g05 = moved["prn"] == "G05"
    slips = moved[g05 & moved["cycleslips_cph1"]].index.tolist()
    assert 1800 in slips and set(slips) <= {0, 1800}
    assert np.allclose(moved["detrended_cph1"], base["detrended_cph1"], atol=1e-6)


def test_far_weeks_have_a_time_and_overflow_has_none(spark):
    from ionospark.functions.timefn import gps_time

    # made up for the test: a week far ahead, and numbers that no timestamp can hold
    rows = spark.createDataFrame([(200_000, 1.0), (2**62, 1.0), (1, 1e300), (None, 1.0)], "w long, s double")
    micros = [r[0] for r in rows.select(F.unix_micros(gps_time("w", "s"))).collect()]
    assert micros == [315_964_800_000_000 + 200_000 * 604_800_000_000 + 1_000_000, None, None, None]


def test_damaged_zip_is_unreadable():
    import io
    import zipfile

    from ionospark.sources.rawlogs import count_records, open_log

    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("a_v325.bin", bytes(range(256)) * 3 * 40)
    whole = out.getvalue()
    with open_log("x/a_v325.bin.zip", whole) as (log, size):
        assert log.read() == bytes(range(256)) * 3 * 40 and size == 320 * 96
    assert count_records("x/a_v325.bin.zip", None, whole) == 320
    at = whole.index(b"a_v325.bin") + 10  # deliberately corrupted for the test: the first compressed bytes
    assert count_records("x/a_v325.bin.zip", None, whole[:at] + b"\xff" * 30 + whole[at + 30:]) is None


def test_quiet_satellite_beside_a_recording_shorter_than_a_minute(spark):
    from ionospark.operators.validation import quiet_satellite

    # made up for the test: a log of ten minutes and one of forty seconds
    spans = spark.sql("""SELECT * FROM VALUES ('long', 'S', timestamp'2025-01-01 13:00:00', timestamp'2025-01-01 13:09:50'),
        ('short', 'S', timestamp'2025-01-01 13:00:10', timestamp'2025-01-01 13:00:50') AS t(recording, station, first, last)""")
    ismr = spark.sql("""SELECT 'S' AS station, timestamp'2025-01-01 13:00:00' + make_dt_interval(0, 0, m) AS minbin,
        45 AS elevation, prn, CASE prn WHEN 'G01' THEN 0.05 ELSE 0.02 + m / 100 END AS phi60_1
        FROM range(12) AS r(m) CROSS JOIN (VALUES ('G01'), ('G02')) AS p(prn)""".replace("0, 0, m", "0, 0, cast(m AS int)"))
    got = [tuple(r)[:2] + (r.n_epochs,) for r in quiet_satellite(spans, ismr).collect()]
    assert got == [("long", "G01", 10)]
