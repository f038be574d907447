"""Comparison with reference receivers and earlier runs, on made-up minutes with known results."""

import datetime as dt

import pytest

from ionospark.operators import validation as V

START = dt.datetime(2025, 3, 21, 13)
PRODUCT = ("recording string, station string, prn string, minbin timestamp, elev double, n_1 long, quality_1 int, "
           "n_cycleslip_1 long, sigma_phi_1 double, s4_1 double")


def minute(i: int) -> dt.datetime:
    return START + dt.timedelta(minutes=i)


def product(spark, rows):
    """Rows of (recording, prn, minute, elev, n_1, quality_1, n_cycleslip_1, sigma_phi_1)."""
    return spark.createDataFrame([(r[0], "st1", r[1], minute(r[2]), float(r[3]), *r[4:], 0.1) for r in rows], PRODUCT)


def test_quality_presets(spark):
    rows = product(spark, [("r", "G01", 0, 31, 591, 0, 9, 0.1), ("r", "G02", 0, 30, 591, 0, 0, 0.1),
                           ("r", "G03", 0, 31, 590, 0, 0, 0.1), ("r", "G04", 0, 31, 591, 1, 0, 0.1),
                           ("r", "G05", 0, 31, 591, 0, 10, 0.1), ("r", "R06", 0, 21, 1191, 0, 50, 0.1),
                           ("r", "G07", 0, 31, 591, None, 0, 0.1)])
    names = lambda df: sorted(r.prn for r in df.collect())
    assert names(V.quality_filter(rows, "10hz")) == ["G01"]
    assert names(V.quality_filter(rows, "20hz")) == ["R06"]
    assert names(V.quality_filter(rows, "20hz", "G")) == []
    with pytest.raises(ValueError):
        V.quality_filter(rows, "5hz")


def test_pairs_are_trimmed_and_compared(spark):
    ours = product(spark, [("r", "G01", i, 40, 600, 0, 0, 0.1 * i) for i in range(15)]
                   + [("r", "G02", 7, 20, 600, 0, 0, 0.1), ("r", "G03", 7, 40, 100, 0, 0, 0.1),
                      ("r", "G04", 7, 40, 600, 0, 0, float("nan")), ("r", "G09", 7, 40, 600, 0, 0, 0.1)])
    theirs = spark.createDataFrame(
        [("st1", minute(i), "G01", 0.1 * i + (0.3 if i == 9 else 0), 0.2) for i in range(15)]
        + [("st1", minute(7), f"G0{k}", 0.1, 0.2) for k in (2, 3, 4)] + [("st2", minute(7), "G09", 0.1, 0.2)],
        "station string, minbin timestamp, prn string, phi60_1 double, s4_1 double")
    pairs = V.join_reference(ours, theirs)
    assert pairs.count() == 18
    kept = V.trim_comparison(pairs)
    assert sorted((r.prn, r.minbin.minute) for r in kept.collect()) == [("G01", i) for i in range(5, 10)]
    (found,) = V.agreement(kept, "sigma_phi_1", "sigma_phi_1_ismr").collect()
    theirs_kept = [0.5, 0.6, 0.7, 0.8, 1.2]
    mean = sum(theirs_kept) / 5
    assert (found.n, found.max_value) == (5, pytest.approx(1.2))
    assert found.r2 == pytest.approx(1 - 0.3 ** 2 / sum((v - mean) ** 2 for v in theirs_kept))


def test_quiet_satellite_of_a_long_and_a_short_recording(spark):
    spans = spark.createDataFrame(
        [("long", "st1", minute(0), minute(10)),
         ("short", "st1", minute(0) + dt.timedelta(seconds=10), minute(0) + dt.timedelta(seconds=50))],
        "recording string, station string, first timestamp, last timestamp")
    seen = [("st1", minute(i), "G01", 50.0, 0.05 + 0.01 * (i == 4)) for i in range(11)]
    seen += [("st1", minute(i), "G02", 50.0, 0.07) for i in range(11)]
    seen += [("st1", minute(i), "G03", 50.0, 0.01) for i in range(10)]  # leaves before the end
    seen += [("st1", minute(i), "G04", 10.0, 0.01) for i in range(11)]  # too low
    ismr = spark.createDataFrame(seen, "station string, minbin timestamp, prn string, elevation double, phi60_1 double")
    (row,) = V.quiet_satellite(spans, ismr).collect()
    assert (row.recording, row.prn, row.n_epochs, row.warn) == ("long", "G01", 11, False)
    assert row.peak == pytest.approx(0.06)


def test_runs_line_up_with_earlier_minutes(spark):
    new = product(spark, [("r", "G01", 0, 40, 600, 0, 0, 0.5), ("r", "G01", 1, 40, 600, 0, 0, 0.6)])
    old = spark.createDataFrame([("r", "G01", minute(1), 0.4, 590), ("r", "G01", minute(2), 0.3, 580)],
                                "recording string, PRN string, Datetime timestamp, Sig_Phi_L1 double, count long")
    rows = {r.minbin.minute: r for r in V.compare_runs(new, old).collect()}
    assert {m: (r.in_new, r.in_old) for m, r in rows.items()} == {0: (True, False), 1: (True, True), 2: (False, True)}
    assert rows[1]["diff"] == pytest.approx(0.2) and rows[0]["diff"] is None and rows[2].old_count == 580
