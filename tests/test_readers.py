"""Raw log round trips: encode records in each format, decode them back with Spark."""

import datetime
import io
import zipfile

import numpy as np
import pandas as pd

from ionospark.plans import ingest as I
from ionospark.sources import rawlogs as RL

ROOT = RL.ARCHIVE_PREFIX


def v325_bytes(n: int) -> tuple[bytes, pd.DataFrame]:
    rec = np.zeros(n, dtype=RL.V325_DTYPE)
    rec["week"] = 2358
    rec["towe"] = np.float32(480000.05) + np.arange(n, dtype=np.float32) * np.float32(0.05)
    rec["cons"] = 0
    rec["svid"] = np.where(np.arange(n) % 7 == 3, 255, 5)
    rec["elev"] = np.array([-5, 10, 80] * n, dtype=np.int8)[:n]
    rec["azim"] = 300
    rec["snr1"] = 45
    rec["cph1"] = 1e8 + np.arange(n) * 0.25
    rec["cph3"] = 0.0
    rec["rng2"] = 2.2e7
    rec["lat"] = np.float32(12.5)
    return rec.tobytes(), pd.DataFrame({c: rec[c] for c in ("towe", "svid", "elev", "cph1")})


def v326_bytes(n: int) -> bytes:
    header = bytearray(RL.V326_HEADER)
    header[RL.V326_WEEK_OFFSET:RL.V326_WEEK_OFFSET + 4] = np.int32(2358).tobytes()
    rec = np.zeros(n, dtype=RL.V326_DTYPE)
    rec["towe"] = 1000.5
    rec["svid"] = 12
    rec["lck2"] = -7
    return bytes(header) + rec.tobytes()


def zipped(name: str, data: bytes) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(name, data)
    return buf.getvalue()


def listing(spark, files: dict[str, bytes]):
    rows = [(ROOT + p, datetime.datetime(2025, 3, 21), len(c), bytearray(c)) for p, c in files.items()]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_round_trip_all_versions_and_bad_files(spark):
    good, expected = v325_bytes(20)
    # made-up text log for the test: two records, one with a non-numeric field
    text = b"2358 480000.5 x 0 7 30 120 44 40 1.5e8 0 1.1e8 0 2.1e7 0 2.1e7\n\n2358 480000.6 x 0 7 abc 120\n"
    files = {
        "a/r1_20250321_1300_1.0E_2.0N_v325.bin": good,
        "a/r2_20250321_1300_1.0E_2.0N_v326.bin.zip": zipped("r2_20250321_1300_1.0E_2.0N_v326.bin", v326_bytes(3)),
        "a/r3_v324.bin": text,
        "a/r4_v325.bin": good[:-10],                      # truncated mid-record
        "a/r5_v327.bin.zip": zipped("r5_v327.bin", good),  # unknown version
        "a/r6_v325.bin.zip": b"not a zip",                # broken archive
        "a/notes.txt": b"hello",
    }
    raw = listing(spark, files)
    rows = RL.read_raw(raw).toPandas()
    assert sorted(rows["recording"].unique()) == ["a/r1_20250321_1300_1.0E_2.0N_v325",
                                                  "a/r2_20250321_1300_1.0E_2.0N_v326", "a/r3_v324"]
    r1 = rows[rows["recording"].str.startswith("a/r1")].sort_values("seq")
    assert list(r1["seq"]) == list(range(20))
    assert np.array_equal(r1["towe"].to_numpy(), expected["towe"].astype(np.float64).to_numpy())
    assert np.array_equal(r1["elev"].to_numpy(), expected["elev"].to_numpy())
    assert np.array_equal(r1["cph1"].to_numpy(), expected["cph1"].to_numpy())
    r2 = rows[rows["recording"].str.startswith("a/r2")]
    assert (r2["week"] == 2358).all() and (r2["lck2"] == -7).all() and r2["cph3"].isna().all()
    r3 = rows[rows["recording"] == "a/r3_v324"].sort_values("seq")
    assert list(r3["seq"]) == [0, 1] and r3["elev"].iloc[0] == 30 and pd.isna(r3["elev"].iloc[1])

    level0 = I.decode_level0(raw).toPandas()
    assert (level0["svid"] != 255).all()
    assert (level0[level0["recording"].str.startswith("a/r1")]["elev"] == -5).any()

    status = I.plan_status(raw, spark.createDataFrame([], "recording string")).toPandas().set_index("path")
    st = {p[len(ROOT):]: s for p, s in status["status"].items()}
    assert st["a/r1_20250321_1300_1.0E_2.0N_v325.bin"] == "written"
    assert st["a/r4_v325.bin"] == "failed" and st["a/r5_v327.bin.zip"] == "failed"
    assert st["a/r6_v325.bin.zip"] == "failed" and st["a/notes.txt"] == "skipped_type"


def test_ingest_is_incremental(spark, tmp_path):
    good, _ = v325_bytes(10)
    files = {"b/x1_v325.bin": good, "b/x2_v325.bin": good}
    raw = listing(spark, files)
    target = str(tmp_path / "level0")
    first = I.ingest_level0(spark, raw.filter(raw.path.endswith("x1_v325.bin")), target).toPandas()
    assert list(first["status"]) == ["written"]
    second = I.ingest_level0(spark, raw, target).toPandas().set_index("recording")
    assert second.loc["b/x1_v325", "status"] == "skipped_done"
    assert second.loc["b/x2_v325", "status"] == "written"
    stored = spark.read.parquet(target).groupBy("recording").count().toPandas().set_index("recording")
    assert stored["count"].to_dict() == {"b/x1_v325": 9, "b/x2_v325": 9}


def test_text_parsers_survive_corrupt_lines(spark):
    from ionospark.sources.textlogs import read_ismr, read_measurements
    # made-up lines: an absurd week and satellite number, a truncated line, and one normal line
    lines = spark.createDataFrame(
        [("ismr/ABC0_2508013.ismr", 0, "9e15,1e20,1e12,1"), ("ismr/ABC0_2508013.ismr", 1, "2358,478"),
         ("ismr/ABC0_2508013.ismr", 2, "2358,478920,131,1,10,45,40.0,0.5,0.3")],
        "file string, line_no int, line string")
    rows = read_ismr(lines).orderBy("line_no").collect()
    assert len(rows) == 2 and rows[0]["minbin"] is None and rows[0]["prn"] is None
    assert rows[1]["prn"] == "S31" and rows[1]["station"] == "ABC" and abs(rows[1]["s4_1"] - 0.4) < 1e-12
    meas = spark.createDataFrame(
        [("m.csv", 0, "# header"), ("m.csv", 1, "TOW,WN"), ("m.csv", 2, "1e30,2358,G05,GPS_L1CA,Main,,,,"),
         ("m.csv", 3, "478800.5,2358,G05,GPS_L1CA,Main,2.1e7,1.1e8,0,44")],
        "file string, line_no int, line string")
    got = read_measurements(meas).orderBy("line_no").collect()
    assert len(got) == 2 and got[0]["datetime"] is None and got[0]["pr"] is None
    assert got[1]["phase"] == 1.1e8 and got[1]["snr"] == 44.0


def test_ingest_overwrite_replaces_without_duplicates(spark, tmp_path):
    good, _ = v325_bytes(10)
    raw = listing(spark, {"o/y1_v325.bin": good})
    target = str(tmp_path / "level0")
    I.ingest_level0(spark, raw, target)
    again = I.ingest_level0(spark, raw, target, overwrite=True).toPandas()
    assert list(again["status"]) == ["written"]
    assert spark.read.parquet(target).count() == 9  # ten records, one of them satellite 255


def test_parts_of_long_logs_keep_their_positions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(RL, "PART_BYTES", 960)  # ten records of version 325, fifteen of 326
    good, expected = v325_bytes(95)
    text = b"".join(b"2358 %d.5 x 0 7 30 120 44 40 1.5e8 0 1.1e8 0 2.1e7 0 2.1e7\n\n" % i for i in range(100))
    files = {"p1_v325.bin": good, "p2_v325.bin.zip": zipped("p2_v325.bin", good), "p3_v326.bin": v326_bytes(44),
             "p4_v326.bin.zip": zipped("p4_v326.bin", v326_bytes(44)), "p5_v324.bin": text, "p6_v325.bin": good[:-1]}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    on_disk = RL.scan_archive(spark, f"file:{tmp_path}")
    assert on_disk.columns == ["path", "length"]
    for source, root in ((listing(spark, files), ROOT), (on_disk, f"file:{tmp_path}/")):
        rows = RL.read_raw(source, root).toPandas().sort_values(["recording", "seq"])
        for name, n in (("p1_v325", 95), ("p2_v325", 95), ("p3_v326", 44), ("p4_v326", 44), ("p5_v324", 100)):
            own = rows[rows["recording"] == name]
            assert list(own["seq"]) == list(range(n)), name
            if name in ("p1_v325", "p2_v325"):
                assert np.array_equal(own["cph1"].to_numpy(), expected["cph1"].to_numpy())
            if name.endswith("326"):
                assert (own["week"] == 2358).all()
        assert not rows["recording"].eq("p6_v325").any()
        assert list(rows[rows["recording"] == "p5_v324"]["towe"]) == [i + 0.5 for i in range(100)]
    found = {r.path.rsplit("/", 1)[-1]: (r.decodable, r.n_records) for r in RL.inspect_files(on_disk).collect()}
    assert found == {"p1_v325.bin": (True, 95), "p2_v325.bin.zip": (True, 95), "p3_v326.bin": (True, 44),
                     "p4_v326.bin.zip": (True, 44), "p5_v324.bin": (True, 100), "p6_v325.bin": (False, 0)}
