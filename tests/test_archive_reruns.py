"""Ingest of an archive folder: bad files are reported, and finished ones are not opened again."""

import io
import zipfile

import numpy as np

from ionospark.plans import ingest as I
from ionospark.sources import rawlogs as RL


def log_bytes(n: int) -> bytes:
    rec = np.zeros(n, dtype=RL.V325_DTYPE)
    rec["week"], rec["svid"], rec["towe"] = 2358, 7, 480000.0 + np.arange(n) * 0.1
    return rec.tobytes()


def zipped(member: str, data: bytes) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr(member, data)
    return out.getvalue()


def test_bad_files_fail_alone_and_finished_ones_stay_closed(spark, tmp_path):
    archive, level0 = tmp_path / "archive", str(tmp_path / "level0")
    archive.mkdir()
    good = zipped("b_v325.bin", log_bytes(50))
    damaged = bytearray(good.replace(b"b_v325", b"c_v325"))
    damaged[45:60] = b"\xff" * 15  # made-up damage inside the compressed data
    (archive / "a[1]_v325.bin").write_bytes(log_bytes(12))
    (archive / "b_v325.bin.zip").write_bytes(good)
    (archive / "c_v325.bin.zip").write_bytes(damaged)
    status = {r.recording: (r.status, r.n_records) for r in I.ingest_archive(spark, f"file:{archive}", level0).collect()}
    assert status == {"a[1]_v325": ("written", 12), "b_v325": ("written", 50), "c_v325": ("failed", 0)}

    (archive / "d_v325.bin").write_bytes(log_bytes(3))
    opened = []

    def watched(listing, wanted, root):
        opened.append({r.path.rsplit("/", 1)[-1] for r in wanted.collect()})
        return I.open_archived(listing, wanted, root)

    again = I.ingest_level0(spark, RL.scan_archive(spark, str(archive)), level0, root=f"file:{archive}/", opener=watched)
    assert {r.recording: r.status for r in again.collect()} == {
        "a[1]_v325": "skipped_done", "b_v325": "skipped_done", "c_v325": "failed", "d_v325": "written"}
    assert opened == [{"c_v325.bin.zip", "d_v325.bin"}, {"d_v325.bin"}]
    assert spark.read.parquet(level0).count() == 65


def test_contents_are_not_exchanged(spark):
    listing = spark.createDataFrame([("x_v325.bin", bytearray(log_bytes(2))), ("y_v325.bin", bytearray(b""))],
                                    "path string, content binary")
    (files,) = I.open_listed(listing, listing.select("path").limit(1))
    contents_side = files._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
    assert "hashpartitioning" not in contents_side and files.count() == 1


def test_a_file_listed_twice_is_converted_once(spark, tmp_path):
    row = (RL.ARCHIVE_PREFIX + "x_v325.bin", bytearray(log_bytes(5)))
    listing = spark.createDataFrame([row, row], "path string, content binary")
    status = I.ingest_level0(spark, listing, str(tmp_path / "level0")).collect()
    assert [(r.status, r.n_records) for r in status] == [("written", 5)]
    assert spark.read.parquet(str(tmp_path / "level0")).count() == 5
