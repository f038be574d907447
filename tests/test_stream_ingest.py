"""Streaming ingest: files arrive in a landing folder over time, the query is
stopped and restarted, and every file is converted exactly once."""

import datetime

import numpy as np

from ionospark.sources import rawlogs as RL
from ionospark.streaming.ingest_stream import LISTING_SCHEMA, ingest_status, start_ingest


def v325(n: int) -> bytes:
    rec = np.zeros(n, dtype=RL.V325_DTYPE)
    rec["week"] = 2358
    rec["towe"] = 480000.0 + np.arange(n) * 0.1
    rec["svid"] = 7
    rec["snr1"] = 40
    rec["cph1"] = 1e8 + np.arange(n)
    return rec.tobytes()


def land(spark, landing: str, names: list[str], n: int = 12) -> None:
    rows = [(RL.ARCHIVE_PREFIX + name, datetime.datetime(2025, 3, 21), 96 * n, bytearray(v325(n))) for name in names]
    spark.createDataFrame(rows, LISTING_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def run_once(spark, base: str, files_per_batch: int = 1):
    q = start_ingest(spark, base + "/landing", base + "/level0", base + "/status", base + "/checkpoint",
                     files_per_batch=files_per_batch)
    q.awaitTermination()


def test_restart_neither_loses_nor_duplicates(spark, tmp_path):
    base = str(tmp_path)
    land(spark, base + "/landing", ["s/a_v325.bin", "s/b_v325.bin"])
    run_once(spark, base)
    # more files arrive, one of them a path seen before; then the query restarts from its checkpoint
    land(spark, base + "/landing", ["s/c_v325.bin", "s/a_v325.bin"])
    land(spark, base + "/landing", ["s/d_v325.bin"])
    run_once(spark, base)
    status = ingest_status(spark, base + "/status").toPandas()
    assert sorted(status["path"].str.replace(RL.ARCHIVE_PREFIX, "")) == [
        "s/a_v325.bin", "s/b_v325.bin", "s/c_v325.bin", "s/d_v325.bin"]
    assert (status["status"] == "written").all() and (status["n_records"] == 12).all()
    level0 = spark.read.parquet(base + "/level0").groupBy("recording").count().toPandas()
    assert dict(zip(level0["recording"], level0["count"])) == {f"s/{x}_v325": 12 for x in "abcd"}


def test_batch_rerun_reuses_its_stored_status(spark, tmp_path):
    from ionospark.streaming.ingest_stream import ingest_batch
    base = str(tmp_path)
    land(spark, base + "/landing", ["r/x_v325.bin"])
    batch = spark.read.parquet(base + "/landing")
    ingest_batch(spark, batch, 0, base + "/level0", base + "/status")
    # the same micro-batch again, as after a crash before its progress was recorded
    ingest_batch(spark, batch, 0, base + "/level0", base + "/status")
    status = ingest_status(spark, base + "/status").toPandas()
    assert list(status["status"]) == ["written"]
    assert spark.read.parquet(base + "/level0").count() == 12


def test_stream_reads_raw_files_from_a_landing_folder(spark, tmp_path):
    landing = tmp_path / "archive"
    (landing / "2025" / "080").mkdir(parents=True)
    (landing / "2025" / "080" / "rx1_v325.bin").write_bytes(v325(12))
    (landing / "2025" / "080" / "rx2_v325.bin").write_bytes(v325(12)[:-5])  # made-up truncated log
    base = str(tmp_path)
    root = "file:" + str(landing) + "/"
    q = start_ingest(spark, str(landing), base + "/level0", base + "/status", base + "/checkpoint",
                     raw_files=True, root=root)
    q.awaitTermination()
    status = ingest_status(spark, base + "/status").toPandas().set_index("recording")
    assert status.loc["2025/080/rx1_v325", "status"] == "written"
    assert status.loc["2025/080/rx2_v325", "status"] == "failed"
    assert spark.read.parquet(base + "/level0").count() == 12
