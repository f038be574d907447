"""The command line end to end: raw files on disk -> level 0 -> level 3, and validation
against ISMR text files."""

import os

import pandas as pd

from ionospark.__main__ import main
from ionospark.sources.rawlogs import ARCHIVE_PREFIX


def test_ingest_product_validate(spark, sf001, tmp_path, capsys):
    raw = pd.read_parquet(os.path.join(sf001, "raw_logs.parquet"))
    archive = tmp_path / "raw"
    for path, content in zip(raw["path"], raw["content"]):
        out = archive / path[len(ARCHIVE_PREFIX):]
        out.parent.mkdir(parents=True, exist_ok=True)
        out.write_bytes(content)
    ismr = pd.read_parquet(os.path.join(sf001, "ismr_lines.parquet")).sort_values(["file", "line_no"])
    for name, g in ismr.groupby("file"):
        out = tmp_path / name
        out.parent.mkdir(parents=True, exist_ok=True)
        out.write_text("\n".join(g["line"]) + "\n")

    level0, level3 = str(tmp_path / "lvl0"), str(tmp_path / "lvl3")
    main(["ingest", "--archive", "file://" + str(archive), "--level0", level0])
    assert "written" in capsys.readouterr().out
    stored = spark.read.parquet(level0)
    recordings = {r[0] for r in stored.select("recording").distinct().collect()}
    assert "2025/080/rx00000_20250321_1300_963288.9447W_647380.7478N_v325" in recordings

    main(["product", "--level0", level0, "--level", "lvl3", "--output", level3])
    l3 = spark.read.parquet(level3)
    assert l3.count() > 0 and {"sigma_phi_1", "s4_1", "tec12", "recording"} <= set(l3.columns)

    main(["validate", "--level0", level0, "--ismr", str(tmp_path / "ismr"),
          "--stations", os.path.join(sf001, "stations.parquet")])
    assert "station" in capsys.readouterr().out
