"""Reading stored levels: our own tables and per-file tables of other tools."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ionospark.operators import series as S
from ionospark.operators.prepare import clustered
from ionospark.sources.levels import read_foreign_levels
from ionospark.tables import load


def test_foreign_brotli_nanosecond_files(spark, tmp_path):
    root = tmp_path / "levels"
    (root / "2024" / "131").mkdir(parents=True)
    for name, start in [("rxA_20240510_0800_v325_lvl3.pq", 0), ("rxB_20240510_0900_v325_lvl3.pq", 5)]:
        stamps = pa.array([1_715_328_000_000_000_123 + k * 60_000_000_000 for k in range(start, start + 3)],
                          type=pa.timestamp("ns"))
        table = pa.table({"minbin": stamps, "prn": ["G05"] * 3, "sigma_phi_1": [0.1, 0.2, 0.3]})
        pq.write_table(table, os.path.join(root, "2024", "131", name), compression="brotli")
    schema = T.StructType([T.StructField("recording", T.StringType()), T.StructField("minbin", T.TimestampType()),
                           T.StructField("prn", T.StringType()), T.StructField("sigma_phi_1", T.DoubleType()),
                           T.StructField("s4_1", T.DoubleType())])
    out = read_foreign_levels(spark, str(root), schema).toPandas().sort_values(["recording", "minbin"])
    assert sorted(out["recording"].unique()) == ["2024/131/rxA_20240510_0800_v325", "2024/131/rxB_20240510_0900_v325"]
    assert out["s4_1"].isna().all() and np.allclose(out["sigma_phi_1"], [0.1, 0.2, 0.3] * 2)
    first = out["minbin"].iloc[0]
    assert first.microsecond == 0 and first.second == 0


def test_resample_last_takes_last_non_null(spark, sf001):
    rows = clustered(load(spark, sf001, "observations"))
    last = S.resample_1min(rows, ["snr1"], method="last").toPandas()
    full = rows.filter(F.col("snr1").isNotNull()).select("recording", "prn", "minbin", "datetime", "seq", "snr1").toPandas()
    full = full.sort_values(["datetime", "seq"]).groupby(["recording", "prn", "minbin"]).tail(1)
    merged = last.merge(full, on=["recording", "prn", "minbin"], suffixes=("", "_exp"))
    assert len(merged) == len(full) and (merged["snr1"] == merged["snr1_exp"]).all()
