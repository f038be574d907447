"""Operators over long-format measurements (one row per epoch, satellite and signal).

Series here are ``(file, svid, sig)`` ordered by ``(datetime, line_no)``.
Step removal is a running window sum (JVM); rate-jump correction chains
through corrected values, so it runs as a NumPy kernel per series.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefn import minute_bin
from . import kernels as K

# Signals turned into columns by ``pivot_signals``.
PIVOT_SIGNALS = ("GPS_L1CA", "GPS_L2C", "GPS_L2PY", "GPS_L5", "GLO_L1CA", "GLO_L2CA",
                 "GAL_L1BC", "GAL_E5", "GAL_E5a", "GAL_E5b", "BDS_B1I", "BDS_B2I", "BDS_B3I")

# Signal pairs in priority order for two-band comparisons.
PAIR_PRIORITY = (
    ("GPS_L1CA", "GPS_L2C"), ("GPS_L1CA", "GPS_L2PY"),
    ("BDS_B1I", "BDS_B2I"), ("BDS_B1I", "BDS_B3I"),
    ("GLO_L1CA", "GLO_L2CA"),
    ("GAL_L1BC", "GAL_E5"), ("GAL_L1BC", "GAL_E5a"), ("GAL_L1BC", "GAL_E5b"),
)

# Per system letter: signal pair, their wavelengths in metres, and the TEC constant.
TEC_PAIRS = {
    "G": ("GPS_L1CA", "GPS_L2C", 0.19029367, 0.24421021, 9.529101453519065),
    "R": ("GLO_L1CA", "GLO_L2CA", 0.18713637, 0.2406039, 9.76106837),
    "E": ("GAL_L1BC", "GAL_E5", 0.19029367, 0.24834937, 8.766203502852782),
    "C": ("BDS_B1I", "BDS_B3I", 0.19203949, 0.24834937, 9.002159172072213),
    "S": ("GEO_L1", "GEO_L5", 0.19029367, 0.2548231345, 7.7713726),
}

# L1/L5 TEC: wavelength scale of each signal and the TEC constant.
L1_SCALE = 0.19029
L5_SCALE = 0.2548231345
L1_L5_CONSTANT = 7.7713726

SERIES = ("file", "svid", "sig")


def unique_lines(rows: DataFrame) -> DataFrame:
    """Drop lines whose text repeats an earlier line of the same file.

    The first occurrence of each text is found by a partially aggregated
    ``min(line_no)``, so a text repeated millions of times is reduced map-side;
    the semi join is on (file, line_no), which is unique.
    """
    first = rows.groupBy("file", "line").agg(F.min("line_no").alias("line_no")).select("file", "line_no")
    return rows.join(first, ["file", "line_no"], "left_semi")


def remove_steps(rows: DataFrame, value: str, out: str, keys: Sequence[str], order: Sequence[str],
                 threshold: float = 5e4, substitute: bool = False) -> DataFrame:
    """Cancel every raw step above ``threshold`` (optionally substituting the next raw step)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = F.col(value) - F.lag(value).over(w)
    df = rows.withColumn("_d", F.coalesce(d, F.lit(0.0)))
    s = F.coalesce(F.lead("_d").over(w), F.lit(0.0)) if substitute else F.lit(0.0)
    df = df.withColumn("_shift", F.when(F.abs(F.col("_d")) > threshold, F.col("_d") - s).otherwise(F.lit(0.0)))
    return df.withColumn(out, F.col(value) - F.sum("_shift").over(run)).drop("_d", "_shift")


def rate_jump_series(rows: DataFrame, keys: Sequence[str], value: str, out: str,
                     threshold: float = 1e3, cutoff: float = 5.0) -> DataFrame:
    """Per series (``keys``, ordered by datetime then line_no): ``out`` = remove_rate_jumps(value)."""
    keys = list(keys)
    cols = rows.columns

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_t", "line_no"], kind="mergesort")
        pdf[out] = K.remove_rate_jumps(pdf[value].to_numpy(dtype=float),
                                        pdf["_t"].to_numpy(dtype=np.int64) / 1e6, threshold, cutoff)
        return pdf.drop(columns=["_t"])

    inp = rows.withColumn("_t", F.unix_micros("datetime"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields) + f", `{out}` double"
    res = inp.groupBy(*keys).applyInPandas(run, schema)
    return res.select(*cols, out)


def pivot_signals(meas: DataFrame, signals: Sequence[str] = PIVOT_SIGNALS, value: str = "phase") -> DataFrame:
    """One row per (file, datetime, svid), the mean of each listed signal's values."""
    return (meas.groupBy("file", "datetime", "svid").pivot("sig", list(signals)).agg(F.avg(value)))


def select_signal_pair(wide: DataFrame, priority: Sequence[tuple[str, str]] = PAIR_PRIORITY) -> DataFrame:
    """The first pair in ``priority`` with both values present: sig1, sig2, f1, f2."""
    choice: Column | None = None
    for a, b in priority:
        if a not in wide.columns or b not in wide.columns:
            continue
        pick = F.when(F.col(a).isNotNull() & F.col(b).isNotNull(),
                      F.struct(F.lit(a).alias("sig1"), F.lit(b).alias("sig2"),
                               F.col(a).alias("f1"), F.col(b).alias("f2")))
        choice = pick if choice is None else F.coalesce(choice, pick)
    if choice is None:
        choice = F.lit(None).cast("struct<sig1:string,sig2:string,f1:double,f2:double>")
    return wide.select("file", "datetime", "svid", choice.alias("_p")).select(
        "file", "datetime", "svid", "_p.sig1", "_p.sig2", "_p.f1", "_p.f2")


def band_agreement(pairs: DataFrame, min_samples: int = 2) -> DataFrame:
    """Per (file, svid, minbin): n and r2 = 1 - Σ(f1 - f2)² / Σ(f1 - mean f1)²."""
    g = pairs.withColumn("minbin", minute_bin("datetime")).groupBy("file", "svid", "minbin").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("f1").isNull() | F.col("f2").isNull()).alias("_missing"),
        F.sum(F.pow(F.col("f1") - F.col("f2"), 2)).alias("_sse"),
        F.var_pop("f1").alias("_var"),
    )
    den = F.col("_var") * F.col("n")
    r2 = F.when((F.col("_missing") == 0) & (F.col("n") >= min_samples) & (den != 0),
                F.lit(1.0) - F.col("_sse") / den)
    return g.select("file", "svid", "minbin", "n", r2.alias("r2"))


def coherent_satellite(agreement: DataFrame) -> DataFrame:
    """Per (file, minbin) the satellite with the largest r2 (ties: smallest svid)."""
    w = Window.partitionBy("file", "minbin").orderBy(F.col("r2").desc(), F.col("svid").asc())
    return (agreement.filter(F.col("r2").isNotNull())
            .withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .select("file", "minbin", "svid", "r2"))


def long_tec(meas: DataFrame) -> DataFrame:
    """Phase and code TEC per (file, svid, datetime) from each system's signal pair.

    Per satellite series, each signal's phase in metres is corrected for rate
    jumps (5e4, cutoff 5 s); the signals are joined on time;
    ptec = rate-jump-corrected C × (L2m - L1m) (0.3), ctec = C × (pr1 - pr2).
    """
    letter = F.substring("svid", 1, 1)
    table = F.create_map(*[x for k, v in TEC_PAIRS.items() for x in (F.lit(k), F.struct(
        F.lit(v[0]).alias("s1"), F.lit(v[1]).alias("s2"), F.lit(v[2]).alias("w1"),
        F.lit(v[3]).alias("w2"), F.lit(v[4]).alias("c")))])
    rows = meas.withColumn("_p", F.try_element_at(table, letter)).filter(F.col("_p").isNotNull())
    rows = rows.withColumn("_band", F.when(F.col("sig") == F.col("_p.s1"), 1)
                           .when(F.col("sig") == F.col("_p.s2"), 2)).filter(F.col("_band").isNotNull())
    rows = rows.withColumn("_m", F.col("phase") * F.when(F.col("_band") == 1, F.col("_p.w1")).otherwise(F.col("_p.w2")))
    with_phase = rows.filter(F.col("_m").isNotNull()).select("file", "line_no", "svid", "sig", "datetime", "_m")
    fixed = rate_jump_series(with_phase, ["file", "svid", "sig"], "_m", "_mc", 5e4, 5.0)
    rows = rows.join(fixed.select("file", "line_no", "_mc"), ["file", "line_no"], "left")
    b1 = rows.filter(F.col("_band") == 1).select("file", "svid", "datetime", F.col("_mc").alias("l1m"),
                                                  F.col("pr").alias("pr1"), F.col("_p.c").alias("c"),
                                                  F.col("line_no").alias("line_no"))
    b2 = rows.filter(F.col("_band") == 2).select("file", "svid", "datetime", F.col("_mc").alias("l2m"),
                                                  F.col("pr").alias("pr2"))
    j = b1.join(b2, ["file", "svid", "datetime"], "inner")
    j = j.withColumn("_ptec_raw", F.col("c") * (F.col("l2m") - F.col("l1m")))
    ok = j.filter(F.col("_ptec_raw").isNotNull()).select("file", "svid", "datetime", "line_no", "_ptec_raw")
    ptec = rate_jump_series(ok, ["file", "svid"], "_ptec_raw", "ptec", 0.3, 5.0)
    j = j.join(ptec.select("file", "svid", "datetime", "line_no", "ptec"),
               ["file", "svid", "datetime", "line_no"], "left")
    return j.select("file", "svid", "datetime", "ptec", (F.col("c") * (F.col("pr1") - F.col("pr2"))).alias("ctec"))


def l1_l5_tec(meas: DataFrame, column: str = "pr") -> DataFrame:
    """TEC from each satellite's L1 and L5 signals joined on time, with step removal."""
    l1 = meas.filter(F.col("sig").contains("L1")).select("file", "svid", "datetime", F.col(column).alias("v1"))
    l5 = meas.filter(F.col("sig").contains("L5")).select("file", "svid", "datetime", F.col(column).alias("v5"))
    j = l1.join(l5, ["file", "svid", "datetime"]).filter(F.col("v1").isNotNull() & F.col("v5").isNotNull())
    j = j.withColumns({"_a0": F.col("v1") * F.lit(L1_SCALE), "_b0": F.col("v5") * F.lit(L5_SCALE)})
    keys, order = ["file", "svid"], ["datetime"]
    j = remove_steps(j, "_a0", "_a", keys, order, 5e4)
    j = remove_steps(j, "_b0", "_b", keys, order, 5e4)
    j = j.withColumn("_c0", (F.col("_a") - F.col("_b")) * F.lit(L1_L5_CONSTANT))
    j = remove_steps(j, "_c0", "tec", keys, order, 0.3)
    return j.select("file", "svid", "datetime", "tec")
