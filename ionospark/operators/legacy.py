"""Legacy full-rate detrending and the legacy satellite-minute summary.

The legacy chain differs from ``phase``: incomplete rows are dropped instead
of filled, slips are repaired against 10 s bin medians (or by back-filling),
records sharing a time stamp are computed once and mapped back, and the SNR is
kept as linear intensity. It still runs as one kernel per satellite series
(``(recording, cons, svid)``) after a single exchange.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.stats import array_median
from . import kernels as K
from .clock import cluster_minutes, epoch_keys
from .prepare import SERIES_KEYS
from .series_kernels import apply_series, decorrelation_kernel

METHODS = ("binned", "backfill")

LEGACY_OUT = [("dphi", T.DoubleType()), ("cycleslip", T.IntegerType()), ("snr_linear", T.DoubleType())]


def complete_rows(norm: DataFrame) -> DataFrame:
    """Labelled rows with phase, SNR, elevation and azimuth all present."""
    return norm.filter(F.col("prn").isNotNull() & F.col("cph1").isNotNull() & F.col("snr1").isNotNull()
                       & F.col("elev").isNotNull() & F.col("azim").isNotNull())


def stamp_rate(t: np.ndarray) -> float | None:
    """Samples per second from the median step between distinct ascending stamps (microseconds)."""
    steps = np.diff(t)
    steps = steps[steps > 0]
    return 1e6 / float(np.median(steps)) if len(steps) else None


def _legacy_kernel(method: str, threshold: float, dedupe_epochs: bool, fixed_fs: float | None):
    def run(pdf: pd.DataFrame, fs):
        n = len(pdf)
        t = pdf["_t"].to_numpy(dtype=np.int64)
        rate = fixed_fs or fs or stamp_rate(t)
        keep = np.ones(n, dtype=bool)
        if dedupe_epochs and n:
            keep[1:] = t[1:] != t[:-1]
        owner = np.cumsum(keep) - 1  # index of the kept record for each row
        y = 2 * math.pi * pdf["cph1"].to_numpy(dtype=float)[keep]
        if method == "binned":
            rep, slip = K.repair_slips_binned(t[keep], y, threshold)
        else:
            rep, slip = K.repair_slips_backfill(y, rate, threshold)
        dphi = K.highpass(rep, rate) if rate else np.full(len(rep), np.nan)
        return {"dphi": dphi[owner], "cycleslip": slip.astype(np.int32)[owner],
                "snr_linear": np.power(10.0, pdf["snr1"].to_numpy(dtype=float) / 10.0)}
    return run


def detrend_legacy(rows: DataFrame, method: str = "binned", threshold: float = 10.0, fs: float | None = None,
                   dedupe_epochs: bool = True) -> DataFrame:
    """Legacy detrended phase per complete row: ``dphi``, ``cycleslip`` (0/1), ``snr_linear``.

    ``rows`` are complete labelled rows with ``fs`` (the detected rate, used
    unless ``fs`` is given). Recordings without a full minute have no detected
    rate; their series take it from the spacing of their stamps. With ``dedupe_epochs`` records that share a stamp
    are computed once (smallest seq) and every duplicate gets that result.
    """
    if method not in METHODS:
        raise ValueError(f"unknown repair method {method!r}; expected one of {METHODS}")
    keep = ["recording", "cons", "svid", "seq", "prn", "datetime", "minbin", "elev", "azim", "snr1"]
    out = apply_series(rows, SERIES_KEYS, _legacy_kernel(method, threshold, dedupe_epochs, fs),
                       LEGACY_OUT, keep=[c for c in keep if c != "datetime"] + ["_t"],
                       inputs=["cph1", "snr1", "datetime"])
    return out.withColumn("datetime", F.timestamp_micros("_t")).drop("_t")


def reference_phase(legacy: DataFrame, reference: DataFrame | None = None) -> DataFrame:
    """Add ``ref_dphi``: the reference satellite's ``dphi`` at the same epoch, or, for recordings
    without a reference satellite, the epoch median over non-SBAS satellites."""
    rows = cluster_minutes(legacy)
    if reference is not None:
        rows = rows.join(reference.select("recording", F.col("prn").alias("ref_prn")), "recording", "left")
    else:
        rows = rows.withColumn("ref_prn", F.lit(None).cast("string"))
    epoch = Window.partitionBy(*epoch_keys(rows))
    from_ref = F.min_by(F.when(F.col("prn") == F.col("ref_prn"), F.col("dphi")),
                        F.when(F.col("prn") == F.col("ref_prn"), F.col("seq"))).over(epoch)
    median = array_median(F.collect_list(F.when(~F.col("prn").startswith("S"), F.col("dphi"))).over(epoch))
    return rows.withColumn("ref_dphi", F.when(F.col("ref_prn").isNotNull(), from_ref).otherwise(median))


def minute_summary(legacy: DataFrame, reference: DataFrame | None = None) -> DataFrame:
    """Per (recording, prn, minute) including empty minutes within each satellite's span.

    ``sigma``/``count``: sample std and count of dphi minus the reference;
    ``cycleslips``: slips summed; ``s4``: sample std over mean of intensity;
    ``tau``: decorrelation time as lag × (20 if n > 700 else 10); median
    elevation and azimuth.
    """
    rows = reference_phase(legacy, reference).withColumn("_true", F.col("dphi") - F.col("ref_dphi"))
    keys = ["recording", "prn", "minbin"]
    clustered_keys = ["recording", "cons", "svid", "prn", "minbin"]
    agg = rows.groupBy(*keys).agg(
        F.first("ref_prn", ignorenulls=True).alias("ref_prn"),
        F.stddev_samp("_true").alias("sigma"),
        F.count("_true").alias("count"),
        F.sum("cycleslip").cast("long").alias("cycleslips"),
        (F.stddev_samp("snr_linear") / F.avg("snr_linear")).alias("s4"),
        F.median("elev").alias("elev"),
        F.median("azim").alias("azim"),
    )
    tau = apply_series(legacy, clustered_keys, decorrelation_kernel,
                       [("n", T.LongType()), ("lag", T.IntegerType()), ("tau_s", T.DoubleType()),
                        ("tau_legacy", T.DoubleType())], keep=[], inputs=["snr1"], explode=True)
    span = legacy.groupBy("recording", "prn").agg(F.min("minbin").alias("_a"), F.max("minbin").alias("_b"))
    spine = span.select("recording", "prn", F.explode(
        F.sequence("_a", "_b", F.expr("INTERVAL 1 MINUTE"))).alias("minbin"))
    out = (spine.join(agg, keys, "left").join(tau.select(*keys, F.col("tau_legacy").alias("tau")), keys, "left"))
    return out.select(*keys, "ref_prn", "sigma", F.coalesce("count", F.lit(0)).alias("count"),
                      F.coalesce("cycleslips", F.lit(0)).alias("cycleslips"), "s4", "tau", "elev", "azim")
