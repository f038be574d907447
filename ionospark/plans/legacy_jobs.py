"""Jobs of the legacy processing chain: binned slip repair, legacy detrending,
the legacy level 1 product from raw logs, and the legacy minute summary."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import kernels as K
from ..operators import legacy as L
from ..operators.phase import with_series_parameters
from ..operators.prepare import SERIES_KEYS
from ..operators.series_kernels import apply_series
from ..operators import stations as ST
from ..tables import load
from . import ingest as I
from .reference_jobs import ismr, positions, stations


def _complete_with_rate(obs: DataFrame) -> DataFrame:
    return L.complete_rows(with_series_parameters(obs))


def repair_slips_binned(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """Binned slip repair of each satellite's complete band 1 phase (radians), one row per record."""
    rows = _complete_with_rate(load(spark, folder, "observations"))

    def run(pdf, fs):
        t = pdf["_t"].to_numpy()
        first = t != np.roll(t, 1)
        first[0] = True
        owner = first.cumsum() - 1
        rep, slip = K.repair_slips_binned(t[first], 2 * 3.141592653589793 * pdf["cph1"].to_numpy(dtype=float)[first],
                                          threshold)
        return {"repaired": rep[owner], "slip": slip[owner]}

    out = apply_series(rows, SERIES_KEYS, run, [("repaired", T.DoubleType()), ("slip", T.BooleanType())],
                       inputs=["cph1"])
    return out.select("recording", "seq", "repaired", "slip")


def detrend_phase_legacy(spark: SparkSession, folder: str, method: str = "binned", threshold: float = 10.0,
                         fs: float | None = None) -> DataFrame:
    """Legacy detrended band 1 phase per complete record, with slip flag and linear SNR."""
    rows = _complete_with_rate(load(spark, folder, "observations"))
    out = L.detrend_legacy(rows, method, threshold, fs)
    return out.select("recording", "seq", "prn", "datetime", "dphi", "cycleslip", "snr_linear", "elev", "azim")


def level1(listing: DataFrame, threshold: float = 1.0, fs: float | None = None) -> DataFrame:
    """Legacy full-rate product of raw logs: time, PRN, detrended L1 phase, slip, linear SNR, angles."""
    rows = _complete_with_rate(I.decode_level0(listing))
    out = L.detrend_legacy(rows, "binned", threshold, fs)
    return out.select("recording", "seq", F.col("datetime").alias("Datetime"), F.col("prn").alias("PRN"),
                      F.col("dphi").alias("Sig_Phi_L1"), F.col("cycleslip").alias("cycleslips"),
                      F.col("snr_linear").alias("SNR"), F.col("azim").alias("az"), F.col("elev").alias("el"))


def process_level1(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy full-rate product of the raw archive."""
    return level1(load(spark, folder, "raw_logs"))


def minute_summary(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """Legacy minute summary with each recording's quiet ISMR satellite as the phase reference."""
    from ..operators import validation as V
    obs = load(spark, folder, "observations")
    legacy = L.detrend_legacy(_complete_with_rate(obs), "binned", threshold)
    spans = obs.groupBy("recording").agg(F.min("datetime").alias("first"), F.max("datetime").alias("last"))
    att = ST.attach_station(positions(spark, folder), stations(spark, folder)).select(
        "recording", F.col("code").alias("station"))
    quiet = V.quiet_satellite(spans.join(att, "recording"), ismr(spark, folder)).select("recording", "prn")
    return L.minute_summary(legacy, quiet)
