"""Per-series and per-minute kernel operators (``applyInPandas``).

``apply_series`` groups rows by a key, orders each group by
``(datetime, seq)``, drops record copies and hands NumPy arrays to a kernel
that returns new columns. Groups are satellite series of one recording, or
satellite-minutes, so each is bounded by one receiver log.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import kernels as K

Kernel = Callable[[pd.DataFrame, "float | None"], dict]


def _fs(pdf: pd.DataFrame):
    if "fs" not in pdf.columns or not len(pdf):
        return None
    v = pdf["fs"].iloc[0]
    if v is None or (isinstance(v, float) and math.isnan(v)) or pd.isna(v):
        return None
    return float(v)


def apply_series(rows: DataFrame, keys: Sequence[str], kernel: Kernel, out: Sequence[tuple[str, T.DataType]],
                 keep: Sequence[str] = ("recording", "seq"), inputs: Sequence[str] = (),
                 explode: bool = False) -> DataFrame:
    """Run ``kernel(sorted_group, fs)`` per group of ``keys``.

    The kernel returns a dict of equally long arrays for ``out``; with
    ``explode`` it may return any number of rows and must also return the
    ``keep`` columns it wants (the group keys are always added).
    """
    keys, keep = list(keys), list(keep)
    cols = list(dict.fromkeys(keys + keep + list(inputs) + ["seq"] + (["fs"] if "fs" in rows.columns else [])))
    sel = list(dict.fromkeys([c for c in cols if c not in ("datetime", "_t")] + ["_t"]))
    inp = rows.withColumn("_t", F.unix_micros("datetime")).select(*sel)
    fields = [inp.schema[c] for c in keep if c not in keys or not explode]
    if explode:
        fields = [inp.schema[c] for c in keys] + [inp.schema[c] for c in keep if c not in keys]
    schema = T.StructType(fields + [T.StructField(n, t) for n, t in out])
    names = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop_duplicates("seq").sort_values(["_t", "seq"], kind="mergesort").reset_index(drop=True)
        res = kernel(pdf, _fs(pdf))
        if explode:
            n = len(next(iter(res.values()))) if res else 0
            frame = pdf[keys].iloc[np.zeros(n, dtype=np.int64)].reset_index(drop=True)
            for k, v in res.items():
                frame[k] = v
            return frame[names]
        frame = {c: pdf[c].to_numpy() for c in keep}
        frame.update(res)
        return pd.DataFrame(frame, columns=names)

    return inp.groupBy(*keys).applyInPandas(run, schema)


def phase_radians(pdf: pd.DataFrame, band: int = 1) -> np.ndarray:
    return 2 * np.pi * K.interp_by_position(pdf[f"cph{band}"].to_numpy(dtype=float))


def highpass_kernel(pdf, fs):
    x = phase_radians(pdf)
    if fs is None or np.isnan(x).all():
        return {"filtered": np.full(len(pdf), np.nan)}
    return {"filtered": K.highpass(x, fs)}


def repair_kernel(pdf, fs):
    y = phase_radians(pdf)
    thr = pdf["threshold_1"].iloc[0] if len(pdf) else None
    thr = None if thr is None or pd.isna(thr) else float(thr)
    rep, slip = K.repair_slips(y, fs, thr)
    return {"repaired": rep, "slip": slip}


def backfill_kernel(threshold: float):
    def run(pdf, fs):
        rep, slip = K.repair_slips_backfill(phase_radians(pdf), fs, threshold)
        return {"repaired": rep, "slip": slip}
    return run


def equalize_kernel(pdf, fs):
    return {"equalized": K.equalize_runs(pdf["cph1"].to_numpy(dtype=float))}


def intensity_of(pdf: pd.DataFrame, col: str) -> np.ndarray:
    return np.power(10.0, pdf[col].to_numpy(dtype=float) / 10.0)


def cross_correlation_kernel(pdf, fs):
    ok = pdf["snr1"].notna() & pdf["snr2"].notna()
    sub = pdf[ok]
    n = len(sub)
    if n == 0:
        return {"lag": np.zeros(0, dtype=np.int32), "value": np.zeros(0)}
    x, y = K.normalized(intensity_of(sub, "snr1")), K.normalized(intensity_of(sub, "snr2"))
    lags = np.arange(-(n - 1), n, dtype=np.int32)
    if x is None or y is None:
        return {"lag": lags, "value": np.full(len(lags), np.nan)}
    return {"lag": lags, "value": K.cross_correlation(x, y)}


def autocorrelation_kernel(pdf, fs):
    sub = pdf[pdf["snr1"].notna()]
    n = len(sub)
    if n == 0:
        return {"lag": np.zeros(0, dtype=np.int32), "value": np.zeros(0)}
    x = K.normalized(intensity_of(sub, "snr1"))
    lags = np.arange(-(n - 1), n, dtype=np.int32)
    if x is None:
        return {"lag": lags, "value": np.full(len(lags), np.nan)}
    return {"lag": lags, "value": K.cross_correlation(x, x)}


def decorrelation_kernel(pdf, fs, level: float = 1 / math.e, min_samples: int = 10):
    sub = pdf[pdf["snr1"].notna()]
    n = len(sub)
    lag = tau = legacy = None
    if n >= min_samples:
        x = K.normalized(intensity_of(sub, "snr1"))
        if x is not None:
            acf = K.cross_correlation(x, x)[n - 1:]
            lag = K.first_lag_below(acf, level)
        else:
            lag = n - 1
        tau = lag / fs if fs else None
        legacy = float(lag * (20 if n > 700 else 10))
    return {"n": np.array([n], dtype=np.int64), "lag": pd.array([lag], dtype="Int32"),
            "tau_s": np.array([np.nan if tau is None else tau]),
            "tau_legacy": np.array([np.nan if legacy is None else legacy])}
