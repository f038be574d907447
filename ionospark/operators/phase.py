"""Carrier-phase detrending per satellite series.

A satellite series is the rows of one ``(recording, prn)`` ordered by
``(datetime, seq)``. Slip repair needs a rolling median and the high-pass is a
recursive filter, neither of which has a window-function form, so the series
are shuffled once by the raw series key ``(recording, cons, svid)`` (the same
groups) and each group runs the NumPy kernels
in ``kernels`` through ``applyInPandas`` (Arrow batches, no per-row Python).

One group is one satellite of one receiver log: at most a day of samples
(about 4.3 million rows at 50 Hz), so it always fits one task. Recordings are
part of the key, so a satellite seen by every receiver (the geostationary SBAS)
is split across as many groups as there are recordings.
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
from .prepare import SERIES_KEYS, clustered
from .rate import series_parameters



def _num(v):
    if v is None:
        return None
    try:
        f = float(v)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(f) else f


def with_series_parameters(obs: DataFrame, bands: Sequence[int] = (1, 2),
                           prepare: Callable[[DataFrame], DataFrame] | None = None,
                           small_tasks: bool = False) -> DataFrame:
    """Normalized, series-clustered rows with their recording's ``fs`` and ``threshold_<i>``.

    ``obs`` are level 0 rows. The big side is exchanged once by the series
    key (see ``prepare.clustered``, also for ``small_tasks``); ``prepare`` may add columns after
    normalization. The parameters come from a narrow side chain and are keyed
    by the series key, so the join keeps the clustering and only the small
    parameter table moves.
    """
    rows = clustered(obs, bands, small_tasks)
    if prepare is not None:
        rows = prepare(rows)
    return rows.join(series_parameters(obs, bands), list(SERIES_KEYS), "left")


def detrend_kernel(bands: Sequence[int], tec: Sequence[str], keep: Sequence[str]):
    """Build the per-series function for ``applyInPandas``."""
    bands = list(bands)
    keep = list(keep)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop_duplicates("seq").sort_values(["t_us", "seq"], kind="mergesort")
        n = len(pdf)
        fs = _num(pdf["fs"].iloc[0]) if n else None
        seconds = pdf["t_us"].to_numpy(dtype=np.int64) / 1e6
        out = {c: pdf[c].to_numpy() for c in keep}
        for b in bands:
            phase = pdf[f"cph{b}"].to_numpy(dtype=float)
            finite = ~np.isnan(phase)
            det = np.full(n, np.nan)
            slip = np.zeros(n, dtype=bool)
            mask = np.zeros(n, dtype=bool)
            if fs is not None and finite.any():
                thr = _num(pdf[f"threshold_{b}"].iloc[0])
                y = 2 * np.pi * K.interp_by_position(phase)
                repaired, slip = K.repair_slips(y, fs, thr)
                det = K.highpass(repaired, fs)
                mask = K.edge_gap_mask(seconds, phase, fs, gap_seconds=2.0, pad_seconds=180.0)
                det[~finite] = np.nan
                slip = slip.copy()
                slip[~finite] = False
            out[f"detrended_cph{b}"] = det
            out[f"cycleslips_cph{b}"] = slip
            out[f"edgegap_mask_cph{b}"] = mask
        for pair in tec:
            x = pdf[f"carrier_tec{pair}"].to_numpy(dtype=float) / 1e16
            rep = np.full(n, np.nan)
            ok = ~np.isnan(x)
            if fs is not None and ok.any():
                r, _ = K.repair_slips(x[ok], fs, 1.0)
                rep[ok] = r
            out[f"tec_cph{pair}"] = rep
        return pd.DataFrame(out)

    return run


def detrend_schema(df: DataFrame, bands: Sequence[int], tec: Sequence[str], keep: Sequence[str]) -> T.StructType:
    fields = [df.schema[c] for c in keep]
    for b in bands:
        fields += [T.StructField(f"detrended_cph{b}", T.DoubleType()),
                   T.StructField(f"cycleslips_cph{b}", T.BooleanType()),
                   T.StructField(f"edgegap_mask_cph{b}", T.BooleanType())]
    fields += [T.StructField(f"tec_cph{pair}", T.DoubleType()) for pair in tec]
    return T.StructType(fields)


def detrend_series(rows: DataFrame, bands: Sequence[int] = (1, 2), keep: Sequence[str] | None = None,
                   tec: Sequence[str] = ()) -> DataFrame:
    """Detrend every satellite series: fill gaps, repair slips, high-pass, flag slips and edges.

    ``rows`` carry the series key, ``seq``, ``datetime``, ``cph<i>``, ``fs`` and
    ``threshold_<i>`` (see ``with_series_parameters``); ``keep`` names extra
    columns passed through unchanged. For each pair of bands in ``tec`` (such as
    "12") the kernel also repairs ``carrier_tec<pair>`` into ``tec_cph<pair>``
    (TEC units, threshold 1).
    """
    extra = [c for c in (keep or []) if c not in ("datetime", "t_us")]
    keep = list(dict.fromkeys(["recording", "prn", "seq", "t_us"] + extra))
    need = set(keep) | set(SERIES_KEYS) | {"fs"} | {f"cph{b}" for b in bands} | {f"threshold_{b}" for b in bands}
    need |= {f"carrier_tec{pair}" for pair in tec}
    inp = rows.withColumn("t_us", F.unix_micros("datetime"))
    inp = inp.select(*[c for c in inp.columns if c in need])
    schema = detrend_schema(inp, bands, tec, keep)
    out = inp.groupBy(*SERIES_KEYS).applyInPandas(detrend_kernel(bands, tec, keep), schema)
    return out.withColumn("datetime", F.timestamp_micros("t_us")).drop("t_us")


def detrend_phase(obs: DataFrame, bands: Sequence[int] = (1, 2), keep: Sequence[str] = ()) -> DataFrame:
    """Detrended phase, slip and edge flags for each band of every level 0 row with a satellite label."""
    return detrend_series(with_series_parameters(obs, bands), bands, keep=keep)
