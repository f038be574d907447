"""Carrier-phase detrending of series too long for one Python worker.

The same results as ``phase.detrend_series``, with a series cut into blocks of
consecutive rows that different tasks work on:

* gaps, slip filling and running sums are window functions, which spill;
* the rolling median of a block also gets the rows next to it;
* the recursive filter runs twice. The first run starts every block from rest
  and keeps only its last state. Filters are linear, so those states give the
  true one at the start of each block, from which the second run continues.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import kernels as K
from .phase import _num
from .prepare import SERIES_KEYS
from .series import SERIES, dedupe_records, edge_gap_mask, interpolate_by_position, with_position

BLOCK_ROWS = 500_000


def detrend_in_blocks(rows: DataFrame, bands: Sequence[int] = (1, 2), keep: Sequence[str] = (),
                      block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Detrended phase, slip and edge flags of each band, for series of any length.

    ``rows`` come from ``phase.with_series_parameters``; ``keep`` names columns
    passed through. ``block_rows`` must exceed five seconds of samples.
    """
    names = list(dict.fromkeys(["recording", "prn", "seq", "datetime", *keep]))
    need = [*dict.fromkeys([*SERIES_KEYS, *names, "fs", *(f"{c}{b}" for b in bands for c in ("cph", "threshold_"))])]
    df = edge_gap_mask(dedupe_records(rows.select(*need)), bands)
    df = interpolate_by_position(df, [f"cph{b}" for b in bands])
    df = with_position(df).withColumnsRenamed({"_pos": "_at", "_last": "_end"})
    df = df.withColumns({f"_y{b}": 2 * math.pi * F.col(f"cph{b}_filled") for b in bands}
                        | {"_block": F.floor(F.col("_at") / block_rows)}).drop(*(f"cph{b}_filled" for b in bands))
    df = _repaired(_flagged(df, bands, block_rows), bands)
    df = _filtered(df, bands)
    out = {}
    for b in bands:
        known = F.col(f"cph{b}").isNotNull() & F.col("fs").isNotNull()
        any_known = F.max(known).over(Window.partitionBy(*SERIES))
        out |= {f"detrended_cph{b}": F.when(known, F.col(f"_f{b}")), f"cycleslips_cph{b}": known & F.col(f"_slip{b}"),
                f"edgegap_mask_cph{b}": any_known & F.col(f"mask_{b}")}
    return df.select(*names, *(c.alias(name) for name, c in out.items()))


def _flagged(df: DataFrame, bands: Sequence[int], block_rows: int) -> DataFrame:
    """Add ``_slip<i>``: whether a step lies far from the median step around it."""
    beside = F.coalesce((F.col("fs") * 5).cast("long"), F.lit(0)) + 1
    blocks = F.sequence(F.floor(F.greatest(F.col("_at") - beside, F.lit(0)) / block_rows),
                        F.floor(F.least(F.col("_at") + beside, F.col("_end")) / block_rows))
    schema = T.StructType([*df.schema.fields, *(T.StructField(f"_slip{b}", T.BooleanType()) for b in bands)])

    def flag(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_at")
        own, fs = pdf["_at"] // block_rows == pdf["_for"], _num(pdf["fs"].iloc[0])
        for b in bands:
            y = pdf[f"_y{b}"].to_numpy(dtype=float)
            slips = np.zeros(len(y), bool)
            if fs is not None and not np.isnan(y).all():
                slips = K.slip_flags(y, fs, _num(pdf[f"threshold_{b}"].iloc[0]))[1]
            pdf[f"_slip{b}"] = slips
        return pdf.loc[own, schema.names]

    return df.withColumn("_for", F.explode(blocks)).groupBy(*SERIES_KEYS, "_for").applyInPandas(flag, schema)


def _repaired(df: DataFrame, bands: Sequence[int]) -> DataFrame:
    """Replace ``_y<i>`` by the phase without its slips, unless more than a fifth of its steps are."""
    series = Window.partitionBy(*SERIES)
    ordered = series.orderBy("_at")
    steps = {}
    for b in bands:
        step = F.when(~F.col(f"_slip{b}"), F.col(f"_y{b}") - F.lag(f"_y{b}").over(ordered))
        steps[f"_d{b}"] = step
    df = df.withColumns(steps)
    df = df.withColumns({f"_d{b}": F.when(F.col("_at") == 0, F.lead(f"_d{b}").over(ordered)).otherwise(F.col(f"_d{b}"))
                         for b in bands})
    df = interpolate_by_position(df, [f"_d{b}" for b in bands], order=("_at",))
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = {}
    for b in bands:
        hopeless = (F.avg(F.col(f"_slip{b}").cast("int")).over(series) > 0.2) & (F.col("_end") >= 10)
        whole = F.first(f"_y{b}").over(running) + F.sum(f"_d{b}_filled").over(running)
        out[f"_y{b}"] = F.when(hopeless, F.col(f"_y{b}")).otherwise(whole)
    return df.withColumns(out).drop(*(f"_d{b}{end}" for b in bands for end in ("", "_filled")))


def _filtered(df: DataFrame, bands: Sequence[int]) -> DataFrame:
    """Add ``_f<i>``: the phase through the high-pass filter."""
    keys = [df.schema[c] for c in SERIES_KEYS]
    states = T.StructType([*keys, T.StructField("_block", T.LongType()), T.StructField("_state", T.ArrayType(T.DoubleType()))])
    ends = T.StructType([*states.fields, T.StructField("_n", T.LongType()), T.StructField("fs", T.DoubleType())])
    filtered = T.StructType([*df.schema.fields, *(T.StructField(f"_f{b}", T.DoubleType()) for b in bands)])
    rest = np.zeros((len(bands), K.FILTER_STATE))

    def last_state(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, fs = pdf.sort_values("_at"), _num(pdf["fs"].iloc[0])
        found = rest if fs is None else np.stack([
            K.highpass_from(pdf[f"_y{b}"].to_numpy(dtype=float), fs, state)[1] for b, state in zip(bands, rest)])
        return pd.DataFrame([[*key, found.ravel(), len(pdf), fs]], columns=ends.names)

    def first_states(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, state, starts = pdf.sort_values("_block"), rest, []
        for found, n, fs in zip(pdf["_state"], pdf["_n"], pdf["fs"]):
            starts.append(state.ravel())
            if _num(fs) is not None:
                state = np.reshape(found, rest.shape) + K.state_after(state.T, n, fs).T
        return pdf.assign(_state=starts)[states.names]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, fs = pdf.sort_values("_at"), _num(pdf["fs"].iloc[0])
        start = np.reshape(pdf["_state"].iloc[0], rest.shape)
        for b, state in zip(bands, start):
            x = pdf[f"_y{b}"].to_numpy(dtype=float)
            pdf[f"_f{b}"] = np.nan if fs is None else K.highpass_from(x, fs, state)[0]
        return pdf[filtered.names]

    block = [*SERIES_KEYS, "_block"]
    narrow = df.select(*block, "_at", "fs", *(f"_y{b}" for b in bands))
    starts = narrow.groupBy(*block).applyInPandas(last_state, ends).groupBy(*SERIES_KEYS).applyInPandas(first_states, states)
    return df.join(starts, block).groupBy(*block).applyInPandas(run, filtered)
