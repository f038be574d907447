"""Level 0 observations to full-rate, one-second (level 2) and one-minute
(level 3) scintillation products.

Physical shape of the chain, whatever the number of recordings:

1. scan with pruned columns, normalize (projection, fused into the scan);
2. per-recording rate and slip thresholds from a narrow side chain
   (``rate.recording_parameters``), joined back by series key;
3. **exchange by (recording, cons, svid)** (the satellite series) of raw
   columns, normalization after it, then the detrend kernel per series;
4. **exchange by (recording, minbin)**: a minute of one receiver holds every
   epoch of that minute and every satellite-minute, so the epoch clock median
   (a window), the minute indices (level 3, aggregated locally) and the
   per-second products (level 2) all follow without another exchange.

Recordings never mix: ``recording`` leads every key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import tec as tecf
from ..functions.gnss import constellation_name, default_signal
from ..functions.stats import first_in_bin
from ..functions.timefn import second_bin
from ..operators.clock import cluster_minutes, receiver_clock, remove_clock
from ..operators.indices import MINUTE_KEYS, index_exprs, minute_indices
from ..operators.long_series import detrend_in_blocks
from ..operators.phase import detrend_series, with_series_parameters

LEVELS = ("lvl2", "lvl3")

# Columns carried through the detrend kernel for the products downstream.
CARRIED = ("datetime", "minbin", "cons", "cons_name", "svid", "leap", "elev", "azim",
           "snr1", "snr2", "snr3", "cph1", "cph2", "cph3", "freq_1", "freq_2", "freq_3",
           "sig_1", "sig_2", "sig_3", "rng1", "rng2", "rng3", "lon", "lat", "hei",
           "code_tec12", "code_tec13", "fs")

# The subset the one-minute indices need: only these cross the Python boundary for level 3.
INDEX_INPUTS = ("datetime", "minbin", "elev", "azim", "snr1", "snr2", "snr3", "freq_1", "freq_2", "freq_3")


def check_level(level: str) -> str:
    """Reject an unknown product level before any work is planned."""
    if level not in LEVELS:
        raise ValueError(f"unknown product level {level!r}; expected one of {LEVELS}")
    return level


def tec_pairs(bands: Sequence[int]) -> tuple[str, ...]:
    """The pairs of bands that give an electron content: band 1 with each other one."""
    return tuple(f"1{b}" for b in sorted(bands) if b > 1 and 1 in bands)


def tec_inputs(norm: DataFrame, pairs: Sequence[str] = ("12",)) -> DataFrame:
    """Carrier and code TEC (electrons/m²) of each pair of bands on normalized rows."""
    out = {}
    for pair in pairs:
        a, b = pair
        freqs = f"freq_{a}", f"freq_{b}"
        out[f"carrier_tec{pair}"] = tecf.carrier_tec(f"cph{a}", f"cph{b}", *freqs)
        out[f"code_tec{pair}"] = tecf.code_tec(f"rng{a}", f"rng{b}", *freqs)
    return norm.withColumns(out)


def tec_series(obs: DataFrame, bands: Sequence[int] = (1, 2),
               carry: Sequence[str] = ("datetime", "minbin", "elev", "azim")) -> DataFrame:
    """Slip-repaired carrier TEC and code TEC (TEC units) of every labelled row, without the phase chain."""
    pairs = tec_pairs(bands)
    rows = with_series_parameters(obs, bands, prepare=lambda norm: tec_inputs(norm, pairs))
    codes = [f"code_tec{pair}" for pair in pairs]
    out = detrend_series(rows, (), keep=["cons", "svid", *carry, *codes], tec=pairs)
    return out.withColumns({f"tec_rng{pair}": F.col(f"code_tec{pair}") / F.lit(tecf.TECU) for pair in pairs}).drop(*codes)


def phase_products(obs: DataFrame, bands: Sequence[int] = (1, 2),
                   carry: Sequence[str] = CARRIED, block_rows: int | None = None) -> DataFrame:
    """Detected rate, detrended phases, slip and edge flags, clock and clock-free phases,
    per deduplicated normalized row with a satellite label.

    With ``block_rows`` a satellite's series is detrended in blocks of so many
    rows by several tasks, for recordings too long for one; the repaired carrier
    TEC is left out then.
    """
    pairs = tec_pairs(bands)
    rows = with_series_parameters(obs, bands, lambda norm: tec_inputs(norm, pairs), small_tasks=bool(block_rows))
    keep = [c for c in carry if c in rows.columns]
    if block_rows:
        det = detrend_in_blocks(rows, bands, keep, block_rows)
    else:
        det = detrend_series(rows, bands, keep=keep, tec=pairs)
    out = remove_clock(receiver_clock(cluster_minutes(det), bands), bands)
    for pair in pairs:
        a, b = pair
        if f"code_tec{pair}" in out.columns:
            out = out.withColumn(f"tec_rng{pair}", F.col(f"code_tec{pair}") / F.lit(tecf.TECU))
        out = out.withColumn(f"tec{pair}", tecf.detrended_tec(f"detrended_cph{a}", f"detrended_cph{b}", f"freq_{a}",
                                                              f"freq_{b}"))
    return out


def process_phases(obs: DataFrame, bands: Sequence[int] = (1, 2)) -> DataFrame:
    """The phase chain per observation (see ``phase_products``), the published columns only."""
    cols = ["recording", "seq", "prn", "minbin", "fs"]
    for b in bands:
        cols += [f"detrended_cph{b}"]
    for b in bands:
        cols += [f"cycleslips_cph{b}"]
    for b in bands:
        cols += [f"edgegap_mask_cph{b}"]
    cols += ["clock_term"] + [f"detrended_noclk_cph{b}" for b in bands]
    return phase_products(obs, bands, carry=("datetime", "minbin", "elev", "fs", *(f"freq_{b}" for b in bands))).select(*cols)


def full_rate_products(obs: DataFrame, bands: Sequence[int] = (1, 2),
                       carry: Sequence[str] = CARRIED, block_rows: int | None = None) -> DataFrame:
    """Every observation with its phase products, TEC and its satellite-minute indices.

    The minute indices are window aggregates over (recording, prn, minbin), so
    they are attached without a join.
    """
    rows = phase_products(obs, bands, carry, block_rows)
    minute = Window.partitionBy(*MINUTE_KEYS)
    return rows.withColumns(index_exprs(bands, wrap=lambda agg: agg.over(minute)))


def level3(obs: DataFrame, bands: Sequence[int] = (1, 2), all_columns: bool = False,
           block_rows: int | None = None) -> DataFrame:
    """One row per (recording, prn, minbin): indices per band, first non-null elev, azim and TEC fluctuation.

    With ``all_columns`` the first non-null value of every other full-rate
    column is carried too, as in the stored level 3 table.
    """
    rows = phase_products(obs, bands, CARRIED if all_columns else INDEX_INPUTS, block_rows)
    firsts = ["elev", "azim", *(f"tec{pair}" for pair in tec_pairs(bands))]
    if not all_columns:
        return minute_indices(rows, bands, phase=True, firsts=firsts)
    skip = set(MINUTE_KEYS) | set(firsts) | {"cons", "svid"}
    firsts += [c for c in rows.columns if c not in skip and not c.startswith("sig_") and c != "cons_name"]
    out = minute_indices(rows, bands, phase=True, firsts=firsts, keys=(*MINUTE_KEYS, "cons", "svid"))
    return with_names(out, bands)


def with_names(df: DataFrame, bands: Sequence[int]) -> DataFrame:
    """System and signal names from the constellation code, added after aggregation.

    They are constant per satellite, so deriving them from the group key keeps
    text columns out of the aggregation (which then stays a hash aggregation).
    """
    named = df.withColumn("cons_name", constellation_name("cons"))
    return named.withColumns({f"sig_{b}": default_signal("cons_name", b) for b in bands})


def level2(obs: DataFrame, bands: Sequence[int] = (1, 2), all_columns: bool = True,
           block_rows: int | None = None) -> DataFrame:
    """One row per (recording, prn, secbin): first non-null full-rate values and the minute indices.

    Built on ``full_rate_products``: its minute window leaves the rows clustered
    by (recording, prn, minbin), which already satisfies the per-second
    grouping (minbin is part of the key), so no further exchange is needed.
    """
    rows = full_rate_products(obs, bands, CARRIED if all_columns else INDEX_INPUTS, block_rows)
    rows = rows.withColumn("secbin", second_bin("datetime"))
    keys = ["recording", "prn", "minbin", "secbin"] + (["cons", "svid"] if all_columns else [])
    values = [c for c in rows.columns
              if c not in set(keys) | {"seq", "cons_name"} and not c.startswith("sig_")]
    out = rows.groupBy(*keys).agg(*[first_in_bin(c, "datetime", "secbin").alias(c) for c in values])
    return with_names(out, bands) if all_columns else out


def write_level(df: DataFrame, path: str, compression: str = "zstd") -> None:
    """Write a product table partitioned by recording, replacing only the recordings in ``df``.

    Rows are gathered by recording first, so a recording has few files; Spark splits the large ones.
    """
    (df.hint("rebalance", "recording").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("compression", compression)
     .partitionBy("recording")
     .parquet(path))


def process(obs: DataFrame, level: str = "lvl3", output: str | None = None,
            bands: Sequence[int] = (1, 2), block_rows: int | None = None) -> DataFrame:
    """Observations to a stored product level ('lvl2' or 'lvl3').

    The level is validated before any plan is built. With ``output`` the table
    is written partitioned by recording (only the processed recordings are
    replaced) and the stored table is returned. ``block_rows`` splits the series
    of very long recordings over tasks (see ``phase_products``).
    """
    check_level(level)
    full = output is not None
    product = (level3 if level == "lvl3" else level2)(obs, bands, full, block_rows)
    if output is None:
        return product
    write_level(product, output)
    spark = obs.sparkSession
    return spark.read.parquet(output)
