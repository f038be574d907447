"""Per-recording parameters: sampling rate and cycle-slip thresholds.

Both are aggregates over a whole recording. They are computed in one linear
chain over a narrow projection (recording, prn, minute, seq, frequencies):

1. one exchange clusters rows by satellite-minute, where copies of a record
   (same ``seq``) meet and are dropped, and rows are counted per minute;
2. per (recording, band frequencies) the largest and total minute counts;
3. per recording a bounded frequency histogram (a handful of distinct carrier
   frequencies) from which the exact median is read.

Nothing in the chain branches, so Catalyst computes it once, and only the
first step moves one narrow row per record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.gnss import L1_MHZ, constellation_name, default_signal, signal_mhz
from ..functions.timefn import minute_bin
from .prepare import known_satellites, spread

# Nominal rows per satellite-minute and the rate they indicate.
NOMINAL_RATES = ((600, 10), (1200, 20), (2400, 40), (3000, 50))
RATE_TOLERANCE = 10


def rate_from_count(max_count: Column) -> Column:
    expr = None
    for rows, hz in NOMINAL_RATES:
        cond = F.abs(max_count - F.lit(rows)) < RATE_TOLERANCE
        expr = F.when(cond, F.lit(hz)) if expr is None else expr.when(cond, F.lit(hz))
    return expr.cast("int")


def weighted_median(hist: Column) -> Column:
    """Exact median of an array of struct(v, w) (value and its multiplicity).

    Null values are ignored; an even total averages the two middle values.
    """
    h = F.array_sort(F.filter(hist, lambda e: e["v"].isNotNull()))
    total = F.aggregate(h, F.lit(0).cast("long"), lambda acc, e: acc + e["w"])
    lo_k = F.floor((total + 1) / 2)
    hi_k = F.floor(total / 2) + 1
    init = F.struct(F.lit(0).cast("long").alias("cum"),
                    F.lit(None).cast("double").alias("lo"),
                    F.lit(None).cast("double").alias("hi"))

    def step(acc, e):
        cum = acc["cum"] + e["w"]
        return F.struct(
            cum.alias("cum"),
            F.coalesce(acc["lo"], F.when(cum >= lo_k, e["v"])).alias("lo"),
            F.coalesce(acc["hi"], F.when(cum >= hi_k, e["v"])).alias("hi"),
        )

    res = F.aggregate(h, init, step)
    return F.when(total > 0, (res["lo"] + res["hi"]) / F.lit(2.0))


def recording_parameters(obs: DataFrame, bands: Sequence[int] = (1, 2)) -> DataFrame:
    """One row per recording: ``max_count``, ``fs``, ``threshold_<i>`` and ``sats``.

    ``obs`` are level 0 (or normalized) rows, copies allowed; only
    ``recording``, ``cons``, ``svid``, ``seq`` and ``datetime`` are read, and the
    exchange moves just those. ``max_count`` is the largest number of distinct
    records of one satellite in one minute; ``fs`` the rate it indicates;
    ``threshold_<i>`` the median band frequency over all records divided by the
    L1 frequency (radians); ``sats`` the (cons, svid) pairs present. Labels and
    frequencies are derived after aggregation, on one row per satellite-minute.
    """
    keys = ["recording", "cons", "svid", "minbin"]
    narrow = known_satellites(obs).select("recording", "cons", "svid", "seq", minute_bin("datetime").alias("minbin"))
    per_minute = (
        spread(narrow, *keys)
        .groupBy(*keys, "seq").agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    )
    system = constellation_name("cons")
    freqs = [f"freq_{b}" for b in bands]
    per_minute = per_minute.withColumns({f"freq_{b}": signal_mhz(default_signal(system, b)).cast("double")
                                         for b in bands})
    per_freq = per_minute.groupBy("recording", *freqs).agg(
        F.max("n").alias("mx"),
        F.sum("n").alias("cnt"),
        F.collect_set(F.struct("cons", "svid")).alias("sats"),
    )
    per_rec = per_freq.groupBy("recording").agg(
        F.max("mx").alias("max_count"),
        F.array_distinct(F.flatten(F.collect_list("sats"))).alias("sats"),
        *[F.collect_list(F.struct(F.col(f).alias("v"), F.col("cnt").alias("w"))).alias(f"_h{b}")
          for f, b in zip(freqs, bands)],
    )
    return per_rec.select(
        "recording", "max_count",
        rate_from_count(F.col("max_count")).alias("fs"),
        *[(weighted_median(F.col(f"_h{b}")) / F.lit(L1_MHZ)).alias(f"threshold_{b}") for b in bands],
        "sats",
    )


def sampling_rate(norm: DataFrame) -> DataFrame:
    """(recording, max_count, fs) for every recording with labelled satellites."""
    return (recording_parameters(norm, bands=())
            .select("recording", "max_count", "fs"))


def slip_threshold(norm: DataFrame, bands: Sequence[int] = (1, 2)) -> DataFrame:
    """(recording, threshold_<i>): median band frequency / L1 frequency, in radians."""
    return recording_parameters(norm, bands).select("recording", *[f"threshold_{b}" for b in bands])


def series_parameters(obs: DataFrame, bands: Sequence[int] = (1, 2)) -> DataFrame:
    """(recording, cons, svid, fs, threshold_<i>): the recording's parameters for each satellite series."""
    params = recording_parameters(obs, bands)
    return params.select("recording", F.explode("sats").alias("_s"), "fs",
                         *[f"threshold_{b}" for b in bands]).select(
        "recording", "_s.cons", "_s.svid", "fs", *[f"threshold_{b}" for b in bands])
