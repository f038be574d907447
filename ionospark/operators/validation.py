"""Comparison of our products with the co-located commercial receiver (ISMR)
and with earlier processing runs.

Joins are equi-joins on (station, minute, satellite) or (recording, satellite,
minute); statistics are algebraic aggregates (sums, population variance), so
they are partially aggregated and never gather pairs in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRESETS = ("10hz", "20hz")


def quality_filter(l3: DataFrame, preset: str = "10hz", prn_contains: str = "") -> DataFrame:
    """Trustworthy satellite-minutes. 10hz: elev > 30, n_1 > 590, quality_1 = 0, n_cycleslip_1 < 10;
    20hz: elev > 20, n_1 > 1190, quality_1 = 0 and prn containing ``prn_contains``."""
    if preset == "10hz":
        cond = (F.col("elev") > 30) & (F.col("n_1") > 590) & (F.col("quality_1") == 0) & (F.col("n_cycleslip_1") < 10)
    elif preset == "20hz":
        cond = (F.col("elev") > 20) & (F.col("n_1") > 1190) & (F.col("quality_1") == 0) & F.col("prn").contains(prn_contains)
    else:
        raise ValueError(f"unknown preset {preset!r}; expected one of {PRESETS}")
    return l3.filter(F.coalesce(cond, F.lit(False)))


def join_reference(l3_with_station: DataFrame, ismr: DataFrame) -> DataFrame:
    """Level 3 rows (with ``station``) paired with ISMR minute values on (station, minbin, prn)."""
    right = ismr.filter(F.col("prn").isNotNull() & F.col("station").isNotNull()).select(
        "station", "minbin", "prn", F.col("phi60_1").alias("sigma_phi_1_ismr"), F.col("s4_1").alias("s4_1_ismr"))
    return l3_with_station.join(right, ["station", "minbin", "prn"], "inner")


def trim_comparison(pairs: DataFrame, min_elev: float = 30, min_samples: int = 590, margin_minutes: int = 5) -> DataFrame:
    """Valid, high, well-sampled pairs at least ``margin_minutes`` from both ends of each recording."""
    margin = F.expr(f"INTERVAL {int(margin_minutes)} MINUTES")
    x, y = F.col("sigma_phi_1"), F.col("sigma_phi_1_ismr")
    valid = (x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y) & (x >= 0) & (y >= 0)
             & (F.abs(x) != F.lit(float("inf"))) & (F.abs(y) != F.lit(float("inf"))))
    recording = Window.partitionBy("recording")  # a window, so that the pairs are computed once
    out = pairs.withColumns({"_first": F.min("minbin").over(recording), "_last": F.max("minbin").over(recording)})
    keep = (valid & (F.col("elev") >= min_elev) & (F.col("n_1") >= min_samples)
            & (F.col("minbin") >= F.col("_first") + margin) & (F.col("minbin") <= F.col("_last") - margin))
    return out.filter(F.coalesce(keep, F.lit(False))).drop("_first", "_last")


def agreement(pairs: DataFrame, x: str, y: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """n, max_value and r2 = 1 - Σ(y - x)² / (n × var_pop(y)) about the 1:1 line."""
    aggs = [F.count(F.lit(1)).alias("n"),
            F.greatest(F.max(x), F.max(y)).alias("max_value"),
            F.sum(F.pow(F.col(y) - F.col(x), 2)).alias("_sse"),
            F.var_pop(y).alias("_var")]
    g = pairs.groupBy(*keys).agg(*aggs)
    den = F.col("n") * F.col("_var")
    r2 = F.when((F.col("n") > 0) & (den != 0), F.lit(1.0) - F.col("_sse") / den)
    return g.select(*keys, "n", F.when(F.col("n") > 0, F.col("max_value")).alias("max_value"), r2.alias("r2"))


def quiet_satellite(spans: DataFrame, ismr: DataFrame, min_elev: float = 30, warn_above: float = 0.08) -> DataFrame:
    """Per recording: the ISMR satellite seen at every candidate epoch with the smallest peak phi60_1.

    ``spans`` are (recording, station, first, last). The time-range condition
    becomes an equi-join: each recording's span is expanded into the minutes it
    touches (bounded by the recording's length), joined on station and minute,
    and the exact span is applied to the few rows at its ends.
    """
    cand = (ismr.filter(F.col("prn").isNotNull() & (F.col("elevation") > min_elev))
            .select("station", "minbin", F.date_trunc("minute", "minbin").alias("_minute"), "prn", "phi60_1"))
    minutes = spans.select("recording", "station", "first", "last", F.explode(F.sequence(
        F.date_trunc("minute", F.col("first")), F.date_trunc("minute", F.col("last")),
        F.expr("INTERVAL 1 MINUTE"))).alias("_minute"))
    c = minutes.join(cand, ["station", "_minute"]).where(F.col("minbin").between(F.col("first"), F.col("last")))
    epochs = c.groupBy("recording").agg(F.count_distinct("minbin").alias("n_epochs"))
    per = c.groupBy("recording", "prn").agg(
        F.count_distinct(F.when(F.col("phi60_1").isNotNull(), F.col("minbin"))).alias("_seen"),
        F.max("phi60_1").alias("peak"))
    kept = per.join(epochs, "recording").filter(F.col("_seen") == F.col("n_epochs"))
    best = kept.groupBy("recording").agg(
        F.min_by(F.struct("prn", "peak", "n_epochs"), F.struct("peak", "prn")).alias("_b"))
    return best.select("recording", "_b.prn", "_b.peak", "_b.n_epochs",
                       (F.col("_b.peak") > warn_above).alias("warn"))


def compare_runs(new: DataFrame, old: DataFrame) -> DataFrame:
    """Full outer join of a level 3 run with legacy minutes on (recording, prn, minbin)."""
    n = new.select("recording", "prn", "minbin", F.col("sigma_phi_1").alias("new_sigma_phi"),
                   F.col("n_1").alias("new_n"), F.lit(True).alias("in_new"))
    o = old.select("recording", F.col("PRN").alias("prn"), F.col("Datetime").alias("minbin"),
                   F.col("Sig_Phi_L1").alias("old_sigma_phi"), F.col("count").alias("old_count"),
                   F.lit(True).alias("in_old"))
    j = n.join(o, ["recording", "prn", "minbin"], "full_outer")
    return j.select("recording", "prn", "minbin", "new_sigma_phi", "old_sigma_phi",
                    (F.col("new_sigma_phi") - F.col("old_sigma_phi")).alias("diff"), "new_n", "old_count",
                    F.coalesce("in_new", F.lit(False)).alias("in_new"),
                    F.coalesce("in_old", F.lit(False)).alias("in_old"))
