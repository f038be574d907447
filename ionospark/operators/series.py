"""Ordered-series operators expressed with built-in window functions.

A series is one satellite of one recording, ordered by ``(datetime, seq)``.
Everything here runs in the JVM: running windows partitioned by the series key
(one exchange, then a sort per group), with reversed orderings instead of
frames that end at ``unboundedFollowing`` (those re-scan the partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import bin_order_key, first_in_bin
from ..functions.timefn import second_bin, seconds_between

# A satellite series: the raw key (recording, cons, svid) plus its label. Rows
# clustered by the raw key (``prepare.clustered``) satisfy every window and
# grouping below without a further exchange.
SERIES = ("recording", "cons", "svid", "prn")
ORDER = ("datetime", "seq")


def series_window(keys: Sequence[str] = SERIES, order: Sequence[str] = ORDER, reverse: bool = False):
    cols = [F.col(c).desc() if reverse else F.col(c).asc() for c in order]
    return (Window.partitionBy(*keys).orderBy(*cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def with_position(df: DataFrame, keys: Sequence[str] = SERIES, order: Sequence[str] = ORDER) -> DataFrame:
    """Add ``_pos`` (from 0) and ``_last`` (position of the series' last row)."""
    series = Window.partitionBy(*keys)
    return (df.withColumn("_pos", F.row_number().over(series.orderBy(*order)) - 1)
            .withColumn("_last", (F.count(F.lit(1)).over(series) - 1).cast("int")))


def interpolate_by_position(df: DataFrame, columns: Sequence[str], suffix: str = "_filled",
                            keys: Sequence[str] = SERIES, order: Sequence[str] = ORDER) -> DataFrame:
    """Fill nulls linearly by row position between the neighbouring non-null values.

    Leading and trailing nulls take the nearest value; an all-null series stays null.
    """
    out = df.withColumn("_pos", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
    known = {c: F.when(F.col(c).isNotNull(), F.struct(F.col("_pos").alias("p"), F.col(c).alias("v"))) for c in columns}
    # all columns look back in one sort of the series and ahead in another
    for side, reverse in (("_prev", False), ("_next", True)):
        window = series_window(keys, order, reverse)
        out = out.withColumns({f"{side}_{c}": F.last(v, ignorenulls=True).over(window) for c, v in known.items()})
    filled = {}
    for c in columns:
        prev, nxt = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        between = prev["v"] + (nxt["v"] - prev["v"]) * (F.col("_pos") - prev["p"]) / (nxt["p"] - prev["p"])
        filled[f"{c}{suffix}"] = (F.when(F.col(c).isNotNull(), F.col(c))
                                  .when(prev.isNotNull() & nxt.isNotNull(), between)
                                  .otherwise(F.coalesce(prev["v"], nxt["v"]))).cast("double")
    return out.withColumns(filled).drop("_pos", *(f"{side}_{c}" for side in ("_prev", "_next") for c in columns))


def edge_gap_mask(df: DataFrame, bands: Sequence[int] = (1, 2), fs: str = "fs",
                  gap_seconds: float = 2.0, pad_seconds: float = 180.0) -> DataFrame:
    """``mask_<i>``: within round(fs × pad) rows of an end, a null phase or a gap above ``gap_seconds``.

    The breaks before a row are found for all bands, then those after it, so
    that a series is sorted once in each direction.
    """
    out = with_position(df)
    w = Window.partitionBy(*SERIES).orderBy(*ORDER)
    out = out.withColumn("_dt", seconds_between(F.col("datetime"), F.lag("datetime").over(w)))
    pos, pad = F.col("_pos"), F.round(F.col(fs) * F.lit(pad_seconds)).cast("long")
    edge = (pos == 0) | (pos == F.col("_last")) | F.coalesce(F.col("_dt") > gap_seconds, F.lit(False))
    out = out.withColumns({f"_break{b}": F.when(edge | F.col(f"cph{b}").isNull(), pos) for b in bands})
    out = out.withColumns({f"_prev{b}": F.max(f"_break{b}").over(series_window()) for b in bands})
    out = out.withColumns({f"_next{b}": F.min(f"_break{b}").over(series_window(reverse=True)) for b in bands})
    masks = {}
    for b in bands:
        near = ((pos - F.col(f"_prev{b}")) <= pad) | ((F.col(f"_next{b}") - pos) <= pad)
        masks[f"mask_{b}"] = F.when(F.col(fs).isNull(), F.lit(False)).otherwise(F.coalesce(near, F.lit(False)))
    helpers = [f"_{name}{b}" for name in ("break", "prev", "next") for b in bands]
    return out.withColumns(masks).drop("_pos", "_last", "_dt", *helpers)


def sample_interval(df: DataFrame) -> DataFrame:
    """``dt``: seconds since the satellite's previous sample (null for the first)."""
    w = Window.partitionBy(*SERIES).orderBy(*ORDER)
    return df.withColumn("dt", seconds_between(F.col("datetime"), F.lag("datetime").over(w)))


def dedupe_epochs(df: DataFrame) -> DataFrame:
    """Per (recording, prn, datetime): ``kept_seq`` (smallest seq), ``is_kept`` and ``n_same``."""
    w = Window.partitionBy(*SERIES, "datetime")
    return (df.withColumn("kept_seq", F.min("seq").over(w))
            .withColumn("n_same", F.count(F.lit(1)).over(w))
            .withColumn("is_kept", F.col("seq") == F.col("kept_seq")))


def order_series(df: DataFrame, limit: int = 100) -> DataFrame:
    """First ``limit`` rows of each recording in (prn, datetime, seq) order, with their ``rank``.

    ``row_number <= limit`` lets Spark insert a per-task group limit before the
    exchange, so only ``limit`` rows per recording and task are shuffled.
    """
    w = Window.partitionBy("recording").orderBy("prn", "datetime", "seq")
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)


def slice_observations(df: DataFrame, start=None, end=None, min_elev: float = 0.0,
                       prn_contains: str | None = "R", complete: bool = True) -> DataFrame:
    """Rows with datetime in [start, end), elev > min_elev, prn containing the text,
    and (with ``complete``) both phases present. Null prn or elev never pass."""
    cond = F.col("elev").isNotNull() & (F.col("elev") > min_elev) & F.col("prn").isNotNull()
    if start is not None:
        cond &= F.col("datetime") >= F.lit(start).cast("timestamp")
    if end is not None:
        cond &= F.col("datetime") < F.lit(end).cast("timestamp")
    if prn_contains:
        cond &= F.col("prn").contains(prn_contains)
    if complete:
        cond &= F.col("cph1").isNotNull() & F.col("cph2").isNotNull()
    return df.filter(cond)


def sample_satellites(df: DataFrame, start, end, seed: int = 0, k: int = 3) -> DataFrame:
    """All rows in [start, end) of up to ``k`` satellites per recording, chosen by a seeded hash.

    The same seed and input give the same choice; only the distinct
    (recording, prn) pairs are ranked, then a semi join keeps their rows.
    """
    rows = df.filter((F.col("datetime") >= F.lit(start).cast("timestamp"))
                     & (F.col("datetime") < F.lit(end).cast("timestamp")))
    pairs = rows.select(*SERIES).distinct()
    w = Window.partitionBy("recording").orderBy(F.xxhash64(F.lit(seed), "recording", "prn"), "prn")
    chosen = pairs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r")
    return rows.join(chosen, list(SERIES), "left_semi")


def dedupe_records(df: DataFrame) -> DataFrame:
    """Drop record copies; on series-clustered rows this needs no exchange (copies share the key)."""
    return df.dropDuplicates(["recording", "cons", "svid", "seq"])


def resample_first(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per group, each column's first non-null value in (datetime, seq) order.

    The last key is the time bin (``secbin`` or ``minbin``). Copies of a
    record carry the same values, so this needs no deduplication.
    """
    bin_col = keys[-1]
    return df.groupBy(*keys).agg(*[first_in_bin(c, "datetime", bin_col).alias(c) for c in columns])


def last_in_bins(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per group, each column's last non-null value in (datetime, seq) order."""
    bin_col = keys[-1]
    return df.groupBy(*keys).agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), bin_order_key("datetime", bin_col))).alias(c) for c in columns])


def resample_1s(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return resample_first(df.withColumn("secbin", second_bin("datetime")), [*SERIES, "secbin"], columns)


AGGREGATES = {
    "mean": F.avg, "median": F.median, "min": F.min, "max": F.max, "sum": F.sum,
    "count": F.count, "std": F.stddev_samp, "var": F.var_samp,
}


def resample_1min(df: DataFrame, columns: Sequence[str], method="first") -> DataFrame:
    """Per (recording, prn, minbin): ``first`` or ``last`` non-null values, or a numeric aggregate.

    ``method`` is a name in ``AGGREGATES`` or any ``Column -> Column``
    aggregate (a grouped-aggregate pandas UDF included); non-numeric columns
    take the first non-null value. Non-``first`` methods see each record once:
    copies are dropped after clustering by minute, which the aggregate reuses.
    """
    keys = [*SERIES, "minbin"]
    if method == "first":
        return resample_first(df, keys, columns)
    if method == "last":
        return last_in_bins(df, keys, columns)
    fn = AGGREGATES[method] if isinstance(method, str) else method
    numeric = {f.name for f in df.schema.fields
               if f.dataType.typeName() in ("short", "integer", "long", "float", "double", "decimal", "byte")}
    rows = dedupe_records(df)
    aggs: list[Column] = []
    for c in columns:
        aggs.append((fn(F.col(c)) if c in numeric else first_in_bin(c, "datetime", "minbin")).alias(c))
    return rows.groupBy(*keys).agg(*aggs)


def regrid(df: DataFrame, value: str = "cph1", step_ms: int = 50, chunk: int = 1200) -> DataFrame:
    """Resample each series onto t0 + k × step, linear in time between grid samples.

    Grid points that hold an original sample take its value (smallest seq);
    other samples are discarded; points after the last known one take its
    value. Each sample on the grid yields the points from its own up to the next
    such sample, in chunks so that no single row holds a day of stamps. That
    takes one sort of a series and no join.
    """
    step = step_ms * 1000
    series = Window.partitionBy(*SERIES)
    ordered = series.orderBy(*ORDER)
    rows = df.filter(F.col(value).isNotNull()).select(*SERIES, *ORDER, F.col(value).alias("_v"))
    rows = rows.withColumn("_same", F.lag("datetime").over(ordered).eqNullSafe(F.col("datetime")))
    t = F.unix_micros("datetime")
    rows = rows.withColumns({"_t0": F.min(t).over(series), "_t1": F.max(t).over(series)})
    known = rows.filter(~F.col("_same") & ((t - F.col("_t0")) % step == 0))
    known = known.withColumn("_k", ((t - F.col("_t0")) / step).cast("long"))
    known = known.withColumns({"_next_k": F.lead("_k").over(ordered), "_next_v": F.lead("_v").over(ordered)})
    last = F.coalesce(F.col("_next_k") - 1, F.floor((F.col("_t1") - F.col("_t0")) / step).cast("long"))
    known = known.select(*SERIES, "_t0", "_k", "_v", "_next_k", "_next_v", last.alias("_to"))
    chunks = known.withColumn("_from", F.explode(F.sequence("_k", "_to", F.lit(chunk).cast("long"))))
    grid = chunks.withColumn("_at", F.explode(F.sequence(
        F.col("_from"), F.least(F.col("_from") + (chunk - 1), F.col("_to")))))
    between = (F.col("_v") + (F.col("_next_v") - F.col("_v")) * (F.col("_at") - F.col("_k"))
               / (F.col("_next_k") - F.col("_k")))
    val = F.when((F.col("_at") == F.col("_k")) | F.col("_next_k").isNull(), F.col("_v")).otherwise(between)
    return grid.select(*SERIES, F.timestamp_micros(F.col("_t0") + F.col("_at") * step).alias("datetime"),
                       val.cast("double").alias(value))
