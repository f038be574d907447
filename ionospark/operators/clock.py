"""Receiver clock estimation and removal.

A receiver clock error shifts the phase of every satellite at an epoch by the
same time offset, i.e. by ``offset × frequency`` cycles. It is estimated per
epoch ``(recording, datetime)`` as the median of the frequency-scaled
detrended phases over satellites and bands, and removed band by band.

An epoch holds one row per tracked satellite (a few dozen), so the epoch median
is a window aggregate over a small partition: one exchange by epoch, no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.stats import array_median

EPOCH_KEYS = ("recording", "datetime")
MINUTE_CLUSTER = ("recording", "minbin")


def epoch_keys(rows: DataFrame) -> list[str]:
    """Window keys of an epoch. With ``minbin`` present the key is (recording, minbin,
    datetime): the same groups, since a stamp lies in one minute, but satisfied by a
    clustering on (recording, minbin) that the minute indices reuse."""
    return ["recording", "minbin", "datetime"] if "minbin" in rows.columns else list(EPOCH_KEYS)


def cluster_minutes(rows: DataFrame) -> DataFrame:
    """One exchange by (recording, minbin): it co-locates every epoch and every
    satellite-minute, so the clock window, the minute indices and per-second
    products that follow need no further exchange. A group is one minute of one
    receiver (all satellites), which is bounded."""
    return rows.repartition(*MINUTE_CLUSTER)


def epoch_median(rows: DataFrame, values: Column, name: str) -> DataFrame:
    """Add the median of ``values`` (an array aggregated over the epoch window) as ``name``.

    Only the epoch's first row sorts the values; the others copy its result.
    """
    epoch = Window.partitionBy(*epoch_keys(rows))
    once = rows.withColumns({"_first": F.min("seq").over(epoch), "_pooled": values}).withColumn(
        "_median", F.when(F.col("seq") == F.col("_first"), array_median(F.col("_pooled")))).drop("_pooled", "_first")
    return once.withColumn(name, F.max("_median").over(epoch)).drop("_median")


def receiver_clock(rows: DataFrame, bands: Sequence[int] = (1, 2), elev_mask: float = 0.0) -> DataFrame:
    """Add ``v<i>`` = detrended_cph<i> / freq_<i> and the epoch's ``clock_term``.

    ``clock_term`` is the exact median of all non-null ``v<i>`` of the epoch's
    rows with ``elev_mask < elev < 90``, pooled over bands; every row of the
    epoch receives it, null when none qualifies.
    """
    out = rows.withColumns({f"v{b}": F.try_divide(F.col(f"detrended_cph{b}"), F.col(f"freq_{b}"))
                            for b in bands})
    qualifies = (F.col("elev") > elev_mask) & (F.col("elev") < 90)
    epoch = Window.partitionBy(*epoch_keys(rows))
    pooled = F.concat(*[F.collect_list(F.when(qualifies, F.col(f"v{b}"))).over(epoch) for b in bands])
    return epoch_median(out, pooled, "clock_term")


def remove_clock(rows: DataFrame, bands: Sequence[int] = (1, 2)) -> DataFrame:
    """``detrended_noclk_cph<i>`` = detrended_cph<i> - clock_term × freq_<i>."""
    return rows.withColumns({
        f"detrended_noclk_cph{b}": F.col(f"detrended_cph{b}") - F.col("clock_term") * F.col(f"freq_{b}")
        for b in bands})


def median_clock(rows: DataFrame, exclude_sbas: bool = True, warmup_epochs: int = 0,
                 nominal_mhz: float | None = None) -> DataFrame:
    """Single-band clock: subtract each epoch's median detrended band 1 phase.

    ``clock1`` is the exact median over the epoch's non-null
    ``detrended_cph1`` (SBAS rows left out of the median when
    ``exclude_sbas``, but still corrected), divided by ``nominal_mhz`` when
    given. The first ``warmup_epochs`` distinct epochs of each recording get
    null output.
    """
    use = F.col("detrended_cph1")
    if exclude_sbas:
        use = F.when(~F.coalesce(F.col("prn").startswith("S"), F.lit(False)), use)
    epoch = Window.partitionBy(*epoch_keys(rows))
    out = epoch_median(rows, F.collect_list(use).over(epoch), "clock1")
    if nominal_mhz:
        out = out.withColumn("clock1", F.col("clock1") / F.lit(float(nominal_mhz)))
    out = out.withColumn("corrected1", F.col("detrended_cph1") - F.col("clock1"))
    if warmup_epochs > 0:
        # the (warmup + 1)-th distinct epoch of each recording; "rank <= k" lets Spark keep
        # only k epochs per recording and task before the exchange
        epochs = rows.select(*EPOCH_KEYS).distinct()
        first = Window.partitionBy("recording").orderBy("datetime")
        cut = (epochs.withColumn("_rank", F.row_number().over(first))
               .filter(F.col("_rank") <= warmup_epochs + 1)
               .groupBy("recording").agg(F.max("datetime").alias("_first_valid"), F.max("_rank").alias("_n"))
               .filter(F.col("_n") == warmup_epochs + 1).drop("_n"))
        out = out.join(cut, "recording", "left")
        valid = F.col("_first_valid").isNotNull() & (F.col("datetime") >= F.col("_first_valid"))
        out = out.withColumns({"clock1": F.when(valid, F.col("clock1")),
                               "corrected1": F.when(valid, F.col("corrected1"))}).drop("_first_valid")
    return out
