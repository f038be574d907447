"""Electron content along satellite arcs: absolute level and unsteadiness.

Inputs are labelled rows with slip-repaired carrier TEC (``tec_cph12``) and
code TEC (``tec_rng12``). GLONASS satellites transmit beside their nominal
frequencies, so their TEC is left out here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import SHELL_EARTH_RADIUS_KM
from ..functions.stats import first_in_bin
from .indices import MINUTE_KEYS
from .series import SERIES

SERIES_TIME = ("datetime", "seq")


def not_glonass(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col("prn").startswith("R"))


def levelled_tec(rows: DataFrame, gap_seconds: float = 2.0) -> DataFrame:
    """Add ``slant``: carrier TEC lifted to the code TEC of its arc.

    An arc is a run of samples with steps of at most ``gap_seconds``. Carrier
    TEC is precise but has an unknown constant per arc; code TEC is absolute but
    noisy. The mean difference over the arc joins the two. Null without a
    carrier value, and in an arc without any code value.
    """
    used = F.col("tec_cph12").isNotNull()
    series = Window.partitionBy(*SERIES).orderBy(*SERIES_TIME)
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last(F.when(used, F.unix_micros("datetime")), ignorenulls=True).over(before)
    breaks = used & (previous.isNull() | (F.unix_micros("datetime") - previous > round(gap_seconds * 1e6)))
    arcs = rows.withColumn("_break", breaks.cast("int")).withColumn("_arc", F.sum("_break").over(series))
    level = F.avg(F.col("tec_rng12") - F.col("tec_cph12")).over(Window.partitionBy(*SERIES, "_arc"))
    return arcs.withColumn("slant", F.col("tec_cph12") + level).drop("_break", "_arc")


def vertical_tec(rows: DataFrame, height_km: float = 350.0) -> DataFrame:
    """Per satellite-minute: mean slant TEC, its vertical equivalent, and the first elevation and azimuth.

    Seen at elevation e, a thin shell at ``height_km`` is crossed at an angle
    whose cosine turns slant into vertical content.
    """
    minutes = levelled_tec(not_glonass(rows)).groupBy(*MINUTE_KEYS).agg(
        F.avg("slant").alias("stec"), *(first_in_bin(c, "datetime", "minbin").alias(c) for c in ("elev", "azim")))
    crossing = F.asin(F.lit(SHELL_EARTH_RADIUS_KM / (SHELL_EARTH_RADIUS_KM + height_km)) * F.cos(F.radians(F.col("elev"))))
    return minutes.where("stec IS NOT NULL").withColumn("vtec", F.col("stec") * F.cos(crossing))


def rate_of_tec(rows: DataFrame, step_seconds: int = 30, window_minutes: int = 5) -> DataFrame:
    """Spread (``roti``) and mean of the rate of TEC per satellite and clock window, in TEC units per minute.

    Samples are the values recorded exactly on each full step; a rate needs the
    sample exactly one step earlier. Nothing is interpolated, and a constant in
    the carrier TEC cancels out.
    """
    step, width = step_seconds * 1_000_000, window_minutes * 60_000_000
    samples = (not_glonass(rows).withColumn("_t", F.unix_micros("datetime"))
               .where((F.col("_t") % step == 0) & F.col("tec_cph12").isNotNull())
               .groupBy("recording", "prn", "_t").agg(F.min_by("tec_cph12", "seq").alias("_tec")))
    series = Window.partitionBy("recording", "prn").orderBy("_t")
    rate = F.when(F.col("_t") - F.lag("_t").over(series) == step,
                  (F.col("_tec") - F.lag("_tec").over(series)) * (60 / step_seconds))
    start = F.timestamp_micros(F.floor(F.col("_t") / width) * width)
    return (samples.withColumn("_rate", rate).where("_rate IS NOT NULL").withColumn("window_start", start)
            .groupBy("recording", "prn", "window_start")
            .agg(F.count("*").alias("n"), F.avg("_rate").alias("mean_rot"), F.stddev_pop("_rate").alias("roti")))
