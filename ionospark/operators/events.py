"""Scintillation events, which are unbroken runs of active satellite-minutes, and when they occur."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def scintillation_events(minutes: DataFrame, s4_min: float = 0.2, elev_min: float = 20.0) -> DataFrame:
    """One row per event of a recording's satellite, from one-minute products.

    A minute is active with ``s4_1`` above ``s4_min`` at an elevation above
    ``elev_min``; an event is a longest run of them without a missing minute.
    ``peak_time`` is the first minute of the strongest amplitude;
    ``peak_sigma_phi`` counts only minutes with ``quality_1`` of 0.
    """
    active = minutes.where((F.col("s4_1") > s4_min) & (F.col("elev") > elev_min))
    series = Window.partitionBy("recording", "prn").orderBy("minbin")
    # within a run, minutes and their ranks grow together
    run = F.unix_seconds("minbin") / 60 - F.row_number().over(series)
    strongest = F.struct("s4_1", -F.unix_seconds("minbin"))
    return active.withColumn("_run", run.cast("long")).groupBy("recording", "prn", "_run").agg(
        F.min("minbin").alias("first_minute"), F.max("minbin").alias("last_minute"), F.count("*").alias("minutes"),
        F.max("s4_1").alias("peak_s4"), F.max_by("minbin", strongest).alias("peak_time"),
        F.max(F.when(F.col("quality_1") == 0, F.col("sigma_phi_1"))).alias("peak_sigma_phi")).drop("_run")


def climatology(minutes: DataFrame, s4_min: float = 0.2, elev_min: float = 20.0) -> DataFrame:
    """How often and how strongly signals scintillate at each station, by local solar hour.

    ``minutes`` are satellite-minutes with ``ordinal`` and ``code`` of their
    station and the longitude ``ipp_lon`` where the signal crosses the
    ionosphere, whose solar time counts. The median is exact: values are ranked
    by a sort that can spill, so an hour may hold any number of minutes.
    """
    hours = F.pmod((F.unix_seconds("minbin") % 86400) / 3600 + F.col("ipp_lon") / 15, F.lit(24.0))
    used = minutes.where((F.col("elev") > elev_min) & F.col("azim").isNotNull() & F.col("s4_1").isNotNull()).withColumn(
        "local_hour", F.floor(hours).cast("int"))
    hour = Window.partitionBy("ordinal", "local_hour")
    ranked = used.withColumns({"_rank": F.row_number().over(hour.orderBy("s4_1")), "_n": F.count("*").over(hour)})
    middle = F.col("_rank").isin(F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1)
    active = F.count_if(F.col("s4_1") > s4_min)
    return ranked.groupBy("ordinal", "local_hour").agg(
        F.first("code").alias("code"), F.count("*").alias("minutes"), active.alias("active"),
        (active / F.count("*")).alias("occurrence"), F.avg(F.when(middle, F.col("s4_1"))).alias("median_s4"),
        F.max("s4_1").alias("peak_s4"))
