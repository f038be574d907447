"""Completeness and continuity of recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .series import SERIES, sample_interval

#: Record positions looked at together; a recording of any length is spread over tasks by them.
STRETCH = 1 << 20


def record_order(obs: DataFrame) -> DataFrame:
    """Per recording: its time span, records, repeated rows, GLONASS records of unknown slot, and late records.

    A record is late if an earlier position in the file holds a later time.
    The latest time before each stretch of positions comes from the stretches
    before it, so no task orders a whole recording.
    """
    records = (obs.select("recording", "seq", "datetime", ((F.col("cons") == 6) & (F.col("svid") == 255)).alias("_slot"))
               .groupBy("recording", F.floor(F.col("seq") / STRETCH).alias("_part"), "seq")
               .agg(F.count("*").alias("_rows"), F.min("datetime").alias("datetime"), F.max("_slot").alias("_slot")))
    in_part = Window.partitionBy("recording", "_part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    records = records.withColumn("_before", F.max("datetime").over(in_part))
    parts = records.groupBy("recording", "_part").agg(F.max("datetime").alias("_latest"))
    earlier = Window.partitionBy("recording").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("recording", "_part", F.max("_latest").over(earlier).alias("_earlier"))
    late = F.col("datetime") < F.greatest("_before", "_earlier")
    return records.join(parts, ["recording", "_part"]).groupBy("recording").agg(
        F.min("datetime").alias("first_time"), F.max("datetime").alias("last_time"), F.count("*").alias("records"),
        (F.sum("_rows") - F.count("*")).alias("repeated"), F.count_if("_slot").alias("unknown_slot"),
        F.count_if(late).alias("late"))


def series_health(rows: DataFrame, gap_seconds: float = 2.0) -> DataFrame:
    """Per recording: satellites, gaps in their series with their total length, and the share of rows without phase."""
    gap = F.when(F.col("dt") > gap_seconds, F.col("dt"))
    return (sample_interval(rows).groupBy(*SERIES)
            .agg(F.count(gap).alias("gaps"), F.coalesce(F.sum(gap), F.lit(0.0)).alias("gap_seconds"),
                 F.count("*").alias("_rows"), F.count("cph1").alias("_phases"))
            .groupBy("recording").agg(
                F.count_distinct("prn").alias("satellites"), F.sum("gaps").alias("gaps"),
                F.sum("gap_seconds").alias("gap_seconds"),
                (1 - F.sum("_phases") / F.sum("_rows")).alias("missing_phase")))
