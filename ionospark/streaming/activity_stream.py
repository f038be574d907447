"""Live monitor of scintillation: the active satellites over each station, minute by minute.

Level 0 records arrive as a stream. Its state store drops repeated records and
keeps the sums of every satellite-minute, so records may arrive late and in any
order. Each micro-batch writes the satellite-minutes that it changed under
``batch=<id>``; the newest row of a satellite-minute is its current value.

Restarts: the streaming checkpoint holds the consumed input and the state. A
micro-batch that is run again after a crash replaces its own folder, so nothing
is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.indices import minute_indices
from ..operators.prepare import labelled
from ..operators.series import SERIES, dedupe_records

SATELLITE_MINUTE = (*SERIES, "minbin")


def satellite_minutes(records: DataFrame, lateness: str | None = None) -> DataFrame:
    """S4 of band 1 and first elevation per satellite-minute, from a stream of level 0 records.

    Without ``lateness`` every record counts, however late, and the state grows
    with the stream. A monitor that never ends sets it (``"2 hours"``): records
    later than that are dropped, and so is the state they would need.
    """
    rows = labelled(records, (1,))
    if lateness is None:
        rows = dedupe_records(rows)
    else:  # copies share their minute, which lets the state of old minutes go
        rows = rows.withWatermark("minbin", lateness).dropDuplicates(["recording", "cons", "svid", "seq", "minbin"])
    return minute_indices(rows, (1,), phase=False, firsts=("elev",), keys=SATELLITE_MINUTE).select(
        *SATELLITE_MINUTE, "s4_1", "elev")


def start_monitor(records: DataFrame, minutes_path: str, checkpoint: str, lateness: str | None = None,
                  available_now: bool = True):
    """Keep the satellite-minutes below ``minutes_path`` up to date; returns the StreamingQuery."""
    def write(changed: DataFrame, epoch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{minutes_path}/batch={epoch}")

    writer = (satellite_minutes(records, lateness).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_minutes(written: DataFrame) -> DataFrame:
    """The newest row of each satellite-minute that the monitor wrote."""
    newest = F.max_by(F.struct("s4_1", "elev"), "batch").alias("newest")
    return written.groupBy(*SATELLITE_MINUTE).agg(newest).select(*SATELLITE_MINUTE, "newest.*")


def station_activity(minutes: DataFrame, codes: DataFrame, s4_min: float = 0.2, elev_min: float = 20.0) -> DataFrame:
    """Satellites in view and active satellites per station and minute, with the strongest scintillation.

    ``codes`` maps recordings to station codes; recordings without one are left
    out. A satellite that several receivers of a station see counts once, with
    its largest S4. Of equally strong satellites the first by name is the peak.
    """
    seen = (minutes.where((F.col("elev") > elev_min) & F.col("s4_1").isNotNull())
            .join(codes.where("code IS NOT NULL").select("recording", "code"), "recording")
            .groupBy("code", "minbin", "prn").agg(F.max("s4_1").alias("s4")))
    return seen.groupBy("code", "minbin").agg(
        F.count("*").alias("satellites"), F.count_if(F.col("s4") > s4_min).alias("active"),
        F.max("s4").alias("peak_s4"), F.min_by("prn", F.struct(-F.col("s4"), "prn")).alias("peak_prn"))
