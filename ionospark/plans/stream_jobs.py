"""Jobs that read the archive's tables as streams."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..operators import stations as ST
from ..session import shared_dir
from ..streaming import activity_stream as A
from ..tables import load, load_stream


def stream_station_activity(spark: SparkSession, folder: str, s4_min: float = 0.2, elev_min: float = 20.0,
                            run_path: str | None = None) -> DataFrame:
    """How many of the satellites over each station scintillate, minute by minute, once all records have arrived.

    A run that is given the ``run_path`` of an earlier one goes on where that one stopped.
    """
    run = run_path or shared_dir(spark, "activity-" + uuid.uuid4().hex)
    records = load_stream(spark, folder, "observations").unionByName(load_stream(spark, folder, "long_observations"))
    A.start_monitor(records, run + "/minutes", run + "/checkpoint").awaitTermination()
    minutes = A.current_minutes(spark.read.parquet(run + "/minutes"))
    codes = ST.nearest_station(ST.file_position(minutes), load(spark, folder, "stations"))
    return A.station_activity(minutes, codes, s4_min, elev_min)
