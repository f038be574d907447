"""Jobs over a network of receivers: hardware biases and maps of absolute electron content."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import network_tec as N
from ..operators import stations as ST
from ..session import shared_dir
from ..tables import load


def _calibrated(spark: SparkSession, samples: DataFrame) -> DataFrame:
    """The calibration of all samples; their sums are written once, since both of its passes read them."""
    path = shared_dir(spark, "network-sums-" + uuid.uuid4().hex)
    N.window_sums(samples).write.parquet(path)
    return N.calibrate(spark.read.parquet(path))


def calibrate_tec(spark: SparkSession, folder: str, height_km: float = 350.0, elev_min: float = 20.0) -> DataFrame:
    """Code bias of every satellite and receiver, and the vertical electron content over each receiver."""
    samples = N.slant_samples(load(spark, folder, "network_observations"), height_km, elev_min)
    start = F.timestamp_seconds(F.col("window") * 900)
    return _calibrated(spark, samples).select("recording", "prn", start.alias("window_start"), "n", "vtec",
                                              "satellite_bias", "receiver_bias")


def tec_map(spark: SparkSession, folder: str, height_km: float = 350.0, elev_min: float = 20.0,
            lat_step: float = 2.5, lon_step: float = 5.0) -> DataFrame:
    """Hourly map of absolute vertical electron content from all receivers together."""
    obs = load(spark, folder, "network_observations")
    samples = N.slant_samples(obs, height_km, elev_min)
    biases = _calibrated(spark, samples).groupBy("recording", "prn").agg(
        F.first(F.col("satellite_bias") + F.col("receiver_bias")).alias("bias"))
    places = ST.file_position(obs).select("recording", F.col("lat").alias("lat0"), F.col("lon").alias("lon0"))
    vertical = samples.drop("lat", "lon").join(biases, ["recording", "prn"]).join(places, "recording").withColumn(
        "vertical", (F.col("tec") - F.col("bias")) * F.col("flat"))
    return N.tec_cells(ST.with_pierce_point(vertical, height_km=height_km), lat_step, lon_step)
