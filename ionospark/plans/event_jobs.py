"""Jobs over all recordings, short and long: electron content, scintillation and the state of the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import stations as ST
from ..operators import tec_series as TS
from ..operators import validation as V
from ..operators.events import climatology, scintillation_events as find_events
from ..operators.indices import minute_indices
from ..operators.prepare import clustered
from ..operators.rate import sampling_rate
from ..operators.reports import record_order, series_health
from ..operators.series import SERIES, dedupe_records
from ..tables import load
from . import products as P


def all_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The level 0 rows of short and long recordings as one table."""
    return load(spark, folder, "observations").unionByName(load(spark, folder, "long_observations"))


def vertical_tec(spark: SparkSession, folder: str, height_km: float = 350.0) -> DataFrame:
    """Absolute vertical electron content of each satellite-minute at its pierce point."""
    obs = all_observations(spark, folder)
    minutes = TS.vertical_tec(P.tec_series(obs), height_km)
    places = ST.file_position(obs).select("recording", F.col("lat").alias("lat0"), F.col("lon").alias("lon0"))
    return ST.with_pierce_point(minutes.join(places, "recording", "left"), height_km=height_km).select(
        "recording", "prn", "minbin", "stec", "vtec", "ipp_lat", "ipp_lon")


def rate_of_tec_index(spark: SparkSession, folder: str) -> DataFrame:
    """How unsteady the electron content towards each satellite is, per five minutes."""
    return TS.rate_of_tec(P.tec_series(all_observations(spark, folder))).select(
        "recording", "prn", "window_start", "n", "mean_rot", "roti")


def scintillation_events(spark: SparkSession, folder: str, s4_min: float = 0.2, elev_min: float = 20.0) -> DataFrame:
    """Catalogue of scintillation events with the station that recorded them."""
    obs = all_observations(spark, folder)
    codes = ST.nearest_station(ST.file_position(obs), load(spark, folder, "stations")).select("recording", "code")
    return find_events(P.level3(obs), s4_min, elev_min).join(codes, "recording", "left").select(
        "recording", "prn", "first_minute", "last_minute", "minutes", "peak_s4", "peak_time", "peak_sigma_phi", "code")


def scintillation_climatology(spark: SparkSession, folder: str, s4_min: float = 0.2, elev_min: float = 20.0) -> DataFrame:
    """When scintillation occurs at each station: rate and strength by local solar hour."""
    obs, stations = all_observations(spark, folder), load(spark, folder, "stations")
    minutes = minute_indices(dedupe_records(clustered(obs, small_tasks=True)), (1,), phase=False, firsts=("elev", "azim"),
                             keys=(*SERIES, "minbin"))
    places = ST.file_position(obs)
    near = ST.nearest_station(places, stations).where("code IS NOT NULL").select("recording", "ordinal", "code")
    sites = near.join(places.select("recording", F.col("lat").alias("lat0"), F.col("lon").alias("lon0")), "recording")
    seen = ST.with_pierce_point(minutes.join(sites, "recording"))
    return climatology(seen, s4_min, elev_min).join(ST.dip_latitudes(stations).select("ordinal", "dip_lat"), "ordinal").select(
        "ordinal", "local_hour", "code", "dip_lat", "minutes", "active", "occurrence", "median_s4", "peak_s4")


def recording_report(spark: SparkSession, folder: str) -> DataFrame:
    """How complete, continuous and usable each recording is."""
    obs = all_observations(spark, folder)
    products = P.level3(obs)
    good = V.quality_filter(products, "10hz").groupBy("recording").agg(F.count("*").alias("good_minutes"))
    minutes = products.groupBy("recording").agg(F.count("*").alias("minutes")).join(good, "recording", "left")
    report = record_order(obs)
    for part in (sampling_rate(obs).select("recording", "fs"), series_health(dedupe_records(clustered(obs, small_tasks=True))), minutes):
        report = report.join(part, "recording", "left")
    return report.fillna(0, ["satellites", "gaps", "gap_seconds", "minutes", "good_minutes"]).select(
        "recording", "first_time", "last_time", "records", "repeated", "unknown_slot", "late", "fs", "satellites", "gaps",
        "gap_seconds", "missing_phase", "minutes", "good_minutes")
