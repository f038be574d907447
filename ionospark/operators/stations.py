"""Receiver positions, station identification and ionospheric geometry.

The station list is a fixed, hand-maintained dimension (a few dozen sites at
most), so it is broadcast; it does not grow with the archive. Everything that
grows (recordings, minutes) stays distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import dip_latitude, haversine_km, name_position, pierce_point

def file_position(obs: DataFrame) -> DataFrame:
    """(recording, lat, lon) parsed from each distinct recording name."""
    recs = obs.select("recording").distinct()
    return recs.select("recording", name_position("recording").alias("_p")).select("recording", "_p.lat", "_p.lon")


def _stations(stations: DataFrame) -> DataFrame:
    """The columns of the station table that the joins use."""
    return stations.select("ordinal", "code", "lat", "lon", "dip", *(c for c in ["region"] if c in stations.columns))


def station_distances(positions: DataFrame, stations: DataFrame) -> DataFrame:
    """(recording, ordinal, km) for every recording position and station."""
    st = _stations(stations).select(F.col("ordinal"), F.col("lat").alias("_slat"), F.col("lon").alias("_slon"))
    pos = positions.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return pos.crossJoin(st).select("recording", "ordinal",
                                    haversine_km("lat", "lon", "_slat", "_slon").alias("km"))


def nearest_station(positions: DataFrame, stations: DataFrame, tol_km: float = 1.0) -> DataFrame:
    """(recording, ordinal, km, code): nearest site (ties: smallest ordinal); code only when
    within ``tol_km`` and coded. Recordings without a position keep a row of nulls."""
    st = _stations(stations)
    d = station_distances(positions, stations).join(st.select("ordinal", "code"), "ordinal")
    best = d.groupBy("recording").agg(F.min_by(F.struct("ordinal", "km", "code"), F.struct("km", "ordinal")).alias("_b"))
    out = positions.select("recording").join(best, "recording", "left")
    return out.select("recording", F.col("_b.ordinal").alias("ordinal"), F.col("_b.km").alias("km"),
                      F.when(F.col("_b.km") <= tol_km, F.col("_b.code")).alias("code"))


def attach_station(positions: DataFrame, stations: DataFrame, tol_km: float = 1.0) -> DataFrame:
    """(recording, code, lat0, lon0, dip0) for recordings that belong to a coded station."""
    near = nearest_station(positions, stations, tol_km).filter(F.col("code").isNotNull())
    st = _stations(stations).select("ordinal", F.col("dip").alias("dip0"))
    return (near.join(positions, "recording").join(st, "ordinal")
            .select("recording", "code", F.col("lat").alias("lat0"), F.col("lon").alias("lon0"), "dip0"))


def dip_latitudes(stations: DataFrame) -> DataFrame:
    return stations.select("ordinal", "code", dip_latitude("dip").alias("dip_lat"))


def station_footprint(stations: DataFrame, elevation: float = 30.0, height_km: float = 350.0,
                      points: int = 360) -> DataFrame:
    """Pierce points at ``elevation`` for ``points`` azimuths from 0 to 360 inclusive per station."""
    step = 360.0 / (points - 1)
    s = stations.select("ordinal", "lat", "lon", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
    s = s.withColumn("azimuth", F.col("k") * F.lit(step))
    ipp = pierce_point("lat", "lon", F.lit(elevation), F.col("azimuth"), height_km)
    return s.select("ordinal", "k", "azimuth", ipp["lat"].alias("ipp_lat"), ipp["lon"].alias("ipp_lon"))


def with_pierce_point(rows: DataFrame, lat0: str = "lat0", lon0: str = "lon0",
                      height_km: float = 350.0) -> DataFrame:
    ipp = pierce_point(lat0, lon0, "elev", "azim", height_km)
    return rows.withColumns({"ipp_lat": ipp["lat"], "ipp_lon": ipp["lon"]})
