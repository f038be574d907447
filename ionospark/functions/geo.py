"""Geometry expressions: positions in file names, great-circle distance,
ionospheric pierce points and magnetic dip latitude."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088
SHELL_EARTH_RADIUS_KM = 6371.0
SHELL_HEIGHT_KM = 350.0

# "_<lon><E|W>_<lat><N|S>" as written into receiver log names.
POSITION_PATTERN = r"_(\d+(?:\.\d+)?)([EW])_(\d+(?:\.\d+)?)([NS])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _scaled(value: Column, limit: float) -> Column:
    return F.when(value > limit, value / F.lit(1e4)).otherwise(value)


def name_position(name: Column | str) -> Column:
    """Struct(lat, lon) in degrees from a recording name; null fields if no match.

    Positions written as degrees × 1e4 are scaled back (lon above 180 or lat
    above 90, each on its own); W and S are negative.
    """
    n = _col(name)
    matched = F.regexp_extract(n, POSITION_PATTERN, 0) != ""
    lon = F.regexp_extract(n, POSITION_PATTERN, 1).try_cast("double")
    lat = F.regexp_extract(n, POSITION_PATTERN, 3).try_cast("double")
    lon = _scaled(lon, 180.0) * F.when(F.regexp_extract(n, POSITION_PATTERN, 2) == "W", -1.0).otherwise(1.0)
    lat = _scaled(lat, 90.0) * F.when(F.regexp_extract(n, POSITION_PATTERN, 4) == "S", -1.0).otherwise(1.0)
    return F.struct(F.when(matched, lat).alias("lat"), F.when(matched, lon).alias("lon"))


def haversine_km(lat1: Column | str, lon1: Column | str,
                 lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance in km on a sphere of radius 6371.0088 km."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def pierce_point(lat0: Column | str, lon0: Column | str, elev: Column | str,
                 azim: Column | str, height_km: float = SHELL_HEIGHT_KM) -> Column:
    """Struct(lat, lon) in degrees where a line of sight crosses the shell.

    Longitude is not wrapped.
    """
    r = SHELL_EARTH_RADIUS_KM
    e = F.radians(_col(elev).cast("double"))
    az = F.radians(_col(azim).cast("double"))
    la0 = F.radians(_col(lat0))
    lo0 = F.radians(_col(lon0))
    psi = F.lit(3.141592653589793 / 2) - e - F.asin(F.lit(r) * F.cos(e) / F.lit(r + height_km))
    lat = F.asin(F.sin(la0) * F.cos(psi) + F.cos(la0) * F.sin(psi) * F.cos(az))
    lon = lo0 + F.asin(F.sin(psi) * F.sin(az) / F.cos(lat))
    return F.struct(F.degrees(lat).alias("lat"), F.degrees(lon).alias("lon"))


def dip_latitude(inclination_deg: Column | str) -> Column:
    """Magnetic dip latitude in degrees from the inclination in degrees."""
    return F.degrees(F.atan(F.tan(F.radians(_col(inclination_deg))) / F.lit(2.0)))
