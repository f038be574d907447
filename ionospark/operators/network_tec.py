"""Absolute electron content from a receiver network, free of hardware delays.

A code measurement (in TEC units) is the vertical content over the receiver,
stretched by the slant of the signal's path, plus a constant of the satellite
and one of the receiver. Least squares over the whole network separates them:

* Rows are first summed per recording, satellite and window.
* Within a recording, its own unknowns (vertical content per window, bias per
  system) are eliminated, which leaves equations between satellites only.
* Those add up over all recordings to one small system. Its size is the number
  of satellites in orbit, whatever the size of the archive.
* Each recording then solves for its own unknowns.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import SHELL_EARTH_RADIUS_KM
from ..functions.tec import TECU, code_tec
from .prepare import clustered
from .series import dedupe_records
from .tec_series import not_glonass

CALIBRATION_COLUMNS = "recording string, prn string, window long, n long, vtec double, satellite_bias double, receiver_bias double"
#: Singular values below this share of the largest count as zero.
TOLERANCE = 1e-9


def slant_samples(obs: DataFrame, height_km: float = 350.0, elev_min: float = 20.0) -> DataFrame:
    """Level 0 rows above ``elev_min`` with ``tec`` (code TEC in TEC units) and ``flat``.

    ``flat`` turns slant into vertical content for a thin shell at ``height_km``.
    Rows without code TEC and GLONASS rows, whose true frequencies differ from
    the nominal ones, are left out; repeated records count once.
    """
    rows = not_glonass(dedupe_records(clustered(obs.where(F.col("elev") > elev_min), small_tasks=True)))
    ratio = SHELL_EARTH_RADIUS_KM / (SHELL_EARTH_RADIUS_KM + height_km)
    return rows.withColumns({
        "tec": code_tec("rng1", "rng2", "freq_1", "freq_2") / TECU,
        "flat": F.cos(F.asin(F.lit(ratio) * F.cos(F.radians(F.col("elev").cast("double"))))),
    }).where("tec IS NOT NULL")


def window_sums(samples: DataFrame, window_minutes: int = 15) -> DataFrame:
    """What the equations need of each recording, satellite and clock window (``window`` counts them from 1970)."""
    slope = 1 / F.col("flat")
    window = F.floor(F.unix_micros("datetime") / F.lit(window_minutes * 60_000_000))
    return samples.groupBy("recording", "prn", window.alias("window")).agg(
        F.count("*").alias("n"), F.sum(slope).alias("slope"), F.sum(slope * slope).alias("slope2"),
        F.sum("tec").alias("tec"), F.sum(slope * F.col("tec")).alias("slope_tec"))


def _recording_equations(sums: pd.DataFrame):
    """Normal equations between one recording's satellites once vertical content is eliminated.

    Returns the satellites, the matrix, the right side, and which system each satellite belongs to (one column each).
    """
    prns, at = np.unique(sums["prn"].to_numpy(str), return_inverse=True)
    matrix, right = np.diag(np.bincount(at, sums["n"])), np.bincount(at, sums["tec"])
    _, window = np.unique(sums["window"], return_inverse=True)
    slope = sums["slope"].to_numpy()
    slope2, slope_tec = np.bincount(window, sums["slope2"]), np.bincount(window, sums["slope_tec"])
    order = np.argsort(window, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(window[order])) + 1):
        w, k = window[rows[0]], at[rows]
        matrix[np.ix_(k, k)] -= np.outer(slope[rows], slope[rows]) / slope2[w]
        right[k] -= slope[rows] * slope_tec[w] / slope2[w]
    systems = np.array([p[0] for p in prns])
    return prns, matrix, right, (systems[:, None] == np.unique(systems)).astype(float)


def _inverse(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.pinv(matrix, rcond=TOLERANCE, hermitian=True)


def satellite_equations(sums: pd.DataFrame) -> pd.DataFrame:
    """One recording's part of the equations between satellites: ``a``, ``b`` and the ``value`` of their cell.

    The right side has an empty ``b``.
    """
    prns, matrix, right, member = _recording_equations(sums)
    shared = matrix @ member @ _inverse(member.T @ matrix @ member) @ member.T
    cells, sides = matrix - shared @ matrix, right - shared @ right
    return pd.DataFrame({"a": np.r_[np.repeat(prns, len(prns)), prns],
                         "b": np.r_[np.tile(prns, len(prns)), np.full(len(prns), "")],
                         "value": np.r_[cells.ravel(), sides]})


def solve_satellites(equations: pd.DataFrame) -> dict[str, float]:
    """The bias of every satellite.

    Only differences within a system are measurable, and only between
    satellites that shared recordings link, so each such group sums to zero.
    """
    prns = sorted(set(equations["a"]))
    place = {p: i for i, p in enumerate(prns)}
    matrix, right = np.zeros((len(prns), len(prns))), np.zeros(len(prns))
    group = np.arange(len(prns))
    for a, b, value in equations[["a", "b", "value"]].itertuples(index=False):
        if b:
            matrix[place[a], place[b]] = value
            if a[0] == b[0]:
                group[group == group[place[b]]] = group[place[a]]
        else:
            right[place[a]] = value
    if not prns:
        return {}
    weight = max(1.0, np.trace(matrix) / len(prns))
    matrix += weight * (group[:, None] == group)  # holds each group's sum at zero and changes nothing else
    return dict(zip(prns, _inverse((matrix + matrix.T) / 2) @ right, strict=True))


def calibrate(sums: DataFrame) -> DataFrame:
    """Satellite biases, receiver biases and vertical content that fit the sums of ``window_sums`` best.

    One row per recording, satellite and window. ``sums`` is read twice, so
    pass a written table. A recording's windows are solved in one task; there
    are four an hour and satellite, whatever its rate of records.
    """
    equations = (sums.groupBy("recording").applyInPandas(satellite_equations, "a string, b string, value double")
                 .groupBy("a", "b").agg(F.sum("value").alias("value")))
    biases = solve_satellites(equations.toPandas())  # at most the square of the number of satellites in orbit

    def solve_recording(own: pd.DataFrame) -> pd.DataFrame:
        prns, matrix, right, member = _recording_equations(own)
        satellite = np.array([biases[p] for p in prns])
        receiver = member @ (_inverse(member.T @ matrix @ member) @ (member.T @ (right - matrix @ satellite)))
        at = np.searchsorted(prns, own["prn"].to_numpy(str))
        rest = own["slope_tec"] - own["slope"] * (satellite + receiver)[at]
        by_window = own["window"]
        vertical = rest.groupby(by_window).transform("sum") / own["slope2"].groupby(by_window).transform("sum")
        return own[["recording", "prn", "window", "n"]].assign(
            vtec=vertical, satellite_bias=satellite[at], receiver_bias=receiver[at])

    return sums.groupBy("recording").applyInPandas(solve_recording, CALIBRATION_COLUMNS)


def tec_cells(samples: DataFrame, lat_step: float = 2.5, lon_step: float = 5.0) -> DataFrame:
    """Mean vertical content per clock hour and cell of latitude and longitude.

    ``samples`` have ``vertical`` and their pierce point (``ipp_lat``,
    ``ipp_lon``); those without one are left out. Each recording is summed
    first, so a cell's receivers are counted without a set of their names.
    """
    east = F.col("ipp_lon") - 360 * F.floor((F.col("ipp_lon") + 180) / 360)
    cell = {"hour": F.date_trunc("hour", "datetime"), "lat": F.floor(F.col("ipp_lat") / lat_step) * F.lit(lat_step),
            "lon": F.floor(east / lon_step) * F.lit(lon_step)}
    return (samples.where("ipp_lat IS NOT NULL AND ipp_lon IS NOT NULL").withColumns(cell)
            .groupBy("hour", "lat", "lon", "recording").agg(F.sum("vertical").alias("total"), F.count("*").alias("n"))
            .groupBy("hour", "lat", "lon")
            .agg((F.sum("total") / F.sum("n")).alias("vtec"), F.sum("n").alias("n"), F.count("*").alias("recordings")))
