"""Satellite-minute scintillation indices.

All indices are algebraic aggregates (moments, counts, flags, first values),
so the grouping ``(recording, prn, minbin)`` aggregates partially on the map
side and only one small row per group and task crosses the network.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.stats import first_in_bin, intensity, s4_corrected_from_moments, s4_from_moments

MINUTE_KEYS = ("recording", "prn", "minbin")


def _plain(c: Column) -> Column:
    return c


def s4_exprs(b: int, wrap: Callable[[Column], Column] = _plain) -> dict[str, Column]:
    """S4 and corrected S4 of band ``b``; ``wrap`` turns each aggregate into a window aggregate."""
    i = intensity(f"snr{b}")
    std, mean = wrap(F.stddev_pop(i)), wrap(F.avg(i))
    return {f"s4_{b}": s4_from_moments(std, mean),
            f"s4_corrected_{b}": s4_corrected_from_moments(std, mean)}


def phase_exprs(b: int, wrap: Callable[[Column], Column] = _plain) -> dict[str, Column]:
    """sigma-phi, sample count, slip count and quality flag of band ``b``."""
    noclk = F.col(f"detrended_noclk_cph{b}")
    return {
        f"sigma_phi_{b}": wrap(F.stddev_pop(noclk)),
        f"n_{b}": wrap(F.count(noclk)),
        f"n_cycleslip_{b}": wrap(F.count_if(F.coalesce(F.col(f"cycleslips_cph{b}"), F.lit(False)))),
        f"quality_{b}": F.coalesce(wrap(F.max(F.col(f"edgegap_mask_cph{b}").cast("int"))), F.lit(0)),
    }


def index_exprs(bands: Sequence[int], phase: bool = True,
                wrap: Callable[[Column], Column] = _plain) -> dict[str, Column]:
    out: dict[str, Column] = {}
    for b in bands:
        out.update(s4_exprs(b, wrap))
    if phase:
        for b in bands:
            out.update(phase_exprs(b, wrap))
    return out


def minute_indices(rows: DataFrame, bands: Sequence[int] = (1, 2), phase: bool = True,
                   firsts: Sequence[str] = ("elev", "azim", "tec12"),
                   keys: Sequence[str] = MINUTE_KEYS) -> DataFrame:
    """One row per satellite-minute with S4, corrected S4 and (with ``phase``)
    sigma-phi, sample count, slip count and quality flag per band, plus the
    first non-null value of each column in ``firsts`` in (datetime, seq) order."""
    aggs = [c.alias(name) for name, c in index_exprs(bands, phase).items()]
    for c in firsts:
        if c in rows.columns:
            aggs.append(first_in_bin(c, "datetime", "minbin").alias(c))
    return rows.groupBy(*keys).agg(*aggs)
