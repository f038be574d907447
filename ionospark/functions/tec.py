"""Total electron content expressions.

With carrier frequencies f1, f2 in Hz, ``K = f1² f2² / (40.3 (f1² - f2²))``
converts a metre difference of the two signals into electrons per m², and
``λ = c / f`` converts cycles into metres.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .gnss import SPEED_OF_LIGHT

TECU = 1e16


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tec_factor(f1_mhz: Column | str, f2_mhz: Column | str) -> Column:
    """K in electrons per m² per metre; null when either frequency is null or they are equal."""
    f1 = _col(f1_mhz) * F.lit(1e6)
    f2 = _col(f2_mhz) * F.lit(1e6)
    den = F.lit(40.3) * (f1 * f1 - f2 * f2)
    return F.try_divide(f1 * f1 * f2 * f2, F.when(den != 0, den))


def wavelength(f_mhz: Column | str) -> Column:
    return F.try_divide(F.lit(SPEED_OF_LIGHT), _col(f_mhz) * F.lit(1e6))


def carrier_tec(cph1: Column | str, cph2: Column | str,
                f1_mhz: Column | str, f2_mhz: Column | str) -> Column:
    """Carrier-phase TEC in electrons/m² from phases in cycles."""
    return tec_factor(f1_mhz, f2_mhz) * (
        _col(cph1) * wavelength(f1_mhz) - _col(cph2) * wavelength(f2_mhz))


def code_tec(rng1: Column | str, rng2: Column | str,
             f1_mhz: Column | str, f2_mhz: Column | str) -> Column:
    """Pseudorange TEC in electrons/m²; a zero range counts as missing."""
    r1 = F.nullif(_col(rng1), F.lit(0.0))
    r2 = F.nullif(_col(rng2), F.lit(0.0))
    return tec_factor(f1_mhz, f2_mhz) * (r2 - r1)


def detrended_tec(det1: Column | str, det2: Column | str,
                  f1_mhz: Column | str, f2_mhz: Column | str) -> Column:
    """TEC fluctuation in TEC units from detrended phases in radians."""
    return tec_factor(f1_mhz, f2_mhz) * (
        _col(det1) * wavelength(f1_mhz) - _col(det2) * wavelength(f2_mhz)
    ) / F.lit(2 * 3.141592653589793 * TECU)
