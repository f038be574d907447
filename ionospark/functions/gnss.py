"""Column expressions for satellite identity, signals and frequencies.

All lookups are literal maps evaluated inside the JVM, so they stay inside
whole-stage code generation and need no join.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Receiver constellation codes and their system names (other codes are unknown).
CONSTELLATION_NAMES = {0: "GPS", 1: "SBS", 2: "GAL", 3: "BDS", 6: "GLO"}

# Satellite label prefix per system name.
PRN_PREFIX = {
    "GPS": "G", "BDS": "C", "GAL": "E", "GLO": "R",
    "QZSS": "J", "IRNSS": "I", "SBAS": "S", "SBS": "S",
}

# Default signal per system for bands 1, 2 and 3 (SBAS has none).
DEFAULT_SIGNALS = {
    "GPS": ("GPS_L1CA", "GPS_L2C", "GPS_L5"),
    "GLO": ("GLO_L1CA", "GLO_L2C", "GLO_L3"),
    "GAL": ("GAL_L1BC", "GAL_E5a", "GAL_E5b"),
    "BDS": ("BDS_B1I", "BDS_B2I", "BDS_B3I"),
    "QZSS": ("QZS_L1CA", "QZS_L2C", "QZS_L5"),
}

# Carrier frequency in MHz of each signal name.
SIGNAL_MHZ = {
    "GPS_L1CA": 1575.42, "GPS_L1P": 1575.42, "GEO_L1": 1575.42, "QZS_L1CA": 1575.42,
    "GAL_L1BC": 1575.42, "GAL_E1": 1575.42,
    "GLO_L1CA": 1602.00, "GLO_L1P": 1602.00,
    "BDS_B1I": 1561.098,
    "GAL_E6BC": 1278.75,
    "BDS_B3I": 1268.52,
    "GLO_L2C": 1246.60, "GLO_L2CA": 1246.60, "GLO_L2P": 1246.60,
    "GPS_L2C": 1227.60, "GPS_L2PY": 1227.60, "QZS_L2C": 1227.60,
    "BDS_B2I": 1207.14, "GAL_E5b": 1207.14,
    "GLO_L3": 1202.025,
    "GAL_E5": 1191.795,
    "GPS_L5": 1176.45, "QZS_L5": 1176.45, "GAL_E5a": 1176.45, "SBAS_L5": 1176.45,
    "GEO_L5": 1176.45, "IRNSS_L5": 1176.45,
}

# Commercial receiver satellite numbers: inclusive range, label prefix, offset.
ISMR_RANGES = [
    (1, 37, "G", 0), (38, 61, "R", -37), (63, 68, "R", -38), (71, 106, "E", -70),
    (120, 140, "S", -100), (141, 180, "C", -140), (181, 187, "J", -180),
    (198, 215, "J", -157), (223, 245, "J", -180),
]

L1_MHZ = 1575.42
SPEED_OF_LIGHT = 299792458.0


def _literal_map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain(*mapping.items())])


def constellation_name(cons: Column | str) -> Column:
    """Numeric constellation code to system name; unknown codes give null.

    Values that are already names pass through unchanged, so the function can
    be applied to decoded and to named data alike.
    """
    c = F.col(cons) if isinstance(cons, str) else cons
    as_code = F.try_element_at(_literal_map(CONSTELLATION_NAMES),
                               c.cast("string").try_cast("smallint"))
    is_numeric = c.cast("string").try_cast("smallint").isNotNull()
    return F.when(is_numeric, as_code).otherwise(c.cast("string"))


def prn_label(system: Column | str, svid: Column | str) -> Column:
    """System prefix plus the satellite number padded to at least two digits."""
    s = F.col(system) if isinstance(system, str) else system
    n = F.col(svid) if isinstance(svid, str) else svid
    prefix = F.try_element_at(_literal_map(PRN_PREFIX), s)
    return F.concat(prefix, two_digits(n))


def two_digits(n: Column) -> Column:
    """Decimal text of an integer, zero-padded to at least two digits (longer numbers stay whole)."""
    text = n.cast("int").cast("string")
    return F.when((n >= 0) & (n < 10), F.concat(F.lit("0"), text)).otherwise(text)


def ismr_prn(svid: Column | str) -> Column:
    """Commercial receiver satellite number to satellite label (null outside all ranges)."""
    n = F.col(svid) if isinstance(svid, str) else svid
    expr = None
    for lo, hi, prefix, offset in ISMR_RANGES:
        label = F.concat(F.lit(prefix), two_digits(n + F.lit(offset)))
        cond = n.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def default_signal(system: Column | str, band: int) -> Column:
    """Default signal name of a system for band 1, 2 or 3 (null if none)."""
    s = F.col(system) if isinstance(system, str) else system
    mapping = {k: v[band - 1] for k, v in DEFAULT_SIGNALS.items()}
    return F.try_element_at(_literal_map(mapping), s)


def signal_mhz(signal: Column | str, table: dict | None = None) -> Column:
    """Carrier frequency in MHz of a signal name (null if unknown)."""
    s = F.col(signal) if isinstance(signal, str) else signal
    return F.try_element_at(_literal_map(table or SIGNAL_MHZ), s)
