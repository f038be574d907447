"""Aggregate and statistic expressions used by the scintillation indices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def intensity(snr_dbhz: Column | str) -> Column:
    """Linear signal intensity 10^(snr/10) from SNR in dB-Hz."""
    return F.pow(F.lit(10.0), _col(snr_dbhz).cast("double") / F.lit(10.0))


def s4_from_moments(std_pop: Column, mean: Column) -> Column:
    """S4 = population std / mean of intensity; null without samples or with mean <= 0."""
    return F.when(mean > 0, std_pop / mean)


def s4_corrected_from_moments(std_pop: Column, mean: Column) -> Column:
    """S4 with the receiver noise term ``(100/m)(1 + 500/(19 m))`` removed; 0 when not positive."""
    s4 = s4_from_moments(std_pop, mean)
    v = s4 * s4 - (F.lit(100.0) / mean) * (F.lit(1.0) + F.lit(500.0) / (F.lit(19.0) * mean))
    return F.when(s4.isNull(), F.lit(None).cast("double")).when(v > 0, F.sqrt(v)).otherwise(F.lit(0.0))


def array_median(values: Column) -> Column:
    """Exact median of the non-null doubles of an array; even counts average the middle pair."""
    def middle(arr: Column) -> Column:
        n = F.size(arr)
        return F.when(n > 0, (F.element_at(arr, F.floor((n + 1) / 2).cast("int"))
                              + F.element_at(arr, F.floor(n / 2).cast("int") + 1)) / F.lit(2.0))

    # as the only element of an array, the sorted values are sorted once for all their uses
    ordered = F.array(F.sort_array(F.filter(values, lambda x: x.isNotNull())))
    return F.element_at(F.transform(ordered, middle), 1)


# Bits left for the record position below the time offset in ``bin_order_key``.
SEQ_BITS = 37


def bin_order_key(ts: Column | str, bin_start: Column | str, seq: Column | str = "seq") -> Column:
    """One long that orders rows of a time bin by (datetime, seq).

    The microsecond offset from the bin start (under 2^26 for a minute) sits
    above the record position (under 2^37), so the key fits 63 bits. A long
    key keeps ``min_by`` in hash aggregation, where a struct key would force
    a sort of every row.
    """
    offset = F.unix_micros(_col(ts)) - F.unix_micros(_col(bin_start))
    return F.shiftleft(offset, SEQ_BITS) + _col(seq)


def first_in_bin(value: Column | str, ts: Column | str, bin_start: Column | str,
                 seq: Column | str = "seq") -> Column:
    """Aggregate: first non-null value in (datetime, seq) order within a time bin."""
    v = _col(value)
    return F.min_by(v, F.when(v.isNotNull(), bin_order_key(ts, bin_start, seq)))
