"""Preparing level 0 observations for analysis.

``normalize`` names systems, labels satellites, bins time, attaches default
signals and frequencies, and turns zero phase or SNR into nulls. It is a pure
projection plus one filter, so Catalyst fuses it into the scan's code
generation and pushes column pruning to Parquet.

Repeated log chunks produce exact copies of rows with the same
``(recording, seq)``. Deduplication is a shuffle, so it is done where the data
is already clustered by a key that copies share (see ``clustered``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.gnss import constellation_name, default_signal, prn_label, signal_mhz
from ..functions.timefn import minute_bin

BAND_COLUMNS = ("cph", "snr")


def zero_to_null(df: DataFrame) -> DataFrame:
    """Zero carrier phase or SNR means "not tracked": make it null. Ranges keep zeros."""
    cols = {c: F.nullif(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in df.columns
            if c[:3] in BAND_COLUMNS and c[3:].isdigit()}
    return df.withColumns(cols)


def attach_signals(df: DataFrame, bands: Sequence[int] = (1, 2), system: str = "cons_name") -> DataFrame:
    """Add ``sig_<i>`` (default per system unless present) and ``freq_<i>`` in MHz."""
    out = {}
    for b in bands:
        sig = F.col(f"sig_{b}") if f"sig_{b}" in df.columns else default_signal(system, b)
        out[f"sig_{b}"] = sig
    df = df.withColumns(out)
    return df.withColumns({f"freq_{b}": signal_mhz(f"sig_{b}").cast("double") for b in bands})


def drop_invalid_glonass(df: DataFrame, system: str = "cons_name") -> DataFrame:
    """Remove GLONASS rows of unknown slot (svid 255); null-safe so unknown systems survive."""
    return df.filter(~((F.col(system) == "GLO") & (F.col("svid") == 255)).eqNullSafe(True))


SERIES_KEYS = ("recording", "cons", "svid")


def known_satellites(df: DataFrame) -> DataFrame:
    """Rows whose constellation is known (so they get a satellite label), GLONASS slot 255 excluded.

    Works on raw level 0 columns, so it can run before normalization.
    """
    name = constellation_name("cons")
    return df.filter(name.isNotNull() & ~((name == "GLO") & (F.col("svid") == 255)))


#: Tasks that rows are spread over before they are sorted, unless the session asks for more shuffle partitions.
SORT_TASKS = 128


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows clustered by ``keys`` over many small tasks.

    Without a number of partitions, adaptive execution merges them into about
    one per core, and what a task sorts or aggregates in memory is then the
    table divided by the cores.
    """
    tasks = max(SORT_TASKS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(tasks, *keys)


def clustered(obs: DataFrame, bands: Sequence[int] = (1, 2), small_tasks: bool = False) -> DataFrame:
    """Normalized rows with a satellite label, hash-clustered by satellite series.

    The exchange moves raw level 0 columns keyed by ``(recording, cons, svid)``
    (the same groups as ``(recording, prn)``: the label is a function of the
    two) and normalization runs after it, on every task. Any later grouping,
    window or kernel whose keys include these three needs no further exchange,
    and record copies can be dropped locally. Jobs that sort the rows ask for
    ``small_tasks`` (see ``spread``).
    """
    rows = known_satellites(obs)
    rows = spread(rows, *SERIES_KEYS) if small_tasks else rows.repartition(*SERIES_KEYS)
    return normalize(rows, bands, dedupe=False)


def labelled(obs: DataFrame, bands: Sequence[int] = (1, 2)) -> DataFrame:
    """Normalized rows with a satellite label where they lie, copies included.

    For aggregates that copies don't change: they shrink the rows before the exchange.
    """
    return normalize(known_satellites(obs), bands, dedupe=False)


def normalize(df: DataFrame, bands: Sequence[int] = (1, 2), dedupe: bool = True) -> DataFrame:
    """Level 0 rows to analysis rows.

    Adds ``cons_name``, ``prn``, ``minbin``, ``sig_<i>``, ``freq_<i>``; zero phase
    and SNR become null; GLONASS slot 255 rows are dropped. With ``dedupe`` the
    repeated ``(recording, seq)`` copies are removed here (one shuffle); pipelines
    that cluster by satellite later pass ``dedupe=False`` and remove copies there.
    """
    out = df.withColumn("cons_name", constellation_name("cons"))
    out = drop_invalid_glonass(out)
    out = out.withColumns({
        "minbin": minute_bin("datetime"),
        "prn": prn_label("cons_name", "svid"),
    })
    out = attach_signals(out, bands)
    out = zero_to_null(out)
    if dedupe:
        out = out.dropDuplicates(["recording", "seq"])
    return out
