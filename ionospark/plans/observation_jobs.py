"""Jobs over the level 0 observation table.

Each job takes a session and the folder holding the archive tables and
returns a DataFrame with a documented set of columns. Jobs never collect: the
caller decides whether to write, count or show.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import tec as tecf
from ..functions.gnss import constellation_name, prn_label
from ..functions.timefn import minute_bin, second_bin
from ..operators import series as S
from ..operators import series_kernels as SK
from ..operators.clock import median_clock
from ..operators.indices import MINUTE_KEYS, minute_indices
from ..operators.phase import detrend_phase as detrend_op
from ..operators.phase import with_series_parameters
from ..operators.prepare import SERIES_KEYS, clustered, labelled as labelled_rows, normalize as normalize_op
from ..operators.prepare import zero_to_null as zero_to_null_op
from ..operators.rate import recording_parameters, sampling_rate as sampling_rate_op
from ..session import shared_dir
from ..tables import load
from . import products as P
from pyspark.sql import types as T


def observations(spark: SparkSession, folder: str) -> DataFrame:
    """The level 0 observation table."""
    return load(spark, folder, "observations")


def normalized(spark: SparkSession, folder: str, bands=(1, 2)) -> DataFrame:
    """Normalized observations, each record once."""
    return normalize_op(observations(spark, folder), bands)


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows, clustered by satellite series in small tasks, each record once (one exchange in all)."""
    return S.dedupe_records(clustered(observations(spark, folder), small_tasks=True))


def clustered_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows clustered by satellite series; record copies kept."""
    return clustered(observations(spark, folder))


# ---------------------------------------------------------------- preparation


def decode_constellation(spark: SparkSession, folder: str) -> DataFrame:
    """System name of every constellation code present, with its number of rows (copies included)."""
    obs = observations(spark, folder)
    return obs.groupBy("cons").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "cons", constellation_name("cons").alias("cons_name"), "n_rows")


def prn_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Satellite label of every (constellation code, satellite number) pair seen."""
    pairs = observations(spark, folder).select("cons", "svid").distinct()
    return pairs.select("cons", "svid", prn_label(constellation_name("cons"), "svid").alias("prn"))


def time_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct records per recording and second, with the second's minute."""
    obs = observations(spark, folder).withColumns({"secbin": second_bin("datetime"), "minbin": minute_bin("datetime")})
    return obs.groupBy("recording", "secbin", "minbin").agg(F.count_distinct("seq").alias("n_records"))


def zero_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Every observation row with zero phase and SNR turned into nulls (ranges unchanged)."""
    out = zero_to_null_op(observations(spark, folder))
    return out.select("recording", "seq", "cph1", "cph2", "cph3", "snr1", "snr2", "snr3", "rng1", "rng2", "rng3")


def attach_signals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Default signal names and carrier frequencies of bands 1-3 for each record."""
    out = normalized(spark, folder, bands=(1, 2, 3))
    return out.select("recording", "seq", "sig_1", "sig_2", "sig_3", "freq_1", "freq_2", "freq_3")


def normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Observations prepared for analysis: names, labels, minute bins, signals, nulls for untracked values."""
    return normalized(spark, folder).select(
        "recording", "seq", "datetime", "minbin", "cons_name", "svid", "prn", "elev", "sig_1", "sig_2",
        "freq_1", "freq_2", "snr1", "snr2", "cph1", "cph2", "rng1", "rng2")


def combine_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """Split by firmware version, then union by name: v326 sets lack band 3 columns."""
    obs = observations(spark, folder)
    v325 = obs.filter(F.col("recording").endswith("_v325"))
    v326 = obs.filter(~F.col("recording").endswith("_v325")).drop("cph3", "rng3", "snr3", "leap", "lon", "lat", "hei")
    both = v325.unionByName(v326, allowMissingColumns=True)
    return both.select("recording", "seq", "datetime", "cph1", "cph2", "cph3",
                       F.when(F.col("cph3").isNotNull(), 3).otherwise(2).alias("n_bands"))


# ---------------------------------------------------------------- series


def sample_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds since the same satellite's previous sample, per record."""
    return S.sample_interval(labelled(spark, folder)).select("recording", "seq", "prn", "dt")


def dedupe_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """For records sharing a satellite and time stamp, the kept record and the group size."""
    return S.dedupe_epochs(labelled(spark, folder)).select(
        "recording", "seq", "prn", "datetime", "kept_seq", "is_kept", "n_same")


def interpolate_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Band 1 and 2 phase with gaps filled linearly by row position within each series."""
    out = S.interpolate_by_position(labelled(spark, folder), ["cph1", "cph2"])
    return out.select("recording", "seq", "cph1_filled", "cph2_filled")


def order_series(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """The first ``limit`` records of each recording in series order, ranked."""
    return S.order_series(labelled(spark, folder), limit).select("recording", "rank", "prn", "datetime", "seq")


def slice_observations(spark: SparkSession, folder: str, start=None, end=None, min_elev: float = 0,
                       prn_contains: str = "R", complete: bool = True) -> DataFrame:
    """Records in a time range, above an elevation, of matching satellites, optionally complete."""
    rows = normalize_op(observations(spark, folder), dedupe=False)
    out = S.slice_observations(rows, start, end, min_elev, prn_contains, complete).dropDuplicates(["recording", "seq"])
    return out.select("recording", "seq", "datetime", "prn", "elev", "cph1", "cph2")


def sample_satellites(spark: SparkSession, folder: str, start=dt.datetime(1980, 1, 6),
                      end=dt.datetime(2100, 1, 1), seed: int = 7) -> DataFrame:
    """All records in a time range of up to three seeded-random satellites per recording."""
    out = S.sample_satellites(labelled(spark, folder), start, end, seed)
    return out.select("recording", "seq", "prn", "datetime")


def resample_1s(spark: SparkSession, folder: str) -> DataFrame:
    """One row per satellite and second: each column's first non-null value."""
    cols = ["elev", "azim", "snr1", "snr2", "cph1", "cph2", "rng1", "rng2"]
    rows = labelled_rows(observations(spark, folder))
    return S.resample_1s(rows, cols).select("recording", "prn", "secbin", *cols)


def resample_1min(spark: SparkSession, folder: str, method="mean") -> DataFrame:
    """One row per satellite and minute with the chosen aggregate (mean by default here)."""
    cols = ["elev", "snr1", "snr2", "cph1", "sig_1"]
    out = S.resample_1min(clustered(observations(spark, folder), small_tasks=True), cols, method)
    return out.select("recording", "prn", "minbin", *[F.col(c).cast("double") if c != "sig_1" else F.col(c)
                                                      for c in cols])


def regrid(spark: SparkSession, folder: str, step_ms: int = 50) -> DataFrame:
    """Each series' band 1 phase on a fixed time grid, linear in time between grid samples."""
    return S.regrid(labelled(spark, folder), "cph1", step_ms).select("recording", "prn", "datetime", "cph1")


def sampling_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Each recording's sampling rate from its fullest satellite-minute."""
    return sampling_rate_op(observations(spark, folder))


def slip_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Each recording's cycle-slip threshold per band (median frequency over L1).

    Null for a recording without a satellite of known frequency.
    """
    obs = observations(spark, folder)
    params = recording_parameters(obs).select("recording", "threshold_1", "threshold_2")
    return obs.select("recording").distinct().join(params, "recording", "left")


def edge_gap_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Per record and band: whether it lies near a series end, a missing phase or a time gap."""
    rows = with_series_parameters(observations(spark, folder), small_tasks=True)
    return S.edge_gap_mask(S.dedupe_records(rows)).select("recording", "seq", "mask_1", "mask_2")


# ---------------------------------------------------------------- kernels


def _series_rows(spark: SparkSession, folder: str, bands=(1, 2)) -> DataFrame:
    return with_series_parameters(observations(spark, folder), bands)


def highpass(spark: SparkSession, folder: str) -> DataFrame:
    """Band 1 phase (radians, gaps filled) through the sixth-order high-pass filter."""
    rows = _series_rows(spark, folder)
    return SK.apply_series(rows, SERIES_KEYS, SK.highpass_kernel, [("filtered", T.DoubleType())],
                           inputs=["cph1"]).select("recording", "seq", "filtered")


def repair_slips(spark: SparkSession, folder: str) -> DataFrame:
    """Band 1 phase with cycle slips detected against a rolling median step and removed."""
    rows = _series_rows(spark, folder)
    return SK.apply_series(rows, SERIES_KEYS, SK.repair_kernel,
                           [("repaired", T.DoubleType()), ("slip", T.BooleanType())],
                           inputs=["cph1", "threshold_1"]).select("recording", "seq", "repaired", "slip")


def repair_slips_backfill(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    """Slip repair that fills bad steps from the next good step, without fallback."""
    rows = _series_rows(spark, folder)
    return SK.apply_series(rows, SERIES_KEYS, SK.backfill_kernel(threshold),
                           [("repaired", T.DoubleType()), ("slip", T.BooleanType())],
                           inputs=["cph1"]).select("recording", "seq", "repaired", "slip")


def equalize(spark: SparkSession, folder: str) -> DataFrame:
    """Band 1 phase with the high-frequency part of each long unbroken run boosted."""
    rows = clustered_rows(spark, folder)
    return SK.apply_series(rows, SERIES_KEYS, SK.equalize_kernel, [("equalized", T.DoubleType())],
                           inputs=["cph1"]).select("recording", "seq", "equalized")


def _minute_rows(spark: SparkSession, folder: str) -> DataFrame:
    return clustered_rows(spark, folder)


# Satellite-minute key on series-clustered rows (the raw series key keeps the clustering).
CLUSTERED_MINUTE = ("recording", "cons", "svid", "prn", "minbin")


def cross_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised cross-correlation of band 1 and 2 intensity at every lag, per satellite-minute."""
    out = SK.apply_series(_minute_rows(spark, folder), list(CLUSTERED_MINUTE), SK.cross_correlation_kernel,
                          [("lag", T.IntegerType()), ("value", T.DoubleType())],
                          keep=[], inputs=["snr1", "snr2"], explode=True)
    return out.select(*MINUTE_KEYS, "lag", "value")


def autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised autocorrelation of band 1 intensity at every lag, per satellite-minute."""
    out = SK.apply_series(_minute_rows(spark, folder), list(CLUSTERED_MINUTE), SK.autocorrelation_kernel,
                          [("lag", T.IntegerType()), ("value", T.DoubleType())],
                          keep=[], inputs=["snr1"], explode=True)
    return out.select(*MINUTE_KEYS, "lag", "value")


def decorrelation_time(spark: SparkSession, folder: str) -> DataFrame:
    """First lag where band 1 intensity decorrelates below 1/e, per satellite-minute."""
    rows = _series_rows(spark, folder)
    out = SK.apply_series(rows, list(CLUSTERED_MINUTE), SK.decorrelation_kernel,
                          [("n", T.LongType()), ("lag", T.IntegerType()), ("tau_s", T.DoubleType()),
                           ("tau_legacy", T.DoubleType())],
                          keep=[], inputs=["snr1"], explode=True)
    return out.select(*MINUTE_KEYS, "n", "lag", "tau_s", "tau_legacy")


def detrend_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Detrended phase, slip and edge flags per band for every labelled record."""
    return detrend_op(observations(spark, folder)).select(
        "recording", "seq", "prn", "detrended_cph1", "detrended_cph2", "cycleslips_cph1", "cycleslips_cph2",
        "edgegap_mask_cph1", "edgegap_mask_cph2")


# ---------------------------------------------------------------- TEC


def carrier_tec(spark: SparkSession, folder: str) -> DataFrame:
    """Slant TEC (electrons/m²) from the two carrier phases of each record."""
    n = normalized(spark, folder)
    return n.select("recording", "seq", tecf.carrier_tec("cph1", "cph2", "freq_1", "freq_2").alias("carrier_tec"))


def code_tec(spark: SparkSession, folder: str) -> DataFrame:
    """Slant TEC (electrons/m²) from the two pseudoranges of each record."""
    n = normalized(spark, folder)
    return n.select("recording", "seq", tecf.code_tec("rng1", "rng2", "freq_1", "freq_2").alias("code_tec"))


def add_tec(spark: SparkSession, folder: str, bands=(1, 2)) -> DataFrame:
    """Slip-repaired carrier TEC and code TEC in TEC units per record, for each pair with band 1."""
    columns = [f"tec_{kind}{pair}" for pair in P.tec_pairs(bands) for kind in ("cph", "rng")]
    return P.tec_series(observations(spark, folder), bands).select("recording", "seq", *columns)


def detrended_tec(spark: SparkSession, folder: str, bands=(1, 2)) -> DataFrame:
    """TEC fluctuation (TEC units) per record from the detrended phases, for each pair with band 1."""
    return P.phase_products(observations(spark, folder), bands, LEAN_CARRY).select(
        "recording", "seq", *(f"tec{pair}" for pair in P.tec_pairs(bands)))


# ---------------------------------------------------------------- clock and indices


# Columns the per-observation phase jobs need from the detrend kernel (the rest stay in the JVM).
LEAN_CARRY = P.INDEX_INPUTS + ("fs",)


def _phases(spark: SparkSession, folder: str) -> DataFrame:
    return P.phase_products(observations(spark, folder), carry=LEAN_CARRY)


def receiver_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency-scaled detrended phases and the epoch's receiver clock estimate per record."""
    return _phases(spark, folder).select("recording", "seq", "v1", "v2", "clock_term")


def remove_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Detrended phases with the receiver clock removed, per record."""
    return _phases(spark, folder).select("recording", "seq", "detrended_noclk_cph1", "detrended_noclk_cph2")


def process_phases(spark: SparkSession, folder: str) -> DataFrame:
    """The full phase chain per record: rate, detrended phases, flags, clock and clock-free phases."""
    return P.process_phases(observations(spark, folder))


def median_clock_job(spark: SparkSession, folder: str, exclude_sbas: bool = True, warmup_epochs: int = 0,
                     nominal_mhz: float | None = None) -> DataFrame:
    """Band 1 detrended phase minus the epoch's median over satellites (simple clock removal)."""
    det = _phases(spark, folder)
    return median_clock(det, exclude_sbas, warmup_epochs, nominal_mhz).select("recording", "seq", "clock1", "corrected1")


def _minute_products(spark: SparkSession, folder: str) -> DataFrame:
    return minute_indices(_phases(spark, folder), firsts=())


def _s4_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """S4 moments per satellite-minute over each record once; no exchange after the clustering."""
    return minute_indices(labelled(spark, folder), phase=False, firsts=(), keys=CLUSTERED_MINUTE)


def s4(spark: SparkSession, folder: str) -> DataFrame:
    """Amplitude scintillation index S4 per satellite-minute and band."""
    return _s4_minutes(spark, folder).select(*MINUTE_KEYS, "s4_1", "s4_2")


def s4_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """S4 with the receiver noise contribution removed, per satellite-minute and band."""
    return _s4_minutes(spark, folder).select(*MINUTE_KEYS, "s4_corrected_1", "s4_corrected_2")


def sigma_phi(spark: SparkSession, folder: str) -> DataFrame:
    """Phase scintillation index sigma-phi per satellite-minute and band."""
    return _minute_products(spark, folder).select(*MINUTE_KEYS, "sigma_phi_1", "sigma_phi_2")


def sample_count(spark: SparkSession, folder: str) -> DataFrame:
    """Clock-free phase samples per satellite-minute and band."""
    return _minute_products(spark, folder).select(*MINUTE_KEYS, "n_1", "n_2")


def slip_count(spark: SparkSession, folder: str) -> DataFrame:
    """Cycle slips per satellite-minute and band."""
    return _minute_products(spark, folder).select(*MINUTE_KEYS, "n_cycleslip_1", "n_cycleslip_2")


def quality_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Whether any sample of the satellite-minute is edge or gap masked, per band."""
    return _minute_products(spark, folder).select(*MINUTE_KEYS, "quality_1", "quality_2")


def attach_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each record with its satellite-minute indices."""
    rows = P.full_rate_products(observations(spark, folder), carry=LEAN_CARRY)
    return rows.select("recording", "seq", "minbin", "s4_1", "sigma_phi_1", "n_1", "n_cycleslip_1", "quality_1")


def full_rate_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with normalized fields, phase products, TEC and its minute indices."""
    return P.full_rate_products(observations(spark, folder))


def level3_columns(bands=(1, 2)) -> list[str]:
    """The published columns of the one-minute product."""
    indices = ("s4", "s4_corrected", "sigma_phi", "n", "n_cycleslip", "quality")
    return ["recording", "prn", "minbin", "elev", "azim", *(f"{name}_{b}" for name in indices for b in bands),
            *(f"tec{pair}" for pair in P.tec_pairs(bands))]


LEVEL3_COLUMNS = level3_columns()
LEVEL2_COLUMNS = ["recording", "prn", "secbin", "minbin", "elev", "snr1", "detrended_noclk_cph1",
                  "edgegap_mask_cph1", "s4_1", "sigma_phi_1", "n_1", "quality_1"]


def process_level3(spark: SparkSession, folder: str, output: str | None = None, bands=(1, 2)) -> DataFrame:
    """Write the one-minute product partitioned by recording (in the shared folder unless
    ``output`` is given) and return the stored rows."""
    target = output or shared_dir(spark, "level3-" + uuid.uuid4().hex)
    return P.process(observations(spark, folder), "lvl3", target, bands).select(*level3_columns(bands))


def process_level2(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the one-second product partitioned by recording and return the stored rows."""
    target = output or shared_dir(spark, "level2-" + uuid.uuid4().hex)
    return P.process(observations(spark, folder), "lvl2", target).select(*LEVEL2_COLUMNS)


def interval_sigma(spark: SparkSession, folder: str, start=None, end=None, prn_contains: str = "",
                   nominal=(1574.0, 1227.0)) -> DataFrame:
    """Phase scintillation of each satellite over a time range, for short and long recordings (``sigma_in_range``)."""
    obs = observations(spark, folder).unionByName(load(spark, folder, "long_observations"))
    return sigma_in_range(obs, start, end, prn_contains, nominal)


def sigma_in_range(obs: DataFrame, start=None, end=None, prn_contains: str = "", nominal=(1574.0, 1227.0)) -> DataFrame:
    """Per (recording, prn): spread of the phase minus the clock at a nominal frequency, over a time range.

    Without ``start`` the range begins 240 s after the recording's first
    record, when the phase filter has settled. Only rows above the horizon with
    both corrected phases count.
    """
    rows = P.phase_products(obs, carry=("datetime", "minbin", "elev", "cph1", "cph2", "freq_1", "freq_2"))
    rows = S.slice_observations(rows, start, end, 0, prn_contains, complete=True)
    if start is None:
        begins = obs.groupBy("recording").agg(F.min("datetime").alias("begins"))
        rows = rows.join(begins, "recording").where("datetime >= begins + INTERVAL 240 SECONDS")
    d1, d2 = (F.col(f"detrended_cph{b}") - F.col("clock_term") * F.lit(mhz) for b, mhz in zip((1, 2), nominal))
    used = rows.withColumns({"d1": d1, "d2": d2}).where("d1 IS NOT NULL AND d2 IS NOT NULL")
    return used.groupBy("recording", "prn").agg(
        F.stddev_pop("d1").alias("sigma_phi_1"), F.stddev_pop("d2").alias("sigma_phi_2"),
        F.median("freq_1").alias("freq1"), F.median("freq_2").alias("freq2"), F.count("*").alias("n"))


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

# Satellite label of a (cons, svid) row; null for unknown constellations.
_PRN_SQL = ("CASE cons WHEN 0 THEN 'G' WHEN 1 THEN 'S' WHEN 2 THEN 'E' WHEN 3 THEN 'C' WHEN 6 THEN 'R' END"
            " || printf('%02d', svid)")
# Distinct records with a satellite label, GLONASS slot 255 removed.
_LABELLED_SQL = ("SELECT DISTINCT * FROM observations WHERE cons IN (0, 1, 2, 3, 6) AND NOT (cons = 6 AND svid = 255)")

DECODE_CONSTELLATION_SQL = """
SELECT cons,
       CASE cons WHEN 0 THEN 'GPS' WHEN 1 THEN 'SBS' WHEN 2 THEN 'GAL' WHEN 3 THEN 'BDS' WHEN 6 THEN 'GLO' END AS cons_name,
       count(*) AS n_rows
FROM observations GROUP BY cons
"""

PRN_LABEL_SQL = f"""
SELECT cons, svid, {_PRN_SQL} AS prn FROM (SELECT DISTINCT cons, svid FROM observations)
"""

TIME_BINS_SQL = """
SELECT recording, date_trunc('second', datetime) AS secbin, date_trunc('minute', datetime) AS minbin,
       count(DISTINCT seq) AS n_records
FROM observations GROUP BY ALL
"""

ZERO_TO_NULL_SQL = """
SELECT recording, seq, nullif(cph1, 0) AS cph1, nullif(cph2, 0) AS cph2, nullif(cph3, 0) AS cph3,
       nullif(snr1, 0) AS snr1, nullif(snr2, 0) AS snr2, nullif(snr3, 0) AS snr3, rng1, rng2, rng3
FROM observations
"""

SAMPLING_RATE_SQL = f"""
WITH c AS (SELECT recording, cons, svid, date_trunc('minute', datetime) AS m, count(*) AS k
           FROM ({_LABELLED_SQL}) GROUP BY ALL),
     r AS (SELECT recording, max(k) AS max_count FROM c GROUP BY recording)
SELECT recording, max_count,
       CASE WHEN abs(max_count - 600) < 10 THEN 10 WHEN abs(max_count - 1200) < 10 THEN 20
            WHEN abs(max_count - 2400) < 10 THEN 40 WHEN abs(max_count - 3000) < 10 THEN 50 END AS fs
FROM r
"""

_S4_MINUTES_SQL = f"""
WITH i AS (SELECT recording, {_PRN_SQL} AS prn, date_trunc('minute', datetime) AS minbin,
                  pow(10, nullif(snr1, 0) / 10.0) AS i1, pow(10, nullif(snr2, 0) / 10.0) AS i2
           FROM ({_LABELLED_SQL})),
     m AS (SELECT recording, prn, minbin, avg(i1) AS m1, stddev_pop(i1) AS d1, avg(i2) AS m2, stddev_pop(i2) AS d2
           FROM i GROUP BY ALL)
"""

S4_SQL = _S4_MINUTES_SQL + """
SELECT recording, prn, minbin, CASE WHEN m1 > 0 THEN d1 / m1 END AS s4_1, CASE WHEN m2 > 0 THEN d2 / m2 END AS s4_2
FROM m
"""

S4_CORRECTED_SQL = _S4_MINUTES_SQL + """
, v AS (SELECT *, CASE WHEN m1 > 0 THEN d1 / m1 END AS s1, CASE WHEN m2 > 0 THEN d2 / m2 END AS s2 FROM m)
SELECT recording, prn, minbin,
       CASE WHEN s1 IS NULL THEN NULL WHEN s1 * s1 - (100 / m1) * (1 + 500 / (19 * m1)) > 0
            THEN sqrt(s1 * s1 - (100 / m1) * (1 + 500 / (19 * m1))) ELSE 0 END AS s4_corrected_1,
       CASE WHEN s2 IS NULL THEN NULL WHEN s2 * s2 - (100 / m2) * (1 + 500 / (19 * m2)) > 0
            THEN sqrt(s2 * s2 - (100 / m2) * (1 + 500 / (19 * m2))) ELSE 0 END AS s4_corrected_2
FROM v
"""

# Band 1 and band 2 default frequencies (MHz) per constellation code.
_F1_SQL = "CASE cons WHEN 0 THEN 1575.42 WHEN 2 THEN 1575.42 WHEN 3 THEN 1561.098 WHEN 6 THEN 1602.0 END"
_F2_SQL = "CASE cons WHEN 0 THEN 1227.60 WHEN 2 THEN 1176.45 WHEN 3 THEN 1207.14 WHEN 6 THEN 1246.60 END"

CODE_TEC_SQL = f"""
WITH n AS (SELECT DISTINCT recording, seq, cons, svid, rng1, rng2 FROM observations WHERE NOT (cons = 6 AND svid = 255)),
     f AS (SELECT recording, seq, nullif(rng1, 0) AS r1, nullif(rng2, 0) AS r2,
                  {_F1_SQL} * 1e6 AS f1, {_F2_SQL} * 1e6 AS f2 FROM n)
SELECT recording, seq, f1 * f1 * f2 * f2 / (40.3 * (f1 * f1 - f2 * f2)) * (r2 - r1) AS code_tec FROM f
"""

CARRIER_TEC_SQL = f"""
WITH n AS (SELECT DISTINCT recording, seq, cons, svid, cph1, cph2 FROM observations WHERE NOT (cons = 6 AND svid = 255)),
     f AS (SELECT recording, seq, nullif(cph1, 0) AS c1, nullif(cph2, 0) AS c2,
                  {_F1_SQL} * 1e6 AS f1, {_F2_SQL} * 1e6 AS f2 FROM n)
SELECT recording, seq,
       f1 * f1 * f2 * f2 / (40.3 * (f1 * f1 - f2 * f2)) * (c1 * 299792458.0 / f1 - c2 * 299792458.0 / f2) AS carrier_tec
FROM f
"""

SLIP_THRESHOLD_SQL = f"""
WITH n AS (SELECT recording, {_F1_SQL} AS f1, {_F2_SQL} AS f2 FROM ({_LABELLED_SQL}))
SELECT recording, median(f1) / 1575.42 AS threshold_1, median(f2) / 1575.42 AS threshold_2 FROM n GROUP BY recording
"""

SAMPLE_INTERVAL_SQL = f"""
WITH n AS (SELECT recording, seq, {_PRN_SQL} AS prn, datetime FROM ({_LABELLED_SQL}))
SELECT recording, seq, prn,
       (epoch_us(datetime) - epoch_us(lag(datetime) OVER (PARTITION BY recording, prn ORDER BY datetime, seq))) / 1e6 AS dt
FROM n
"""

DEDUPE_EPOCHS_SQL = f"""
WITH n AS (SELECT recording, seq, {_PRN_SQL} AS prn, datetime FROM ({_LABELLED_SQL}))
SELECT recording, seq, prn, datetime,
       min(seq) OVER (PARTITION BY recording, prn, datetime) AS kept_seq,
       seq = min(seq) OVER (PARTITION BY recording, prn, datetime) AS is_kept,
       count(*) OVER (PARTITION BY recording, prn, datetime) AS n_same
FROM n
"""

ORDER_SERIES_SQL = f"""
WITH n AS (SELECT recording, seq, {_PRN_SQL} AS prn, datetime FROM ({_LABELLED_SQL})),
     r AS (SELECT recording, CAST(row_number() OVER (PARTITION BY recording ORDER BY prn, datetime, seq) AS INTEGER) AS rank,
                  prn, datetime, seq FROM n)
SELECT * FROM r WHERE rank <= 100
"""

# Normalized rows: names, labels, minute bins, default signals and frequencies, zero phase/SNR as null.
_NORMALIZED_SQL = f"""
SELECT DISTINCT recording, seq, datetime, date_trunc('minute', datetime) AS minbin,
       CASE cons WHEN 0 THEN 'GPS' WHEN 1 THEN 'SBS' WHEN 2 THEN 'GAL' WHEN 3 THEN 'BDS' WHEN 6 THEN 'GLO' END AS cons_name,
       svid, {_PRN_SQL} AS prn, elev,
       CASE cons WHEN 0 THEN 'GPS_L1CA' WHEN 2 THEN 'GAL_L1BC' WHEN 3 THEN 'BDS_B1I' WHEN 6 THEN 'GLO_L1CA' END AS sig_1,
       CASE cons WHEN 0 THEN 'GPS_L2C' WHEN 2 THEN 'GAL_E5a' WHEN 3 THEN 'BDS_B2I' WHEN 6 THEN 'GLO_L2C' END AS sig_2,
       {_F1_SQL} AS freq_1, {_F2_SQL} AS freq_2,
       nullif(snr1, 0) AS snr1, nullif(snr2, 0) AS snr2, nullif(cph1, 0) AS cph1, nullif(cph2, 0) AS cph2, rng1, rng2, azim
FROM observations WHERE NOT (cons = 6 AND svid = 255)
"""

NORMALIZE_SQL = f"""
SELECT recording, seq, datetime, minbin, cons_name, svid, prn, elev, sig_1, sig_2, freq_1, freq_2,
       snr1, snr2, cph1, cph2, rng1, rng2
FROM ({_NORMALIZED_SQL})
"""

RESAMPLE_1S_SQL = f"""
SELECT recording, prn, date_trunc('second', datetime) AS secbin,
       arg_min(elev, (datetime, seq)) FILTER (WHERE elev IS NOT NULL) AS elev,
       arg_min(azim, (datetime, seq)) FILTER (WHERE azim IS NOT NULL) AS azim,
       arg_min(snr1, (datetime, seq)) FILTER (WHERE snr1 IS NOT NULL) AS snr1,
       arg_min(snr2, (datetime, seq)) FILTER (WHERE snr2 IS NOT NULL) AS snr2,
       arg_min(cph1, (datetime, seq)) FILTER (WHERE cph1 IS NOT NULL) AS cph1,
       arg_min(cph2, (datetime, seq)) FILTER (WHERE cph2 IS NOT NULL) AS cph2,
       arg_min(rng1, (datetime, seq)) FILTER (WHERE rng1 IS NOT NULL) AS rng1,
       arg_min(rng2, (datetime, seq)) FILTER (WHERE rng2 IS NOT NULL) AS rng2
FROM ({_NORMALIZED_SQL}) WHERE prn IS NOT NULL GROUP BY ALL
"""

RESAMPLE_1MIN_SQL = f"""
SELECT recording, prn, minbin, avg(elev) AS elev, avg(snr1) AS snr1, avg(snr2) AS snr2, avg(cph1) AS cph1,
       arg_min(sig_1, (datetime, seq)) FILTER (WHERE sig_1 IS NOT NULL) AS sig_1
FROM ({_NORMALIZED_SQL}) WHERE prn IS NOT NULL GROUP BY ALL
"""

INTERPOLATE_NULLS_SQL = f"""
WITH n AS (SELECT recording, seq, prn, cph1, cph2,
                  row_number() OVER (PARTITION BY recording, prn ORDER BY datetime, seq) - 1 AS p
           FROM ({_NORMALIZED_SQL}) WHERE prn IS NOT NULL),
     k AS (SELECT *,
                  last(CASE WHEN cph1 IS NOT NULL THEN p END IGNORE NULLS) OVER w_fwd AS a1,
                  first(CASE WHEN cph1 IS NOT NULL THEN p END IGNORE NULLS) OVER w_bwd AS b1,
                  last(CASE WHEN cph2 IS NOT NULL THEN p END IGNORE NULLS) OVER w_fwd AS a2,
                  first(CASE WHEN cph2 IS NOT NULL THEN p END IGNORE NULLS) OVER w_bwd AS b2
           FROM n
           WINDOW w_fwd AS (PARTITION BY recording, prn ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  w_bwd AS (PARTITION BY recording, prn ORDER BY p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
     v AS (SELECT k.*, x1.cph1 AS va1, y1.cph1 AS vb1, x2.cph2 AS va2, y2.cph2 AS vb2
           FROM k
           LEFT JOIN n x1 ON x1.recording = k.recording AND x1.prn = k.prn AND x1.p = k.a1
           LEFT JOIN n y1 ON y1.recording = k.recording AND y1.prn = k.prn AND y1.p = k.b1
           LEFT JOIN n x2 ON x2.recording = k.recording AND x2.prn = k.prn AND x2.p = k.a2
           LEFT JOIN n y2 ON y2.recording = k.recording AND y2.prn = k.prn AND y2.p = k.b2)
SELECT recording, seq,
       CASE WHEN cph1 IS NOT NULL THEN cph1
            WHEN va1 IS NOT NULL AND vb1 IS NOT NULL THEN va1 + (vb1 - va1) * (p - a1) / (b1 - a1)
            ELSE coalesce(va1, vb1) END AS cph1_filled,
       CASE WHEN cph2 IS NOT NULL THEN cph2
            WHEN va2 IS NOT NULL AND vb2 IS NOT NULL THEN va2 + (vb2 - va2) * (p - a2) / (b2 - a2)
            ELSE coalesce(va2, vb2) END AS cph2_filled
FROM v
"""

COMBINE_RECORDINGS_SQL = """
SELECT recording, seq, datetime, cph1, cph2, cph3, CASE WHEN cph3 IS NOT NULL THEN 3 ELSE 2 END AS n_bands
FROM observations
"""

EDGE_GAP_MASK_SQL = f"""
WITH n AS (SELECT * FROM ({_NORMALIZED_SQL}) WHERE prn IS NOT NULL),
     r AS (SELECT recording, fs FROM ({SAMPLING_RATE_SQL})),
     p AS (SELECT n.recording, n.seq, n.prn, n.cph1, n.cph2, r.fs,
                  row_number() OVER w - 1 AS pos,
                  count(*) OVER (PARTITION BY n.recording, n.prn) - 1 AS last,
                  epoch_us(n.datetime) - epoch_us(lag(n.datetime) OVER w) AS dt_us
           FROM n LEFT JOIN r ON n.recording = r.recording
           WINDOW w AS (PARTITION BY n.recording, n.prn ORDER BY n.datetime, n.seq)),
     b AS (SELECT *, round(fs * 180) AS pad,
                  (pos = 0 OR pos = last OR cph1 IS NULL OR coalesce(dt_us > 2000000, false)) AS b1,
                  (pos = 0 OR pos = last OR cph2 IS NULL OR coalesce(dt_us > 2000000, false)) AS b2
           FROM p),
     m AS (SELECT *,
                  max(CASE WHEN b1 THEN pos END) OVER wf AS p1, min(CASE WHEN b1 THEN pos END) OVER wb AS q1,
                  max(CASE WHEN b2 THEN pos END) OVER wf AS p2, min(CASE WHEN b2 THEN pos END) OVER wb AS q2
           FROM b
           WINDOW wf AS (PARTITION BY recording, prn ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                  wb AS (PARTITION BY recording, prn ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT recording, seq,
       CASE WHEN fs IS NULL THEN false ELSE coalesce(pos - p1 <= pad OR q1 - pos <= pad, false) END AS mask_1,
       CASE WHEN fs IS NULL THEN false ELSE coalesce(pos - p2 <= pad OR q2 - pos <= pad, false) END AS mask_2
FROM m
"""

REGRID_SQL = f"""
WITH n AS (SELECT * FROM ({_NORMALIZED_SQL}) WHERE prn IS NOT NULL AND cph1 IS NOT NULL),
     s AS (SELECT recording, prn, min(epoch_us(datetime)) AS t0, max(epoch_us(datetime)) AS t1 FROM n GROUP BY ALL),
     g AS (SELECT recording, prn, t0, unnest(generate_series(0, (t1 - t0) // 50000)) AS k FROM s),
     o AS (SELECT n.recording, n.prn, (epoch_us(n.datetime) - s.t0) // 50000 AS k, arg_min(n.cph1, n.seq) AS v
           FROM n JOIN s ON n.recording = s.recording AND n.prn = s.prn
           WHERE (epoch_us(n.datetime) - s.t0) % 50000 = 0 GROUP BY ALL),
     j AS (SELECT g.recording, g.prn, g.t0, g.k, o.v FROM g LEFT JOIN o ON g.recording = o.recording AND g.prn = o.prn AND g.k = o.k),
     f AS (SELECT *,
                  last(CASE WHEN v IS NOT NULL THEN {{'k': k, 'v': v}} END IGNORE NULLS) OVER (
                      PARTITION BY recording, prn ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a,
                  first(CASE WHEN v IS NOT NULL THEN {{'k': k, 'v': v}} END IGNORE NULLS) OVER (
                      PARTITION BY recording, prn ORDER BY k ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS b
           FROM j)
SELECT recording, prn, timezone('UTC', make_timestamp(t0 + k * 50000)) AS datetime,
       CASE WHEN v IS NOT NULL THEN v
            WHEN b IS NOT NULL THEN a.v + (b.v - a.v) * (k - a.k) / (b.k - a.k)
            ELSE a.v END AS cph1
FROM f
"""
