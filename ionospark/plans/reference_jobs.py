"""Jobs that involve stations, the commercial receiver's ISMR files, legacy
products and long-format measurement exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import dip_latitude as dip_latitude_expr
from ..functions.gnss import ismr_prn as ismr_prn_expr
from ..operators import signals as G
from ..operators import stations as ST
from ..operators import validation as V
from ..operators.prepare import labelled
from ..operators.series import SERIES, resample_first
from ..sources.textlogs import read_ismr as read_ismr_op
from ..sources.textlogs import read_measurements as read_measurements_op
from ..sources.textlogs import satellite_numbers
from ..tables import load
from . import products as P
from .observation_jobs import LEVEL3_COLUMNS, observations, sigma_in_range

# ---------------------------------------------------------------- stations and geometry


def stations(spark: SparkSession, folder: str) -> DataFrame:
    """The station table."""
    return load(spark, folder, "stations")


def positions(spark: SparkSession, folder: str) -> DataFrame:
    """Receiver position parsed from each recording's name."""
    return ST.file_position(observations(spark, folder))


def file_position(spark: SparkSession, folder: str) -> DataFrame:
    """Receiver latitude and longitude parsed from each recording's name."""
    return positions(spark, folder)


def haversine(spark: SparkSession, folder: str) -> DataFrame:
    """Distance from every recording's position to every station."""
    return ST.station_distances(positions(spark, folder), stations(spark, folder))


def nearest_station(spark: SparkSession, folder: str, tol_km: float = 1.0) -> DataFrame:
    """Each recording's nearest station, with its code when within the tolerance."""
    return ST.nearest_station(positions(spark, folder), stations(spark, folder), tol_km)


def attach_station(spark: SparkSession, folder: str, tol_km: float = 1.0) -> DataFrame:
    """Station code, receiver position and inclination of recordings at a coded station."""
    return ST.attach_station(positions(spark, folder), stations(spark, folder), tol_km)


def dip_latitude(spark: SparkSession, folder: str) -> DataFrame:
    """Magnetic dip latitude of each station."""
    return ST.dip_latitudes(stations(spark, folder))


def station_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's 30-degree-elevation coverage outline on the ionospheric shell."""
    return ST.station_footprint(stations(spark, folder))


def pierce_point(spark: SparkSession, folder: str, height_km: float = 350.0) -> DataFrame:
    """Ionospheric pierce point of each satellite-minute's line of sight."""
    minutes = resample_first(labelled(observations(spark, folder)), [*SERIES, "minbin"], ["elev", "azim"])
    pos = positions(spark, folder).filter(F.col("lat").isNotNull())
    m = minutes.filter(F.col("elev").isNotNull() & F.col("azim").isNotNull()).join(
        pos.select("recording", F.col("lat").alias("lat0"), F.col("lon").alias("lon0")), "recording")
    return ST.with_pierce_point(m, height_km=height_km).select("recording", "prn", "minbin", "ipp_lat", "ipp_lon")


def pierce_point_products(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute products with station, dip latitude and pierce point, for maps."""
    l3 = P.level3(observations(spark, folder))
    att = ST.attach_station(positions(spark, folder), stations(spark, folder))
    att = att.withColumn("dip_lat", dip_latitude_expr("dip0"))
    rows = (l3.join(att, "recording")
            .filter(F.col("elev").isNotNull() & F.col("azim").isNotNull() & F.col("sigma_phi_1").isNotNull()))
    rows = ST.with_pierce_point(rows)
    return rows.select("recording", "prn", "minbin", "code", "lat0", "lon0", "dip_lat", "ipp_lat", "ipp_lon",
                       "sigma_phi_1", "s4_1")


# ---------------------------------------------------------------- ISMR


def ismr(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed ISMR rows with station, completeness and S4 per band."""
    return read_ismr_op(load(spark, folder, "ismr_lines"))


def read_ismr(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ISMR minute rows: time, satellite label, angles, phase sigmas and S4."""
    return ismr(spark, folder).select("file", "line_no", "minbin", "prn", "elevation", "azimuth",
                                      "phi60_1", "phi60_2", "total_s4_1", "s4_1")


def ismr_prn(spark: SparkSession, folder: str) -> DataFrame:
    """Satellite label of every ISMR satellite number seen."""
    ids = satellite_numbers(load(spark, folder, "ismr_lines"))
    return ids.select("svid", ismr_prn_expr("svid").alias("prn"))


def ismr_s4(spark: SparkSession, folder: str) -> DataFrame:
    """ISMR corrected S4 per band from total S4 and its correction."""
    return ismr(spark, folder).select("file", "line_no", F.col("s4_1").alias("s4l1"),
                                      F.col("s4_2").alias("s4l2"), F.col("s4_3").alias("s4l3"))


def _level3_with_station(spark: SparkSession, folder: str) -> DataFrame:
    l3 = P.level3(observations(spark, folder))
    att = ST.attach_station(positions(spark, folder), stations(spark, folder)).select(
        "recording", F.col("code").alias("station"))
    return l3.join(att, "recording")


def join_reference(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute products paired with the ISMR values of the same station, minute and satellite."""
    pairs = V.join_reference(_level3_with_station(spark, folder), ismr(spark, folder))
    return pairs.select("recording", "prn", "minbin", "station", "elev", "n_1", "quality_1", "n_cycleslip_1",
                        "sigma_phi_1", "sigma_phi_1_ismr", "s4_1", "s4_1_ismr")


def trim_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Comparison pairs that are valid, high, well sampled and away from recording ends."""
    out = V.trim_comparison(join_reference(spark, folder))
    return out.select("recording", "prn", "minbin", "station", "sigma_phi_1", "sigma_phi_1_ismr")


def reference_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement of our sigma-phi with ISMR about the 1:1 line over quality-filtered pairs."""
    pairs = V.quality_filter(join_reference(spark, folder), "10hz")
    pairs = pairs.filter(F.col("sigma_phi_1").isNotNull() & F.col("sigma_phi_1_ismr").isNotNull())
    return V.agreement(pairs, "sigma_phi_1", "sigma_phi_1_ismr")


def validate_against_ismr(spark: SparkSession, folder: str) -> DataFrame:
    """Agreement statistics of our sigma-phi with ISMR per station."""
    l3 = P.level3(observations(spark, folder))
    near = ST.nearest_station(positions(spark, folder), stations(spark, folder), 1.0).select(
        "recording", F.col("code").alias("station"))
    pairs = V.join_reference(l3.join(near.filter(F.col("station").isNotNull()), "recording"), ismr(spark, folder))
    pairs = V.quality_filter(pairs, "10hz").filter(
        F.col("sigma_phi_1").isNotNull() & F.col("sigma_phi_1_ismr").isNotNull())
    return V.agreement(pairs, "sigma_phi_1", "sigma_phi_1_ismr", keys=("station",))


def quiet_satellite(spark: SparkSession, folder: str) -> DataFrame:
    """Per recording, the ISMR satellite seen throughout with the lowest peak phase scintillation."""
    obs = observations(spark, folder)
    spans = obs.groupBy("recording").agg(F.min("datetime").alias("first"), F.max("datetime").alias("last"))
    att = ST.attach_station(positions(spark, folder), stations(spark, folder)).select(
        "recording", F.col("code").alias("station"))
    return V.quiet_satellite(spans.join(att, "recording"), ismr(spark, folder))


def join_reference_mean(spark: SparkSession, folder: str, start=None, end=None, prn_contains: str = "") -> DataFrame:
    """Interval sigma-phi of each satellite against the mean of its complete ISMR minutes."""
    sig = sigma_in_range(observations(spark, folder), start, end, prn_contains)
    att = ST.attach_station(positions(spark, folder), stations(spark, folder)).select(
        "recording", F.col("code").alias("station"))
    ref = (ismr(spark, folder).filter(F.col("complete") & F.col("prn").isNotNull())
           .groupBy("station", "prn").agg(F.avg("phi60_1").alias("phi60_mean"), F.count(F.lit(1)).alias("n_minutes")))
    return (sig.join(att, "recording").join(ref, ["station", "prn"])
            .select("recording", "prn", "station", "sigma_phi_1", "phi60_mean", "n_minutes"))


def quality_filter(spark: SparkSession, folder: str, preset: str = "10hz", prn_contains: str = "") -> DataFrame:
    """Satellite-minutes of the one-minute product that pass a quality preset."""
    l3 = P.level3(observations(spark, folder))
    return V.quality_filter(l3, preset, prn_contains).select(
        "recording", "prn", "minbin", "elev", "n_1", "quality_1", "n_cycleslip_1", "sigma_phi_1")


def compare_runs(spark: SparkSession, folder: str) -> DataFrame:
    """A new one-minute run lined up with legacy minute products, with the difference."""
    new = P.level3(observations(spark, folder)).select(*LEVEL3_COLUMNS)
    return V.compare_runs(new, load(spark, folder, "legacy_minutes"))


# ---------------------------------------------------------------- measurement exports


def measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed long-format measurement rows."""
    return read_measurements_op(load(spark, folder, "measurement_lines"))


def read_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Typed long-format measurement rows: time, satellite, signal, range, phase, SNR."""
    return measurements(spark, folder).select("file", "line_no", "datetime", "svid", "sig", "pr", "phase", "snr")


def _step_rows(spark: SparkSession, folder: str) -> DataFrame:
    return G.unique_lines(measurements(spark, folder).filter(F.col("phase").isNotNull()))


def remove_steps(spark: SparkSession, folder: str, threshold: float = 5e4, substitute: bool = False) -> DataFrame:
    """Phase series with every step above the threshold cancelled."""
    rows = _step_rows(spark, folder)
    out = G.remove_steps(rows, "phase", "v_out", list(G.SERIES), ["datetime", "line_no"], threshold, substitute)
    return out.select("file", "line_no", "svid", "sig", "v_out")


def remove_rate_jumps(spark: SparkSession, folder: str, threshold: float = 1e3, cutoff: float = 5.0) -> DataFrame:
    """Phase series with rate jumps replaced by the previous corrected slope."""
    rows = _step_rows(spark, folder).select("file", "line_no", "svid", "sig", "datetime", "phase")
    out = G.rate_jump_series(rows, list(G.SERIES), "phase", "v_out", threshold, cutoff)
    return out.select("file", "line_no", "svid", "sig", "v_out")


def pivot_signals(spark: SparkSession, folder: str) -> DataFrame:
    """One row per epoch and satellite with one phase column per signal."""
    return G.pivot_signals(measurements(spark, folder)).select("file", "datetime", "svid", *G.PIVOT_SIGNALS)


def select_signal_pair(spark: SparkSession, folder: str) -> DataFrame:
    """The first available signal pair per epoch and satellite."""
    return G.select_signal_pair(G.pivot_signals(measurements(spark, folder)))


def band_agreement(spark: SparkSession, folder: str, min_samples: int = 2) -> DataFrame:
    """Agreement of a satellite's two bands within each minute."""
    return G.band_agreement(select_signal_pair(spark, folder), min_samples)


def coherent_satellite(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute, the satellite whose two bands agree best."""
    return G.coherent_satellite(band_agreement(spark, folder))


def long_tec(spark: SparkSession, folder: str) -> DataFrame:
    """Phase and code TEC per satellite and epoch from each system's signal pair."""
    return G.long_tec(G.unique_lines(measurements(spark, folder)))


def l1_l5_tec(spark: SparkSession, folder: str, column: str = "pr") -> DataFrame:
    """TEC from each satellite's L1 and L5 signals with step removal."""
    return G.l1_l5_tec(G.unique_lines(measurements(spark, folder)), column)


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

# Position parsed from the recording name: lon, lat scaled back from degrees × 1e4, signed by hemisphere.
_POSITION_SQL = r"""
WITH r AS (SELECT DISTINCT recording FROM observations),
     p AS (SELECT recording,
                  TRY_CAST(regexp_extract(recording, '_(\d+(?:\.\d+)?)([EW])_(\d+(?:\.\d+)?)([NS])', 1) AS DOUBLE) AS lon_raw,
                  regexp_extract(recording, '_(\d+(?:\.\d+)?)([EW])_(\d+(?:\.\d+)?)([NS])', 2) AS ew,
                  TRY_CAST(regexp_extract(recording, '_(\d+(?:\.\d+)?)([EW])_(\d+(?:\.\d+)?)([NS])', 3) AS DOUBLE) AS lat_raw,
                  regexp_extract(recording, '_(\d+(?:\.\d+)?)([EW])_(\d+(?:\.\d+)?)([NS])', 4) AS ns
           FROM r),
     pos AS (SELECT recording,
                    CASE WHEN lat_raw > 90 THEN lat_raw / 1e4 ELSE lat_raw END * CASE WHEN ns = 'S' THEN -1 ELSE 1 END AS lat,
                    CASE WHEN lon_raw > 180 THEN lon_raw / 1e4 ELSE lon_raw END * CASE WHEN ew = 'W' THEN -1 ELSE 1 END AS lon
             FROM p)
"""

FILE_POSITION_SQL = _POSITION_SQL + "SELECT recording, lat, lon FROM pos"

HAVERSINE_SQL = _POSITION_SQL + """
, a AS (SELECT pos.recording, s.ordinal,
               pow(sin((radians(s.lat) - radians(pos.lat)) / 2), 2)
               + cos(radians(pos.lat)) * cos(radians(s.lat)) * pow(sin((radians(s.lon) - radians(pos.lon)) / 2), 2) AS a
        FROM pos CROSS JOIN stations s WHERE pos.lat IS NOT NULL AND pos.lon IS NOT NULL)
SELECT recording, ordinal, 2 * 6371.0088 * atan2(sqrt(a), sqrt(1 - a)) AS km FROM a
"""

NEAREST_STATION_SQL = HAVERSINE_SQL.replace(
    "SELECT recording, ordinal, 2 * 6371.0088 * atan2(sqrt(a), sqrt(1 - a)) AS km FROM a",
    """, d AS (SELECT recording, ordinal, 2 * 6371.0088 * atan2(sqrt(a), sqrt(1 - a)) AS km FROM a),
     b AS (SELECT recording, arg_min(ordinal, (km, ordinal)) AS ordinal, min(km) AS km FROM d GROUP BY recording)
SELECT pos.recording, b.ordinal, b.km, CASE WHEN b.km <= 1 THEN s.code END AS code
FROM pos LEFT JOIN b ON pos.recording = b.recording LEFT JOIN stations s ON s.ordinal = b.ordinal""")

DIP_LATITUDE_SQL = "SELECT ordinal, code, degrees(atan(tan(radians(dip)) / 2)) AS dip_lat FROM stations"

ISMR_PRN_SQL = r"""
WITH ids AS (SELECT DISTINCT CAST(TRY_CAST(trim(split_part(line, ',', 3)) AS DOUBLE) AS INTEGER) AS svid
             FROM ismr_lines
             WHERE TRY_CAST(trim(split_part(line, ',', 3)) AS DOUBLE) IS NOT NULL)
SELECT svid,
       CASE WHEN svid BETWEEN 1 AND 37 THEN 'G' || printf('%02d', svid)
            WHEN svid BETWEEN 38 AND 61 THEN 'R' || printf('%02d', svid - 37)
            WHEN svid BETWEEN 63 AND 68 THEN 'R' || printf('%02d', svid - 38)
            WHEN svid BETWEEN 71 AND 106 THEN 'E' || printf('%02d', svid - 70)
            WHEN svid BETWEEN 120 AND 140 THEN 'S' || printf('%02d', svid - 100)
            WHEN svid BETWEEN 141 AND 180 THEN 'C' || printf('%02d', svid - 140)
            WHEN svid BETWEEN 181 AND 187 THEN 'J' || printf('%02d', svid - 180)
            WHEN svid BETWEEN 198 AND 215 THEN 'J' || printf('%02d', svid - 157)
            WHEN svid BETWEEN 223 AND 245 THEN 'J' || printf('%02d', svid - 180) END AS prn
FROM ids
"""


# Measurement export lines as typed rows (header lines and non-numeric first fields dropped).
_MEASUREMENTS_SQL = r"""
WITH f AS (SELECT file, line_no, line, string_split(line, ',') AS p FROM measurement_lines WHERE line_no >= 2),
     t AS (SELECT file, line_no, line,
                  TRY_CAST(trim(p[1]) AS DOUBLE) AS tow, TRY_CAST(trim(p[2]) AS DOUBLE) AS wn,
                  trim(p[3]) AS svid, trim(p[4]) AS sig,
                  TRY_CAST(trim(p[6]) AS DOUBLE) AS pr, TRY_CAST(trim(p[7]) AS DOUBLE) AS phase,
                  TRY_CAST(trim(p[9]) AS DOUBLE) AS snr
           FROM f)
SELECT file, line_no, line,
       timezone('UTC', make_timestamp(CAST(315964800000000 + wn * 604800000000 + round(tow * 1e6) AS BIGINT))) AS datetime,
       svid, sig, CASE WHEN NOT isnan(pr) THEN pr END AS pr, CASE WHEN NOT isnan(phase) THEN phase END AS phase,
       CASE WHEN NOT isnan(snr) THEN snr END AS snr
FROM t WHERE tow IS NOT NULL AND NOT isnan(tow)
"""

READ_MEASUREMENTS_SQL = f"SELECT file, line_no, datetime, svid, sig, pr, phase, snr FROM ({_MEASUREMENTS_SQL})"

PIVOT_SIGNALS_SQL = f"""
SELECT file, datetime, svid,
       avg(phase) FILTER (WHERE sig = 'GPS_L1CA') AS GPS_L1CA, avg(phase) FILTER (WHERE sig = 'GPS_L2C') AS GPS_L2C,
       avg(phase) FILTER (WHERE sig = 'GPS_L2PY') AS GPS_L2PY, avg(phase) FILTER (WHERE sig = 'GPS_L5') AS GPS_L5,
       avg(phase) FILTER (WHERE sig = 'GLO_L1CA') AS GLO_L1CA, avg(phase) FILTER (WHERE sig = 'GLO_L2CA') AS GLO_L2CA,
       avg(phase) FILTER (WHERE sig = 'GAL_L1BC') AS GAL_L1BC, avg(phase) FILTER (WHERE sig = 'GAL_E5') AS GAL_E5,
       avg(phase) FILTER (WHERE sig = 'GAL_E5a') AS GAL_E5a, avg(phase) FILTER (WHERE sig = 'GAL_E5b') AS GAL_E5b,
       avg(phase) FILTER (WHERE sig = 'BDS_B1I') AS BDS_B1I, avg(phase) FILTER (WHERE sig = 'BDS_B2I') AS BDS_B2I,
       avg(phase) FILTER (WHERE sig = 'BDS_B3I') AS BDS_B3I
FROM ({_MEASUREMENTS_SQL}) GROUP BY ALL
"""

REMOVE_STEPS_SQL = f"""
WITH m AS (SELECT * FROM ({_MEASUREMENTS_SQL}) WHERE phase IS NOT NULL),
     u AS (SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY file, line ORDER BY line_no) = 1),
     d AS (SELECT *, coalesce(phase - lag(phase) OVER w, 0) AS step FROM u
           WINDOW w AS (PARTITION BY file, svid, sig ORDER BY datetime, line_no))
SELECT file, line_no, svid, sig,
       phase - sum(CASE WHEN abs(step) > 5e4 THEN step ELSE 0 END)
               OVER (PARTITION BY file, svid, sig ORDER BY datetime, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v_out
FROM d
"""

# ISMR lines as split fields, kept when the first three fields are numbers.
_ISMR_FIELDS_SQL = r"""
WITH f AS (SELECT file, line_no, string_split(line, ',') AS p FROM ismr_lines),
     v AS (SELECT file, line_no, list_transform(p, lambda x: CASE WHEN NOT isnan(TRY_CAST(trim(x) AS DOUBLE))
                                                              THEN TRY_CAST(trim(x) AS DOUBLE) END) AS n FROM f)
SELECT * FROM v WHERE n[1] IS NOT NULL AND n[2] IS NOT NULL AND n[3] IS NOT NULL
"""

ISMR_S4_SQL = f"""
SELECT file, line_no,
       CASE WHEN n[8] * n[8] - n[9] * n[9] < 0 THEN 0 ELSE sqrt(n[8] * n[8] - n[9] * n[9]) END AS s4l1,
       CASE WHEN n[33] * n[33] - n[34] * n[34] < 0 THEN 0 ELSE sqrt(n[33] * n[33] - n[34] * n[34]) END AS s4l2,
       CASE WHEN n[47] * n[47] - n[48] * n[48] < 0 THEN 0 ELSE sqrt(n[47] * n[47] - n[48] * n[48]) END AS s4l3
FROM ({_ISMR_FIELDS_SQL})
"""

READ_ISMR_SQL = f"""
SELECT file, line_no,
       timezone('UTC', make_timestamp(CAST(315964800000000 + n[1] * 604800000000 + round(n[2] * 1e6) - 60000000 AS BIGINT))) AS minbin,
       CASE WHEN CAST(n[3] AS INTEGER) BETWEEN 1 AND 37 THEN 'G' || printf('%02d', CAST(n[3] AS INTEGER))
            WHEN CAST(n[3] AS INTEGER) BETWEEN 38 AND 61 THEN 'R' || printf('%02d', CAST(n[3] AS INTEGER) - 37)
            WHEN CAST(n[3] AS INTEGER) BETWEEN 63 AND 68 THEN 'R' || printf('%02d', CAST(n[3] AS INTEGER) - 38)
            WHEN CAST(n[3] AS INTEGER) BETWEEN 71 AND 106 THEN 'E' || printf('%02d', CAST(n[3] AS INTEGER) - 70)
            WHEN CAST(n[3] AS INTEGER) BETWEEN 120 AND 140 THEN 'S' || printf('%02d', CAST(n[3] AS INTEGER) - 100)
            WHEN CAST(n[3] AS INTEGER) BETWEEN 141 AND 180 THEN 'C' || printf('%02d', CAST(n[3] AS INTEGER) - 140)
            WHEN CAST(n[3] AS INTEGER) BETWEEN 181 AND 187 THEN 'J' || printf('%02d', CAST(n[3] AS INTEGER) - 180)
            WHEN CAST(n[3] AS INTEGER) BETWEEN 198 AND 215 THEN 'J' || printf('%02d', CAST(n[3] AS INTEGER) - 157)
            WHEN CAST(n[3] AS INTEGER) BETWEEN 223 AND 245 THEN 'J' || printf('%02d', CAST(n[3] AS INTEGER) - 180) END AS prn,
       n[6] AS elevation, n[5] AS azimuth, n[14] AS phi60_1, n[39] AS phi60_2, n[8] AS total_s4_1,
       CASE WHEN n[8] * n[8] - n[9] * n[9] < 0 THEN 0 ELSE sqrt(n[8] * n[8] - n[9] * n[9]) END AS s4_1
FROM ({_ISMR_FIELDS_SQL})
"""

ATTACH_STATION_SQL = NEAREST_STATION_SQL.replace(
    "SELECT pos.recording, b.ordinal, b.km, CASE WHEN b.km <= 1 THEN s.code END AS code",
    "SELECT pos.recording, s.code, pos.lat AS lat0, pos.lon AS lon0, s.dip AS dip0").replace(
    "LEFT JOIN stations s ON s.ordinal = b.ordinal", "JOIN stations s ON s.ordinal = b.ordinal WHERE b.km <= 1 AND s.code IS NOT NULL")

# Signal pairs in priority order: the first pair with both values present.
_PAIRS_SQL = f"""
WITH w AS ({PIVOT_SIGNALS_SQL})
SELECT file, datetime, svid,
       CASE WHEN GPS_L1CA IS NOT NULL AND GPS_L2C IS NOT NULL THEN {{'s1': 'GPS_L1CA', 's2': 'GPS_L2C', 'f1': GPS_L1CA, 'f2': GPS_L2C}}
            WHEN GPS_L1CA IS NOT NULL AND GPS_L2PY IS NOT NULL THEN {{'s1': 'GPS_L1CA', 's2': 'GPS_L2PY', 'f1': GPS_L1CA, 'f2': GPS_L2PY}}
            WHEN BDS_B1I IS NOT NULL AND BDS_B2I IS NOT NULL THEN {{'s1': 'BDS_B1I', 's2': 'BDS_B2I', 'f1': BDS_B1I, 'f2': BDS_B2I}}
            WHEN BDS_B1I IS NOT NULL AND BDS_B3I IS NOT NULL THEN {{'s1': 'BDS_B1I', 's2': 'BDS_B3I', 'f1': BDS_B1I, 'f2': BDS_B3I}}
            WHEN GLO_L1CA IS NOT NULL AND GLO_L2CA IS NOT NULL THEN {{'s1': 'GLO_L1CA', 's2': 'GLO_L2CA', 'f1': GLO_L1CA, 'f2': GLO_L2CA}}
            WHEN GAL_L1BC IS NOT NULL AND GAL_E5 IS NOT NULL THEN {{'s1': 'GAL_L1BC', 's2': 'GAL_E5', 'f1': GAL_L1BC, 'f2': GAL_E5}}
            WHEN GAL_L1BC IS NOT NULL AND GAL_E5a IS NOT NULL THEN {{'s1': 'GAL_L1BC', 's2': 'GAL_E5a', 'f1': GAL_L1BC, 'f2': GAL_E5a}}
            WHEN GAL_L1BC IS NOT NULL AND GAL_E5b IS NOT NULL THEN {{'s1': 'GAL_L1BC', 's2': 'GAL_E5b', 'f1': GAL_L1BC, 'f2': GAL_E5b}}
       END AS p
FROM w
"""

SELECT_SIGNAL_PAIR_SQL = f"SELECT file, datetime, svid, p.s1 AS sig1, p.s2 AS sig2, p.f1 AS f1, p.f2 AS f2 FROM ({_PAIRS_SQL})"

BAND_AGREEMENT_SQL = f"""
WITH g AS (SELECT file, svid, date_trunc('minute', datetime) AS minbin, count(*) AS n,
                  count(*) FILTER (WHERE f1 IS NULL OR f2 IS NULL) AS missing,
                  sum((f1 - f2) * (f1 - f2)) AS sse, var_pop(f1) AS v
           FROM ({SELECT_SIGNAL_PAIR_SQL}) GROUP BY ALL)
SELECT file, svid, minbin, n, CASE WHEN missing = 0 AND n >= 2 AND v * n <> 0 THEN 1 - sse / (v * n) END AS r2 FROM g
"""

L1_L5_TEC_SQL = f"""
WITH m AS (SELECT * FROM ({_MEASUREMENTS_SQL}) QUALIFY row_number() OVER (PARTITION BY file, line ORDER BY line_no) = 1),
     j AS (SELECT a.file, a.svid, a.datetime, a.pr * 0.19029 AS a0, b.pr * 0.2548231345 AS b0
           FROM m a JOIN m b ON a.file = b.file AND a.svid = b.svid AND a.datetime = b.datetime
           WHERE a.sig LIKE '%L1%' AND b.sig LIKE '%L5%' AND a.pr IS NOT NULL AND b.pr IS NOT NULL),
     s AS (SELECT *, coalesce(a0 - lag(a0) OVER w, 0) AS da, coalesce(b0 - lag(b0) OVER w, 0) AS db FROM j
           WINDOW w AS (PARTITION BY file, svid ORDER BY datetime)),
     c AS (SELECT file, svid, datetime,
                  ((a0 - sum(CASE WHEN abs(da) > 5e4 THEN da ELSE 0 END) OVER r)
                   - (b0 - sum(CASE WHEN abs(db) > 5e4 THEN db ELSE 0 END) OVER r)) * 7.7713726 AS c0
           FROM s WINDOW r AS (PARTITION BY file, svid ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
     t AS (SELECT *, coalesce(c0 - lag(c0) OVER (PARTITION BY file, svid ORDER BY datetime), 0) AS dc FROM c)
SELECT file, svid, datetime,
       c0 - sum(CASE WHEN abs(dc) > 0.3 THEN dc ELSE 0 END)
            OVER (PARTITION BY file, svid ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tec
FROM t
"""
