"""Jobs over the raw archive listing (``raw_logs``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir
from ..sources import rawlogs as RL
from ..tables import load
from . import ingest as I
from .observation_jobs import level3_columns

RAW_COLUMNS = ["recording", "seq", "version", "week", "towe", "leap", "cons", "sats", "svid", "elev", "azim",
               "snr1", "snr2", "snr3", "cph1", "cph2", "cph3", "rng1", "rng2", "rng3", "lon", "lat", "hei",
               "lck1", "lck2"]


def listing(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's binary-file listing."""
    return load(spark, folder, "raw_logs")


def _version_listing(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """Only files of one firmware version reach the decoder (filtered on the path)."""
    raw = listing(spark, folder)
    return raw.filter(RL.version_of(F.col("path")) == version)


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every decodable log, all versions, keyed by recording and position."""
    return RL.read_raw(listing(spark, folder)).select(*RAW_COLUMNS)


def read_v325(spark: SparkSession, folder: str) -> DataFrame:
    """Records of version 325 logs (three bands and receiver position)."""
    return RL.read_raw(_version_listing(spark, folder, 325)).select(
        "recording", "seq", "week", "towe", "leap", "cons", "sats", "svid", "elev", "azim",
        "snr1", "snr2", "snr3", "pst1", "pst2", "pst3", "rst1", "rst2", "rst3",
        "cph1", "cph2", "cph3", "rng1", "rng2", "rng3", "lon", "lat", "hei")


def read_v326(spark: SparkSession, folder: str) -> DataFrame:
    """Records of version 326 logs (header week, two bands, lock times)."""
    return RL.read_raw(_version_listing(spark, folder, 326)).select(
        "recording", "seq", "week", "towe", "cons", "sats", "svid", "elev", "azim", "snr1", "snr2",
        "pst1", "pst2", "rst1", "rst2", "cph1", "cph2", "rng1", "rng2", "lck1", "lck2")


def read_v324(spark: SparkSession, folder: str) -> DataFrame:
    """Records of version 324 text logs."""
    return RL.read_raw(_version_listing(spark, folder, 324)).select(
        "recording", "seq", "week", "towe", "cons", "svid", "elev", "azim", "snr1", "snr2",
        "cph1", "cph2", "rng1", "rng2")


def file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Type, version and conversion eligibility of every archive file."""
    return I.file_catalog(listing(spark, folder))


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed raw logs whose recording has no level 0 rows yet."""
    return I.pending_files(listing(spark, folder), load(spark, folder, "observations"))


def gps_time(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded records with GPS week and seconds replaced by one timestamp."""
    return I.with_gps_time(RL.read_raw(listing(spark, folder))).select("recording", "seq", "svid", "datetime")


def compact_level0(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded records in the level 0 layout, invalid satellite 255 removed."""
    return I.decode_level0(listing(spark, folder))


def ingest_level0(spark: SparkSession, folder: str, overwrite: bool = False,
                  level0_path: str | None = None) -> DataFrame:
    """Convert the archive into a level 0 table in the shared folder; return one status row per file."""
    target = level0_path or shared_dir(spark, "level0-" + uuid.uuid4().hex)
    return I.ingest_level0(spark, listing(spark, folder), target,
                           known_level0=load(spark, folder, "observations"), overwrite=overwrite)


def process_archive(spark: SparkSession, folder: str, end: str = "lvl3", allowed_versions=RL.KNOWN_VERSIONS,
                    bands=(1, 2, 3), level0_path: str | None = None, output: str | None = None) -> DataFrame:
    """The whole archive, raw logs and recordings at level 0, as one product of all three bands.

    Tables are written to the shared folder unless paths are given; give the
    same ones again to convert only new logs.
    """
    run = shared_dir(spark, "archive-" + uuid.uuid4().hex)
    logs = listing(spark, folder).unionByName(load(spark, folder, "long_logs"))
    product = I.process_archive(spark, logs, load(spark, folder, "observations"), level0_path or run + "/level0",
                                output or run + "/" + end, end, bands, allowed_versions)
    return product.select(*level3_columns(bands)) if end == "lvl3" else product


# ---------------------------------------------------------------- reference SQL (DuckDB, tables as views)

FILE_CATALOG_SQL = r"""
WITH c AS (SELECT path, length,
                  CASE WHEN path LIKE '%.bin.zip' THEN 'binzip' WHEN path LIKE '%.bin' THEN 'bin'
                       WHEN regexp_matches(path, '_lvl[0-3]\.pq$') THEN regexp_extract(path, '_(lvl[0-3])\.pq$', 1)
                       WHEN path LIKE '%.pq' THEN 'pq' ELSE 'other' END AS file_type,
                  TRY_CAST(nullif(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '.*_v(\d+)', 1), '') AS INTEGER) AS version,
                  regexp_replace(replace(path, 'file:///archive/raw/', ''), '(\.bin\.zip|\.bin|_lvl[0-3]\.pq|\.pq)$', '') AS recording
           FROM raw_logs)
SELECT path, recording, file_type, version,
       coalesce(version IN (324, 325, 326) AND file_type IN ('bin', 'binzip'), false) AS allowed, length
FROM c
"""

PENDING_FILES_SQL = f"""
SELECT path, recording, version FROM ({FILE_CATALOG_SQL})
WHERE allowed AND recording NOT IN (SELECT DISTINCT recording FROM observations)
"""
