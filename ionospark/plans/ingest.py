"""Archive to level 0: decode raw logs, stamp GPS time, compact, and store.

``ingest_level0`` is incremental and restart-safe:

* the per-file status (skipped, failed, written) is decided first and stored,
  so what a run does never depends on its own output;
* level 0 is written partitioned by recording with dynamic partition
  overwrite, which publishes whole recordings at job commit - a stopped run
  leaves no partial recording, and a rerun skips recordings already present;
* a bad file becomes a ``failed`` status row, never an exception;
* names decide first: a file is opened only if its recording is still missing,
  and the contents of a file stay in the task that reads them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ..functions.timefn import gps_time as gps_time_expr
from ..sources.rawlogs import (ARCHIVE_PREFIX, KNOWN_VERSIONS, inspect_files, kind_of, read_raw, recording_of,
                               scan_archive, version_of)
from .products import check_level, process

LEVEL0_COLUMNS = ["recording", "seq", "datetime", "leap", "cons", "svid", "elev", "azim",
                  "snr1", "snr2", "snr3", "cph1", "cph2", "cph3", "rng1", "rng2", "rng3", "lon", "lat", "hei"]
STATUS_COLUMNS = ["path", "recording", "kind", "version", "status", "n_records"]
#: Files opened in one pass, where the listing holds their contents. Their paths are sent to every task.
FILES_PER_PASS = 200_000

#: Yields the wanted files of a listing, ready to be read: (listing, wanted, root) -> passes.
Opener = Callable[[DataFrame, DataFrame, str], Iterator[DataFrame]]


def file_catalog(listing: DataFrame, root: str = ARCHIVE_PREFIX,
                 versions: Sequence[int] = KNOWN_VERSIONS) -> DataFrame:
    """Type, version and conversion eligibility of every archive file."""
    path = F.col("path")
    lvl = F.regexp_extract(path, r"_(lvl[0-3])\.pq$", 1)
    file_type = (F.when(path.endswith(".bin.zip"), "binzip").when(path.endswith(".bin"), "bin")
                 .when(lvl != "", lvl).when(path.endswith(".pq"), "pq").otherwise("other"))
    rel = F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 20)).otherwise(path)
    recording = F.regexp_replace(rel, r"(\.bin\.zip|\.bin|_lvl[0-3]\.pq|\.pq)$", "")
    version = version_of(path)
    allowed = F.coalesce(version.isin(*versions) & file_type.isin("bin", "binzip"), F.lit(False))
    return listing.select("path", recording.alias("recording"), file_type.alias("file_type"),
                          version.alias("version"), allowed.alias("allowed"), "length")


def pending_files(listing: DataFrame, level0: DataFrame) -> DataFrame:
    """Allowed raw logs whose recording has no level 0 rows yet (anti join on recording)."""
    done = level0.select("recording").distinct()
    cat = file_catalog(listing).filter(F.col("allowed"))
    return cat.join(done, "recording", "left_anti").select("path", "recording", "version")


def with_gps_time(records: DataFrame) -> DataFrame:
    """Replace (week, towe) by ``datetime``; rows keep every other column."""
    return records.withColumn("datetime", gps_time_expr("week", "towe")).drop("week", "towe")


def compact_level0(records: DataFrame) -> DataFrame:
    """Level 0 layout: drop status columns and records of satellite id 255; keep elevation's sign."""
    rows = records.filter(F.col("svid").isNull() | (F.col("svid") != 255))
    return rows.select(*LEVEL0_COLUMNS)


def decode_level0(listing: DataFrame, root: str = ARCHIVE_PREFIX, checked: bool = False) -> DataFrame:
    return compact_level0(with_gps_time(read_raw(listing, root, checked)))


def _existing_recordings(spark: SparkSession, level0_path: str, known: DataFrame | None) -> DataFrame:
    parts = []
    if known is not None:
        parts.append(known.select("recording"))
    try:
        parts.append(spark.read.parquet(level0_path).select("recording"))
    except AnalysisException:  # no level 0 written yet at that path
        pass
    if not parts:
        return spark.createDataFrame([], "recording string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _passes(wanted: DataFrame, n_files: int, root: str) -> Iterator[DataFrame]:
    """Split wanted paths into passes of about ``FILES_PER_PASS``; the files of a recording share one."""
    n = max(1, -(-n_files // FILES_PER_PASS))
    number = F.pmod(F.xxhash64(recording_of(F.col("path"), root)), F.lit(n))
    return (wanted.where(number == i) for i in range(n))


def open_listed(listing: DataFrame, wanted: DataFrame, root: str = ARCHIVE_PREFIX) -> Iterator[DataFrame]:
    """Wanted files of a listing that holds the contents itself; each path once.

    The paths go to the tasks, so contents are not exchanged unless the listing
    names a file twice.
    """
    wanted = wanted.select("path").distinct()
    listed = listing.select("path").join(wanted, "path", "left_semi").groupBy("path").count()
    n_files, copies = listed.agg(F.count(F.lit(1)), F.coalesce(F.max("count"), F.lit(0))).first()
    for paths in _passes(wanted, n_files, root):
        files = listing.select("path", "content").join(F.broadcast(paths), "path", "left_semi")
        yield files.dropDuplicates(["path"]) if copies > 1 else files


def open_archived(listing: DataFrame, wanted: DataFrame, root: str = ARCHIVE_PREFIX) -> Iterator[DataFrame]:
    """Wanted files of a listing without contents; each path once. The tasks that read them open them."""
    yield listing.select("path", "length").join(wanted.select("path").distinct(), "path", "left_semi").distinct()


def open_files(listing: DataFrame, wanted: DataFrame, root: str = ARCHIVE_PREFIX) -> Iterator[DataFrame]:
    """Wanted files, from the listing where it holds their contents."""
    return (open_listed if "content" in listing.columns else open_archived)(listing, wanted, root)


def plan_status(listing: DataFrame, done: DataFrame, overwrite: bool = False, root: str = ARCHIVE_PREFIX,
                opener: Opener = open_files,
                versions: Sequence[int] = KNOWN_VERSIONS) -> DataFrame:
    """One status row per path: skipped_type, skipped_done, failed or written (to be written).

    Logs of a version outside ``versions`` fail.

    Only files that their names do not settle are opened.
    """
    path = F.col("path")
    names = listing.select("path").distinct()
    names = names.select("path", recording_of(path, root).alias("recording"), kind_of(path).alias("kind"),
                         version_of(path).alias("version"))
    is_done = F.coalesce(F.col("_done"), F.lit(False)) & F.lit(not overwrite)
    named = names.join(done.withColumn("_done", F.lit(True)), "recording", "left").withColumn(
        "status", F.when(F.col("kind") == "other", "skipped_type").when(is_done, "skipped_done")
        .when(~F.coalesce(F.col("version").isin(*versions), F.lit(False)), "failed"))
    opened = opener(listing, named.where(F.col("status").isNull()), root)
    checked = reduce(DataFrame.unionByName, map(inspect_files, opened))
    status = F.coalesce("status", F.when(F.col("decodable"), "written").otherwise("failed"))
    return named.join(checked, "path", "left").withColumn("status", status).select(
        "path", "recording", "kind", "version", "status",
        F.when(F.col("status") == "written", F.col("n_records")).otherwise(0).cast("long").alias("n_records"))


def write_level0(rows: DataFrame, level0_path: str) -> None:
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd").partitionBy("recording").parquet(level0_path))


def ingest_level0(spark: SparkSession, listing: DataFrame, level0_path: str,
                  known_level0: DataFrame | None = None, overwrite: bool = False,
                  status_path: str | None = None, root: str = ARCHIVE_PREFIX,
                  opener: Opener = open_files, versions: Sequence[int] = KNOWN_VERSIONS) -> DataFrame:
    """Decode the archive listing into the level 0 table at ``level0_path``; return status rows.

    ``known_level0`` names recordings already converted elsewhere (skipped
    unless ``overwrite``). The status is stored (``status_path``, by default
    next to the table) before any level 0 row is written.
    """
    done = _existing_recordings(spark, level0_path, known_level0)
    status_path = status_path or level0_path.rstrip("/") + "_status/" + uuid.uuid4().hex
    plan_status(listing, done, overwrite, root, opener, versions=versions).write.mode("overwrite").parquet(status_path)
    status = spark.read.parquet(status_path)
    write_files(opener(listing, status.filter(F.col("status") == "written"), root), level0_path, root)
    return status.select(*STATUS_COLUMNS)


def write_files(opened: Iterator[DataFrame], level0_path: str, root: str = ARCHIVE_PREFIX) -> None:
    """Decode opened files into the level 0 table, pass by pass."""
    for files in opened:
        write_level0(decode_level0(files, root, checked=True), level0_path)


def ingest_archive(spark: SparkSession, archive: str, level0_path: str, overwrite: bool = False,
                   status_path: str | None = None) -> DataFrame:
    """Convert the raw logs below a folder; a rerun opens only files whose recording is missing."""
    return ingest_level0(spark, scan_archive(spark, archive), level0_path, overwrite=overwrite,
                         status_path=status_path, root=archive.rstrip("/") + "/")


def process_archive(spark: SparkSession, listing: DataFrame, level0: DataFrame, level0_path: str, output: str,
                    end: str = "lvl3", bands: Sequence[int] = (1, 2, 3), versions: Sequence[int] = KNOWN_VERSIONS,
                    root: str = ARCHIVE_PREFIX, status_path: str | None = None) -> DataFrame:
    """From raw logs to a stored product in one run; returns the stored rows.

    Logs whose recording neither ``level0`` nor the table at ``level0_path``
    holds are converted into the latter, with one status row per file below
    ``status_path``. Then all recordings of both go through the product chain
    into ``output``, partitioned by recording. Running it again on the same
    paths converts nothing and stores the same product.
    """
    check_level(end)
    ingest_level0(spark, listing, level0_path, level0, status_path=status_path, root=root, versions=versions)
    try:
        converted = spark.read.parquet(level0_path).withColumn("recording", F.col("recording").cast("string"))
        level0 = level0.unionByName(converted.join(level0.select("recording").distinct(), "recording", "left_anti"))
    except AnalysisException:  # no log had to be converted
        pass
    return process(level0, end, output, bands)
