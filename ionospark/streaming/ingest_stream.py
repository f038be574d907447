"""Continuous conversion of arriving raw logs into level 0.

Files of the archive listing land in a folder (as Parquet listing rows, or as
raw files read with the ``binaryFile`` format); a Structured Streaming query
picks up new ones and each micro-batch runs the batch ingest on them.

Restarts: the streaming checkpoint records which input files were consumed.
Each micro-batch stores its status rows under ``batch=<id>`` before writing
level 0, and a re-run of the same batch after a crash reuses that stored
status, so its decisions (written or skipped) do not change; the level 0
write replaces whole recordings, so repeating it neither loses nor duplicates
rows. A path that arrives again in a later batch is dropped: the stream's state
store remembers the paths seen, so a batch does not reread earlier ones.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans import ingest as I
from ..sources.rawlogs import ARCHIVE_PREFIX

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
])
# The columns the binaryFile source produces.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType()),
])


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def ingest_batch(spark: SparkSession, batch: DataFrame, epoch: int, level0_path: str, status_root: str,
                 known_level0: DataFrame | None = None, root: str = ARCHIVE_PREFIX) -> None:
    """Idempotent handling of one micro-batch of listing rows."""
    mine = f"{status_root}/batch={epoch}"
    status = _read_or_none(spark, mine)
    if status is None:
        done = I._existing_recordings(spark, level0_path, known_level0)
        I.plan_status(batch, done, root=root).write.mode("overwrite").parquet(mine)
        status = spark.read.parquet(mine)
    todo = status.filter(F.col("status") == "written")
    I.write_files(I.open_files(batch, todo, root), level0_path, root)


def start_ingest(spark: SparkSession, landing: str, level0_path: str, status_root: str, checkpoint: str,
                 known_level0: DataFrame | None = None, files_per_batch: int = 100,
                 available_now: bool = True, raw_files: bool = False, root: str = ARCHIVE_PREFIX):
    """Start the stream over ``landing``; returns the StreamingQuery.

    ``landing`` holds Parquet listing rows, or, with ``raw_files``, the raw
    logs themselves (read with the ``binaryFile`` source, recursively); then
    ``root`` is the landing folder's URI, below which recordings are named.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if raw_files:
        source = (reader.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
                  .option("pathGlobFilter", "*.bin*").load(landing).select("path", "length"))
    else:
        source = reader.schema(LISTING_SCHEMA).parquet(landing)
    writer = (source.dropDuplicates(["path"]).writeStream
              .foreachBatch(lambda df, epoch: ingest_batch(spark, df, epoch, level0_path, status_root,
                                                           known_level0, root))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_status(spark: SparkSession, status_root: str) -> DataFrame:
    """One status row per path over all micro-batches so far."""
    return spark.read.parquet(status_root).select(*I.STATUS_COLUMNS)
