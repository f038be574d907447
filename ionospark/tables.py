"""Loading the archive tables by name from a folder of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .session import prepare_session


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (observations, raw_logs, ismr_lines, ...)."""
    prepare_session(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def load_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int = 100) -> DataFrame:
    """The same table as a stream: the files it has now, then those that arrive."""
    schema = load(spark, folder, name).schema
    # written as a pattern, the path may be a single file as well as a folder
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{folder.rstrip('/')}/{{{name}}}.parquet")
