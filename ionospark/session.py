"""Spark session helpers.

All times are GPS time stored as timestamps labelled UTC, so every session that
runs these jobs must use the UTC zone; ``prepare_session`` pins it.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def ship_code() -> None:
    """Serialize this package's functions by value when tasks are shipped.

    The series kernels run in Python workers, which may not have the package
    installed (a cluster without it on the executors' path, or a driver started
    from another folder). With the package registered by value, cloudpickle
    sends the code of the functions and modules a task uses along with it.
    Installing the package on the executors (or ``--py-files``) works as well.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session settings the library relies on (UTC zone, AQE) and ship the code."""
    ship_code()
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ionospark") -> SparkSession:
    """Create a session for local runs and tests (UI off, UTC, AQE on)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return prepare_session(spark)


def shared_dir(spark: SparkSession, name: str) -> str:
    """A folder below the cluster's shared checkpoint folder.

    The cluster names the shared folder in ``spark.checkpoint.dir``. Only when
    that setting is absent and the session is local, a fresh local folder is
    created and recorded in the session so later calls agree. On a cluster each
    machine would see its own files there, so a missing setting is an error.
    """
    base = spark.conf.get(CHECKPOINT_KEY, None)
    if not base:
        if spark.conf.get("spark.master", "local").split("[")[0] != "local":
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="ionospark-")
        spark.conf.set(CHECKPOINT_KEY, base)
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd"))
    return base.rstrip("/") + "/" + name
