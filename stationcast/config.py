"""Defaults shared by the jobs and the shared folder for written tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# The default history window and forecast horizon of the daily report.
WINDOW_START = dt.date(2009, 4, 30)
WINDOW_END = dt.date(2011, 4, 30)
DEFAULT_HORIZON = 731

# The four measures of a reading, in report order.
MEASURES = ("pressure", "humidity", "temp", "rain")


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables the jobs write.

    It is the session's checkpoint folder (``spark.checkpoint.dir``), which a
    cluster points at shared storage. A local session without one gets a fresh
    folder of its own; a cluster session without one is an error, because a
    machine-local folder would not be seen by the executors.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running jobs that write tables"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stationcast-"))
    return spark.sparkContext.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/stationcast/{job}/{uuid.uuid4().hex}"


def state_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder in which a job keeps its state for one source, the same in every session.

    Spark puts each session's checkpoints into a new folder below the configured one, so the
    state lies beside those folders.
    """
    root = shared_dir(spark).rstrip("/").rpartition("/")[0]
    return f"{root}/stationcast/{job}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"
