"""Loaders of the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.config import run_dir, table_path
from stationcast.sources import history, stations


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed history lines (file_name, line_no, line, landed_at)."""
    return history.read_lines(spark, table_path(data_dir, "obs_lines"))


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of every history line that has a valid date and station."""
    return history.readings(lines(spark, data_dir))


def stored_readings(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Readings parsed once into a table of this run (with the quarantine beside it).

    For jobs that use the readings in several branches: each branch scans the
    stored table instead of parsing every line again.
    """
    readings_df, _ = history.ingest(lines(spark, data_dir), f"{run_dir(spark, job)}/lines")
    return readings_df


def raw_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station dimension as landed text."""
    return spark.read.parquet(table_path(data_dir, "stations"))


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed station listings, one per landed row."""
    return stations.parse_stations(raw_stations(spark, data_dir))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast requests; retried requests that repeat a row count once."""
    return spark.read.parquet(table_path(data_dir, "forecast_requests")).distinct()


def coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station code, latitude and longitude when its listings agree on one pair."""
    return stations.station_locations(listings(spark, data_dir)).select(
        F.col("iata").alias("station"), "latitude", "longitude"
    )
