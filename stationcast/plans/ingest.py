"""Ingest jobs: cleansing, validation and parsing of history lines and stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.config import WINDOW_END, WINDOW_START, run_dir
from stationcast.functions.dates import local_midnight_iso
from stationcast.functions.measures import classify_condition, round_half_up, truncate_to_int
from stationcast.operators.series import in_window, select_series
from stationcast.plans import tables
from stationcast.sources import history, stations


def clean_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's measure fields with commas and ASCII white space deleted."""
    return history.clean_measure_texts(tables.lines(spark, data_dir))


def validate_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's cleaned measure texts, kept only when they are valid numbers."""
    return history.validate_measure_texts(tables.lines(spark, data_dir))


def parse_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's five measure fields as doubles; invalid values are null."""
    return history.parse_measure_fields(tables.lines(spark, data_dir))


def date_from_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's observation date from its year, month and day fields."""
    return history.line_dates(tables.lines(spark, data_dir))


def row_mean_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's maximum, minimum and daily temperature (their mean)."""
    rows = history.readings_with_text(tables.lines(spark, data_dir))
    return rows.select("file_name", "line_no", "tmax", "tmin", "temp")


def ingest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed readings and quarantined lines as tables; returns the readings."""
    run = run_dir(spark, "ingest_history")
    readings, _ = history.ingest(tables.lines(spark, data_dir), f"{run}/lines")
    return readings


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every line that is not a reading, with its reason, to a quarantine table."""
    run = run_dir(spark, "quarantine_bad_lines")
    _, quarantine = history.ingest(tables.lines(spark, data_dir), f"{run}/lines")
    return quarantine


def ingest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed station table, one row per listing; returns it."""
    path = f"{run_dir(spark, 'ingest_stations')}/stations"
    tables.listings(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file delivery: lines, readings, rejects, missing values and reading dates."""
    parsed = history.parse_lines(tables.lines(spark, data_dir))
    reading = F.col("reason").isNull()

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1))).alias

    return parsed.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"),
        count_if(reading)("readings"),
        count_if(~reading)("rejected"),
        count_if(reading & F.col("pressure").isNull())("null_pressure"),
        count_if(reading & F.col("humidity").isNull())("null_humidity"),
        count_if(reading & F.col("temp").isNull())("null_temp"),
        count_if(reading & F.col("rain").isNull())("null_rain"),
        F.min(F.when(reading, F.col("date"))).alias("first_date"),
        F.max(F.when(reading, F.col("date"))).alias("last_date"),
    )


def select_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading and measure: station, date, measure, value (nulls kept)."""
    return select_series(tables.readings(spark, data_dir), ["station"], "date")


def classify_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's weather condition from its unrounded rain, temperature, pressure."""
    r = tables.readings(spark, data_dir)
    return r.select(
        "file_name",
        "line_no",
        "station",
        "date",
        classify_condition(F.col("rain"), F.col("temp"), F.col("pressure")).alias("condition"),
    )


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's temperature, pressure and rain rounded half up to hundredths."""
    r = tables.readings(spark, data_dir)
    return r.select(
        "file_name",
        "line_no",
        round_half_up(F.col("temp")).alias("temperature"),
        round_half_up(F.col("pressure")).alias("pressure"),
        round_half_up(F.col("rain")).alias("rain"),
    )


def truncate_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading's humidity truncated toward zero to a saturating 32-bit int."""
    r = tables.readings(spark, data_dir)
    return r.select("file_name", "line_no", truncate_to_int(F.col("humidity")).alias("humidity"))


def format_local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's first and last history day as local midnight in its zone."""
    req = tables.requests(spark, data_dir)
    zone = F.coalesce(F.col("zone"), F.lit("UTC"))
    return req.select(
        "request_id",
        "zone",
        local_midnight_iso(F.col("history_from"), zone).alias("from_local"),
        local_midnight_iso(F.col("history_to"), zone).alias("to_local"),
    )


def enrich_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with its station's coordinates and altitude when the listings agree."""
    r = tables.readings(spark, data_dir)
    loc = stations.station_locations(tables.listings(spark, data_dir), with_altitude=True).select(
        F.col("iata").alias("station"), "longitude", "latitude", "altitude_m"
    )
    return r.join(loc, "station", "left").select(
        "file_name", "line_no", "station", "date", "longitude", "latitude", "altitude_m"
    )


def count_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of distinct station codes with a reading in the history window."""
    r = in_window(tables.readings(spark, data_dir), WINDOW_START, WINDOW_END)
    return r.agg(F.countDistinct("station").alias("n_series"))
