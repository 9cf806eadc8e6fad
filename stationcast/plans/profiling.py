"""Data-quality jobs over readings, deliveries and station listings.

Per-station results are built from aggregations, which Spark combines
partially before the shuffle, so a station that holds a large share of all
readings never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.config import WINDOW_END, WINDOW_START
from stationcast.plans import tables
from stationcast.sources import history, stations


def _window_days() -> int:
    return (WINDOW_END - WINDOW_START).days + 1


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: first and last date, readings, distinct days and window coverage."""
    r = tables.readings(spark, data_dir)
    days = r.groupBy("station", "date").agg(F.count(F.lit(1)).alias("_n"))
    in_win = (F.col("date") >= F.lit(WINDOW_START)) & (F.col("date") <= F.lit(WINDOW_END))
    out = days.groupBy("station").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("_n").cast("bigint").alias("n_readings"),
        F.count(F.lit(1)).alias("n_days"),
        F.count(F.when(in_win, F.lit(1))).alias("window_days"),
    )
    return out.withColumn("coverage", F.col("window_days") / F.lit(float(_window_days())))


def unknown_station_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes in the history with no listing of exactly that code."""
    r = tables.readings(spark, data_dir)
    per = r.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_readings"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    listed = tables.raw_stations(spark, data_dir).select(F.col("iata").alias("station")).distinct()
    return per.join(listed, "station", "left_anti")


def stations_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed codes with no reading at all, with their number of listings."""
    listed = tables.raw_stations(spark, data_dir).groupBy("iata").agg(F.count(F.lit(1)).alias("n_listings"))
    seen = tables.readings(spark, data_dir).select(F.col("station").alias("iata")).distinct()
    return listed.join(seen, "iata", "left_anti")


def station_listing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes listed more than once and whether their listings disagree."""
    return stations.listing_conflicts(tables.listings(spark, data_dir))


def latest_reading_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's most recent reading by date, then landing, file, line and text."""
    r = history.readings_with_text(tables.lines(spark, data_dir))
    order = F.struct("date", "landed_at", "file_name", "line_no", "line_text", "pressure", "humidity", "temp", "rain")
    best = r.groupBy("station").agg(F.max(order).alias("_b"))
    return best.select(
        F.col("_b.date").alias("date"),
        "station",
        *[F.col(f"_b.{c}").alias(c) for c in ("pressure", "humidity", "temp", "rain", "file_name", "line_no", "landed_at")],
    )


def duplicate_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days with two or more readings and how far their pressures spread."""
    r = history.readings_with_text(tables.lines(spark, data_dir))
    out = r.groupBy("station", "date").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.countDistinct("line_text").alias("n_distinct_lines"),
        F.count("pressure").alias("n_pressure"),
        (F.max("pressure") - F.min("pressure")).alias("pressure_spread"),
    )
    return out.where(F.col("n_readings") >= 2)


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each station's readings from zero in date order (then file, landing, line, text).

    Positions come from per-day counts: a running sum over a station's days gives
    each day's first position, and rows are numbered within their station-day.
    Only the bounded per-day counts are ordered per station, never all of a
    station's readings in one task.
    """
    r = history.readings_with_text(tables.lines(spark, data_dir))
    per_day = r.groupBy("station", "date").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("station").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select("station", "date", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("station", "date").orderBy("file_name", "landed_at", "line_no", "line_text")
    numbered = r.select("station", "date", "file_name", "line_no", "landed_at", F.row_number().over(within).alias("_rn"))
    return numbered.join(offsets, ["station", "date"]).select(
        "station",
        (F.col("_offset") + F.col("_rn") - 1).cast("bigint").alias("pos"),
        "date",
        "file_name",
        "line_no",
        "landed_at",
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files delivered more than once, with the line numbers the latest delivery changed."""
    lines = tables.lines(spark, data_dir)
    deliveries = lines.groupBy("file_name", "landed_at").agg(F.count(F.lit(1)).alias("_n"))
    files = deliveries.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    ).where(F.col("deliveries") >= 2)
    ends = lines.join(files.select("file_name", "first_landed", "last_landed"), "file_name")
    ends = ends.where((F.col("landed_at") == F.col("first_landed")) | (F.col("landed_at") == F.col("last_landed")))
    per_line = ends.groupBy("file_name", "line_no").agg(
        F.array_sort(F.collect_set(F.when(F.col("landed_at") == F.col("first_landed"), F.col("line")))).alias("_a"),
        F.array_sort(F.collect_set(F.when(F.col("landed_at") == F.col("last_landed"), F.col("line")))).alias("_b"),
    )
    changed = per_line.groupBy("file_name").agg(
        F.count(F.when(F.col("_a") != F.col("_b"), F.lit(1))).alias("changed_lines")
    )
    return files.join(changed, "file_name", "left").select(
        "file_name",
        "deliveries",
        "first_landed",
        "last_landed",
        F.coalesce("changed_lines", F.lit(0)).cast("bigint").alias("changed_lines"),
    )


def approx_station_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimate of the distinct station codes in the history (HyperLogLog++)."""
    r = tables.readings(spark, data_dir)
    return r.agg(F.approx_count_distinct("station", rsd=0.01).cast("bigint").alias("n_stations"))


def approx_distinct_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """An estimate of the distinct (station, date) pairs with a reading."""
    r = tables.readings(spark, data_dir)
    key = F.xxhash64("station", "date")
    return r.agg(F.approx_count_distinct(key, rsd=0.01).cast("bigint").alias("n_station_days"))


def station_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month with a reading: how many days report, and fully.

    days_in_month counts calendar days; days_reported those with a reading;
    days_complete those whose four daily means are all present. The shares
    divide by the days in the month, to decide which series to trust before
    fitting them.
    """
    daily = tables.readings(spark, data_dir).groupBy("station", "date").agg(
        *[F.count(m).alias(m) for m in ("pressure", "humidity", "temp", "rain")]
    )
    complete = (F.col("pressure") > 0) & (F.col("humidity") > 0) & (F.col("temp") > 0) & (F.col("rain") > 0)
    month = F.trunc("date", "month")
    out = daily.groupBy("station", month.alias("month")).agg(
        F.count(F.lit(1)).alias("days_reported"),
        F.count(F.when(complete, F.lit(1))).alias("days_complete"),
    )
    days = F.dayofmonth(F.last_day("month"))
    return out.select(
        "station",
        "month",
        days.alias("days_in_month"),
        "days_reported",
        "days_complete",
        (F.col("days_reported") / days).alias("reported_share"),
        (F.col("days_complete") / days).alias("complete_share"),
    )


# Lowest and highest possible value of each field of a reading.
POSSIBLE = {
    "rain": (0.0, 1825.0),
    "humidity": (0.0, 100.0),
    "tmax": (-90.0, 57.0),
    "tmin": (-90.0, 57.0),
    "pressure": (500.0, 1085.0),
}


def impossible_values(
    spark: SparkSession, data_dir: str, limits: dict[str, tuple[float, float]] = POSSIBLE
) -> DataFrame:
    """One row per reading and field whose value lies outside its limits.

    Such values parse as numbers but are faults, for example a decimal comma
    read as 10132 hPa, and would spoil means and forecasts.
    """
    parsed = history.parse_lines(tables.lines(spark, data_dir)).where(F.col("reason").isNull())
    keys = ["file_name", "line_no", "landed_at", "station", "date"]
    faults = [
        F.when(~F.col(name).between(low, high), F.struct(F.lit(name).alias("field"), F.col(name).alias("value")))
        for name, (low, high) in limits.items()
    ]
    return parsed.select(*keys, F.inline(F.array_compact(F.array(*faults))))
