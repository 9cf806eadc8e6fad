"""The daily weather report: filled history, ARIMA fit and forecast, rendering.

For every station with a reading in the history window the report has one row
per day from the window's first day to the end of the horizon: fitted values
on history days and forecasts after, coordinates, a condition label, rounded
temperature and pressure and truncated humidity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.config import DEFAULT_HORIZON, MEASURES, WINDOW_END, WINDOW_START, run_dir
from stationcast.functions.dates import local_midnight_iso, utc_midnight_iso
from stationcast.functions.measures import classify_condition, round_half_up, truncate_to_int
from stationcast.operators.arima import forecast_wide
from stationcast.operators.series import (
    daily_means,
    fill_daily,
    gather,
    in_window,
    pack_wide,
)
from stationcast.plans import tables
from stationcast.sources import history
from stationcast.sources.sinks import compact_text, default_place, delimited_lines, publish, write_delimited

REPORT_COLUMNS = (
    "station",
    "latitude",
    "longitude",
    "local_date",
    "condition",
    "temperature",
    "pressure",
    "humidity",
)


def filled_history(readings: DataFrame, start=WINDOW_START, end=WINDOW_END, mode="nearest") -> DataFrame:
    """Wide daily series of every station with a reading in the window, filled by ``mode``.

    Readings move to their station and day before they are averaged. Averaged first, nearly every
    one would take a place in its task's memory, since most stations report once a day. The days
    of a station with very many readings are spread over the tasks.
    """
    own = gather(in_window(readings, start, end).select("station", "date", *MEASURES), "station", "date")
    return fill_daily(daily_means(own), start, end, mode)


def model_values(
    filled: DataFrame,
    horizon: int | str,
    key: str = "station",
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Fitted-then-forecast values, one wide row per key and day.

    ``filled`` is a wide filled table (``fill_daily``); each of its series is
    fitted with ARIMA(1,0,1) and forecast ``horizon`` days (an int or the name
    of a column among ``extra``). Incomplete series give null values.
    """
    return model_packed(pack_wide(filled, key, MEASURES, extra), horizon, key, extra)


def model_packed(packed: DataFrame, horizon: int | str, key: str = "station", extra: tuple[str, ...] = ()) -> DataFrame:
    """As ``model_values``, from one row per key with its series in arrays (``pack_wide``)."""
    fitted = forecast_wide(packed.withColumn("_n", F.size(MEASURES[0])), [key, *extra, "start", "_n"], MEASURES, horizon)
    return values_by_day(fitted, horizon, key, extra)


def values_by_day(fitted: DataFrame, horizon: int | str, key: str = "station", extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per key and day from arrays of ``_n`` fitted and then ``horizon`` forecast values."""
    h = F.col(horizon) if isinstance(horizon, str) else F.lit(horizon)
    days = F.col("_n") + h
    rows = fitted.where(days > 0).select(
        key, *extra, "start", "_n", *MEASURES, F.explode(F.sequence(F.lit(0), days - 1)).alias("_pos")
    )
    return rows.select(
        key,
        *extra,
        F.date_add("start", F.col("_pos")).alias("date"),
        (F.col("_pos") >= F.col("_n")).alias("is_forecast"),
        *[F.get(F.col(m), F.col("_pos")).alias(m) for m in MEASURES],
    )


def render(values: DataFrame, coordinates: DataFrame, zone: str | Column = "UTC", *keep: str) -> DataFrame:
    """Report columns from wide daily values: coordinates, label, rounding, local date, and columns to keep."""
    joined = values.join(coordinates, "station", "left")
    if isinstance(zone, str) and zone == "UTC":
        local = utc_midnight_iso(F.col("date"))
    else:
        local = local_midnight_iso(F.col("date"), zone if isinstance(zone, Column) else F.lit(zone))
    return joined.select(
        "*",
        local.alias("local_date"),
        classify_condition(F.col("rain"), F.col("temp"), F.col("pressure")).alias("condition"),
        round_half_up(F.col("temp")).alias("temperature"),
        round_half_up(F.col("pressure")).alias("_pressure"),
        truncate_to_int(F.col("humidity")).alias("_humidity"),
    ).select(
        "station",
        "latitude",
        "longitude",
        "local_date",
        "condition",
        "temperature",
        F.col("_pressure").alias("pressure"),
        F.col("_humidity").alias("humidity"),
        "date",
        *keep,
    )


def build_report(
    readings: DataFrame,
    coordinates: DataFrame,
    start=WINDOW_START,
    end=WINDOW_END,
    horizon: int = DEFAULT_HORIZON,
    zone: str = "UTC",
) -> DataFrame:
    """The report rows (with the ``date`` they stand for) for every station with history."""
    filled = filled_history(readings, start, end, "nearest")
    values = model_values(filled, horizon)
    return render(values, coordinates, zone)


def weather_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and quarantine history lines, forecast every station and write the report.

    Lines are parsed once into a readings-and-quarantine table under the shared
    folder; the report is computed from the readings, written as a table of this
    run and then as one pipe-delimited text file without header, which replaces
    the file of the run before. Returns the report rows.
    """
    run = run_dir(spark, "weather_report")
    readings, _ = history.ingest(tables.lines(spark, data_dir), f"{run}/lines")
    report = build_report(readings, tables.coordinates(spark, data_dir))
    report.select(*REPORT_COLUMNS).write.mode("overwrite").parquet(f"{run}/report")
    table = spark.read.parquet(f"{run}/report")
    publish(delimited_lines(table), default_place(spark, data_dir, "weather_report"))
    return table


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report rows without writing anything."""
    report = build_report(tables.readings(spark, data_dir), tables.coordinates(spark, data_dir))
    return report.select(*REPORT_COLUMNS)


def export_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the report as pipe-delimited lines into one file; returns the written lines."""
    run = run_dir(spark, "export_report_text")
    report_rows(spark, data_dir).write.mode("overwrite").parquet(f"{run}/report")
    table = spark.read.parquet(f"{run}/report")
    lines = delimited_lines(table)
    publish(lines, default_place(spark, data_dir, "report_lines"))
    return lines


def publish_report(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the report as one text file at ``path``; returns its full name and number of lines.

    Without a path the file lies in the same place after every run.
    """
    run = run_dir(spark, "publish_report")
    report_rows(spark, data_dir).write.parquet(f"{run}/report")
    lines = delimited_lines(spark.read.parquet(f"{run}/report"))
    name = publish(lines, path or default_place(spark, data_dir, "report"))
    return lines.agg(F.lit(name).alias("path"), F.count(F.lit(1)).alias("n_lines"))


def compact_report_files(spark: SparkSession, data_dir: str, num_files: int = 1) -> DataFrame:
    """Consolidate the written report folder's part files into ``num_files`` files.

    The report text is first written as parallel part files, as a report job
    leaves it; the compaction rewrites them into a new folder and keeps the
    source. Returns the lines of the new folder.
    """
    run = run_dir(spark, "compact_report_files")
    source = f"{run}/parts"
    write_delimited(report_rows(spark, data_dir), source, single_file=False)
    return compact_text(spark, source, f"{run}/compacted", num_files)


def report_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station of the report: rows, distinct days, first and last day."""
    return report_shape(report_rows(spark, data_dir))


def report_shape(report: DataFrame) -> DataFrame:
    """Rows, distinct values of ``local_date``, first and last day of each station.

    The days of a month that occur are the bits of one number, so a station moves a row for each
    month and not one for each day.
    """
    day = F.substring("local_date", 1, 10).cast("date")
    days = report.select("station", day.alias("day"), F.expr("substring(local_date, 11)").alias("time"))
    months = days.groupBy("station", "time", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1, day(day) - 1)"))).alias("n_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return months.groupBy("station").agg(
        F.sum("n_rows").alias("n_rows"),
        F.coalesce(F.sum("n_days"), F.lit(0)).cast("bigint").alias("n_days"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def daily_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed daily weather per station with gaps filled, without forecasting."""
    filled = filled_history(tables.readings(spark, data_dir))
    joined = filled.join(tables.coordinates(spark, data_dir), "station", "left")
    return joined.select(
        "station",
        "date",
        "latitude",
        "longitude",
        classify_condition(F.col("rain"), F.col("temp"), F.col("pressure")).alias("condition"),
        round_half_up(F.col("temp")).alias("temperature"),
        round_half_up(F.col("pressure")).alias("pressure"),
        round_half_up(F.col("rain")).alias("rain"),
        truncate_to_int(F.col("humidity")).alias("humidity"),
    )


def condition_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days per station and condition label over the filled history window."""
    daily = daily_station_weather(spark, data_dir)
    return daily.groupBy("station", "condition").agg(F.count(F.lit(1)).alias("n_days"))
