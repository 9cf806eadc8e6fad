"""Climate summaries over daily means and aligned or filled series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.config import DEFAULT_HORIZON, MEASURES, WINDOW_END, WINDOW_START, table_path
from stationcast.functions.text import finite
from stationcast.operators.series import (
    daily_means,
    explode_series,
    gap_runs,
    in_window,
    pack_wide,
    packed_to_series,
    select_series,
    to_long,
)
from stationcast.plans import tables
from stationcast.plans.report import filled_history


def _filled(spark, data_dir, mode):
    return filled_history(tables.readings(spark, data_dir), WINDOW_START, WINDOW_END, mode)


def align_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's four measures on each window day; repeated readings averaged."""
    return to_long(_filled(spark, data_dir, None))


def fill_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned series with interior gaps filled on the line between known values."""
    return to_long(_filled(spark, data_dir, "linear"))


def fill_linear_nearest_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned series filled linearly inside and with the nearest known value at the edges."""
    return to_long(_filled(spark, data_dir, "nearest"))


def join_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station and window day with its four filled measures."""
    return _filled(spark, data_dir, "nearest").select("station", "date", *MEASURES)


def series_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station with a reading in the window times every report day."""
    r = in_window(tables.readings(spark, data_dir), WINDOW_START, WINDOW_END)
    last = F.date_add(F.lit(WINDOW_END), DEFAULT_HORIZON)
    return r.select("station").distinct().select(
        "station", F.explode(F.sequence(F.lit(WINDOW_START), last)).alias("date")
    )


def pack_series_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One array of the window's filled daily values per station and measure."""
    packed = pack_wide(_filled(spark, data_dir, "nearest"))
    return packed_to_series(packed).select("station", "measure", "start", "values")


def explode_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed arrays turned back into one row per station, measure and day."""
    packed = pack_series_arrays(spark, data_dir)
    return explode_series(packed, ["station", "measure"])


def gap_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's maximal runs of window days without any reading."""
    r = in_window(tables.readings(spark, data_dir), WINDOW_START, WINDOW_END)
    days = r.groupBy("station", "date").agg(F.count(F.lit(1)).alias("_n"))
    return gap_runs(days, WINDOW_START, WINDOW_END)


def monthly_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month: days reported, mean temperature, total rain, mean pressure."""
    daily = daily_means(tables.readings(spark, data_dir))
    return daily.groupBy("station", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("temp").alias("mean_temp"),
        F.sum("rain").alias("total_rain"),
        F.avg("pressure").alias("mean_pressure"),
    )


def measure_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and measure: highest and lowest daily mean and the first day of each."""
    long = to_long(_filled(spark, data_dir, None)).where(F.col("value").isNotNull())
    earliest = -F.datediff(F.col("date"), F.lit("1970-01-01").cast("date"))
    out = long.groupBy("station", "measure").agg(
        F.max(F.struct(F.col("value"), earliest.alias("k"), F.col("date"))).alias("_hi"),
        F.min(F.struct(F.col("value"), F.col("date"))).alias("_lo"),
    )
    return out.select(
        "station",
        "measure",
        F.col("_hi.value").alias("max_value"),
        F.col("_hi.date").alias("max_date"),
        F.col("_lo.value").alias("min_value"),
        F.col("_lo.date").alias("min_date"),
    )


def top_rain_days(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each station's ``k`` wettest window days by daily mean rain, earlier day first on ties."""
    rain = _filled(spark, data_dir, None).where(F.col("rain").isNotNull())
    w = Window.partitionBy("station").orderBy(F.col("rain").desc(), F.col("date"))
    ranked = rain.select("station", "date", "rain", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("station", F.col("rank").cast("int"), "date", "rain")


def network_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window day and measure: the mean over stations of their filled values."""
    long = to_long(_filled(spark, data_dir, "nearest"))
    return long.groupBy("date", "measure").agg(
        F.avg("value").alias("mean_value"), F.count("value").alias("n_stations")
    )


def rolling_7day_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing mean and count of non-null aligned values per series."""
    w = Window.partitionBy("station").orderBy("date").rowsBetween(-6, 0)
    means = [F.struct(F.lit(m).alias("measure"), F.col(f"{m}_mean").alias("mean_7d"), F.col(f"{m}_n").alias("n_values")) for m in MEASURES]
    # All four measures in one pass over a station's days.
    days = _filled(spark, data_dir, None).select(
        "station",
        "date",
        *[F.avg(m).over(w).alias(f"{m}_mean") for m in MEASURES],
        *[F.count(m).over(w).cast("int").alias(f"{m}_n") for m in MEASURES],
    )
    return days.select("station", "date", F.inline(F.array(*means))).select("station", "measure", "date", "mean_7d", "n_values")


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperature minus the station's window mean, with a standard score."""
    temp = _filled(spark, data_dir, None).select("station", "date", "temp")
    w = Window.partitionBy("station")
    stats = temp.select(
        "station",
        "date",
        "temp",
        F.avg("temp").over(w).alias("_m"),
        F.stddev_pop("temp").over(w).alias("_s"),
    ).where(F.col("temp").isNotNull())
    anomaly = F.col("temp") - F.col("_m")
    return stats.select(
        "station",
        "date",
        "temp",
        anomaly.alias("anomaly"),
        F.when(F.col("_s") != 0, anomaly / F.col("_s")).alias("z"),
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each station's readings per measure.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, with rank error at most n / accuracy.
    """
    long = select_series(tables.readings(spark, data_dir), ["station"], "date").where(
        F.col("value").isNotNull()
    )
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    out = long.groupBy("station", "measure").agg(F.count("value").alias("n"), q.alias("_q"))
    return out.select(
        "station",
        "measure",
        "n",
        F.col("_q")[0].alias("p10"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p90"),
    )


def seasonal_daily_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and calendar day (MM-dd): the mean of each measure over all years.

    Built from daily means of every reading, any date; ``n_years`` counts the
    years that reported that calendar day. The normal is what temperature or
    rain anomalies of a day are measured against.
    """
    daily = daily_means(tables.readings(spark, data_dir))
    return daily.groupBy("station", F.date_format("date", "MM-dd").alias("month_day")).agg(
        F.countDistinct(F.year("date")).alias("n_years"),
        *[F.avg(m).alias(m) for m in MEASURES],
    )


def anomaly_vs_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station-day's departure from the station's normal for that calendar day.

    The normal is the mean of the archived years' daily means, with 29 February
    on its own. A departure is null where the day's value or the normal is missing.
    """
    archive = spark.read.parquet(table_path(data_dir, "climate_archive"))
    archive = archive.select("station", "date", *[finite(F.col(m)).alias(m) for m in MEASURES])
    by_day = daily_means(archive).groupBy("station", F.date_format("date", "MM-dd").alias("month_day"))
    normals = by_day.agg(*[F.avg(m).alias(f"normal_{m}") for m in MEASURES])
    days = daily_means(tables.readings(spark, data_dir)).withColumn("month_day", F.date_format("date", "MM-dd"))
    return days.join(normals, ["station", "month_day"], "left").select(
        "station", "date", *[(F.col(m) - F.col(f"normal_{m}")).alias(f"{m}_anomaly") for m in MEASURES]
    )
