"""Realistic test weather, drawn from what each station observed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.config import DEFAULT_HORIZON, MEASURES, WINDOW_END, WINDOW_START, run_dir
from stationcast.operators.series import daily_means, in_window
from stationcast.plans import tables
from stationcast.plans.report import REPORT_COLUMNS, render

ANY_MONTH = 0


def redraw_days(days: DataFrame, start: Column, n_days: int, seed: int = 0) -> DataFrame:
    """``n_days`` days from ``start`` for every station, each a copy of one of its own days.

    ``days`` has ``station``, ``date`` and any values. A day is drawn, with equal chances, from those
    of the same calendar month in any year, or from all of the station's if that month has none. The
    draw is a hash of seed, station and day, so it is the same however the rows are dealt out.
    Returns the station's columns with ``date`` and ``source_date``.
    """
    numbered = days.withColumn("month", F.month("date")).withColumnRenamed("date", "source_date")
    by_month, by_station = Window.partitionBy("station", "month"), Window.partitionBy("station")
    numbered = numbered.withColumn("in_month", F.row_number().over(by_month.orderBy("source_date")))
    numbered = numbered.withColumn("in_all", F.row_number().over(by_station.orderBy("source_date")))
    values = [c for c in numbered.columns if c not in ("station", "month", "in_month", "in_all")]
    # Every day is a candidate of its month and of any month.
    places = F.array(
        F.struct(F.col("month"), F.col("in_month").alias("number")), F.struct(F.lit(ANY_MONTH).alias("month"), F.col("in_all").alias("number"))
    )
    candidates = numbered.select("station", *values, F.inline(places))
    counts = days.groupBy("station").agg(
        F.count(F.lit(1)).alias("all"), *[F.count(F.when(F.month("date") == m, 1)).alias(f"month_{m}") for m in range(1, 13)]
    )
    drawn = counts.select("*", F.explode(F.sequence(start, F.date_add(start, n_days - 1))).alias("date"))
    of_month = F.element_at(F.array(*[f"month_{m}" for m in range(1, 13)]), F.month("date"))
    chance = F.xxhash64(F.lit(seed), "station", "date")
    drawn = drawn.select(
        "station",
        "date",
        F.when(of_month > 0, F.month("date")).otherwise(ANY_MONTH).alias("month"),
        (F.pmod(chance, F.when(of_month > 0, of_month).otherwise(F.col("all"))) + 1).cast("int").alias("number"),
    )
    return drawn.join(candidates, ["station", "month", "number"]).select("station", "date", *values)


def simulate_weather(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Two years of daily weather per station after the history window, redrawn from its complete days."""
    path = f"{run_dir(spark, 'simulate_weather')}/days"
    daily = daily_means(in_window(tables.readings(spark, data_dir), WINDOW_START, WINDOW_END))
    daily.drop("n_readings").dropna(subset=list(MEASURES)).write.parquet(path)
    first = F.date_add(F.lit(WINDOW_END), 1)
    drawn = redraw_days(spark.read.parquet(path), first, DEFAULT_HORIZON, seed)
    rows = render(drawn, tables.coordinates(spark, data_dir), "UTC", "source_date")
    place = REPORT_COLUMNS.index("local_date") + 1
    return rows.select(*REPORT_COLUMNS[:place], "source_date", *REPORT_COLUMNS[place:])
