"""Daily series: calendar, daily means, alignment, gap filling, packing.

The working shape is wide: one row per station and day with the four measures
as columns. Alignment and filling run as one window per station over the days
that have readings; the days between are generated with ``sequence``, so the
full station-by-day grid is produced without a join against a calendar.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.config import MEASURES


FILL_MODES = (None, "linear", "nearest")


def _day(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def daily_calendar(spark: SparkSession, start, end, extra_days: int = 0) -> DataFrame:
    """Every day from ``start`` to ``end + extra_days``, both included; empty if reversed."""
    stop = F.date_add(_day(end), extra_days)
    days = F.when(_day(start) <= stop, F.sequence(_day(start), stop))
    return spark.range(1).select(F.explode(days).alias("date"))


def select_series(df: DataFrame, keys: Sequence[str], date: str = "date", measures=MEASURES) -> DataFrame:
    """Long form: one row per input row and measure, null values kept.

    Rows stay where they are: Spark knows that those of a key still lie in one partition, which it
    does not after ``unpivot``, so later windows and groups by that key need no shuffle.
    """
    entries = [F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
    return df.select(*keys, date, F.inline(F.array(*entries)))


def in_window(df: DataFrame, start, end, date: str = "date") -> DataFrame:
    """Rows dated from ``start`` to ``end`` inclusive."""
    return df.where((F.col(date) >= _day(start)) & (F.col(date) <= _day(end)))


def daily_means(readings: DataFrame, key: str = "station", measures=MEASURES) -> DataFrame:
    """Per key and date: the mean of each measure's non-null values and the reading count.

    Spark adds up a task's readings before the shuffle, so a key that reports
    many times a day is one row per task and day by the time it moves.
    """
    means = [F.avg(m).alias(m) for m in measures]
    return readings.groupBy(key, "date").agg(*means, F.count(F.lit(1)).alias("n_readings"))


def gather(df: DataFrame, *keys: str) -> DataFrame:
    """Bring the rows with equal keys together, with the keys spread over every core.

    The number of partitions is explicit, as Spark would otherwise coalesce a small shuffle into a
    few tasks, which then run all later steps that are heavy per key (packing, model fits).
    """
    spark = df.sparkSession
    return df.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def _known(m: str) -> Column:
    return F.when(F.col(m).isNotNull(), F.struct(F.col("date").alias("d"), F.col(m).alias("v")))


def fill_daily(
    daily: DataFrame,
    start,
    end,
    mode: str | None = "nearest",
    key: str = "station",
    measures=MEASURES,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Put each key's daily rows on every day from ``start`` to ``end``.

    ``daily`` has one row per key and day within the window (``daily_means``).
    ``mode`` None only aligns (days without a value are null); ``linear`` fills
    interior gaps on the line between the nearest known values,
    ``v0 + (v1 - v0) * (t - t0) / (t1 - t0)``; ``nearest`` also fills leading
    and trailing gaps with the first and last known value. ``start`` and
    ``end`` may be columns of ``daily`` (one window per key). Extra columns
    named in ``extra`` are carried to every generated day.
    """
    if mode not in FILL_MODES:
        raise ValueError(f"mode must be one of {FILL_MODES}")
    daily = gather(daily, key)
    w = Window.partitionBy(key).orderBy("date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [F.col(key), F.col("date"), *[F.col(c) for c in extra], *[F.col(m) for m in measures]]
    cols.append(F.lag("date").over(w).isNull().alias("_first"))
    cols.append(F.lead("date").over(w).alias("_next_day"))
    if mode is not None:
        for m in measures:
            cols.append(F.last(_known(m), ignorenulls=True).over(running).alias(f"_prev_{m}"))
            cols.append(
                F.expr(
                    f"lead(if(`{m}` is null, null, named_struct('d', date, 'v', `{m}`))) "
                    f"ignore nulls over (partition by `{key}` order by date)"
                ).alias(f"_next_{m}")
            )
    marked = daily.select(*cols)
    seg_start = F.when(F.col("_first"), _day(start)).otherwise(F.col("date"))
    seg_end = F.coalesce(F.date_sub(F.col("_next_day"), 1), _day(end))
    segments = marked.where(seg_start <= seg_end).select(
        "*", F.explode(F.sequence(seg_start, seg_end)).alias("_day")
    )
    day = F.col("_day")
    if mode is None:
        out = [F.col(key), day.alias("date"), *[F.col(c) for c in extra]]
        out += [F.when(day == F.col("date"), F.col(m)).alias(m) for m in measures]
        return segments.select(*out)
    # The known values on each side of the day, per measure.
    sides = [F.col(key), day.alias("_day"), F.col("date"), *[F.col(c) for c in extra]]
    for m in measures:
        value = F.col(m)
        sides.append(F.when((day == F.col("date")) & value.isNotNull(), value).alias(f"_at_{m}"))
        sides.append(F.when(day >= F.col("date"), F.col(f"_prev_{m}")).alias(f"_p_{m}"))
        sides.append(
            F.when((day < F.col("date")) & value.isNotNull(), _known(m))
            .otherwise(F.col(f"_next_{m}"))
            .alias(f"_n_{m}")
        )
    sided = segments.select(*sides)
    day = F.col("_day")
    out = [F.col(key), day.alias("date"), *[F.col(c) for c in extra]]
    for m in measures:
        prev, nxt = F.col(f"_p_{m}"), F.col(f"_n_{m}")
        linear = prev["v"] + (nxt["v"] - prev["v"]) * F.datediff(day, prev["d"]) / F.datediff(
            nxt["d"], prev["d"]
        )
        filled = F.when(F.col(f"_at_{m}").isNotNull(), F.col(f"_at_{m}")).when(
            prev.isNotNull() & nxt.isNotNull(), linear
        )
        if mode == "nearest":
            filled = filled.when(prev.isNotNull(), prev["v"]).when(nxt.isNotNull(), nxt["v"])
        out.append(filled.alias(m))
    return sided.select(*out)


def to_long(wide: DataFrame, key: str = "station", measures=MEASURES) -> DataFrame:
    """One row per key, measure and date from a wide daily table."""
    long = select_series(wide, [key], "date", measures)
    return long.select(key, "measure", "date", "value")


def series_spine(keys: DataFrame, start, end, key: str = "station") -> DataFrame:
    """Each distinct key times each day from ``start`` to ``end``."""
    days = F.when(_day(start) <= _day(end), F.sequence(_day(start), _day(end)))
    return keys.select(key).distinct().select(key, F.explode(days).alias("date"))


def pack_wide(wide: DataFrame, key: str = "station", measures=MEASURES, extra: Sequence[str] = ()) -> DataFrame:
    """One row per key with each measure as an array in date order, plus ``start``.

    A key's rows are bounded by the window length, so the arrays are too.
    Columns in ``extra`` are constant per key and carried along.
    """
    rows = F.array_sort(F.collect_list(F.struct("date", *measures)))
    packed = wide.groupBy(key, *extra).agg(rows.alias("_rows"))
    return packed.select(
        key,
        *extra,
        F.col("_rows")[0]["date"].alias("start"),
        *[F.col("_rows")[m].alias(m) for m in measures],
    )


def packed_to_series(packed: DataFrame, key: str = "station", measures=MEASURES, extra: Sequence[str] = ()) -> DataFrame:
    """Turn per-key measure arrays into one row per key and measure with ``values``."""
    entries = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("values")) for m in measures])
    return packed.select(key, *extra, "start", F.inline(entries))


def explode_series(series: DataFrame, keys: Sequence[str], values: str = "values", start: str = "start") -> DataFrame:
    """One row per array element: ``date = start + position``, nulls kept."""
    exploded = series.select(*keys, start, F.posexplode(values).alias("_pos", "value"))
    return exploded.select(*keys, F.date_add(F.col(start), F.col("_pos")).alias("date"), "value")


def number_rows(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], name: str = "pos") -> DataFrame:
    """A zero-based Long position within each key, in ``order_by`` order."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(name, (F.row_number().over(w) - 1).cast("bigint"))


def gap_runs(reading_days: DataFrame, start, end, key: str = "station") -> DataFrame:
    """Maximal runs of window days without a reading, per key with a reading.

    ``reading_days`` holds one row per key and day with a reading, inside the
    window. Runs at the start and end of the window count.
    """
    w = Window.partitionBy(key).orderBy("date")
    prev = F.lag("date").over(w)
    nxt = F.lead("date").over(w)
    date = F.col("date")

    def run(first: Column, last: Column) -> Column:
        return F.struct(first.alias("gap_start"), last.alias("gap_end"))

    candidates = F.array(
        F.when(prev.isNull() & (date > _day(start)), run(_day(start), F.date_sub(date, 1))),
        F.when(nxt.isNotNull() & (F.datediff(nxt, date) > 1), run(F.date_add(date, 1), F.date_sub(nxt, 1))),
        F.when(nxt.isNull() & (date < _day(end)), run(F.date_add(date, 1), _day(end))),
    )
    marked = reading_days.select(key, candidates.alias("_runs"))
    runs = marked.select(key, F.inline(F.filter("_runs", lambda r: r.isNotNull())))
    return runs.withColumn("gap_days", (F.datediff("gap_end", "gap_start") + 1).cast("int"))
