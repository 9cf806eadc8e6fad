"""Alignment and filling on hand-built series, and their laws on the odd tables."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from stationcast.operators.series import daily_means, explode_series, fill_daily, gap_runs, to_long
from stationcast.plans import climate
from stationcast.plans.report import filled_history

D0 = dt.date(2020, 1, 1)


def day(i):
    return D0 + dt.timedelta(days=i)


def daily(spark, rows):
    return spark.createDataFrame(
        [("S", day(i), v, v, v, v) for i, v in rows],
        "station string, date date, pressure double, humidity double, temp double, rain double",
    )


def values(df, m="pressure"):
    return [r[m] for r in df.orderBy("date").collect()]


def test_align_averages_repeated_readings(spark):
    readings = spark.createDataFrame(
        [("S", day(0), 10.0), ("S", day(0), 14.0), ("S", day(2), 7.0), ("S", day(5), 9.0)],
        "station string, date date, pressure double",
    )
    means = daily_means(readings, measures=["pressure"]).where(F.col("date") <= day(2))
    aligned = fill_daily(means, day(0), day(2), None, measures=["pressure"])
    assert values(aligned) == [12.0, None, 7.0]


def test_fill_linear_and_nearest(spark):
    d = daily(spark, [(0, None), (1, 10.0), (4, 16.0), (5, None)])
    assert values(fill_daily(d, day(0), day(5), "linear")) == [None, 10.0, 12.0, 14.0, 16.0, None]
    assert values(fill_daily(d, day(0), day(5), "nearest")) == [10.0, 10.0, 12.0, 14.0, 16.0, 16.0]
    assert values(fill_daily(d, day(0), day(5), None)) == [None, 10.0, None, None, 16.0, None]


def test_fill_without_known_values_stays_null(spark):
    d = daily(spark, [(2, None)])
    assert values(fill_daily(d, day(0), day(3), "nearest")) == [None] * 4


def test_fill_is_idempotent_and_between_neighbours(spark, data_root):
    filled = climate.fill_linear(spark, f"{data_root}/odd")
    again = to_long(
        fill_daily(
            filled.groupBy("station", "date").pivot("measure", ["pressure", "humidity", "temp", "rain"]).agg(F.first("value")),
            dt.date(2009, 4, 30),
            dt.date(2011, 4, 30),
            "linear",
        )
    )
    assert filled.exceptAll(again).count() == 0
    aligned = climate.align_daily(spark, f"{data_root}/odd")
    both = filled.alias("f").join(aligned.alias("a"), ["station", "measure", "date"])
    assert both.where(F.col("a.value").isNotNull() & (F.col("a.value") != F.col("f.value"))).count() == 0


def test_pack_and_explode_round_trip(spark, data_root):
    filled = climate.fill_linear_nearest_edges(spark, f"{data_root}/sf0.001")
    packed = climate.pack_series_arrays(spark, f"{data_root}/sf0.001")
    assert packed.where(F.size("values") != 731).count() == 0
    back = explode_series(packed, ["station", "measure"])
    assert back.exceptAll(filled).count() == 0 and filled.exceptAll(back).count() == 0


def test_gap_runs(spark):
    days = spark.createDataFrame([("S", day(2)), ("S", day(3)), ("S", day(6))], "station string, date date")
    got = [(r.gap_start, r.gap_end, r.gap_days) for r in gap_runs(days, day(0), day(9)).orderBy("gap_start").collect()]
    assert got == [(day(0), day(1), 2), (day(4), day(5), 2), (day(7), day(9), 3)]


def test_number_rows_is_dense_per_station(spark, data_root):
    from stationcast.plans import profiling

    numbered = profiling.number_rows(spark, f"{data_root}/odd")
    stats = numbered.groupBy("station").agg(F.count("*").alias("n"), F.min("pos").alias("lo"), F.max("pos").alias("hi"), F.countDistinct("pos").alias("d"))
    assert stats.where((F.col("lo") != 0) | (F.col("hi") != F.col("n") - 1) | (F.col("d") != F.col("n"))).count() == 0


def numpy_fill(values, mode):
    """Linear fill by numpy's interp between known points; edges per mode."""
    import numpy as np

    t = np.arange(len(values))
    known = [i for i, v in enumerate(values) if v is not None]
    if not known:
        return [None] * len(values)
    if mode is None:
        return list(values)
    xs = np.array(known)
    ys = np.array([values[i] for i in known], dtype=float)
    out = []
    for i in t:
        if values[i] is not None:
            out.append(values[i])
        elif xs[0] < i < xs[-1]:
            j = np.searchsorted(xs, i)
            t0, t1, v0, v1 = xs[j - 1], xs[j], ys[j - 1], ys[j]
            out.append(v0 + (v1 - v0) * (i - t0) / (t1 - t0))
        elif mode == "nearest":
            out.append(float(ys[0]) if i < xs[0] else float(ys[-1]))
        else:
            out.append(None)
    return out


def test_fill_matches_numpy_on_random_series(spark):
    import random

    import pytest

    rng = random.Random(11)
    days = 30
    truth = {}
    rows = []
    for k in range(300):
        station = f"S{k:03d}"
        # Reading days; on some of them the measure itself is missing.
        reading_days = sorted(rng.sample(range(days), rng.randint(1, 8)))
        vals = [None] * days
        for d in reading_days:
            v = None if rng.random() < 0.25 else float(rng.randint(-50, 50))
            vals[d] = v
            rows.append((station, day(d), v, v, v, v))
        truth[station] = vals
    df = spark.createDataFrame(rows, "station string, date date, pressure double, humidity double, temp double, rain double")
    for mode in (None, "linear", "nearest"):
        got = {}
        for r in fill_daily(df, day(0), day(days - 1), mode).collect():
            got.setdefault(r.station, [None] * days)[(r.date - D0).days] = r.pressure
        assert set(got) == set(truth)
        for station, vals in truth.items():
            want = numpy_fill(vals, mode)
            for a, b in zip(got[station], want):
                assert (a is None and b is None) or a == pytest.approx(b, rel=1e-12)


def test_long_rows_stay_in_their_stations_partition(spark):
    """A window over each series needs no second shuffle after the stations were dealt out."""
    wide = spark.createDataFrame([("S", dt.date(2010, 1, 1), 1.0, 2.0, 3.0, None)], "station string, date date, pressure double, humidity double, temp double, rain double")
    long = to_long(wide.repartition(4, "station"))
    assert [(r.measure, r.value) for r in long.collect()] == [("pressure", 1.0), ("humidity", 2.0), ("temp", 3.0), ("rain", None)]
    summed = long.withColumn("total", F.sum("value").over(Window.partitionBy("station", "measure").orderBy("date")))
    assert summed._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_readings_reach_their_day_before_they_are_averaged(spark):
    # Made-up readings, two on one day.
    rows = [("S", day(0), 1.0, 1.0, 1.0, 1.0), ("S", day(0), 3.0, 1.0, 1.0, None), ("S", day(2), 4.0, 1.0, 1.0, 1.0)]
    readings = spark.createDataFrame(rows, "station string, date date, pressure double, humidity double, temp double, rain double")
    filled = filled_history(readings, day(0), day(2), "linear")
    assert [r.pressure for r in filled.orderBy("date").collect()] == [2.0, 3.0, 4.0]
    plan = filled._jdf.queryExecution().sparkPlan().toString()
    scan = filled._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].rpartition("Exchange")[2]
    assert "Aggregate" in plan and "Aggregate" not in scan
