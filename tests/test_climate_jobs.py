"""Impossible values, anomalies against archived normals and yearly curves, on small invented tables."""

import datetime as dt
import math

import pytest

from stationcast.plans import climate, profiling

LANDED = dt.datetime(2012, 1, 1)


@pytest.fixture()
def folder(spark, scratch):
    """A data folder with invented history lines and an invented archive."""
    lines = [
        "2010\t02\t03\tAAA\t1825\t101\t57\t-91\t10132",
        "2010\t02\t03\tAAA\t5\t-\t20\t10\t1000",
        "2012\t02\t29\tBBB\t1\t50\t20\t10\t1000",
        "not a reading",
    ]
    rows = [("f", i, line, LANDED) for i, line in enumerate(lines)]
    schema = "file_name string, line_no long, line string, landed_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/obs_lines.parquet")
    archive = [
        ("AAA", dt.date(2001, 2, 3), 1000.0, 60.0, 10.0, 1.0),
        ("AAA", dt.date(2001, 2, 3), 1010.0, None, 10.0, 1.0),
        ("AAA", dt.date(2002, 2, 3), 995.0, math.nan, math.inf, 3.0),
        ("AAA", dt.date(2002, 2, 4), 1.0, 1.0, 1.0, 1.0),
        ("aaa", dt.date(2002, 2, 3), 1.0, 1.0, 1.0, 1.0),
    ]
    schema = "station string, date date, pressure double, humidity double, temp double, rain double"
    spark.createDataFrame(archive, schema).write.parquet(f"{scratch}/climate_archive.parquet")
    return scratch


def test_values_on_a_limit_are_possible(spark, folder):
    got = {(r.line_no, r.field, r.value) for r in profiling.impossible_values(spark, folder).collect()}
    assert got == {(0, "humidity", 101.0), (0, "tmin", -91.0), (0, "pressure", 10132.0)}


def test_anomalies_against_the_mean_of_archived_daily_means(spark, folder):
    got = {r.station: r for r in climate.anomaly_vs_normals(spark, folder).collect()}
    a = got["AAA"]
    assert a.pressure_anomaly == pytest.approx((10132 + 1000) / 2 - 1000)
    assert a.humidity_anomaly == pytest.approx(101 - 60)
    assert a.temp_anomaly == pytest.approx((-17 + 15) / 2 - 10)
    assert a.rain_anomaly == pytest.approx((1825 + 5) / 2 - 2)
    assert got["BBB"].date == dt.date(2012, 2, 29) and got["BBB"].rain_anomaly is None
