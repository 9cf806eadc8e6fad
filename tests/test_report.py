"""The daily report: shape, key, rendering, text export and compaction."""

import datetime as dt
import glob
import os

from stationcast.plans import report
from stationcast.plans.sql_surface import sql_report_surface


def test_report_shape(spark, data_root):
    rows = report.report_rows(spark, f"{data_root}/sf0.001")
    n_stations = rows.select("station").distinct().count()
    assert rows.count() == n_stations * 1462
    assert rows.select("station", "local_date").distinct().count() == rows.count()
    check = report.report_row_check(spark, f"{data_root}/sf0.001").collect()
    assert all(r.n_rows == 1462 and r.n_days == 1462 for r in check)
    assert {str(r.first_day) for r in check} == {"2009-04-30"} and {str(r.last_day) for r in check} == {"2013-04-30"}


def test_report_does_not_depend_on_partitioning(spark, data_root):
    a = report.report_rows(spark, f"{data_root}/sf0.001")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = report.report_rows(spark, f"{data_root}/sf0.001")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_sql_surface(spark, data_root):
    out = sql_report_surface(spark, f"{data_root}/sf0.001")
    assert set(out.columns) == {"date", "station", "temperature", "pressure", "humidity"}
    assert spark.sql("SELECT round2(-0.125D), to_int(3e10D)").first() == (-0.12, 2147483647)
    assert spark.catalog.tableExists("report") and spark.catalog.tableExists("station_info")


def test_reports_replace_their_file_and_earlier_rows_stay_readable(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = report.weather_report(spark, folder)
    before = rows.count()
    report.weather_report(spark, folder)
    assert rows.count() == before
    one, two = (report.publish_report(spark, folder).first() for _ in range(2))
    assert one == two and one.n_lines == before
    with open(two.path, encoding="utf-8") as f:
        assert sum(1 for _ in f) == before


def test_days_of_the_report_are_counted_by_month(spark):
    # Invented report rows, with a day that comes twice and one at two offsets.
    days = ["2010-01-01T00:00:00.000Z", "2010-01-31T00:00:00.000Z", "2010-01-31T00:00:00.000Z", "2010-02-01T00:00:00.000Z", "2010-02-01T00:00:00.000+01:00", None]
    shape = report.report_shape(spark.createDataFrame([("A", x) for x in days] + [("B", None)], "station string, local_date string"))
    first, last = dt.date(2010, 1, 1), dt.date(2010, 2, 1)
    assert {tuple(r) for r in shape.collect()} == {("A", 6, 4, first, last), ("B", 1, 0, None, None)}
