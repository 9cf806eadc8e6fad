"""Parsing of history lines: every dirty case, the quarantine law and the odd tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationcast.sources import history, stations

# An invented history line; the tests below corrupt it on purpose.
BASE = ["2009", "4", "30", "AAA", "0", "81", "18", "10", "1013.2"]


def lines_df(spark, lines):
    rows = [("f.tsv", i + 1, line, dt.datetime(2010, 1, 1)) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, landed_at timestamp_ntz")


def variant(pos=None, value=None, cut=None):
    fields = list(BASE)
    if pos is not None:
        fields[pos] = value
    if cut is not None:
        fields = fields[:cut]
    return "\t".join(fields)


def test_dirty_history_cases(spark):
    lines = [
        variant(),
        variant(5, "-"),
        variant(6, "-"),
        variant(8, "1,013.2"),
        variant(8, ""),
        variant(cut=8),
        variant(4, "NaN"),
        variant() + "\t13:47\r",
        variant(2, "30").replace("\t4\t", "\t2\t"),
    ]
    got = history.readings(lines_df(spark, lines)).orderBy("line_no").collect()
    assert [r.line_no for r in got] == [1, 2, 3, 4, 5, 6, 7, 8]
    first = got[0]
    assert (first.pressure, first.humidity, first.temp, first.rain) == (1013.2, 81.0, 14.0, 0.0)
    assert got[1].humidity is None and got[1].temp == 14.0
    assert got[2].temp is None and got[2].humidity == 81.0
    assert got[3].pressure == 1013.2
    assert got[4].pressure is None and got[5].pressure is None
    assert got[6].rain is None and got[6].pressure == 1013.2
    assert got[7].pressure == 1013.2


def test_reject_reasons_in_order(spark):
    # Made-up rejected lines: blank, short, header, impossible date, no station, junk.
    lines = ["", "  \t ", "2009\t4", "year\tmonth\tday\tstation", "2009\t2\t30\tAAA", "2009\t4\t30\t", "﻿junk" * 100]
    got = {r.line_no: r.reason for r in history.rejected_lines(lines_df(spark, lines)).collect()}
    assert got == {1: "blank", 2: "blank", 3: "short", 4: "bad_date", 5: "bad_date", 6: "no_station", 7: "short"}


def test_readings_and_rejects_partition_the_lines(spark, data_root):
    lines = history.read_lines(spark, f"{data_root}/odd/obs_lines.parquet")
    readings = history.readings(lines).select("file_name", "line_no", "landed_at")
    rejects = history.rejected_lines(lines).select("file_name", "line_no", "landed_at")
    both = readings.unionByName(rejects)
    assert both.count() == lines.count()
    assert both.exceptAll(lines.select("file_name", "line_no", "landed_at")).count() == 0


def test_no_non_finite_values(spark, data_root):
    r = history.readings(history.read_lines(spark, f"{data_root}/odd/obs_lines.parquet"))
    bad = r.where(
        F.isnan("pressure") | F.isnan("humidity") | F.isnan("temp") | F.isnan("rain")
    ).count()
    assert bad == 0


def test_station_locations_need_one_pair(spark):
    # Invented listings, some repeated or with moved coordinates on purpose.
    rows = [
        ("AAA", "A", "170.5", "-40.5", "X", ""),
        ("AAA", "A", "170.5", "-40.5", "X ", "12"),
        ("BBB", "B", "171", "-41", "X", ""),
        ("BBB", "B2", "171.5", "-41", "X", ""),
        ("CCC", "C", "-", "-42", "X", ""),
    ]
    raw = spark.createDataFrame(rows, "iata string, station string, longitude string, latitude string, country string, altitude string")
    loc = {r.iata: r for r in stations.station_locations(stations.parse_stations(raw)).collect()}
    assert (loc["AAA"].longitude, loc["AAA"].latitude, loc["AAA"].valid) == (170.5, -40.5, True)
    assert loc["BBB"].longitude is None and not loc["BBB"].valid
    assert loc["CCC"].latitude == -42.0 and not loc["CCC"].valid
    with_alt = {r.iata: r for r in stations.station_locations(stations.parse_stations(raw), with_altitude=True).collect()}
    assert with_alt["AAA"].longitude is None
    conflicts = {r.iata: r for r in stations.listing_conflicts(stations.parse_stations(raw)).collect()}
    assert conflicts["AAA"].n_versions == 2 and conflicts["AAA"].conflicting
    assert conflicts["BBB"].n_listings == 2


def test_text_files_round_trip(spark, scratch):
    import os

    import pytest

    hist = os.path.join(scratch, "history")
    os.makedirs(hist)
    with open(os.path.join(hist, "a.tsv"), "w") as fh:
        # Invented history lines; the second has an impossible date on purpose.
        fh.write("2009\t4\t30\tAAA\t0\t81\t18\t10\t1013.2\n2009\t4\t31\tAAA\t0\t81\t18\t10\t1013.2\n")
    got = history.read_observations(spark, hist).collect()
    assert [(r.date, r.station, r.temp) for r in got] == [(dt.date(2009, 4, 30), "AAA", 14.0)]
    with pytest.raises(ValueError):
        history.read_observations(spark, hist, strict=True)
    st = os.path.join(scratch, "stations.tsv")
    with open(st, "w") as fh:
        # Invented listings for the test.
        fh.write("AAA\tAlpha Point\t170.5\t-40.5\tNowhere\nBBB\tBeta Hill\t-\t-41\tNowhere\t12\n")
    rows = {r.iata: r for r in stations.parse_stations(stations.read_stations(spark, st)).collect()}
    assert (rows["AAA"].longitude, rows["AAA"].altitude_m) == (170.5, None)
    assert (rows["BBB"].longitude, rows["BBB"].latitude, rows["BBB"].altitude_m) == (None, -41.0, 12.0)


def test_plain_lines_and_padded_ones_give_the_same_reading(spark):
    # Invented lines; each text below is put into a measure field of a plain line and of one with spaces around its day.
    texts = ["18", "-3.5", "0018.50", "1013.2", "+7", "1e2", "5d", "0x10", "NaN", "-", "", "1.", ".5", "1.2.3", " 4 ", "1,013", "9" * 400]
    plain, padded = ([variant(4, x).replace("\t30\t", f"\t{day}\t") for x in texts] for day in ("30", " 30 "))
    values = [[(r.date, r.station, r.rain, r.pressure, r.temp) for r in history.readings(lines_df(spark, x)).orderBy("line_no").collect()] for x in (plain, padded)]
    assert values[0] == values[1] and len(values[0]) == len(texts)
    assert [v[2] for v in values[0]] == [18, -3.5, 18.5, 1013.2, 7, 100, None, None, None, None, None, 1, 0.5, None, 4, 1013, None]
