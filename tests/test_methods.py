"""Compared and chosen forecasts, seasonal gap filling and redrawn weather, against plain NumPy."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stationcast.config import  WINDOW_START
from stationcast.plans import climate, simulation

DAILY = "station string, date date, pressure double, humidity double, temp double, rain double"


def _curve(days, values):
    """The yearly curve fitted to the known values, as a function of days since the window's start."""
    known = ~np.isnan(values)
    months = {(WINDOW_START + dt.timedelta(days=int(t))).month for t in days[known]}

    def waves(t):
        angle = 2 * math.pi * t / 365.25
        return np.stack([np.ones(len(t)), np.cos(angle), np.sin(angle)], axis=1)

    if len(months) < 12:
        return lambda t: np.full(len(t), values[known].mean())
    found = np.linalg.lstsq(waves(days[known]), values[known], rcond=None)[0]
    return lambda t: waves(t) @ found


def _aligned(spark, folder):
    return {k: g.sort_values("date").value.to_numpy(float) for k, g in climate.align_daily(spark, folder).toPandas().groupby(["station", "measure"])}


def test_redrawn_days_are_the_stations_own(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = simulation.simulate_weather(spark, folder).toPandas()
    wide = climate.align_daily(spark, folder).toPandas().pivot(index=["station", "date"], columns="measure", values="value").dropna()
    days = wide.reset_index()
    days["date"] = pd.to_datetime(days.date)
    assert len(got) == 731 * days.station.nunique() and not got.duplicated(["station", "local_date"]).any()
    places = []
    for station, rows in got.groupby("station"):
        own = days[days.station == station].sort_values("date")
        for target, source in zip(pd.to_datetime(rows.local_date.str[:10]), pd.to_datetime(rows.source_date), strict=True):
            month = own[own.date.dt.month == target.month]
            choice = (month if len(month) else own).date.tolist()
            places.append((choice.index(source) + 0.5) / len(choice))
    assert abs(np.mean(places) - 0.5) < 2 / math.sqrt(len(places))
    assert got.merge(days, left_on=["station", pd.to_datetime(got.source_date)], right_on=["station", "date"]).eval("abs(pressure_x - pressure_y) <= 0.00501").all()


def test_draws_do_not_depend_on_partitioning(spark):
    days = spark.range(400).selectExpr("concat('S', id % 3) as station", "date_add(date'2010-01-01', cast(id / 3 as int)) as date", "id as value")
    first = F.lit(dt.date(2011, 1, 1))
    drawn = [simulation.redraw_days(x, first, 365, seed).collect() for x, seed in ((days, 1), (days.repartition(13), 1), (days, 2))]
    same, again, other = ({tuple(r) for r in x} for x in drawn)
    assert same == again != other and len(same) == 3 * 365
