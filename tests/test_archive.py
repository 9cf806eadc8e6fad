"""Steps in records and climate regions, on invented archives with a known answer."""

import datetime as dt
import math

import numpy as np
import pytest

from stationcast.config import MEASURES
from stationcast.plans import archive


def _months(n):
    return [dt.date(1999 + i // 12, i % 12 + 1, 1) for i in range(n)]


def test_steps_are_found_where_they_were_planted(spark):
    # Invented monthly differences: noise, with a step in some stations, and one that never varies.
    rng = np.random.default_rng(6)
    rows, given = [], {}
    for i in range(12):
        n = (120, 60, 24, 23)[i % 4]
        own = rng.normal(0, 0.3, n)
        if i % 3 == 0:
            own[n // 2 :] += 1.5
        given[f"S{i}"] = own
        rows += [(f"S{i}", month, float(x)) for month, x in zip(_months(n), own, strict=True)]
    rows += [("flat", month, 0.5) for month in _months(60)]
    got = {r.station: r for r in archive.largest_steps(spark.createDataFrame(rows, "station string, month date, difference double")).collect()}
    assert set(got) == {s for s, own in given.items() if len(own) >= 24}
    for station, row in got.items():
        own = given[station]
        n, z = len(own), (own - own.mean()) / own.std()
        tested = [k * z[:k].mean() ** 2 + (n - k) * z[k:].mean() ** 2 for k in range(1, n)]
        k = int(np.argmax(tested)) + 1
        assert (row.n_months, row.first_month) == (n, _months(n)[k])
        assert (row.statistic, row.step) == pytest.approx((tested[k - 1], own[k:].mean() - own[:k].mean()))
        planted = int(station[1:]) % 3 == 0
        assert row.is_step == (row.statistic > 9.3) and (row.is_step or not planted)
        assert not planted or abs(k - n // 2) <= 1


def test_a_moved_station_stands_out_from_its_neighbours(spark, scratch):
    # Invented stations that share the weather; one becomes warmer in 2004.
    rng = np.random.default_rng(7)
    weather = rng.normal(0, 3, 120)
    rows, listed = [], []
    for i in range(8):
        listed.append((f"S{i}", "name", str(170 + i / 10), str(-40 - i / 10), "NZ", None))
        for k, month in enumerate(_months(120)):
            moved = 2.0 if i == 3 and month >= dt.date(2004, 1, 1) else 0.0
            temp = 12 + 6 * math.cos(month.month / 2) + weather[k] + moved + rng.normal(0, 0.2)
            rows.append((f"S{i}", month, 1000.0, math.nan, float(temp), None))
    rows.append(("unlisted", _months(1)[0], 1.0, 1.0, 1.0, 1.0))
    spark.createDataFrame(rows, "station string, date date, pressure double, humidity double, temp double, rain double").write.parquet(
        f"{scratch}/climate_archive.parquet"
    )
    columns = "iata string, station string, longitude string, latitude string, country string, altitude string"
    spark.createDataFrame(listed, columns).write.parquet(f"{scratch}/stations.parquet")
    got = {r.station: r for r in archive.station_step_changes(spark, scratch).collect()}
    assert set(got) == {f"S{i}" for i in range(8)}
    strongest = max(got.values(), key=lambda r: r.statistic)
    assert (strongest.station, strongest.first_month) == ("S3", dt.date(2004, 1, 1))
    assert strongest.step == pytest.approx(2.0, abs=0.3) and strongest.is_step


def _least_squares(x, k, rng):
    """The least sum of squared distances that many starts of the textbook algorithm find."""
    best = np.inf
    for _ in range(60):
        centres = x[rng.choice(len(x), k, replace=False)]
        for _ in range(100):
            own = ((x[:, None] - centres) ** 2).sum(-1).argmin(1)
            new = np.array([x[own == i].mean(0) if (own == i).any() else centres[i] for i in range(k)])
            if np.allclose(new, centres):
                break
            centres = new
        best = min(best, ((x - centres[own]) ** 2).sum())
    return best


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_regions_are_near_their_own_mean_profile(spark, data_root, name):
    folder = f"{data_root}/{name}"
    profiles = {r.station: r.profile for r in archive.climate_profiles(archive.archived_days(spark, folder)).collect()}
    got = {r.station: r for r in archive.climate_regions(spark, folder).collect()}
    assert set(got) == set(profiles)
    x, own = (np.array([f[s] for s in sorted(got)]) for f in (profiles, {s: r.region for s, r in got.items()}))
    assert x.shape[1] == 12 * len(MEASURES) and np.allclose(x.mean(0), 0) and set(own) == {1, 2, 3, 4, 5}
    centres = np.array([x[own == i].mean(0) for i in range(1, 6)])
    distances = np.sqrt(((x[:, None] - centres) ** 2).sum(-1))
    mine = distances[np.arange(len(x)), own - 1]
    assert (mine <= distances.min(1) + 1e-6).all()
    assert mine == pytest.approx([got[s].distance for s in sorted(got)], abs=1e-6)
    assert (mine**2).sum() <= 1.1 * _least_squares(x, 5, np.random.default_rng(1))


def test_equal_stations_form_one_region(spark, scratch):
    days = [(f"S{i}", dt.date(2001, m, 1), 1.0, 2.0, 3.0, 4.0) for i in range(3) for m in range(1, 13)]
    days.append(("short", dt.date(2001, 1, 1), 1.0, 2.0, 3.0, 4.0))
    schema = "station string, date date, pressure double, humidity double, temp double, rain double"
    spark.createDataFrame(days, schema).write.parquet(f"{scratch}/climate_archive.parquet")
    assert {tuple(r) for r in archive.climate_regions(spark, scratch).collect()} == {(f"S{i}", 1, 0.0) for i in range(3)}


def test_profiles_take_the_monthly_means_once(spark):
    days = [(f"S{i}", dt.date(2001, m, d), 1.0 * i, 2.0, 3.0 * m, 4.0 * d) for i in range(3) for m in range(1, 13) for d in (1, 2)]
    daily = spark.createDataFrame(days, "station string, date date, pressure double, humidity double, temp double, rain double")
    profiles = archive.climate_profiles(daily)
    assert profiles.count() == 3
    assert "Exchange" not in profiles._jdf.queryExecution().executedPlan().toString()
