"""ARIMA(1,0,1): forecast recursion, model recovery and a brute-force grid search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationcast.operators import arima
from stationcast.operators.arima import THETA_GRID, _recursion, fit_block, fit_series


def test_forecast_example():
    out, _ = _recursion(np.array([[10.0, 12, 11, 13]]), np.array([5.0]), np.array([0.5]), np.array([0.25]), 3)
    assert out[0].tolist() == [10, 10, 11.5, 10.375, 12.15625, 11.078125, 10.5390625]


def simulate(c, phi, theta, n, seed, y0=10.0):
    e = np.random.default_rng(seed).standard_normal(n)
    y = np.empty(n)
    y[0] = y0
    for t in range(1, n):
        y[t] = c + phi * y[t - 1] + theta * e[t - 1] + e[t]
    return y


def test_model_recovery():
    y = simulate(5.0, 0.5, 0.25, 5000, 42)
    c, phi, theta, css, status, _ = fit_block(y[None, :], 0)
    assert status[0] == "ok"
    assert c[0] == pytest.approx(5.017, abs=2e-3)
    assert phi[0] == pytest.approx(0.496, abs=2e-3)
    assert theta[0] == pytest.approx(0.28)


def brute_force(y):
    """For every theta, least squares by lstsq on the residual's linear form; exact css."""
    best = None
    n = len(y)
    for th in THETA_GRID:
        # e = F(y[1:]) - c F(1) - phi F(y[:-1]) with F the filter u[t] = x[t] - th u[t-1].
        def filt(x):
            u = np.zeros_like(x)
            prev = 0.0
            for i, v in enumerate(x):
                prev = v - th * prev
                u[i] = prev
            return u

        a, b, d = filt(y[1:]), filt(np.ones(n - 1)), filt(y[:-1])
        (c, phi), *_ = np.linalg.lstsq(np.column_stack([b, d]), a, rcond=None)
        e, css = 0.0, 0.0
        for t in range(1, n):
            e = y[t] - c - phi * y[t - 1] - th * e
            css += e * e
        if best is None or css < best[3] - 1e-12 * abs(best[3]):
            best = (c, phi, th, css)
    return best


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_grid_fit_matches_brute_force(seed):
    y = simulate(2.0, 0.6, -0.4, 120, seed)
    c, phi, theta, css, status, fitted = fit_block(y[None, :], 0)
    bc, bp, bt, bs = brute_force(y)
    assert status[0] == "ok"
    assert theta[0] == pytest.approx(bt)
    assert c[0] == pytest.approx(bc, rel=1e-7)
    assert phi[0] == pytest.approx(bp, rel=1e-7)
    assert css[0] == pytest.approx(bs, rel=1e-9)
    residual = y - fitted[0]
    assert np.sum(residual**2) == pytest.approx(css[0], rel=1e-9)


def test_degenerate_series():
    const = np.full((1, 50), 3.0)
    short = np.arange(5, dtype=float)[None, :]
    holes = np.array([[1.0, np.nan] + [2.0] * 20])
    for y, status in ((const, "mean"), (short, "mean"), (holes, "incomplete")):
        c, phi, theta, css, st, fitted = fit_block(y, 2)
        assert st[0] == status
    c, phi, theta, css, st, fitted = fit_block(short, 2)
    assert (phi[0], theta[0], c[0]) == (0.0, 0.0, 2.0)
    assert fitted[0].tolist() == [0.0, 2.0, 2.0, 2.0, 2.0, 2.0, 2.0]
    assert css[0] == pytest.approx(sum((v - 2.0) ** 2 for v in [1, 2, 3, 4]))


def test_fit_series_on_spark(spark):
    y = simulate(1.0, 0.3, 0.2, 200, 7).tolist()
    rows = [("A", "temp", y), ("B", "temp", [None] + y[1:]), ("C", "temp", [4.0] * 200)]
    df = spark.createDataFrame(rows, "station string, measure string, values array<double>")
    got = {r.station: r for r in fit_series(df, ["station", "measure"], "values", 5).collect()}
    assert got["A"].status == "ok" and len(got["A"].fitted) == 205
    assert got["B"].status == "incomplete" and got["B"].fitted is None and got["B"].c is None
    assert got["C"].status == "mean" and got["C"].fitted[-1] == 4.0
    local = fit_block(np.array([y]), 5)
    assert got["A"].c == pytest.approx(local[0][0]) and got["A"].theta == pytest.approx(local[2][0])


def test_report_rows_recomputed_in_python(spark, data_root):
    import datetime as dt
    import math as pymath

    from stationcast.plans import climate, report, tables

    data_dir = f"{data_root}/sf0.001"
    packed = climate.pack_series_arrays(spark, data_dir).collect()
    station = sorted({r.station for r in packed})[0]
    series = {r.measure: r.values for r in packed if r.station == station}
    fitted = {}
    for m, values in series.items():
        y = np.array([np.nan if v is None else v for v in values], dtype=float)
        *_, status, vals = fit_block(y[None, :], 731)
        fitted[m] = None if status[0] == "incomplete" else vals[0]
    coords = {r.station: r for r in tables.coordinates(spark, data_dir).collect()}.get(station)
    rows = {r.local_date: r for r in report.report_rows(spark, data_dir).where(F.col("station") == station).collect()}
    assert len(rows) == 1462

    def half_up(x):
        return None if x is None else pymath.floor(x * 100 + 0.5) / 100

    for i in range(0, 1462, 97):
        day = dt.date(2009, 4, 30) + dt.timedelta(days=i)
        got = rows[f"{day.isoformat()}T00:00:00.000Z"]
        v = {m: (None if fitted[m] is None else float(fitted[m][i])) for m in series}
        rain, temp, pressure = v["rain"], v["temp"], v["pressure"]
        if rain is not None and temp is not None and rain > 20 and temp > 0:
            label = "Rain"
        elif rain is not None and temp is not None and rain > 20 and temp <= 0:
            label = "Snow"
        elif rain is not None and pressure is not None and rain <= 20 and pressure > 1000:
            label = "Mostly Sunny"
        elif rain is not None and pressure is not None and rain == 0 and pressure <= 1000:
            label = "Overcast"
        else:
            label = "Sunny"
        assert got.condition == label
        assert got.temperature == pytest.approx(half_up(temp))
        assert got.pressure == pytest.approx(half_up(pressure))
        assert got.humidity == (None if v["humidity"] is None else int(v["humidity"]))
        assert (got.latitude, got.longitude) == ((coords.latitude, coords.longitude) if coords else (None, None))


def test_few_thetas_are_left_to_compare():
    """The thetas that are clearly worse are ruled out, and never the best one."""
    noise = np.random.default_rng(5).normal(size=(40, 300))
    y = noise.copy()
    for t in range(1, 300):
        y[:, t] += 0.6 * y[:, t - 1] + 0.3 * noise[:, t - 1]
    near = arima._near_best(y - y.mean(axis=1, keepdims=True))
    theta = arima.fit_block(y, 0)[2]
    assert near.sum(axis=1).max() <= 5
    assert near[np.arange(40), np.searchsorted(arima.THETA_GRID, theta - 0.001)].all()
