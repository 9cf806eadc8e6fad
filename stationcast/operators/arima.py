"""ARIMA(1,0,1) with intercept, fitted to every series by conditional sum of squares.

Model: ``y[t] = c + phi*y[t-1] + theta*e[t-1] + e[t]`` with ``e[0] = 0``,
conditional on ``y[0]``. For every theta on the grid -0.99, -0.98, ..., 0.99
the residual is linear in (c, phi), so the exact least-squares (c, phi) come
from 2x2 normal equations over the filtered series ``u[t] = x[t] - theta*u[t-1]``.
The theta with the least sum of squares wins, the smaller one on ties. Matrix
products first rule out the thetas that are clearly worse (``_near_best``).

Series that still hold nulls get status ``incomplete`` and null output. Series
that are constant, shorter than 10 points, singular, or fitted with
``|phi| >= 1`` fall back to the mean model (``c`` the mean, phi = theta = 0,
status ``mean``); the rest are ``ok``.

The fit runs through ``mapInArrow``: each Arrow batch of packed series (one
array of daily values per row) is fitted at once with NumPy, vectorised over
series and over the theta grid. A series is bounded by its window length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Ship this module's code with each task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The theta grid: -0.99 to 0.99 in steps of 0.01.
THETA_GRID = np.arange(-99, 100, dtype=np.float64) / 100.0
MIN_POINTS = 10
# Series fitted together in one NumPy block.
BLOCK = 256
# Pairs of a series and a theta summed up together; few enough to stay in cache.
PAIRS = 1 << 12

MODEL_FIELDS = [
    StructField("n", IntegerType()),
    StructField("c", DoubleType()),
    StructField("phi", DoubleType()),
    StructField("theta", DoubleType()),
    StructField("css", DoubleType()),
    StructField("status", StringType()),
]


def _solve(saa, sab, sad, sbb, sbd, sdd):
    """Least-squares c (of centred values), phi and css from the sums of products, and the determinant's relative size."""
    det = sbb * sdd - sbd * sbd
    size = np.maximum(sbb * sdd, 1e-300)
    safe = np.where(det > 1e-12 * size, det, 1.0)
    c0 = (sab * sdd - sad * sbd) / safe
    phi = (sbb * sad - sbd * sab) / safe
    css = saa - c0 * sab - phi * sad
    return c0, phi, np.where(det > 1e-12 * size, css, np.inf), det / size


def _near_best(z: np.ndarray) -> np.ndarray:
    """Which thetas may have the least sum of squares, per row of centred values.

    With g = -theta, the filtered series of x and y have the sum of products
    ``(sum_ij g^|i-j| x_i y_j - (sum_i g^(m-i) x_i) (sum_j g^(m-j) y_j)) / (1 - g^2)``, so all thetas
    follow from the series' correlations by matrix products. Rounding differs from that of the
    recursion, so every theta that is as good within it stays.
    """
    m = z.shape[1] - 1
    g = -THETA_GRID
    powers = np.ones((2 * m + 1, g.size))
    np.cumprod(np.broadcast_to(g, (2 * m, g.size)), axis=0, out=powers[1:])
    a, d = z[:, 1:], z[:, :-1]
    size = 1 << (2 * m - 1).bit_length()
    fa, fd = np.fft.rfft(a, size), np.fft.rfft(d, size)
    ends = powers[m:0:-1]
    end_a, end_d = a @ ends, d @ ends

    def products(fx: np.ndarray, fy: np.ndarray, both_ends: np.ndarray) -> np.ndarray:
        lags = np.fft.irfft(2 * (fx * fy.conj()).real, size)[:, :m]
        lags[:, 0] /= 2
        return (lags @ powers[:m] - both_ends) / (1 - g * g)

    saa, sad, sdd = products(fa, fa, end_a * end_a), products(fa, fd, end_a * end_d), products(fd, fd, end_d * end_d)
    ones = (1 - powers[1 : m + 1]) / (1 - g)
    left = np.arange(m, 0, -1)
    back = ((1 - powers[left]) / (1 - g) - powers[1 : m + 1] * (1 - powers[2 * left]) / (1 - g * g)) / (1 - g)
    _, _, css, det = _solve(saa, a @ back, sad, (ones * ones).sum(axis=0), d @ back, sdd)
    least = css.min(axis=1, keepdims=True)
    return ~(css > least + 1e-7 * np.abs(least) + 1e-9 * saa) | ~(det > 1e-6)


def _grid_fit(y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Best (c, phi, theta) per row of ``y`` (series x time) and a usable flag."""
    s, n = y.shape
    mean = y.mean(axis=1, keepdims=True)
    z = y - mean
    with np.errstate(all="ignore"):
        series, grid = np.nonzero(_near_best(z))
    found = np.full((3, s, THETA_GRID.size), np.inf)
    days = np.ascontiguousarray(z.T)
    for low in range(0, series.size, PAIRS):
        own, its = series[low : low + PAIRS], grid[low : low + PAIRS]
        th = THETA_GRID[its]
        ua, ub, ud, saa, sab, sad, sbb, sbd, sdd, tmp = np.zeros((10, own.size))
        neg, before = -th, days[0][own]
        # In-place updates: one pass over time, few temporaries per step.
        for t in range(1, n):
            day = days[t][own]
            np.multiply(neg, ua, out=ua)
            ua += day
            np.multiply(neg, ud, out=ud)
            ud += before
            before = day
            ub = 1.0 - th * ub
            for a, b, total in ((ua, ua, saa), (ua, ub, sab), (ua, ud, sad), (ub, ub, sbb), (ub, ud, sbd), (ud, ud, sdd)):
                np.multiply(a, b, out=tmp)
                total += tmp
        found[:, own, its] = _solve(saa, sab, sad, sbb, sbd, sdd)[:3]
    c0, phi, css = found
    best = np.argmin(css, axis=1)
    rows = np.arange(s)
    usable = np.isfinite(css[rows, best])
    phi_b = phi[rows, best]
    c_b = c0[rows, best] + mean[:, 0] * (1.0 - phi_b)
    return c_b, phi_b, THETA_GRID[best], usable


def _recursion(y: np.ndarray, c, phi, theta, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """One-step fitted values, then ``horizon`` forecasts, and the css of each row."""
    s, n = y.shape
    out = np.empty((s, n + max(horizon, 0)))
    out[:, 0] = y[:, 0]
    e = np.zeros(s)
    css = np.zeros(s)
    for t in range(1, n):
        f = c + phi * y[:, t - 1] + theta * e
        out[:, t] = f
        e = y[:, t] - f
        css += e * e
    if horizon > 0:
        out[:, n] = c + phi * y[:, n - 1] + theta * e
        for t in range(n + 1, n + horizon):
            out[:, t] = c + phi * out[:, t - 1]
    return out, css


def fit_block(y: np.ndarray, horizon: int):
    """Fit and forecast a block of equal-length series (rows of ``y``, NaN = null).

    Returns c, phi, theta, css, status and the fitted-then-forecast values
    (length ``n + horizon``; NaN for incomplete series).
    """
    s, n = y.shape
    c = np.full(s, np.nan)
    phi = np.full(s, np.nan)
    theta = np.full(s, np.nan)
    css = np.full(s, np.nan)
    status = np.full(s, "incomplete", dtype=object)
    values = np.full((s, n + max(horizon, 0)), np.nan)
    complete = ~np.isnan(y).any(axis=1) if n else np.zeros(s, dtype=bool)
    if not complete.any():
        return c, phi, theta, css, status, values
    yc = y[complete]
    m = yc.mean(axis=1)
    mean_model = np.zeros(yc.shape[0], dtype=bool)
    if n < MIN_POINTS:
        mean_model[:] = True
    else:
        constant = np.ptp(yc, axis=1) == 0
        singular = np.ptp(yc[:, :-1], axis=1) == 0
        mean_model |= constant | singular
    cc = m.copy()
    pp = np.zeros_like(m)
    tt = np.zeros_like(m)
    todo = np.flatnonzero(~mean_model)
    for lo in range(0, todo.size, BLOCK):
        idx = todo[lo : lo + BLOCK]
        cb, pb, tb, usable = _grid_fit(yc[idx])
        good = usable & (np.abs(pb) < 1.0)
        cc[idx[good]] = cb[good]
        pp[idx[good]] = pb[good]
        tt[idx[good]] = tb[good]
        mean_model[idx[~good]] = True
    out, sq = _recursion(yc, cc, pp, tt, horizon)
    c[complete] = cc
    phi[complete] = pp
    theta[complete] = tt
    css[complete] = sq
    status[complete] = np.where(mean_model, "mean", "ok")
    values[complete] = out
    return c, phi, theta, css, status, values


def _matrix_to_lists(rows: int, values: dict[int, np.ndarray]) -> pa.Array:
    """An Arrow list<double> column: row i holds ``values[i]``, missing rows are null."""
    lengths = np.zeros(rows, dtype=np.int32)
    for i, v in values.items():
        lengths[i] = v.size
    offsets = np.zeros(rows + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    flat = np.concatenate([values[i] for i in sorted(values)]) if values else np.zeros(0)
    missing = np.ones(rows, dtype=bool)
    missing[list(values)] = False
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=pa.float64()), mask=pa.array(missing))


def _list_to_matrix(col: pa.ListArray, n: int) -> np.ndarray:
    flat = col.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return flat.reshape(len(col), n)


def _fit_batches(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    values: str,
    horizon: int | None,
    horizon_col: str | None,
    with_values: bool,
    carry: Sequence[str] = (),
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows == 0:
            continue
        arrays = batch.column(values)
        lengths = arrays.value_lengths().to_numpy(zero_copy_only=False)
        lengths = np.where(arrays.is_null().to_numpy(zero_copy_only=False), 0, lengths).astype(np.int64)
        if horizon_col is not None:
            horizons = batch.column(horizon_col).to_numpy(zero_copy_only=False).astype(np.int64)
        else:
            horizons = np.full(batch.num_rows, int(horizon or 0), dtype=np.int64)
        rows = batch.num_rows
        c = np.full(rows, np.nan)
        phi = np.full(rows, np.nan)
        theta = np.full(rows, np.nan)
        css = np.full(rows, np.nan)
        status = np.full(rows, "incomplete", dtype=object)
        out_values: dict[int, np.ndarray] = {}
        for n in np.unique(lengths):
            for h in np.unique(horizons[lengths == n]):
                idx = np.flatnonzero((lengths == n) & (horizons == h))
                if n == 0:
                    continue
                sub = arrays.take(pa.array(idx))
                y = _list_to_matrix(sub, int(n))
                bc, bp, bt, bs, bst, bv = fit_block(y, int(h))
                c[idx], phi[idx], theta[idx], css[idx], status[idx] = bc, bp, bt, bs, bst
                if with_values:
                    keep = int(n + h)
                    for j, i in enumerate(idx):
                        if bst[j] != "incomplete":
                            out_values[int(i)] = bv[j, :keep]
        incomplete = status == "incomplete"
        cols = {k: batch.column(k) for k in keys}
        cols["n"] = pa.array(lengths.astype(np.int32))
        for name, arr in (("c", c), ("phi", phi), ("theta", theta), ("css", css)):
            cols[name] = pa.array(np.where(incomplete, np.nan, arr), mask=incomplete)
        cols["status"] = pa.array(status.tolist(), type=pa.string())
        for name in carry:
            cols[name] = batch.column(name)
        if with_values:
            cols["fitted"] = _matrix_to_lists(rows, out_values)
        yield pa.RecordBatch.from_pydict(cols)


def fit_series(
    series: DataFrame,
    keys: Sequence[str],
    values: str = "values",
    horizon: int | str | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Fit every series row; with ``horizon`` also return its fitted-then-forecast values.

    ``series`` has the key columns and an array of daily values in date order.
    Output: keys, n, c, phi, theta, css, status and, when ``horizon`` is given
    (an int, or the name of an int column), ``fitted`` of length n + horizon:
    one-step fitted values ``f[0] = y[0]``,
    ``f[t] = c + phi*y[t-1] + theta*e[t-1]``, then forecasts
    ``f[t] = c + phi*f[t-1]``. Incomplete series get null values. Columns in
    ``carry`` (such as the input array itself) are passed through unchanged.
    """
    keys = list(keys)
    horizon_col = horizon if isinstance(horizon, str) else None
    with_values = horizon is not None
    fields = [series.schema[k] for k in keys] + MODEL_FIELDS
    if with_values:
        fields.append(StructField("fitted", ArrayType(DoubleType())))
    carry = [c for c in carry if c != values]
    fields += [series.schema[c] for c in carry]
    schema = StructType(fields)
    cols = [*keys, F.col(values).cast("array<double>").alias(values), *carry]
    if horizon_col is not None and horizon_col not in keys:
        cols.append(F.coalesce(F.col(horizon_col).cast("int"), F.lit(0)).alias(horizon_col))
    source = series.select(*cols)
    h = horizon if isinstance(horizon, int) else None

    def run(batches):
        yield from _fit_batches(batches, keys, values, h, horizon_col, with_values, carry)

    return source.mapInArrow(run, schema)


def model_column(measure: str) -> str:
    """The column that holds a measure's fitted model: c, phi and theta, null for an incomplete series."""
    return f"{measure}_model"


def _fit_wide_batches(batches: Iterator[pa.RecordBatch], keys: Sequence[str], measures: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {name: batch.column(name) for name in keys}
        for m in measures:
            arrays = batch.column(m)
            lengths = arrays.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            models: dict[int, np.ndarray] = {}
            for n in np.unique(lengths[lengths > 0]):
                idx = np.flatnonzero(lengths == n)
                c, phi, theta, _, status, _ = fit_block(_list_to_matrix(arrays.take(pa.array(idx)), int(n)), 0)
                models |= {int(i): np.array([c[j], phi[j], theta[j]]) for j, i in enumerate(idx) if status[j] != "incomplete"}
            out[model_column(m)] = _matrix_to_lists(batch.num_rows, models)
        yield pa.RecordBatch.from_pydict(out)


def fit_wide(packed: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """The fitted models of several series per row, one column per measure (``model_column``).

    They take a few numbers where the values that they give take one for each day; ``apply_wide``
    computes those again.
    """
    keys, measures = list(keys), list(measures)
    fields = [packed.schema[k] for k in keys] + [StructField(model_column(m), ArrayType(DoubleType())) for m in measures]
    source = packed.select(*keys, *[F.col(m).cast("array<double>").alias(m) for m in measures])

    def run(batches):
        yield from _fit_wide_batches(batches, keys, measures)

    return source.mapInArrow(run, StructType(fields))


def _apply_wide_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], measures: Sequence[str], horizon: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {name: batch.column(name) for name in keys}
        for m in measures:
            arrays, models = batch.column(m), batch.column(model_column(m))
            lengths = np.where(models.is_valid(), arrays.value_lengths().fill_null(0), 0)
            values: dict[int, np.ndarray] = {}
            for n in np.unique(lengths[lengths > 0]):
                idx = np.flatnonzero(lengths == n)
                y, own = (_list_to_matrix(x.take(pa.array(idx)), size) for x, size in ((arrays, int(n)), (models, 3)))
                values |= zip(idx.tolist(), _recursion(y, *own.T, horizon)[0], strict=True)
            out[m] = _matrix_to_lists(batch.num_rows, values)
        yield pa.RecordBatch.from_pydict(out)


def apply_wide(packed: DataFrame, keys: Sequence[str], measures: Sequence[str], horizon: int) -> DataFrame:
    """As ``forecast_wide``, with the models that ``fit_wide`` found for the same series instead of new fits."""
    keys, measures = list(keys), list(measures)
    fields = [packed.schema[k] for k in keys] + [StructField(m, ArrayType(DoubleType())) for m in measures]
    source = packed.select(*keys, *[F.col(m).cast("array<double>").alias(m) for m in measures], *map(model_column, measures))

    def run(batches):
        yield from _apply_wide_batches(batches, keys, measures, horizon)

    return source.mapInArrow(run, StructType(fields))


def _forecast_wide_batches(
    batches: Iterator[pa.RecordBatch],
    measures: Sequence[str],
    horizon: int | None,
    horizon_col: str | None,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.num_rows
        if rows == 0:
            continue
        if horizon_col is not None:
            horizons = batch.column(horizon_col).to_numpy(zero_copy_only=False).astype(np.int64)
        else:
            horizons = np.full(rows, int(horizon or 0), dtype=np.int64)
        out = {name: batch.column(name) for name in batch.schema.names if name not in measures}
        for m in measures:
            arrays = batch.column(m)
            lengths = arrays.value_lengths().to_numpy(zero_copy_only=False)
            lengths = np.where(arrays.is_null().to_numpy(zero_copy_only=False), 0, lengths).astype(np.int64)
            fitted: dict[int, np.ndarray] = {}
            for n in np.unique(lengths):
                if n == 0:
                    continue
                for h in np.unique(horizons[lengths == n]):
                    idx = np.flatnonzero((lengths == n) & (horizons == h))
                    y = _list_to_matrix(arrays.take(pa.array(idx)), int(n))
                    *_, status, values = fit_block(y, int(h))
                    keep = int(n + h)
                    for j, i in enumerate(idx):
                        if status[j] != "incomplete":
                            fitted[int(i)] = values[j, :keep]
            out[m] = _matrix_to_lists(rows, fitted)
        yield pa.RecordBatch.from_pydict(out)


def forecast_wide(
    packed: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    horizon: int | str,
) -> DataFrame:
    """Fit and forecast several series per row: one array column per measure.

    ``packed`` has the key columns and one array of daily values per measure
    (``pack_wide``). Each array is replaced by its fitted-then-forecast values
    (length n + horizon; null for an incomplete series), so a station's four
    series stay in one row and need no regrouping afterwards. ``horizon`` is an
    int or the name of an int key column.
    """
    keys = list(keys)
    measures = list(measures)
    horizon_col = horizon if isinstance(horizon, str) else None
    fields = [packed.schema[k] for k in keys] + [StructField(m, ArrayType(DoubleType())) for m in measures]
    source = packed.select(*keys, *[F.col(m).cast("array<double>").alias(m) for m in measures])
    h = horizon if isinstance(horizon, int) else None

    def run(batches):
        yield from _forecast_wide_batches(batches, measures, h, horizon_col)

    return source.mapInArrow(run, StructType(fields))
