"""Property tests: column functions against plain-Python versions on generated values."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stationcast.functions import measures, text

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
FAST = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def half_up(x):
    if x is None:
        return None
    if math.isnan(x):
        return 0.0
    y = x * 100.0 + 0.5
    return x if math.isinf(y) else float(math.floor(y)) / 100.0


def truncate(x):
    if x is None:
        return None
    if math.isnan(x):
        return 0
    if x >= 2147483647:
        return 2147483647
    if x <= -2147483648:
        return -2147483648
    return int(x)


def parse(raw):
    if raw is None:
        return None
    cleaned = re.sub(r"[, \t\n\x0b\x0c\r]", "", raw)
    if not DECIMAL.fullmatch(cleaned):
        return None
    value = float(cleaned)
    return value if math.isfinite(value) else None


doubles = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=64), st.integers(-10**6, 10**6).map(lambda i: i / 1000))


@FAST
@given(st.lists(doubles, min_size=1, max_size=300))
def test_rounding_and_truncation(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = df.select(measures.round_half_up(F.col("v")).alias("r"), measures.truncate_to_int(F.col("v")).alias("t")).collect()
    for v, row in zip(values, got):
        assert row.r == half_up(v)
        assert row.t == truncate(v)


numeric_text = st.one_of(
    st.none(),
    st.from_regex(r"\A[ ,]*[+-]?[0-9]{1,6}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,3})?[ ,\t]*\Z", fullmatch=True),
    st.text(alphabet=" ,.+-eE0123456789aN\t ", max_size=12),
)


@FAST
@given(st.lists(numeric_text, min_size=1, max_size=300))
def test_measure_parsing(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(text.parse_measure(F.col("v")).alias("x"), text.clean_numeric(F.col("v")).alias("c")).collect()
    for v, row in zip(values, got):
        want = parse(v)
        assert (row.x is None and want is None) or row.x == want, (v, row.x, want)
        assert row.c == (None if v is None else re.sub(r"[, \t\n\x0b\x0c\r]", "", v))
