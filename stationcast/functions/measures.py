"""Per-row measure arithmetic: means, rounding, truncation and conditions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MAX = 2147483647
INT_MIN = -2147483648


def row_mean(cols: Sequence[Column]) -> Column:
    """Mean across columns of one row; null if any input is null or none is given."""
    if not cols:
        return F.lit(None).cast("double")
    total = cols[0].cast("double")
    for c in cols[1:]:
        total = total + c
    return total / F.lit(float(len(cols)))


def round_half_up(c: Column, digits: int = 2) -> Column:
    """Round with ties toward positive infinity: ``floor(x * 10^d + 0.5) / 10^d``.

    Differs from ``round`` (half away from zero) on negative ties: -0.125 gives
    -0.12. ``NaN`` gives 0.0, as the JVM's ``Math.round`` does. From 2^53 on a
    double has no fraction, so it is its own floor. A value whose hundredfold
    is no double any more stays as it is.
    """
    scale = F.lit(float(10**digits))
    shifted = c.cast("double") * scale + F.lit(0.5)
    whole = F.when(F.abs(shifted) < F.lit(2.0**53), F.floor(shifted).cast("double")).otherwise(shifted)
    return F.when(c.isNull(), F.lit(None).cast("double")).when(F.isnan(c), F.lit(0.0)).when(
        F.abs(shifted) == F.lit(float("inf")), c.cast("double")
    ).otherwise(whole / scale)


def truncate_to_int(c: Column) -> Column:
    """Truncate toward zero to a 32-bit int, saturating; ``NaN`` gives 0."""
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(F.isnan(c), F.lit(0))
        .when(c >= F.lit(float(INT_MAX)), F.lit(INT_MAX))
        .when(c <= F.lit(float(INT_MIN)), F.lit(INT_MIN))
        .otherwise(c.cast("int"))
    )


def classify_condition(
    rain: Column,
    temp: Column,
    pressure: Column,
    heavy_rain: float = 20.0,
    freezing: float = 0.0,
    high_pressure: float = 1000.0,
) -> Column:
    """Weather label; the first rule that holds wins, a comparison with null fails.

    rain > 20 and temp > 0 gives Rain; rain > 20 and temp <= 0 Snow;
    rain <= 20 and pressure > 1000 Mostly Sunny; rain = 0 and pressure <= 1000
    Overcast; otherwise Sunny.
    """
    return (
        F.when((rain > heavy_rain) & (temp > freezing), F.lit("Rain"))
        .when((rain > heavy_rain) & (temp <= freezing), F.lit("Snow"))
        .when((rain <= heavy_rain) & (pressure > high_pressure), F.lit("Mostly Sunny"))
        .when((rain == 0) & (pressure <= high_pressure), F.lit("Overcast"))
        .otherwise(F.lit("Sunny"))
    )
