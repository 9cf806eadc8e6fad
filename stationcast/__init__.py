"""stationcast: keyed daily time series of weather stations on Spark.

Raw history lines are parsed and quarantined, aligned to a daily calendar,
filled, fitted with ARIMA(1,0,1) per series, forecast, interpolated across
stations by inverse-distance weighting and rendered as a daily report.
Every step is a plain function from DataFrame to DataFrame.
"""

from stationcast.config import (
    DEFAULT_HORIZON,
    MEASURES,
    WINDOW_END,
    WINDOW_START,
)

__all__ = ["DEFAULT_HORIZON", "MEASURES", "WINDOW_END", "WINDOW_START"]
