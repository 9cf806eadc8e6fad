"""SQL surface: views of readings, stations and the report, and two SQL functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationcast.plans import tables
from stationcast.plans.report import report_rows

# round2(x): two decimals, ties toward positive infinity; to_int(x): truncation
# toward zero to a saturating 32-bit int (NaN gives 0).
FUNCTIONS_SQL = (
    """
    CREATE OR REPLACE TEMPORARY FUNCTION round2(x DOUBLE) RETURNS DOUBLE RETURN
      CASE WHEN x IS NULL THEN CAST(NULL AS DOUBLE)
           WHEN isnan(x) THEN 0.0D
           WHEN abs(x * 100.0D + 0.5D) < 9007199254740992D
           THEN CAST(floor(x * 100.0D + 0.5D) AS DOUBLE) / 100.0D
           WHEN abs(x * 100.0D + 0.5D) = double('infinity') THEN x
           ELSE (x * 100.0D + 0.5D) / 100.0D END
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION to_int(x DOUBLE) RETURNS INT RETURN
      CASE WHEN x IS NULL THEN CAST(NULL AS INT)
           WHEN isnan(x) THEN 0
           WHEN x >= 2147483647D THEN 2147483647
           WHEN x <= -2147483648D THEN -2147483648
           ELSE CAST(x AS INT) END
    """,
)

READINGS_REPORT_SQL = """
SELECT date, station, round2(temp) AS temperature, round2(pressure) AS pressure, to_int(humidity) AS humidity
FROM readings
"""


def register_sql(spark: SparkSession, **views: DataFrame) -> None:
    """Register the rounding and truncation SQL functions and the given temporary views."""
    for statement in FUNCTIONS_SQL:
        spark.sql(statement)
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def sql_report_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register readings, station_info and report views and query readings through SQL."""
    register_sql(
        spark,
        readings=tables.readings(spark, data_dir),
        station_info=tables.listings(spark, data_dir),
        report=report_rows(spark, data_dir),
    )
    return spark.sql(READINGS_REPORT_SQL)
