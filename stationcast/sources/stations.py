"""The station dimension: typed listings and one location per code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationcast.functions.text import parse_measure

STATION_COLUMNS = ("iata", "station", "longitude", "latitude", "country", "altitude_m")


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """The station dimension from tab-separated text without header or quoting.

    Fields: iata, station (display name), longitude, latitude, country and an
    optional altitude; absent fields are null.
    """
    raw = spark.read.text(path).select(F.split("value", "\t", -1).alias("_f"))
    names = ["iata", "station", "longitude", "latitude", "country", "altitude"]
    return raw.where(F.trim(F.array_join("_f", "")) != "").select(
        *[F.get(F.col("_f"), i).alias(n) for i, n in enumerate(names)]
    )


def parse_stations(stations: DataFrame) -> DataFrame:
    """One typed row per listing; coordinates and altitude parsed like measures.

    Codes, names and countries stay exactly as given. Repeated listings stay.
    """
    return stations.select(
        "iata",
        "station",
        parse_measure(F.col("longitude")).alias("longitude"),
        parse_measure(F.col("latitude")).alias("latitude"),
        "country",
        parse_measure(F.col("altitude")).alias("altitude_m"),
    )


def _single(cols: list[str]):
    """min and max of a struct of ``cols``; equal (null-safe) when one distinct tuple."""
    tup = F.struct(*[F.col(c) for c in cols])
    return F.min(tup), F.max(tup)


def station_locations(listings: DataFrame, with_altitude: bool = False) -> DataFrame:
    """One row per code: its coordinates when its listings agree, else nulls.

    A code's location is kept only when all its listings carry one distinct
    (longitude, latitude) pair, or (longitude, latitude, altitude_m) triple with
    ``with_altitude``. ``valid`` marks a single pair with both values present.
    """
    cols = ["longitude", "latitude"] + (["altitude_m"] if with_altitude else [])
    lo, hi = _single(cols)
    agg = listings.groupBy("iata").agg(
        lo.alias("_lo"), hi.alias("_hi"), F.count(F.lit(1)).alias("n_listings")
    )
    single = F.col("_lo").eqNullSafe(F.col("_hi"))
    out = agg.select(
        "iata",
        "n_listings",
        *[F.when(single, F.col(f"_lo.{c}")).alias(c) for c in cols],
    )
    return out.withColumn(
        "valid", F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    )


def valid_locations(listings: DataFrame) -> DataFrame:
    """Codes whose listings give exactly one (longitude, latitude) pair, both present."""
    return (
        station_locations(listings)
        .where("valid")
        .select(F.col("iata").alias("station"), "longitude", "latitude")
    )


def listing_conflicts(listings: DataFrame) -> DataFrame:
    """Codes listed more than once, with the number of distinct listing versions.

    Versions are distinct (station, longitude, latitude, country, altitude_m)
    tuples, nulls equal to each other.
    """
    version = F.struct("station", "longitude", "latitude", "country", "altitude_m")
    per_version = listings.groupBy("iata", version.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    out = per_version.groupBy("iata").agg(
        F.sum("_n").alias("n_listings"), F.count(F.lit(1)).alias("n_versions")
    )
    return out.where(F.col("n_listings") >= 2).select(
        "iata",
        F.col("n_listings").cast("bigint"),
        F.col("n_versions").cast("bigint"),
        (F.col("n_versions") > 1).alias("conflicting"),
    )
