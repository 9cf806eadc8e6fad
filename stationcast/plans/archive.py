"""Jobs over the archive of earlier years: breaks in single stations' records and regions of similar climate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationcast.config import MEASURES, run_dir, table_path
from stationcast.functions.text import finite
from stationcast.operators.series import daily_means
from stationcast.operators.spatial import nearest_neighbors
from stationcast.plans import tables
from stationcast.sources.stations import valid_locations

NEIGHBOURS = 5
# Months that a comparison needs, and the statistic above which a step is no chance.
MIN_MONTHS = 24
STEP_ABOVE = 9.3
REGIONS = 5
# Starts of the clustering; the best result counts.
STARTS = 6


def archived_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means of the archive; values that are no numbers count as missing."""
    archive = spark.read.parquet(table_path(data_dir, "climate_archive"))
    return daily_means(archive.select("station", "date", *[finite(F.col(m)).alias(m) for m in MEASURES]))


def monthly_anomalies(daily: DataFrame) -> DataFrame:
    """Per ``station`` and ``month``: how far the mean temperature is from the station's usual one of that calendar month."""
    monthly = daily.groupBy("station", F.trunc("date", "month").alias("month")).agg(F.avg("temp").alias("temp")).where("temp is not null")
    usual = F.avg("temp").over(Window.partitionBy("station", F.month("month")))
    return monthly.select("station", "month", (F.col("temp") - usual).alias("anomaly"))


def differences_to_neighbours(anomalies: DataFrame, neighbours: DataFrame) -> DataFrame:
    """``difference`` of each station's anomaly and its neighbours' mean, in months that have both."""
    theirs = anomalies.select(F.col("station").alias("neighbor"), "month", F.col("anomaly").alias("theirs"))
    around = neighbours.select("station", "neighbor").join(theirs, "neighbor").groupBy("station", "month").agg(F.avg("theirs").alias("theirs"))
    both = anomalies.join(around, ["station", "month"])
    return both.select("station", "month", (F.col("anomaly") - F.col("theirs")).alias("difference"))


def largest_steps(differences: DataFrame, above: float = STEP_ABOVE) -> DataFrame:
    """The most likely step in each station's monthly differences, by the standard normal homogeneity test.

    The months before and after a step have different means. Returns ``station``, ``n_months``, the
    ``statistic``, ``first_month`` after the step, ``step`` (how much higher the mean is from then on)
    and ``is_step``. Stations with too few months or constant differences are left out.
    """
    whole = Window.partitionBy("station")
    order = whole.orderBy("month")
    d = F.col("difference")
    scaled = differences.select(
        "station", "month", d, F.count(F.lit(1)).over(whole).alias("n"), F.avg(d).over(whole).alias("mean"),
        F.stddev_pop(d).over(whole).alias("spread"), (F.max(d).over(whole) > F.min(d).over(whole)).alias("varies"),
    ).where(F.col("varies") & (F.col("n") >= MIN_MONTHS))
    z = (d - F.col("mean")) / F.col("spread")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cuts = scaled.select(
        "station",
        "n",
        F.lead("month").over(order).alias("first_month"),
        F.count(F.lit(1)).over(so_far).alias("k"),
        F.sum(z).over(so_far).alias("before"),
        F.sum(z).over(whole).alias("total"),
        F.sum(d).over(so_far).alias("d_before"),
        F.sum(d).over(whole).alias("d_total"),
    ).where(F.col("first_month").isNotNull())
    k, rest = F.col("k"), F.col("n") - F.col("k")
    after = F.col("total") - F.col("before")
    statistic = F.col("before") * F.col("before") / k + after * after / rest
    step = (F.col("d_total") - F.col("d_before")) / rest - F.col("d_before") / k
    best = F.max(F.struct(statistic.alias("statistic"), (-k).alias("earliest"), "first_month", step.alias("step"))).alias("best")
    found = cuts.groupBy("station", F.col("n").cast("int").alias("n_months")).agg(best)
    return found.select("station", "n_months", *[f"best.{c}" for c in ("statistic", "first_month", "step")], (F.col("best.statistic") > above).alias("is_step"))


def station_step_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose archived temperature jumps against their neighbours, as after a move or a change of sensor."""
    path = f"{run_dir(spark, 'station_step_changes')}/anomalies"
    located = valid_locations(tables.listings(spark, data_dir))
    monthly_anomalies(archived_days(spark, data_dir)).join(located, "station").write.parquet(path)
    anomalies = spark.read.parquet(path)
    neighbours = nearest_neighbors(anomalies.select("station", "latitude", "longitude").distinct(), NEIGHBOURS)
    return largest_steps(differences_to_neighbours(anomalies.select("station", "month", "anomaly"), neighbours))


def climate_profiles(daily: DataFrame) -> DataFrame:
    """Each station's yearly course: ``profile`` holds the mean of every measure and calendar month, standardised.

    Stations that lack one of them are left out. The means are stored, since standardising takes them twice.
    """
    spark = daily.sparkSession
    months = [(m, i) for m in MEASURES for i in range(1, 13)]
    means = [F.avg(F.when(F.month("date") == i, F.col(m))).alias(f"{m}_{i}") for m, i in months]
    names = [f"{m}_{i}" for m, i in months]
    path = f"{run_dir(spark, 'climate_profiles')}/means"
    daily.groupBy("station").agg(*means).dropna().write.parquet(path)
    whole = spark.read.parquet(path)
    moments = [F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("spread")).alias(c) for c in names]
    over = whole.agg(*moments).first()

    def standard(c: str) -> Column:
        return (F.col(c) - over[c]["mean"]) / over[c]["spread"] if over[c]["spread"] else F.lit(0.0)

    return whole.select("station", F.array(*map(standard, names)).alias("profile"))


def climate_regions(spark: SparkSession, data_dir: str, k: int = REGIONS) -> DataFrame:
    """Stations grouped into ``k`` regions of similar climate: ``region`` (from 1) and the ``distance`` to its mean profile."""
    profiles = climate_profiles(archived_days(spark, data_dir))
    kinds = profiles.select("profile").distinct().limit(k).count()
    if kinds < 2:
        return profiles.select("station", F.lit(1).alias("region"), F.lit(0.0).alias("distance"))
    # Every round of the clustering is a job of its own, so profiles lie in no more parts than there are cores.
    vectors = profiles.coalesce(spark.sparkContext.defaultParallelism)
    vectors = vectors.select("station", "profile", array_to_vector("profile").alias("features")).persist()
    models = [KMeans(k=kinds, seed=seed, maxIter=300, tol=1e-9).fit(vectors) for seed in range(STARTS)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    centres = F.array(*[F.array(*map(F.lit, c.tolist())) for c in best.clusterCenters()])
    placed = best.transform(vectors).select("station", "profile", (F.col("prediction") + 1).alias("region"))
    vectors.unpersist()
    squares = F.zip_with("profile", F.element_at(centres, F.col("region")), lambda a, b: (a - b) * (a - b))
    return placed.select("station", "region", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, x: a + x)).alias("distance"))
