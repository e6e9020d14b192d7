"""Groups of series whose sales follow the same week and year.

A series' profile is its mean sales on each weekday and in each calendar month, as
shares of its overall mean, so that large and small series compare.  Profiles are
grouped by k-means on Spark; only the groups' centres ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast import SERIES_KEYS
from tidecast.operators.history import by_series, complete_history

GROUPS = 8
#: Random starts, of which the closest grouping counts.
STARTS = 6
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
PARTS = (*WEEKDAYS, *(f"month_{month}" for month in range(1, 13)))


def series_profiles(sales: DataFrame) -> DataFrame:
    """``store``, ``item`` and ``profile``, in the order of ``PARTS``, of every series seen on each weekday and in each month with a mean above zero."""
    weekday, month, y = F.weekday("ds"), F.month("ds"), F.col("y").cast("double")
    inside = [*(weekday == i for i in range(7)), *(month == i for i in range(1, 13))]
    means = complete_history(by_series(sales)).groupBy(*SERIES_KEYS).agg(
        F.avg(y).alias("level"), F.array(*[F.avg(F.when(rows, y)) for rows in inside]).alias("means")
    )
    whole = means.where((F.col("level") > 0) & F.forall("means", lambda mean: mean.isNotNull()))
    return whole.select(*SERIES_KEYS, F.transform("means", lambda mean: F.round(mean / F.col("level"), 12)).alias("profile"))


def _grouped(profiles: DataFrame, groups: int, starts: int) -> DataFrame:
    """``profiles`` with a ``group_id`` from 1 on; no group is empty."""
    distinct = profiles.select("profile").distinct().limit(groups + 1).toArrow().column("profile").to_pylist()
    if len(distinct) <= groups:
        known = profiles.sparkSession.createDataFrame(list(enumerate(distinct, 1)), "group_id int, profile array<double>")
        return profiles.join(F.broadcast(known), "profile")
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    best, tried = None, 0
    while best is None or tried < starts:
        model = KMeans(k=groups, seed=tried, maxIter=500, tol=1e-9).fit(vectors)
        full = len(model.summary.clusterSizes) == groups and min(model.summary.clusterSizes) > 0
        if full and (best is None or model.summary.trainingCost < best.summary.trainingCost):
            best = model
        tried += 1
    return best.transform(vectors).withColumn("group_id", F.col("prediction") + 1).drop("features", "prediction")


def group_similar_series(sales: DataFrame, path: str, groups: int = GROUPS, starts: int = STARTS) -> DataFrame:
    """The group of every series that has a profile, and its ``distance`` from the mean profile of that group.

    With no more than ``groups`` distinct profiles, each is a group.  Profiles are stored
    as ``profiles`` under ``path``, the groups' mean profiles as ``centres``: one row per
    group with its number of series and a column for each weekday and month.
    """
    spark = sales.sparkSession
    series_profiles(sales).write.parquet(f"{path}/profiles")
    profiles = spark.read.schema("store int, item int, profile array<double>").parquet(f"{path}/profiles")
    if profiles.isEmpty():
        return profiles.select(*SERIES_KEYS, F.lit(0).alias("group_id"), F.lit(0.0).alias("distance"))
    _grouped(profiles, groups, starts).write.parquet(f"{path}/series")
    members = spark.read.parquet(f"{path}/series")
    means = [F.avg(F.col("profile")[i]).alias(part) for i, part in enumerate(PARTS)]
    members.groupBy("group_id").agg(F.count("*").alias("series"), *means).write.parquet(f"{path}/centres")
    centres = spark.read.parquet(f"{path}/centres").select("group_id", F.array(*PARTS).alias("centre"))
    apart = F.aggregate(F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda total, part: total + part)
    return members.join(F.broadcast(centres), "group_id").select(*SERIES_KEYS, "group_id", F.sqrt(apart).alias("distance"))
