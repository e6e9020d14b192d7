"""Forecasts for series too new for a model of their own, borrowed from the same item in other stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast import SERIES_KEYS
from tidecast.operators.history import by_series, complete_history, partitions_for
from tidecast.plans.fitting import fit_models
from tidecast.plans.model_fit import ModelSpec
from tidecast.plans.prediction import DEFAULT_HORIZON, PREDICTION_COLUMNS, future_days, score, with_model_constants
from tidecast.session import fresh_dir

#: A peer group: the long-running series of one item, or (false, 0) for those of all items.
GROUP = ("same_item", "peer_item")


def forecast_new_series(sales: DataFrame, horizon: int = DEFAULT_HORIZON, full_year: int = 365, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Forecast every series with fewer than ``full_year`` days of sales from its peers.

    Peers are the series of the same item with at least that many days or, if there are
    none, all such series.  Their mean per day is fitted once for each group that a new
    series needs.  A new series is forecast as ``ratio`` times its group, where ``ratio``
    compares both over the days that both have; without such days, or if the group
    sold nothing on them, ``ratio`` and ``yhat`` are null.  The daily history is stored
    once in the shared folder.
    """
    keys, spark, folder = list(SERIES_KEYS), sales.sparkSession, fresh_dir(sales.sparkSession, "new-series")
    complete_history(by_series(sales)).write.parquet(folder)
    history = spark.read.parquet(folder)
    series = history.groupBy(*keys).agg(F.count("ds").alias("days"), F.max("ds").alias("last"))
    peers, new = series.where(F.col("days") >= full_year), series.where(F.col("days") < full_year)

    of_item = peers.groupBy("item").agg(F.count("store").alias("item_peers"))
    own = F.col("item_peers").isNotNull()
    new = new.join(of_item, "item", "left").select(
        *keys,
        "last",
        own.alias("same_item"),
        F.when(own, F.col("item")).otherwise(0).alias("peer_item"),
        F.coalesce("item_peers", F.lit(peers.count())).alias("peers"),
    )
    groups = [F.struct(F.lit(same).alias("same_item"), item.alias("peer_item")) for same, item in ((True, F.col("item")), (False, F.lit(0)))]
    # Summed per item and day first: the group of all items has every row of the history.
    item_days = history.join(peers.select(*keys), keys, "left_semi").groupBy("item", "ds").agg(F.sum("y").alias("y"), F.count("y").alias("n"))
    peer_days = item_days.select("ds", "y", "n", F.explode(F.array(*groups)).alias("group")).groupBy("group", "ds").agg((F.sum("y") / F.sum("n")).alias("y"))
    means = peer_days.select("group.*", "ds", "y").join(F.broadcast(new.select(*GROUP).distinct()), list(GROUP), "left_semi")

    shared = history.join(new, keys).select(*keys, *GROUP, "ds", "y").join(means.withColumnRenamed("y", "peer_y"), [*GROUP, "ds"])
    ratios = shared.groupBy(*keys).agg(F.try_divide(F.sum("y").cast("double"), F.sum("peer_y")).alias("ratio"))
    days = future_days(new, horizon, [*keys, *GROUP, "peers"]).join(ratios, keys, "left")
    models = with_model_constants(fit_models(means, GROUP, spec, partitions_for(history)))
    found = score(days.join(models, list(GROUP), "left"), PREDICTION_COLUMNS)
    return found.select(*keys, "ds", "peers", "ratio", (F.col("ratio") * F.col("yhat")).alias("yhat"))
