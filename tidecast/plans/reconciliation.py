"""Forecasts of the chain, its stores and its series that add up.

Each node of the hierarchy is forecast on its own history.  The forecasts are then
moved as little as possible, in squares weighted by 1 / ``y_scale``, until every store
is the sum of its series and the chain the sum of its stores.  With two levels of
sums the least-squares solution has a closed form made of sums per store and per day,
so Spark solves it with grouped aggregates and no task ever holds the chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.operators.history import by_series, complete_history, partition_by_series, partitions_for
from tidecast.plans.fitting import fit_models
from tidecast.plans.model_fit import ModelSpec
from tidecast.plans.prediction import DEFAULT_HORIZON, PREDICTION_COLUMNS, score, with_model_constants
from tidecast.session import fresh_dir

OUTPUT = ("level", "store", "item", "ds", "y_scale", "yhat_own", "yhat")
NODE = ("level", "_store", "_item")


def _total(column: str | Column) -> Column:
    """The sum of a group, or null if any of its values is null."""
    column = F.col(column) if isinstance(column, str) else column
    return F.when(F.count(column) == F.count(F.lit(1)), F.sum(column))


def node_histories(history: DataFrame, active_days: int = 28) -> DataFrame:
    """Daily history of every active series, of each store with any, and of the chain: ``level, _store, _item, ds, y``.

    A series is active if it has two days at least, the last of them within
    ``active_days`` days of the last day of all.  Inapplicable keys are 0.
    """
    last, tasks = history.agg(F.max("ds")).first()[0], partitions_for(history)
    history = partition_by_series(history.select("store", "item", "ds", "y"), n=tasks)
    spans = history.groupBy("store", "item").agg(F.count("*").alias("days"), F.max("ds").alias("last"))
    active = spans.where((F.col("days") >= 2) & (F.col("last") > F.date_sub(F.lit(last).cast("date"), active_days)))
    series = history.join(active.select("store", "item"), ["store", "item"], "left_semi")
    stores = series.repartition(tasks, "store", "ds").groupBy("store", "ds").agg(F.sum("y").alias("y"))
    chain = stores.groupBy("ds").agg(F.sum("y").alias("y"))
    none = F.lit(0)
    levels = [("series", series, F.col("store"), F.col("item")), ("store", stores, F.col("store"), none), ("chain", chain, none, none)]
    nodes = [days.select(F.lit(name).alias("level"), store.alias("_store"), item.alias("_item"), "ds", "y") for name, days, store, item in levels]
    return nodes[0].unionByName(nodes[1]).unionByName(nodes[2])


def add_up(own: DataFrame) -> DataFrame:
    """``own`` (``level, _store, _item, ds, y_scale, yhat_own``) with ``yhat``, the nearest forecasts that add up.

    With ``d = (yhat - yhat_own) / y_scale`` of each node, the solution has
    ``d(series) + d(store) + d(chain) = 0`` for every series.  Sums over the series
    of a store give its ``d`` as a linear function of the chain's, and sums over the stores
    give the chain's.  If a node has no forecast, those that depend on it are null.
    """
    series = own.where("level = 'series'")
    sums = series.groupBy("_store", "ds").agg(_total("yhat_own").alias("_sum"), _total("y_scale").alias("_scale"))
    stores = own.where("level = 'store'").join(sums, ["_store", "ds"])
    w, a, gap = F.col("y_scale"), F.col("_scale"), F.col("_sum") - F.col("yhat_own")
    per_day = stores.groupBy("ds").agg(_total(F.col("yhat_own") + w * gap / (w + a)).alias("_sum"), _total(w * a / (w + a)).alias("_scale"))
    chain = own.where("level = 'chain'").join(per_day, "ds").withColumn("_chain", (F.col("_sum") - F.col("yhat_own")) / (F.col("y_scale") + F.col("_scale")))
    of_chain = chain.select("ds", "_chain")
    stores = stores.join(of_chain, "ds").withColumn("_of_store", (gap - a * F.col("_chain")) / (w + a))
    of_store = stores.select("_store", "ds", (F.col("_of_store") + F.col("_chain")).alias("_above"))
    moved = [
        chain.withColumn("yhat", F.col("yhat_own") + w * F.col("_chain")),
        stores.withColumn("yhat", F.col("yhat_own") + w * F.col("_of_store")),
        series.join(of_store, ["_store", "ds"]).withColumn("yhat", F.col("yhat_own") - w * F.col("_above")),
    ]
    columns = [*own.columns, "yhat"]
    return moved[0].select(columns).unionByName(moved[1].select(columns)).unionByName(moved[2].select(columns))


def reconciled_forecast(sales: DataFrame, horizon: int = DEFAULT_HORIZON, active_days: int = 28, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Forecast the chain, its stores and its active series for the ``horizon`` days after the feed's last day.

    One row per node and day: ``level`` (chain, store or series), ``store`` and ``item``
    (null where they do not apply), the node's ``y_scale``, its own forecast and the one
    that adds up.  Histories and own forecasts are stored once in the shared folder.
    """
    spark = sales.sparkSession
    folder = fresh_dir(spark, "hierarchy")
    complete_history(by_series(sales)).write.parquet(f"{folder}/history")
    history = spark.read.parquet(f"{folder}/history")
    last = history.agg(F.max("ds")).first()[0]
    models = with_model_constants(fit_models(node_histories(history, active_days), NODE, spec, partitions_for(history)))
    first, final = (F.date_add(F.lit(last).cast("date"), n) for n in (1, horizon))
    days = models.withColumn("ds", F.explode(F.sequence(first, final))).withColumn("_y_scale", F.col("y_scale"))
    own = score(days.withColumnsRenamed({"_store": "of_store", "_item": "of_item", "_y_scale": "scale"}), PREDICTION_COLUMNS)
    own.select("level", F.col("of_store").alias("_store"), F.col("of_item").alias("_item"), "ds", F.col("scale").alias("y_scale"), F.col("yhat").alias("yhat_own")).write.parquet(f"{folder}/own")
    found = add_up(spark.read.parquet(f"{folder}/own"))
    return found.select(
        "level", F.when(F.col("level") != "chain", F.col("_store")).alias("store"), F.when(F.col("level") == "series", F.col("_item")).alias("item"), *OUTPUT[3:]
    )
