"""Multi-series exploration in one run: stores, items, top series, statistics and stores side by side."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.operators import summaries
from tidecast.operators.history import daily_history


@dataclass
class Exploration:
    """The outputs of one exploration run."""

    stores: DataFrame
    distinct_items: DataFrame
    top_series: DataFrame
    statistics: DataFrame
    item_store_days: DataFrame
    store_days: DataFrame


def explore_sales(sales: DataFrame, top_n: int = 10) -> Exploration:
    """Store list, distinct item count, top series, history statistics and the comparison of stores.

    Stores are compared per item and day and per day over all items, with one row
    for each store, so the result does not widen with the number of stores.
    """
    history = daily_history(sales)
    stores = summaries.distinct_stores(sales)
    return Exploration(
        stores=stores,
        distinct_items=summaries.distinct_item_count(sales),
        top_series=summaries.top_series(sales, n=top_n),
        statistics=summaries.describe(history, ["store", "item", "y"]),
        item_store_days=history.where(F.col("store").isNotNull() & F.col("y").isNotNull()),
        store_days=summaries.store_days(history),
    )


def exploration_report(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """The exploration as one long table: ``section, store, item, measure, value``.

    Sections: ``stores`` (one row per store), ``distinct_items``, ``top_series``
    (best first), ``statistics`` (one row per column and measure), and
    ``item_store_days`` and ``store_days``, where ``measure`` is the day and
    ``value`` what the store sold.
    """
    e = explore_sales(sales, top_n)
    null_int = F.lit(None).cast("int")
    stores = e.stores.select(
        F.lit("stores").alias("section"), "store", null_int.alias("item"), F.lit("store").alias("measure"),
        F.col("store").cast("double").alias("value"),
    )
    items = e.distinct_items.select(
        F.lit("distinct_items").alias("section"), null_int.alias("store"), null_int.alias("item"),
        F.lit("count").alias("measure"), F.col("distinct_items").cast("double").alias("value"),
    )
    top = e.top_series.select(
        F.lit("top_series").alias("section"), "store", "item", F.lit("total_sale_items").alias("measure"),
        F.col("total_sale_items").cast("double").alias("value"),
    )
    stats = e.statistics.selectExpr(
        "'statistics' AS section", "CAST(NULL AS INT) AS store", "CAST(NULL AS INT) AS item",
        "stack(8, concat(column, '.count'), CAST(count AS DOUBLE), concat(column, '.mean'), mean, "
        "concat(column, '.std'), std, concat(column, '.min'), min, concat(column, '.p25'), p25, "
        "concat(column, '.p50'), p50, concat(column, '.p75'), p75, concat(column, '.max'), max) AS (measure, value)",
    )
    item_days = e.item_store_days.selectExpr(
        "'item_store_days' AS section", "store", "item", "CAST(ds AS STRING) AS measure", "CAST(y AS DOUBLE) AS value"
    )
    days = e.store_days.selectExpr(
        "'store_days' AS section", "store", "CAST(NULL AS INT) AS item", "CAST(ds AS STRING) AS measure", "CAST(y AS DOUBLE) AS value"
    )
    return stores.unionByName(items).unionByName(top).unionByName(stats).unionByName(item_days).unionByName(days)
