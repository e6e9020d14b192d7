"""Approximate statistics for data too large for exact quantiles or distinct counts.

``percentile_approx`` keeps a bounded-size quantile summary per group that
merges partially across tasks, and ``approx_count_distinct`` a HyperLogLog++
sketch, so neither ever gathers a group's values in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast import SERIES_KEYS
from tidecast.operators.history import by_series, complete_history, daily_history

# Rank accuracy of the quantile summaries: error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_quartiles(df: DataFrame, cols: Sequence[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact count and approximate quartiles of each column, one row per column."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"), F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q")]
    wide = df.agg(*aggs)
    pieces = ", ".join(f"'{c}', `{c}__n`, `{c}__q`" for c in cols)
    long = wide.selectExpr(f"stack({len(cols)}, {pieces}) AS (column, n, q)")
    return long.select(
        "column",
        F.col("n").cast("bigint").alias("n"),
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    )


def approx_history_quartiles(sales: DataFrame) -> DataFrame:
    """Approximate quartiles of store, item and y over all daily-history rows."""
    return approx_quartiles(daily_history(sales), ["store", "item", "y"])


def approx_distinct_series(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated numbers of distinct (store, item) series and of distinct stores."""
    both = F.col("store").isNotNull() & F.col("item").isNotNull()
    return sales.agg(
        F.approx_count_distinct(F.when(both, F.struct("store", "item")), rsd).alias("series"),
        F.approx_count_distinct("store", rsd).alias("stores"),
    )


def approx_series_quartiles(
    sales: DataFrame, keys: Sequence[str] = SERIES_KEYS, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Exact day count and approximate median and 90th percentile of daily ``y`` per series."""
    h = complete_history(by_series(sales, keys), keys)
    return h.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("y").cast("double"), [0.5, 0.9], accuracy).alias("q"),
    ).select(*keys, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
