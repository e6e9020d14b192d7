"""Calendar summaries, rankings, pivots and descriptive statistics of the sales feed.

All are single grouped aggregates with partial (map-side) aggregation; the
rankings use Spark's top-k operator instead of a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast import SERIES_KEYS
from tidecast.operators.history import by_series, daily_history, observed_history, on_dates
from tidecast.operators.quantiles import statistics_from_counts, value_counts

DISTINCT_STORES_SQL = "SELECT DISTINCT store FROM daily_sales ORDER BY store NULLS FIRST"

DISTINCT_ITEM_COUNT_SQL = "SELECT CAST(COUNT(*) AS BIGINT) AS distinct_items FROM (SELECT DISTINCT item FROM daily_sales)"

SERIES_TOTALS_SQL = """
SELECT store, item, CAST(SUM(sales) AS BIGINT) AS total_sale_items
FROM daily_sales GROUP BY store, item
"""

TOP_TEN_SERIES_SQL = """
SELECT store, item, CAST(SUM(sales) AS BIGINT) AS total_sale_items
FROM daily_sales GROUP BY store, item
ORDER BY total_sale_items DESC NULLS LAST, store ASC NULLS FIRST, item ASC NULLS FIRST
LIMIT 10
"""

PREVIEW_FIVE_HISTORY_ROWS_SQL = """
SELECT store, item, date AS ds, CAST(SUM(sales) AS BIGINT) AS y
FROM daily_sales GROUP BY store, item, date
ORDER BY store NULLS FIRST, item NULLS FIRST, ds NULLS FIRST
LIMIT 5
"""

SALES_BY_YEAR_SQL = """
SELECT CAST(year(date) AS INT) AS year, CAST(SUM(sales) AS BIGINT) AS sales
FROM daily_sales WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

SALES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, CAST(SUM(sales) AS BIGINT) AS sales
FROM daily_sales WHERE date IS NOT NULL GROUP BY 1 ORDER BY 1
"""

SALES_BY_DAY_SQL = """
SELECT date, CAST(SUM(sales) AS BIGINT) AS sales
FROM daily_sales WHERE date IS NOT NULL GROUP BY date ORDER BY date
"""

WEEKDAY_PROFILE_SQL = """
WITH days AS (
  SELECT date, SUM(sales) AS sales FROM daily_sales WHERE date IS NOT NULL GROUP BY date
)
SELECT CAST(year(date) AS INT) AS year, CAST(dayofweek(date) AS INT) AS weekday,
       AVG(sales) AS sales
FROM days GROUP BY 1, 2 ORDER BY 1, 2
"""

DESCRIBE_HISTORY_SQL = """
WITH h AS (
  SELECT store, item, date AS ds, SUM(sales) AS y FROM daily_sales GROUP BY store, item, date
)
SELECT 'store' AS "column", COUNT(store) AS count, AVG(store) AS mean, STDDEV_SAMP(store) AS std,
       CAST(MIN(store) AS DOUBLE) AS min, quantile_cont(store, 0.25) AS p25,
       quantile_cont(store, 0.5) AS p50, quantile_cont(store, 0.75) AS p75,
       CAST(MAX(store) AS DOUBLE) AS max FROM h
UNION ALL
SELECT 'item', COUNT(item), AVG(item), STDDEV_SAMP(item), CAST(MIN(item) AS DOUBLE),
       quantile_cont(item, 0.25), quantile_cont(item, 0.5), quantile_cont(item, 0.75),
       CAST(MAX(item) AS DOUBLE) FROM h
UNION ALL
SELECT 'y', COUNT(y), AVG(y), STDDEV_SAMP(y), CAST(MIN(y) AS DOUBLE),
       quantile_cont(y, 0.25), quantile_cont(y, 0.5), quantile_cont(y, 0.75),
       CAST(MAX(y) AS DOUBLE) FROM h
"""

SERIES_STATISTICS_SQL = """
WITH h AS (
  SELECT store, item, date AS ds, SUM(sales) AS y FROM daily_sales
  WHERE store IS NOT NULL AND item IS NOT NULL AND date IS NOT NULL
  GROUP BY store, item, date
)
SELECT store, item, COUNT(y) AS count, AVG(y) AS mean, STDDEV_SAMP(y) AS std,
       CAST(MIN(y) AS DOUBLE) AS min, quantile_cont(y, 0.25) AS p25,
       quantile_cont(y, 0.5) AS p50, quantile_cont(y, 0.75) AS p75,
       CAST(MAX(y) AS DOUBLE) AS max
FROM h GROUP BY store, item
"""


def distinct_stores(sales: DataFrame) -> DataFrame:
    """The stores present in the feed, ascending, a null store first."""
    return sales.select("store").distinct().orderBy(F.col("store").asc_nulls_first())


def distinct_item_count(sales: DataFrame) -> DataFrame:
    """Exact number of distinct items; a null item counts as one value.

    ``count(DISTINCT item)`` would skip the null, so the distinct values are
    counted as rows instead.
    """
    return sales.select("item").distinct().agg(F.count(F.lit(1)).alias("distinct_items"))


def series_totals(sales: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Total units sold per series over the whole feed, repeated rows included."""
    return sales.groupBy(*keys).agg(F.sum("sales").cast("bigint").alias("total_sale_items"))


def top_series(sales: DataFrame, keys: Sequence[str] = SERIES_KEYS, n: int = 10) -> DataFrame:
    """The ``n`` best-selling series overall, null totals last, ties by keys ascending.

    ``orderBy().limit()`` plans as a top-k: every task keeps only its best ``n``
    rows, so no task ever sorts the whole set of series.
    """
    return (
        series_totals(sales, keys)
        .orderBy(
            F.col("total_sale_items").desc_nulls_last(),
            *[F.col(k).asc_nulls_first() for k in keys],
        )
        .limit(n)
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows of ``df`` in a fixed, null-first ascending order."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def preview_history(sales: DataFrame, n: int = 5) -> DataFrame:
    """First rows of the daily history by store, item and day."""
    return preview(daily_history(sales), ["store", "item", "ds"], n)


def sales_by_year(sales: DataFrame) -> DataFrame:
    """Total units per calendar year; rows without a date are left out."""
    return (
        sales.where(F.col("date").isNotNull())
        .groupBy(F.year("date").alias("year"))
        .agg(F.sum("sales").cast("bigint").alias("sales"))
        .orderBy("year")
    )


def sales_by_month(sales: DataFrame) -> DataFrame:
    """Total units per calendar month, labelled by the month's first day."""
    return (
        sales.where(F.col("date").isNotNull())
        .groupBy(F.trunc("date", "MM").alias("month"))
        .agg(F.sum("sales").cast("bigint").alias("sales"))
        .orderBy("month")
    )


def sales_by_day(sales: DataFrame) -> DataFrame:
    """Total units per date over all stores and items."""
    return (
        sales.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.sum("sales").cast("bigint").alias("sales"))
        .orderBy("date")
    )


def weekday_profile(sales: DataFrame) -> DataFrame:
    """Mean of chain-wide daily totals per year and weekday, 0 = Sunday to 6 = Saturday.

    Daily totals come first, so two rows on one Sunday count as one day.
    """
    days = (
        sales.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.sum("sales").alias("sales"))
    )
    return (
        days.groupBy(
            F.year("date").alias("year"),
            (F.dayofweek("date") - 1).alias("weekday"),
        )
        .agg(F.avg("sales").alias("sales"))
        .orderBy("year", "weekday")
    )


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    Every column's non-null values are counted per distinct value (one scan,
    combined map-side); all statistics are then read off those counts in one
    window pass per column, so the work that is not spread by value sees one
    row per distinct value, never the column's rows.  Quartiles interpolate
    between ranks the way pandas ``describe`` does.  A column without values
    gets count 0 and nulls.
    """
    pieces = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    long = df.selectExpr(f"stack({len(cols)}, {pieces}) AS (column, value)")
    stats = statistics_from_counts(value_counts(long, "column", "value"), [0.25, 0.5, 0.75])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "_g string")
    out = names.join(F.broadcast(stats), "_g", "left")
    return out.select(
        F.col("_g").alias("column"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        F.col("q0250").alias("p25"),
        F.col("q0500").alias("p50"),
        F.col("q0750").alias("p75"),
        "max",
    )


def describe_history(sales: DataFrame) -> DataFrame:
    """Statistics of store, item and y over all daily-history rows, before nulls are removed."""
    return describe(daily_history(sales), ["store", "item", "y"])


def series_statistics(sales: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Descriptive statistics of daily ``y`` for every series.

    A series has at most one row per day, so the exact quartiles of a group are
    bounded by the calendar, whatever the size of the feed.
    """
    h = observed_history(by_series(sales, keys), keys)
    y = F.col("y").cast("double")
    q = F.percentile(y, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        h.groupBy(*keys)
        .agg(
            F.count(y).alias("count"),
            F.avg(y).alias("mean"),
            F.stddev_samp(y).alias("std"),
            F.min(y).alias("min"),
            q.alias("q"),
            F.max(y).alias("max"),
        )
        .select(
            *keys,
            "count",
            "mean",
            "std",
            "min",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
            "max",
        )
    )


def stores_side_by_side(history: DataFrame, keys: Sequence[str] = ("item", "ds")) -> DataFrame:
    """All stores with data side by side: ``*keys, stores``, a list of (``store``, ``units``) by ascending store.

    ``history`` has one row per store and ``keys``.  The list keeps the table
    narrow however many stores there are; it is empty if no store has a value.
    """
    entry = F.when(F.col("store").isNotNull() & F.col("y").isNotNull(), F.struct("store", F.col("y").alias("units")))
    return history.groupBy(*keys).agg(F.sort_array(F.collect_list(entry)).alias("stores"))


def compare_stores_on_dates(sales: DataFrame, dates: Sequence) -> DataFrame:
    """Stores side by side per item on the chosen ``dates``; the dates are looked for in the feed's scan."""
    return stores_side_by_side(daily_history(on_dates(sales, dates, "date")))


def store_days(history: DataFrame) -> DataFrame:
    """Units per store and day over all items, from rows without a missing value: ``store, ds, y``."""
    return history.dropna(how="any").groupBy("store", "ds").agg(F.sum("y").alias("y"))


def item_store_pivot(history: DataFrame, stores: Sequence[int]) -> DataFrame:
    """Sales per item and day with one column for each of ``stores``, named by the store id."""
    return history.groupBy("item", "ds").pivot("store", list(stores)).agg(F.sum("y"))


def date_store_pivot(history: DataFrame, stores: Sequence[int]) -> DataFrame:
    """Sales per day over all items with one column for each of ``stores``, after dropping incomplete rows."""
    return store_days(history).groupBy("ds").pivot("store", list(stores)).agg(F.sum("y"))


def without_items(comparison: DataFrame) -> DataFrame:
    """A store comparison without its item column; dates repeat once per item."""
    return comparison.drop("item")
