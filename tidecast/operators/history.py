"""The keyed daily history every forecast starts from, and its simple views.

The history has one row per (store, item, ds) and ``y`` is the sum of that day's
sales.  Summing is an ordinary grouped aggregate, so Spark combines rows
map-side before the shuffle: a hot series (a staple item, resent files) is
reduced to at most one row per day and map task before any data moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast import SERIES_KEYS

#: Rows that a task working by series gets on average, at most; sorting or summing them takes some 300 MB.
ROWS_PER_TASK = 1_000_000

DAILY_HISTORY_SQL = """
SELECT store, item, date AS ds, CAST(SUM(sales) AS BIGINT) AS y
FROM daily_sales
GROUP BY store, item, date
"""

COMPLETE_HISTORY_SQL = """
SELECT store, item, date AS ds, CAST(SUM(sales) AS BIGINT) AS y
FROM daily_sales
WHERE store IS NOT NULL AND item IS NOT NULL AND date IS NOT NULL
GROUP BY store, item, date
HAVING SUM(sales) IS NOT NULL
"""

HISTORY_BEFORE_2018_SQL = """
SELECT store, item, date AS ds, CAST(SUM(sales) AS BIGINT) AS y
FROM daily_sales
WHERE date < DATE '2018-01-01'
GROUP BY store, item, date
"""

SERIES_1_1_HISTORY_SQL = """
SELECT date AS ds, sales AS y
FROM daily_sales
WHERE store = 1 AND item = 1
"""


def daily_history(sales: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """One row per (keys, day) with ``y`` the sum of sales; null keys form groups of their own.

    Output: ``*keys, ds DATE, y BIGINT``.  ``y`` is null only when every sales
    value of the group is null.  Nothing fills missing days: a gap means the day
    was not observed, not that nothing sold.
    """
    return sales.groupBy(*keys, F.col("date").alias("ds")).agg(
        F.sum("sales").cast("bigint").alias("y")
    )


def observed_history(sales: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Daily history of rows with non-null keys and date; days whose ``y`` is null are kept.

    The null checks run before the aggregate, so they reach the Parquet scan.
    """
    cond = F.col("date").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return daily_history(sales.where(cond), keys)


def complete_history(sales: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Daily history without any row holding a null key, day or total."""
    return observed_history(sales, keys).where(F.col("y").isNotNull())


def tasks_for(rows: DataFrame) -> int:
    """The number of tasks that gives each about ``ROWS_PER_TASK`` of ``rows`` at most, and every core one.

    Adaptive execution sizes tasks by compressed bytes.  Sales rows compress so well that
    a task would get millions of them, ever more as the table grows, and hold them all in
    memory.  Rows of a stored table are counted from its file footers.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))


def by_series(sales: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Feed rows brought together by series, so that the daily sum and the per-series work after it share one shuffle.

    A series has few repeated days, so summing before the shuffle would hardly
    shrink the feed.
    """
    return sales.select(*keys, "date", "sales").repartition(tasks_for(sales), *keys)


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null (and no NaN) in ``subset``, or in any column when it is None."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def before_cutoff(df: DataFrame, cutoff, column: str = "ds") -> DataFrame:
    """Rows whose ``column`` lies strictly before ``cutoff``; null days are excluded."""
    return df.where(F.col(column) < F.lit(cutoff).cast("date"))


def history_before_cutoff(sales: DataFrame, cutoff="2018-01-01", keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Daily history restricted to days before ``cutoff``.

    The date filter is applied to the feed, where Parquet statistics can skip
    whole row groups, and is equivalent to filtering the history afterwards
    because ``ds`` is a grouping key.
    """
    return daily_history(before_cutoff(sales, cutoff, "date"), keys)


def on_dates(df: DataFrame, dates: Sequence, column: str = "ds") -> DataFrame:
    """Rows whose ``column`` is one of ``dates``."""
    return df.where(F.col(column).isin([F.lit(d).cast("date") for d in dates]))


def series_history(sales: DataFrame, store=1, item=1) -> DataFrame:
    """The raw rows of one series as ``ds, y`` in date order, duplicate dates kept."""
    return (
        sales.where((F.col("store") == F.lit(store)) & (F.col("item") == F.lit(item)))
        .select(F.col("date").alias("ds"), F.col("sales").alias("y"))
        .orderBy(F.col("ds").asc_nulls_first())
    )


def partition_by_series(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, n: int | None = None) -> DataFrame:
    """Hash-partition by series so per-series work that follows needs no further shuffle.

    An explicit partition count also keeps adaptive execution from merging the
    partitions of CPU-heavy per-series work into a few tasks.  Without ``n`` it grows
    with the rows, which are counted first; give ``n`` if ``df`` is costly to compute.
    """
    return df.repartition(n or partitions_for(df), *keys)


def partitions_for(rows: DataFrame) -> int:
    """``tasks_for``, but two for every core and no fewer than Spark's own shuffles have, so that joins keep them."""
    spark = rows.sparkSession
    return max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")), tasks_for(rows))
