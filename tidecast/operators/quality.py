"""Health checks and audits of the loaded sales feed.

Each check is a grouped aggregate or a filter.  Counting repeated rows groups
on all six columns, and the partial aggregate collapses copies inside every map
task first, so even a file resent many times shuffles one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast import SERIES_KEYS
from tidecast.operators.history import by_series, complete_history

LATENESS_LIMIT_DAYS = 14

SALES_COLUMNS = ("date", "store", "item", "sales", "file_name", "loaded_at")

SALES_QUALITY_REPORT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE date IS NULL) AS BIGINT) AS null_date,
       CAST(COUNT(*) FILTER (WHERE store IS NULL) AS BIGINT) AS null_store,
       CAST(COUNT(*) FILTER (WHERE item IS NULL) AS BIGINT) AS null_item,
       CAST(COUNT(*) FILTER (WHERE sales IS NULL) AS BIGINT) AS null_sales,
       CAST(COUNT(*) FILTER (WHERE sales < 0) AS BIGINT) AS negative_sales,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM daily_sales)) AS BIGINT) AS repeated_rows,
       CAST(COUNT(*) FILTER (WHERE date IS NOT NULL
                             AND CAST(loaded_at AS DATE) - date > 14) AS BIGINT) AS late_rows
FROM daily_sales
"""

QUARANTINED_SALES_ROWS_SQL = """
SELECT date, store, item, sales, file_name, loaded_at,
       CASE WHEN date IS NULL THEN 'null_date'
            WHEN store IS NULL THEN 'null_store'
            WHEN item IS NULL THEN 'null_item'
            WHEN sales IS NULL THEN 'null_sales'
            ELSE 'negative_sales' END AS reason
FROM daily_sales
WHERE date IS NULL OR store IS NULL OR item IS NULL OR sales IS NULL OR sales < 0
"""

DISTINCT_SALES_ROWS_SQL = "SELECT DISTINCT date, store, item, sales, file_name, loaded_at FROM daily_sales"

ROWS_LOADED_OVER_14_DAYS_LATE_SQL = """
SELECT date, store, item, sales, file_name, loaded_at,
       CAST(CAST(loaded_at AS DATE) - date AS INT) AS lag_days
FROM daily_sales
WHERE date IS NOT NULL AND CAST(loaded_at AS DATE) - date > 14
"""

FILE_LOAD_SUMMARY_SQL = """
SELECT file_name, MAX(loaded_at) AS loaded_at, CAST(COUNT(*) AS BIGINT) AS rows,
       MIN(date) AS first_date, MAX(date) AS last_date,
       CAST(COUNT(*) FILTER (WHERE date IS NULL OR store IS NULL OR item IS NULL OR sales IS NULL) AS BIGINT)
         AS incomplete_rows,
       CAST(SUM(sales) AS BIGINT) AS units
FROM daily_sales GROUP BY file_name
"""

SERIES_COVERAGE_SQL = """
WITH h AS (
  SELECT store, item, date AS ds, SUM(sales) AS y FROM daily_sales
  WHERE store IS NOT NULL AND item IS NOT NULL AND date IS NOT NULL
  GROUP BY store, item, date
)
SELECT store, item, MIN(ds) AS first_ds, MAX(ds) AS last_ds,
       CAST(COUNT(*) AS BIGINT) AS days_observed,
       CAST((MAX(ds) - MIN(ds) + 1) - COUNT(*) AS BIGINT) AS days_missing,
       CAST(SUM(y) AS BIGINT) AS total
FROM h GROUP BY store, item
"""

SERIES_GAPS_SQL = """
WITH d AS (
  SELECT DISTINCT store, item, date AS ds FROM daily_sales
  WHERE store IS NOT NULL AND item IS NOT NULL AND date IS NOT NULL
), w AS (
  SELECT store, item, ds, LAG(ds) OVER (PARTITION BY store, item ORDER BY ds) AS prev FROM d
)
SELECT store, item, CAST(prev + 1 AS DATE) AS gap_start, CAST(ds - 1 AS DATE) AS gap_end,
       CAST(ds - prev - 1 AS INT) AS gap_days
FROM w WHERE ds - prev > 1
"""

DEGENERATE_SERIES_SQL = """
WITH h AS (
  SELECT store, item, date AS ds, SUM(sales) AS y FROM daily_sales
  WHERE store IS NOT NULL AND item IS NOT NULL AND date IS NOT NULL
  GROUP BY store, item, date HAVING SUM(sales) IS NOT NULL
), s AS (
  SELECT store, item, CAST(COUNT(*) AS BIGINT) AS n_obs,
         COUNT(*) < 2 AS too_short,
         COUNT(*) >= 2 AND MIN(y) = MAX(y) AS constant,
         MIN(y) = 0 AND MAX(y) = 0 AS all_zero,
         MIN(y) < 0 AS has_negative
  FROM h GROUP BY store, item
)
SELECT * FROM s WHERE too_short OR constant OR all_zero OR has_negative
"""


def _late(limit_days: int):
    return F.col("date").isNotNull() & (
        F.datediff(F.to_date("loaded_at"), F.col("date")) > F.lit(limit_days)
    )


def sales_quality_report(sales: DataFrame, limit_days: int = LATENESS_LIMIT_DAYS) -> DataFrame:
    """One-row health report: nulls per column, negative sales, repeated rows and late rows.

    The feed is grouped once on all six columns; every count is then a sum of
    group sizes, and ``repeated_rows`` is rows minus groups.  One shuffle, with
    copies pre-combined map-side.
    """
    groups = sales.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("n"))

    def rows_where(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0))).cast("bigint")

    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        rows_where(F.col("date").isNull()).alias("null_date"),
        rows_where(F.col("store").isNull()).alias("null_store"),
        rows_where(F.col("item").isNull()).alias("null_item"),
        rows_where(F.col("sales").isNull()).alias("null_sales"),
        rows_where(F.col("sales") < 0).alias("negative_sales"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        rows_where(_late(limit_days)).alias("late_rows"),
    ).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
            "rows", "null_date", "null_store", "null_item", "null_sales",
            "negative_sales", "repeated_rows", "late_rows")]
    )


def quarantine_reason():
    """The first failed check of a feed row, or null when it may enter a series."""
    return (
        F.when(F.col("date").isNull(), "null_date")
        .when(F.col("store").isNull(), "null_store")
        .when(F.col("item").isNull(), "null_item")
        .when(F.col("sales").isNull(), "null_sales")
        .when(F.col("sales") < 0, "negative_sales")
    )


def quarantine_bad_sales_rows(sales: DataFrame) -> DataFrame:
    """Feed rows that cannot enter a series, each with the first check it fails."""
    return (
        sales.select(*SALES_COLUMNS, quarantine_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def write_quarantine(quarantined: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store quarantined rows in their own Parquet table, partitioned by reason."""
    quarantined.write.mode(mode).partitionBy("reason").parquet(path)


def dedupe_sales_rows(sales: DataFrame) -> DataFrame:
    """One row per distinct feed row, all six columns compared, nulls equal."""
    return sales.select(*SALES_COLUMNS).distinct()


def late_arrivals(sales: DataFrame, limit_days: int = LATENESS_LIMIT_DAYS) -> DataFrame:
    """Feed rows loaded more than ``limit_days`` calendar days after their sales day."""
    return (
        sales.where(_late(limit_days))
        .select(
            *SALES_COLUMNS,
            F.datediff(F.to_date("loaded_at"), F.col("date")).cast("int").alias("lag_days"),
        )
    )


def file_load_summary(sales: DataFrame) -> DataFrame:
    """Per delivered file: load time, rows, date range, incomplete rows and units."""
    incomplete = (
        F.col("date").isNull() | F.col("store").isNull() | F.col("item").isNull() | F.col("sales").isNull()
    )
    return sales.groupBy("file_name").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.when(incomplete, F.lit(1))).alias("incomplete_rows"),
        F.sum("sales").cast("bigint").alias("units"),
    )


def _observed_days(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = F.col("date").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return sales.where(cond).groupBy(*keys, F.col("date").alias("ds")).agg(
        F.sum("sales").cast("bigint").alias("y")
    )


def series_coverage(sales: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series: first and last day, days observed, days missing inside the span, units."""
    return (
        _observed_days(by_series(sales, keys), keys)
        .groupBy(*keys)
        .agg(
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            F.count(F.lit(1)).alias("days_observed"),
            F.sum("y").cast("bigint").alias("total"),
        )
        .select(
            *keys,
            "first_ds",
            "last_ds",
            "days_observed",
            (F.datediff("last_ds", "first_ds") + 1 - F.col("days_observed")).cast("bigint").alias("days_missing"),
            "total",
        )
    )


def series_gaps(sales: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Every run of missing days strictly inside a series' observed span.

    A window over each series' days finds the previous observed day.  A series
    holds at most one row per calendar day, so a window partition stays small
    however many raw rows a series has.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy("ds")
    days = _observed_days(by_series(sales, keys), keys).select(*keys, "ds")
    return (
        days.withColumn("prev", F.lag("ds").over(w))
        .where(F.datediff("ds", "prev") > 1)
        .select(
            *keys,
            F.date_add("prev", 1).alias("gap_start"),
            F.date_sub("ds", 1).alias("gap_end"),
            (F.datediff("ds", "prev") - 1).cast("int").alias("gap_days"),
        )
    )


def degenerate_series(sales: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Series a model cannot fit normally: too short, constant, all zero or with negatives."""
    stats = complete_history(by_series(sales, keys), keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_obs"), F.min("y").alias("lo"), F.max("y").alias("hi")
    )
    flagged = stats.select(
        *keys,
        "n_obs",
        (F.col("n_obs") < 2).alias("too_short"),
        ((F.col("n_obs") >= 2) & (F.col("lo") == F.col("hi"))).alias("constant"),
        ((F.col("lo") == 0) & (F.col("hi") == 0)).alias("all_zero"),
        (F.col("lo") < 0).alias("has_negative"),
    )
    return flagged.where(F.col("too_short") | F.col("constant") | F.col("all_zero") | F.col("has_negative"))
