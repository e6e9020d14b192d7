"""Operators over stored forecasts: publishing, actuals, windows, totals, upserts, export.

Stored forecasts hold one row per series, day and training run, written as
single-precision floats with ``ds`` as a midnight timestamp.  These operators
read them as dates and doubles.  Repeated rows are exact copies, so
deduplicating on the row key is the same as deduplicating whole rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.operators.history import daily_history
from tidecast.sources import changes

FORECAST_KEY = ("store", "item", "ds", "training_date")

PUBLISHED_FORECAST_SQL = """
SELECT CAST(ds AS DATE) AS date, store, item, CAST(y AS DOUBLE) AS sales,
       CAST(yhat AS DOUBLE) AS sales_predicted, CAST(yhat_upper AS DOUBLE) AS sales_predicted_upper,
       CAST(yhat_lower AS DOUBLE) AS sales_predicted_lower, training_date
FROM stored_forecasts
"""

PUBLISHED_ACTUALS_SQL = PUBLISHED_FORECAST_SQL + """
WHERE ds IS NOT NULL AND store IS NOT NULL AND item IS NOT NULL AND y IS NOT NULL AND yhat IS NOT NULL
  AND yhat_upper IS NOT NULL AND yhat_lower IS NOT NULL AND training_date IS NOT NULL
"""

FORECASTS_WITH_ACTUALS_SQL = """
WITH f AS (SELECT DISTINCT * FROM stored_forecasts),
h AS (SELECT store, item, date AS ds, SUM(sales) AS y FROM daily_sales GROUP BY store, item, date)
SELECT CAST(f.ds AS DATE) AS ds, f.store, f.item, f.training_date, CAST(h.y AS DOUBLE) AS y,
       CAST(f.yhat AS DOUBLE) AS yhat, CAST(f.yhat_upper AS DOUBLE) AS yhat_upper,
       CAST(f.yhat_lower AS DOUBLE) AS yhat_lower
FROM f LEFT JOIN h ON h.store = f.store AND h.item = f.item AND h.ds = CAST(f.ds AS DATE)
"""

ACTUAL_PREDICTED_PAIRS_SQL = f"""
SELECT store, item, ds, training_date, y, yhat FROM ({FORECASTS_WITH_ACTUALS_SQL}) a
WHERE y IS NOT NULL AND yhat IS NOT NULL
"""

LAST_YEAR_AND_HORIZON_WINDOW_SQL = """
WITH f AS (SELECT DISTINCT * FROM stored_forecasts),
l AS (SELECT store, item, training_date, MAX(ds) FILTER (WHERE y IS NOT NULL) AS last
      FROM f GROUP BY store, item, training_date)
SELECT CAST(f.ds AS DATE) AS ds, f.store, f.item, f.training_date, CAST(f.y AS DOUBLE) AS y,
       CAST(f.yhat AS DOUBLE) AS yhat, CAST(f.yhat_upper AS DOUBLE) AS yhat_upper,
       CAST(f.yhat_lower AS DOUBLE) AS yhat_lower
FROM f JOIN l USING (store, item, training_date)
WHERE l.last IS NOT NULL AND CAST(f.ds AS DATE) > CAST(l.last AS DATE) - 365
"""

STORE_DAILY_FORECAST_TOTALS_SQL = """
SELECT training_date, store, CAST(ds AS DATE) AS ds, CAST(COUNT(*) AS BIGINT) AS series,
       SUM(CAST(yhat AS DOUBLE)) AS yhat_total
FROM (SELECT DISTINCT * FROM stored_forecasts) WHERE yhat IS NOT NULL
GROUP BY training_date, store, CAST(ds AS DATE)
"""

STORE_DAILY_FORECAST_INTERVALS_SQL = """
WITH f AS (SELECT DISTINCT * FROM stored_forecasts
           WHERE yhat IS NOT NULL AND yhat_upper IS NOT NULL AND yhat_lower IS NOT NULL)
SELECT training_date, store, CAST(ds AS DATE) AS ds, CAST(COUNT(*) AS BIGINT) AS series,
       SUM(CAST(yhat AS DOUBLE)) AS yhat,
       SUM(CAST(yhat AS DOUBLE)) - SQRT(SUM(POWER(CAST(yhat AS DOUBLE) - CAST(yhat_lower AS DOUBLE), 2))) AS yhat_lower,
       SUM(CAST(yhat AS DOUBLE)) + SQRT(SUM(POWER(CAST(yhat_upper AS DOUBLE) - CAST(yhat AS DOUBLE), 2))) AS yhat_upper,
       SUM(CAST(yhat_lower AS DOUBLE)) AS yhat_lower_summed,
       SUM(CAST(yhat_upper AS DOUBLE)) AS yhat_upper_summed
FROM f
GROUP BY training_date, store, CAST(ds AS DATE)
"""

FORECAST_REVISIONS_SQL = """
WITH f AS (SELECT DISTINCT store, item, CAST(ds AS DATE) AS ds, training_date, CAST(yhat AS DOUBLE) AS yhat
           FROM stored_forecasts WHERE yhat IS NOT NULL),
l AS (SELECT *, LAG(training_date) OVER w AS previous_training_date, LAG(yhat) OVER w AS previous_yhat
      FROM f WINDOW w AS (PARTITION BY store, item, ds ORDER BY training_date))
SELECT store, item, previous_training_date, training_date, CAST(COUNT(*) AS BIGINT) AS days,
       SUM(previous_yhat) AS previous_total, SUM(yhat) AS total,
       AVG(yhat - previous_yhat) AS mean_revision, AVG(ABS(yhat - previous_yhat)) AS mean_abs_revision
FROM l WHERE previous_training_date IS NOT NULL
GROUP BY store, item, previous_training_date, training_date
"""

LATEST_RUN_PER_SERIES_DAY_SQL = """
SELECT CAST(ds AS DATE) AS ds, store, item, CAST(y AS DOUBLE) AS y, CAST(yhat AS DOUBLE) AS yhat,
       CAST(yhat_upper AS DOUBLE) AS yhat_upper, CAST(yhat_lower AS DOUBLE) AS yhat_lower, training_date
FROM (SELECT DISTINCT * FROM stored_forecasts)
QUALIFY training_date = MAX(training_date) OVER (PARTITION BY store, item, ds)
"""

LATEST_RUN_FORECAST_DAYS_SQL = """
SELECT DISTINCT CAST(ds AS DATE) AS date, store, item, CAST(yhat AS DOUBLE) AS sales_predicted,
       CAST(yhat_lower AS DOUBLE) AS sales_predicted_lower, CAST(yhat_upper AS DOUBLE) AS sales_predicted_upper
FROM stored_forecasts
WHERE y IS NULL AND training_date = (SELECT MAX(training_date) FROM stored_forecasts)
"""


def as_dates_and_doubles(stored: DataFrame) -> DataFrame:
    """Stored forecast rows with ``ds`` as a date and the floats widened to double."""
    return stored.select(
        F.to_date("ds").alias("ds"),
        "store",
        "item",
        F.col("y").cast("double").alias("y"),
        F.col("yhat").cast("double").alias("yhat"),
        F.col("yhat_upper").cast("double").alias("yhat_upper"),
        F.col("yhat_lower").cast("double").alias("yhat_lower"),
        "training_date",
    )


def distinct_forecasts(stored: DataFrame) -> DataFrame:
    """One row per (store, item, ds, training_date); copies are exact, so any copy will do."""
    return as_dates_and_doubles(stored).dropDuplicates(list(FORECAST_KEY))


def publish_forecast(stored: DataFrame) -> DataFrame:
    """Rename forecast rows to business names; repeated rows stay repeated."""
    return stored.select(
        F.to_date("ds").alias("date"),
        "store",
        "item",
        F.col("y").cast("double").alias("sales"),
        F.col("yhat").cast("double").alias("sales_predicted"),
        F.col("yhat_upper").cast("double").alias("sales_predicted_upper"),
        F.col("yhat_lower").cast("double").alias("sales_predicted_lower"),
        "training_date",
    )


def published_actuals(published: DataFrame) -> DataFrame:
    """Published rows with no missing value: drops every future day and every failed fit."""
    return published.dropna(how="any")


def actuals_for(stored: DataFrame, sales: DataFrame) -> DataFrame:
    """Daily actuals (``store, item, ds, y`` as double) for the days stored forecasts cover.

    Forecasts cover a window of days per run, not the whole history.  Their
    date range is read with a one-row aggregate and applied to the feed as a
    plain date filter, so it reaches the Parquet scan and row groups outside
    the range are skipped before any aggregation.
    """
    lo, hi = stored.agg(F.min(F.to_date("ds")), F.max(F.to_date("ds"))).collect()[0]
    window = sales.where(F.col("date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date")))
    return daily_history(window).select("store", "item", "ds", F.col("y").cast("double").alias("y"))


def attach_actuals(stored: DataFrame, sales: DataFrame) -> DataFrame:
    """Today's actual daily sales beside every stored prediction.

    The actual is the daily-history total of that series and day, null when the
    day has no rows.  The stored ``y`` (what the run saw) is not used.
    """
    f = distinct_forecasts(stored).drop("y")
    h = actuals_for(stored, sales)
    joined = f.join(h, ["store", "item", "ds"], "left")
    return joined.select("ds", "store", "item", "training_date", "y", "yhat", "yhat_upper", "yhat_lower")


def pair_actual_predicted(stored: DataFrame, sales: DataFrame) -> DataFrame:
    """Actual and predicted values paired by series and day, both present."""
    return (
        attach_actuals(stored, sales)
        .where(F.col("y").isNotNull() & F.col("yhat").isNotNull())
        .select("store", "item", "ds", "training_date", "y", "yhat")
    )


def _with_last_observed(f: DataFrame) -> DataFrame:
    w = Window.partitionBy("store", "item", "training_date")
    return f.withColumn("last", F.max(F.when(F.col("y").isNotNull(), F.col("ds"))).over(w))


def runs_with_last_observed(stored: DataFrame) -> DataFrame:
    """Stored rows once per key, with each (series, run)'s last observed day as ``last``.

    The rows are partitioned by series and run once; removing copies and the
    window over each (series, run) both reuse that partitioning.
    """
    f = (
        as_dates_and_doubles(stored)
        .repartition("store", "item", "training_date")
        .dropDuplicates(list(FORECAST_KEY))
    )
    return _with_last_observed(f)


def forecast_window(stored: DataFrame, lookback_days: int = 365) -> DataFrame:
    """The last ``lookback_days`` of observed history plus the horizon, per series and run.

    ``last`` is found with a window over each (series, run); a run stores a
    bounded number of days per series, so each window partition is small.
    """
    f = runs_with_last_observed(stored)
    return (
        f.where(F.col("last").isNotNull() & (F.col("ds") > F.date_sub("last", lookback_days)))
        .select("ds", "store", "item", "training_date", "y", "yhat", "yhat_upper", "yhat_lower")
    )


def store_daily_forecast_totals(stored: DataFrame) -> DataFrame:
    """Each run's predictions summed to store totals per day; bounds are not summed."""
    f = distinct_forecasts(stored).where(F.col("yhat").isNotNull())
    return f.groupBy("training_date", "store", "ds").agg(
        F.count(F.lit(1)).alias("series"), F.sum("yhat").alias("yhat_total")
    )


def store_daily_forecast_intervals(stored: DataFrame) -> DataFrame:
    """Store totals per run and day with 95% bounds combined from the series' bounds.

    Series whose prediction or either bound is missing are left out.  Each
    side of a series' interval is read as a normal error scale, so under
    independent series errors the distance from the total to its bound is the
    root of the summed squared distances (``yhat_lower``, ``yhat_upper``).
    Errors that move together widen that up to the summed bounds, given as
    ``yhat_lower_summed`` and ``yhat_upper_summed``; the truth for a store lies
    between the two.  One grouped aggregate, combined map-side.
    """
    f = distinct_forecasts(stored).where(
        F.col("yhat").isNotNull() & F.col("yhat_upper").isNotNull() & F.col("yhat_lower").isNotNull()
    )
    below = F.col("yhat") - F.col("yhat_lower")
    above = F.col("yhat_upper") - F.col("yhat")
    sums = f.groupBy("training_date", "store", "ds").agg(
        F.count(F.lit(1)).alias("series"),
        F.sum("yhat").alias("yhat"),
        F.sum(below * below).alias("below2"),
        F.sum(above * above).alias("above2"),
        F.sum("yhat_lower").alias("yhat_lower_summed"),
        F.sum("yhat_upper").alias("yhat_upper_summed"),
    )
    return sums.select(
        "training_date",
        "store",
        "ds",
        "series",
        "yhat",
        (F.col("yhat") - F.sqrt("below2")).alias("yhat_lower"),
        (F.col("yhat") + F.sqrt("above2")).alias("yhat_upper"),
        "yhat_lower_summed",
        "yhat_upper_summed",
    )


def forecast_revisions(stored: DataFrame) -> DataFrame:
    """How much each run changed a series' predictions for days an earlier run also predicted.

    For every series and day, each run that gave a prediction is compared
    with the latest earlier run that predicted the same day.  Per series and
    pair of runs: the number of shared ``days``, both runs' totals over them,
    and the mean and mean absolute revision (later minus earlier).  With
    quarterly runs the shared days are the earlier run's forecast days that
    the later run saw as history, so the revision shows how far the refit
    moved from what was forecast.

    Rows are partitioned by series once; removing copies, the window over
    the runs of one day (a handful of rows) and the aggregate per series and
    pair of runs all reuse that partitioning, so the job has one exchange.
    """
    f = (
        as_dates_and_doubles(stored)
        .where(F.col("yhat").isNotNull())
        .select("store", "item", "ds", "training_date", "yhat")
        .repartition("store", "item")
        .dropDuplicates(list(FORECAST_KEY))
    )
    by_day = Window.partitionBy("store", "item", "ds").orderBy("training_date")
    paired = (
        f.withColumn("previous_training_date", F.lag("training_date").over(by_day))
        .withColumn("previous_yhat", F.lag("yhat").over(by_day))
        .where(F.col("previous_training_date").isNotNull())
    )
    change = F.col("yhat") - F.col("previous_yhat")
    return paired.groupBy("store", "item", "previous_training_date", "training_date").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("previous_yhat").alias("previous_total"),
        F.sum("yhat").alias("total"),
        F.avg(change).alias("mean_revision"),
        F.avg(F.abs(change)).alias("mean_abs_revision"),
    )


_STORE_VALUES = ("y", "yhat", "yhat_upper", "yhat_lower", "training_date")
FORECAST_COLUMNS = ("ds", "store", "item", *_STORE_VALUES)


def latest_per_series_day(forecasts: DataFrame) -> DataFrame:
    """For each (store, item, ds), the values of the row with the latest training date.

    ``max_by`` is an ordinary aggregate, so each map task keeps only its latest
    row per key before the shuffle.  The result does not depend on the order in
    which runs arrive, and merging a run twice changes nothing.
    """
    packed = F.struct(*[F.col(c) for c in _STORE_VALUES])
    latest = forecasts.groupBy("store", "item", "ds").agg(F.max_by(packed, F.col("training_date")).alias("v"))
    return latest.select("ds", "store", "item", *[F.col(f"v.{c}").alias(c) for c in _STORE_VALUES])


def upsert_forecast_store(stored: DataFrame) -> DataFrame:
    """Merge all stored runs into one current forecast table, the newest run winning per key."""
    return latest_per_series_day(as_dates_and_doubles(stored))


FORECAST_STORE_DDL = (
    "ds DATE, store INT, item INT, y DOUBLE, yhat DOUBLE, yhat_upper DOUBLE, yhat_lower DOUBLE, training_date DATE"
)


def merge_forecast_run(run: DataFrame, path: str) -> None:
    """Upsert one run (stored-forecast rows) into the forecast table at ``path``, keyed by (store, item, ds).

    The run is written beside the earlier ones, which are not rewritten, and
    becomes visible as a whole.  Merging it again changes nothing.
    """
    spark = run.sparkSession
    changes.append(upsert_forecast_store(run).select(*FORECAST_COLUMNS), path)
    changes.compact(spark, path, FORECAST_STORE_DDL, latest_per_series_day)


def current_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """The forecast table at ``path``: for each series and day, the row of the latest run."""
    return latest_per_series_day(changes.read_changes(spark, changes.published(spark, path), FORECAST_STORE_DDL))


def merge_all_runs(stored: DataFrame, path: str) -> DataFrame:
    """Merge every run of ``stored`` into the forecast table at ``path``, oldest first; return the table."""
    runs = stored.select("training_date").distinct().orderBy("training_date").collect()  # one row per run
    for run in runs:
        merge_forecast_run(stored.where(F.col("training_date") == F.lit(run.training_date)), path)
    return current_forecasts(stored.sparkSession, path)


def forecast_days_of_run(stored: DataFrame, training_date=None) -> DataFrame:
    """The forecast days (null stored ``y``) of one run, once per series and day.

    Without ``training_date`` the latest run present is used; that run is
    picked by joining a one-row aggregate, so no value goes through the driver.
    """
    f = as_dates_and_doubles(stored)
    if training_date is None:
        latest = f.agg(F.max("training_date").alias("run"))
        f = f.join(F.broadcast(latest), F.col("training_date") == F.col("run")).drop("run")
    else:
        f = f.where(F.col("training_date") == F.lit(training_date).cast("date"))
    return (
        f.where(F.col("y").isNull())
        .dropDuplicates(["store", "item", "ds"])
        .select(
            F.col("ds").alias("date"),
            "store",
            "item",
            F.col("yhat").alias("sales_predicted"),
            F.col("yhat_lower").alias("sales_predicted_lower"),
            F.col("yhat_upper").alias("sales_predicted_upper"),
        )
    )


EXPORT_SCHEMA = (
    "date DATE, store INT, item INT, sales_predicted DOUBLE, "
    "sales_predicted_lower DOUBLE, sales_predicted_upper DOUBLE"
)


def write_forecast_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write headed CSV files for business users; by default fail if the folder exists."""
    df.write.mode(mode).option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)


def read_forecast_csv(spark, path: str) -> DataFrame:
    """Read exported forecast CSV files back with their declared schema."""
    return spark.read.schema(EXPORT_SCHEMA).option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)


def export_forecast_csv(stored: DataFrame, path: str, training_date=None) -> DataFrame:
    """Export one run's forecast days as headed CSV and return the rows as read back."""
    write_forecast_csv(forecast_days_of_run(stored, training_date), path)
    return read_forecast_csv(stored.sparkSession, path)
