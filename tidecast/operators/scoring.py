"""Forecast scoring: error metrics, interval coverage and accuracy by days ahead.

Pairs are matched by series and day (a join), never by row position.  All
metrics are plain aggregates of column expressions, so they stay inside
generated code and combine partially before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast.operators.forecast_store import (
    ACTUAL_PREDICTED_PAIRS_SQL,
    FORECASTS_WITH_ACTUALS_SQL,
    actuals_for,
    attach_actuals,
    pair_actual_predicted,
    runs_with_last_observed,
)

RUN_2017_10_PAIRS = f"""
SELECT * FROM ({ACTUAL_PREDICTED_PAIRS_SQL}) p
WHERE training_date = DATE '2017-10-01' AND ds < DATE '2018-01-01'
"""

RUN_2017_10_ERROR_METRICS_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS n, AVG(ABS(y - yhat)) AS mae, AVG((y - yhat) * (y - yhat)) AS mse,
       SQRT(AVG((y - yhat) * (y - yhat))) AS rmse
FROM ({RUN_2017_10_PAIRS}) q
"""

RUN_2017_10_SERIES_ERROR_METRICS_SQL = f"""
SELECT store, item, CAST(COUNT(*) AS BIGINT) AS n, AVG(ABS(y - yhat)) AS mae,
       AVG((y - yhat) * (y - yhat)) AS mse, SQRT(AVG((y - yhat) * (y - yhat))) AS rmse
FROM ({RUN_2017_10_PAIRS}) q GROUP BY store, item
"""

INTERVAL_COVERAGE_SQL = f"""
SELECT store, item, training_date, CAST(COUNT(*) AS BIGINT) AS n,
       CAST(COUNT(*) FILTER (WHERE yhat_lower <= y AND y <= yhat_upper) AS BIGINT) AS inside,
       COUNT(*) FILTER (WHERE yhat_lower <= y AND y <= yhat_upper) / COUNT(*) AS coverage
FROM ({FORECASTS_WITH_ACTUALS_SQL}) a
WHERE y IS NOT NULL AND yhat_lower IS NOT NULL AND yhat_upper IS NOT NULL
GROUP BY store, item, training_date
"""

ACCURACY_BY_DAYS_AHEAD_SQL = """
WITH f AS (SELECT DISTINCT * FROM stored_forecasts),
l AS (SELECT store, item, training_date, MAX(ds) FILTER (WHERE y IS NOT NULL) AS last
      FROM f GROUP BY store, item, training_date),
h AS (SELECT store, item, date AS ds, SUM(sales) AS y FROM daily_sales GROUP BY store, item, date),
p AS (
  SELECT f.training_date, CAST(CAST(f.ds AS DATE) - CAST(l.last AS DATE) AS INT) AS h,
         CAST(h.y AS DOUBLE) AS y, CAST(f.yhat AS DOUBLE) AS yhat,
         CAST(f.yhat_lower AS DOUBLE) AS lo, CAST(f.yhat_upper AS DOUBLE) AS hi
  FROM f JOIN l USING (store, item, training_date)
  JOIN h ON h.store = f.store AND h.item = f.item AND h.ds = CAST(f.ds AS DATE)
  WHERE f.ds > l.last AND h.y IS NOT NULL AND f.yhat IS NOT NULL
)
SELECT training_date, h, CAST(COUNT(*) AS BIGINT) AS n, AVG(ABS(y - yhat)) AS mae,
       SQRT(AVG((y - yhat) * (y - yhat))) AS rmse, AVG(yhat - y) AS bias,
       CAST(COUNT(*) FILTER (WHERE lo IS NOT NULL AND hi IS NOT NULL AND lo <= y AND y <= hi) AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE lo IS NOT NULL AND hi IS NOT NULL), 0) AS coverage
FROM p GROUP BY training_date, h
"""

STORE_FORECAST_ACCURACY_SQL = """
WITH f AS (SELECT DISTINCT * FROM stored_forecasts),
l AS (SELECT store, item, training_date, MAX(ds) FILTER (WHERE y IS NOT NULL) AS last
      FROM f GROUP BY store, item, training_date),
h AS (SELECT store, item, date AS ds, SUM(sales) AS y FROM daily_sales GROUP BY store, item, date),
p AS (
  SELECT f.training_date, f.store, CAST(f.ds AS DATE) AS ds, CAST(h.y AS DOUBLE) AS y, CAST(f.yhat AS DOUBLE) AS yhat
  FROM f JOIN l USING (store, item, training_date)
  JOIN h ON h.store = f.store AND h.item = f.item AND h.ds = CAST(f.ds AS DATE)
  WHERE f.ds > l.last AND h.y IS NOT NULL AND f.yhat IS NOT NULL
),
d AS (
  SELECT training_date, store, ds, COUNT(*) AS n, SUM(y) AS y, SUM(yhat) AS yhat,
         SUM(ABS(y - yhat)) AS abs_err, SUM(ABS(y)) AS abs_y
  FROM p GROUP BY training_date, store, ds
)
SELECT training_date, store, CAST(SUM(n) AS BIGINT) AS series_days, CAST(COUNT(*) AS BIGINT) AS days,
       SUM(y) AS actual, SUM(yhat) AS predicted,
       SUM(abs_err) / NULLIF(SUM(abs_y), 0) AS wape,
       (SUM(yhat) - SUM(y)) / NULLIF(SUM(y), 0) AS bias,
       SUM(ABS(y - yhat)) / NULLIF(SUM(ABS(y)), 0) AS total_wape
FROM d GROUP BY training_date, store
"""

FORECAST_VALUE_ADDED_SQL = """
WITH f AS (SELECT DISTINCT * FROM stored_forecasts),
l AS (SELECT store, item, training_date, MAX(ds) FILTER (WHERE y IS NOT NULL) AS last
      FROM f GROUP BY store, item, training_date),
h AS (SELECT store, item, date AS ds, SUM(sales) AS y FROM daily_sales GROUP BY store, item, date),
a AS (
  SELECT f.store, f.item, f.training_date, CAST(f.ds AS DATE) AS ds, CAST(f.yhat AS DOUBLE) AS yhat,
         CAST(f.ds AS DATE) - 7 * CAST(CEIL((CAST(f.ds AS DATE) - CAST(l.last AS DATE)) / 7.0) AS INTEGER) AS naive_day
  FROM f JOIN l USING (store, item, training_date)
  WHERE f.ds > l.last AND f.yhat IS NOT NULL
),
s AS (SELECT store, item, training_date, CAST(ds AS DATE) AS naive_day, CAST(y AS DOUBLE) AS naive
      FROM f WHERE y IS NOT NULL),
p AS (
  SELECT a.store, a.item, a.training_date, a.yhat, s.naive, CAST(h.y AS DOUBLE) AS y
  FROM a JOIN s USING (store, item, training_date, naive_day)
  JOIN h ON h.store = a.store AND h.item = a.item AND h.ds = a.ds
  WHERE h.y IS NOT NULL
)
SELECT store, item, training_date, CAST(COUNT(*) AS BIGINT) AS n,
       AVG(ABS(y - yhat)) AS mae, AVG(ABS(y - naive)) AS naive_mae,
       AVG(ABS(y - naive)) - AVG(ABS(y - yhat)) AS value_added,
       1 - AVG(ABS(y - yhat)) / NULLIF(AVG(ABS(y - naive)), 0) AS skill
FROM p GROUP BY store, item, training_date
"""


def error_metrics(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """n, MAE, MSE and RMSE of ``y - yhat``, overall or per ``keys``; null metrics when n = 0."""
    e = F.col("y") - F.col("yhat")
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
    ]
    grouped = pairs.groupBy(*keys).agg(*aggs) if keys else pairs.agg(*aggs)
    return grouped.withColumn("rmse", F.sqrt("mse"))


def run_pairs(stored: DataFrame, sales: DataFrame, run="2017-10-01", cutoff="2018-01-01") -> DataFrame:
    """Actual and predicted pairs of one run on days strictly before ``cutoff``."""
    of_run = (F.col("training_date") == F.lit(run).cast("date")) & (F.to_date("ds") < F.lit(cutoff).cast("date"))
    return pair_actual_predicted(stored.where(of_run), sales)


def forecast_metrics(stored: DataFrame, sales: DataFrame, run="2017-10-01", cutoff="2018-01-01") -> DataFrame:
    """One row of n, MAE, MSE and RMSE for one run's predictions before the cutoff."""
    return error_metrics(run_pairs(stored, sales, run, cutoff))


def series_metrics(stored: DataFrame, sales: DataFrame, run="2017-10-01", cutoff="2018-01-01") -> DataFrame:
    """The error metrics of one run for every series with at least one pair."""
    return error_metrics(run_pairs(stored, sales, run, cutoff), ["store", "item"])


def interval_coverage(stored: DataFrame, sales: DataFrame) -> DataFrame:
    """Share of actual days inside the stored 95% bounds, per series and run."""
    a = attach_actuals(stored, sales).where(
        F.col("y").isNotNull() & F.col("yhat_lower").isNotNull() & F.col("yhat_upper").isNotNull()
    )
    inside = (F.col("yhat_lower") <= F.col("y")) & (F.col("y") <= F.col("yhat_upper"))
    return (
        a.groupBy("store", "item", "training_date")
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(inside, F.lit(1))).alias("inside"))
        .withColumn("coverage", F.col("inside") / F.col("n"))
    )


def forecast_accuracy_by_horizon(stored: DataFrame, sales: DataFrame) -> DataFrame:
    """Accuracy, bias and interval coverage by run and days ahead of the last observed day."""
    f = runs_with_last_observed(stored)
    ahead = f.where(F.col("ds") > F.col("last")).select(
        "store",
        "item",
        "ds",
        "training_date",
        F.datediff("ds", "last").alias("h"),
        "yhat",
        "yhat_lower",
        "yhat_upper",
    )
    h = actuals_for(stored, sales)
    p = ahead.join(h, ["store", "item", "ds"]).where(F.col("y").isNotNull() & F.col("yhat").isNotNull())
    e = F.col("y") - F.col("yhat")
    bounded = F.col("yhat_lower").isNotNull() & F.col("yhat_upper").isNotNull()
    inside = bounded & (F.col("yhat_lower") <= F.col("y")) & (F.col("y") <= F.col("yhat_upper"))
    return p.groupBy("training_date", "h").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.col("yhat") - F.col("y")).alias("bias"),
        (F.count(F.when(inside, F.lit(1))) / F.nullif(F.count(F.when(bounded, F.lit(1))), F.lit(0))).alias(
            "coverage"
        ),
    )


def store_forecast_accuracy(stored: DataFrame, sales: DataFrame) -> DataFrame:
    """How well each run forecast each store, on the forecast days that have actual sales.

    Per run and store: ``series_days`` paired series-days on ``days`` distinct
    days, the ``actual`` and ``predicted`` sums, ``wape`` (summed absolute
    series errors over summed absolute actuals), ``bias`` (predicted minus
    actual, relative to actual) and ``total_wape``, the same ratio for the
    store's daily totals, where errors of different items may cancel.  Only
    days after each series' last observed day in the run count.  Ratios are
    null when their denominator is 0.  Two partial aggregates, per store and
    day and then per store; neither gathers a store's rows in one task.
    """
    f = runs_with_last_observed(stored)
    ahead = f.where(F.col("ds") > F.col("last")).select("store", "item", "ds", "training_date", "yhat")
    p = ahead.join(actuals_for(stored, sales), ["store", "item", "ds"]).where(
        F.col("y").isNotNull() & F.col("yhat").isNotNull()
    )
    daily = p.groupBy("training_date", "store", "ds").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("y").alias("y"),
        F.sum("yhat").alias("yhat"),
        F.sum(F.abs(F.col("y") - F.col("yhat"))).alias("abs_err"),
        F.sum(F.abs("y")).alias("abs_y"),
    )

    def ratio(num, den):
        return F.try_divide(num, F.nullif(den, F.lit(0.0)))

    stores = daily.groupBy("training_date", "store").agg(
        F.sum("n").alias("series_days"),
        F.count(F.lit(1)).alias("days"),
        F.sum("y").alias("actual"),
        F.sum("yhat").alias("predicted"),
        F.sum("abs_err").alias("_abs_err"),
        F.sum("abs_y").alias("_abs_y"),
        F.sum(F.abs(F.col("y") - F.col("yhat"))).alias("_total_abs_err"),
        F.sum(F.abs("y")).alias("_total_abs_y"),
    )
    return stores.select(
        "training_date",
        "store",
        "series_days",
        "days",
        "actual",
        "predicted",
        ratio(F.col("_abs_err"), F.col("_abs_y")).alias("wape"),
        ratio(F.col("predicted") - F.col("actual"), F.col("actual")).alias("bias"),
        ratio(F.col("_total_abs_err"), F.col("_total_abs_y")).alias("total_wape"),
    )


def forecast_value_added(stored: DataFrame, sales: DataFrame) -> DataFrame:
    """Whether each run's forecast of a series beat a seasonal-naive forecast.

    The naive forecast of a day after the run's last observed day is the
    value the run itself stored for the same weekday in its last observed
    week (``ds - 7 * ceil((ds - last) / 7)``), so it uses nothing the run could
    not see.  Both are scored against today's actual daily sales on the
    forecast days where the actual and the naive value exist.  Per series and
    run: ``n``, the model's ``mae``, the ``naive_mae``, ``value_added`` (naive
    minus model error; positive when the model is better) and ``skill``
    (``1 - mae / naive_mae``, null when the naive error is 0).

    Stored rows are partitioned by series and run once; removing copies, the
    last observed day and the last week's values by weekday (a map of at most
    seven entries per series and run) all reuse that partitioning, so only
    the join with the actuals and the final aggregate shuffle again.
    """
    keys = ["store", "item", "training_date"]
    run = Window.partitionBy(*keys)
    f = runs_with_last_observed(stored)
    in_last_week = F.col("y").isNotNull() & (F.col("ds") > F.date_sub("last", 7))
    entry = F.when(in_last_week, F.struct(F.dayofweek("ds").alias("weekday"), F.col("y").alias("y")))
    ahead = (
        f.withColumn("last_week", F.map_from_entries(F.collect_list(entry).over(run)))
        .where((F.col("ds") > F.col("last")) & F.col("yhat").isNotNull())
        .select(*keys, "ds", "yhat", F.try_element_at("last_week", F.dayofweek("ds")).alias("naive"))
        .where(F.col("naive").isNotNull())
    )
    p = ahead.join(actuals_for(stored, sales), ["store", "item", "ds"]).where(F.col("y").isNotNull())
    model_err = F.abs(F.col("y") - F.col("yhat"))
    naive_err = F.abs(F.col("y") - F.col("naive"))
    scores = p.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(model_err).alias("mae"), F.avg(naive_err).alias("naive_mae")
    )
    return scores.select(
        *keys,
        "n",
        "mae",
        "naive_mae",
        (F.col("naive_mae") - F.col("mae")).alias("value_added"),
        (F.lit(1.0) - F.try_divide(F.col("mae"), F.nullif(F.col("naive_mae"), F.lit(0.0)))).alias("skill"),
    )
