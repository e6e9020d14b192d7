"""Forecast bounds rescaled by how far each series' earlier forecasts missed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.operators.forecast_store import attach_actuals, distinct_forecasts

CALIBRATED_LATEST_RUN_SQL = """
WITH f AS (SELECT DISTINCT CAST(ds AS DATE) AS ds, store, item, training_date, CAST(yhat AS DOUBLE) AS yhat,
                  CAST(yhat_lower AS DOUBLE) AS lo, CAST(yhat_upper AS DOUBLE) AS hi
           FROM stored_forecasts WHERE CAST(ds AS DATE) >= training_date),
r AS (SELECT MAX(training_date) AS run FROM stored_forecasts),
h AS (SELECT store, item, date AS ds, SUM(sales) AS y FROM daily_sales GROUP BY ALL),
s AS (SELECT f.store, f.item, CASE WHEN y >= yhat THEN (y - yhat) / (hi - yhat) ELSE (yhat - y) / (yhat - lo) END AS score
      FROM f JOIN h USING (store, item, ds), r
      WHERE training_date < run AND f.ds < run AND lo < yhat AND yhat < hi AND y IS NOT NULL),
p AS (SELECT store, item, list_sort(list(score))[(95 * COUNT(*) + 99) // 100] AS factor FROM s GROUP BY store, item)
SELECT f.store, f.item, ds, COALESCE(factor, 1) AS factor, yhat,
       yhat + COALESCE(factor, 1) * (lo - yhat) AS yhat_lower, yhat + COALESCE(factor, 1) * (hi - yhat) AS yhat_upper
FROM f JOIN r ON training_date = run LEFT JOIN p ON f.store = p.store AND f.item = p.item
"""


def miss_factors(stored: DataFrame, sales: DataFrame, before, percent: int = 95) -> DataFrame:
    """Per series, the factor that its bounds needed to hold ``percent`` of the days already sold.

    A day's score is the distance from forecast to actual in units of the distance to
    the bound on that side.  Used are the forecast days before ``before`` of all runs
    made before it.  A series has at most one score per run and day, so its sorted
    list is short.
    """
    ahead = F.to_date("ds") >= F.col("training_date")
    past = stored.where(ahead & (F.col("ds") < F.lit(before)) & (F.col("training_date") < F.lit(before)))
    past = past.where("yhat_lower < yhat AND yhat < yhat_upper")
    y, yhat = F.col("y"), F.col("yhat")
    score = F.when(y >= yhat, (y - yhat) / (F.col("yhat_upper") - yhat)).otherwise((yhat - y) / (yhat - F.col("yhat_lower")))
    scores = attach_actuals(past, sales).where("y IS NOT NULL").groupBy("store", "item").agg(F.sort_array(F.collect_list(score)).alias("scores"))
    rank = F.expr(f"CAST(({percent} * size(scores) + 99) DIV 100 AS INT)")
    return scores.select("store", "item", F.element_at("scores", rank).alias("factor"))


def calibrated_intervals(stored: DataFrame, sales: DataFrame, percent: int = 95) -> DataFrame:
    """The latest run's forecast days with bounds that would have held ``percent`` of each series' past days.

    A series without a scored day keeps its bounds (``factor`` 1).  A bound is null if
    it or the forecast is.
    """
    run = stored.agg(F.max("training_date")).first()[0]
    latest = distinct_forecasts(stored.where((F.col("training_date") == F.lit(run)) & (F.to_date("ds") >= F.lit(run))))
    found = latest.join(miss_factors(stored, sales, run, percent), ["store", "item"], "left")
    factor = F.coalesce("factor", F.lit(1.0))
    bounds = [(F.col("yhat") + factor * (F.col(b) - F.col("yhat"))).alias(b) for b in ("yhat_lower", "yhat_upper")]
    return found.select("store", "item", "ds", factor.alias("factor"), "yhat", *bounds)
