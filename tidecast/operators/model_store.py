"""Operators over stored per-series model coefficients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.operators.quantiles import statistics_from_counts, value_counts

LATEST_USABLE_MODELS_SQL = """
SELECT store, item, arg_max(model_id, training_date) AS model_id, MAX(training_date) AS training_date
FROM series_models WHERE status = 'ok' GROUP BY store, item
"""

MODEL_STATUS_SUMMARY_SQL = """
SELECT training_date, status, CAST(COUNT(*) AS BIGINT) AS models,
       quantile_cont(n_obs, 0.5) AS median_n_obs
FROM series_models GROUP BY training_date, status
"""

TREND_CHANGEPOINTS_SQL = """
WITH m AS (
  SELECT * FROM series_models
  WHERE changepoints IS NOT NULL AND delta IS NOT NULL AND span_days > 0 AND k IS NOT NULL AND y_scale IS NOT NULL
), e AS (SELECT *, UNNEST(generate_series(1, len(changepoints))) AS i FROM m)
SELECT model_id, store, item, training_date, CAST(i AS INTEGER) AS changepoint,
       CAST(first_ds + CAST(ROUND(changepoints[i] * span_days) AS INTEGER) AS DATE) AS ds,
       delta[i] AS delta,
       y_scale * (k + COALESCE(list_sum(delta[1:i - 1]), 0)) / span_days AS rate_before,
       y_scale * (k + COALESCE(list_sum(delta[1:i]), 0)) / span_days AS rate_after
FROM e WHERE delta[i] IS NOT NULL AND ABS(delta[i]) >= 0.01
"""

# A changepoint whose rate change is below this (on the scaled data) is
# treated as unused, the usual threshold for marking trend changes on a chart.
MIN_ABS_DELTA = 0.01


def trend_changepoints(models: DataFrame, min_abs_delta: float = MIN_ABS_DELTA) -> DataFrame:
    """Where each stored model's trend changes direction or speed.

    One row per model and changepoint whose rate change ``|delta|`` is at
    least ``min_abs_delta``: its 1-based position, its day (``first_ds`` plus
    the changepoint's share of the span), ``delta`` as stored, and the trend's
    slope in units of ``y`` per day just before and just after it.  A slope is
    ``y_scale * (k + sum of the deltas up to that point) / span_days``; missing
    array elements count as no change.  Models without coefficients or with a
    one-day span have no rows.  Map-only: each model row is expanded where it
    is read, with no shuffle.
    """
    usable = models.where(
        F.col("changepoints").isNotNull()
        & F.col("delta").isNotNull()
        & (F.col("span_days") > 0)
        & F.col("k").isNotNull()
        & F.col("y_scale").isNotNull()
    )
    rows = usable.select(
        "model_id", "store", "item", "training_date", "first_ds", "span_days", "y_scale", "k", "delta",
        F.posexplode("changepoints").alias("pos", "c"),
    )
    delta = F.get(F.col("delta"), F.col("pos"))

    def summed(n):
        return F.aggregate(F.slice("delta", 1, n), F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))

    def daily_rate(total):
        return F.col("y_scale") * (F.col("k") + total) / F.col("span_days")

    return rows.where(delta.isNotNull() & (F.abs(delta) >= F.lit(float(min_abs_delta)))).select(
        "model_id",
        "store",
        "item",
        "training_date",
        (F.col("pos") + 1).cast("int").alias("changepoint"),
        F.date_add("first_ds", F.round(F.col("c") * F.col("span_days")).cast("int")).alias("ds"),
        delta.alias("delta"),
        daily_rate(summed(F.col("pos"))).alias("rate_before"),
        daily_rate(summed(F.col("pos") + 1)).alias("rate_after"),
    )


def latest_models(models: DataFrame, usable_status: str = "ok") -> DataFrame:
    """For each series, the id and run date of its most recent usable model."""
    return (
        models.where(F.col("status") == usable_status)
        .groupBy("store", "item")
        .agg(F.max_by(F.struct("model_id", "training_date"), F.col("training_date")).alias("v"))
        .select("store", "item", "v.model_id", "v.training_date")
    )


def model_status_summary(models: DataFrame) -> DataFrame:
    """Models per run and fit status, with the interpolated median of observed days.

    The median comes from counts per distinct ``n_obs`` (at most one per
    calendar day), so no task gathers a group's models.
    """
    keyed = models.select(F.struct("training_date", "status").alias("run"), "n_obs")
    stats = statistics_from_counts(value_counts(keyed, "run", "n_obs"), [0.5])
    return stats.select(
        F.col("_g.training_date").alias("training_date"),
        F.col("_g.status").alias("status"),
        F.col("count").alias("models"),
        F.col("q0500").alias("median_n_obs"),
    )
