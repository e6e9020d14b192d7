"""Predictions from model tables, as column expressions over a calendar.

A model table has one row per series (and run).  Each model is expanded to its
days with ``explode(sequence(...))`` and every term is computed by generated
code; no Python runs here.  The models are hash-spread over an explicit number
of partitions before the expansion, because a model table is small on disk but
each row becomes hundreds of output rows; an explicit count also stops adaptive
execution from folding the expansion back into a few tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidecast import SERIES_KEYS
from tidecast.functions import model_terms as MT
from tidecast.operators.history import by_series, observed_history

DEFAULT_HORIZON = 90

# Start of the weekly and yearly seasonal profiles: a Sunday.
PROFILE_START = "2017-01-01"

PREDICTION_COLUMNS = ("yhat",)
INTERVAL_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")
COMPONENT_COLUMNS = (
    "yhat",
    "yhat_lower",
    "yhat_upper",
    "trend",
    "trend_lower",
    "trend_upper",
    "weekly",
    "yearly",
    "multiplicative_terms",
    "additive_terms",
)

_MODEL_DAYS_SQL = """
WITH m AS (SELECT * FROM series_models WHERE status <> 'insufficient_data'),
d AS (SELECT m.*, UNNEST(range(0, span_days + 91)) AS i FROM m),
e AS (
  SELECT model_id, CAST(first_ds + CAST(i AS INTEGER) AS DATE) AS ds,
         CAST(i AS DOUBLE) / span_days AS t,
         CAST((first_ds + CAST(i AS INTEGER)) - DATE '1970-01-01' AS DOUBLE) AS dd
  FROM d
),
c AS (
  SELECT model_id, ds, y_scale, sigma, t,
         y_scale * (m + k * t + CASE WHEN changepoints IS NULL OR delta IS NULL THEN NULL
             ELSE COALESCE(list_sum(list_transform(range(1, len(changepoints) + 1),
             lambda j: delta[j] * greatest(t - changepoints[j], 0))), 0) END) AS trend,
         CASE WHEN beta_weekly IS NOT NULL THEN
           list_sum(list_transform(range(1, 4), lambda n: beta_weekly[2 * n - 1] * sin(2 * pi() * n * dd / 7)
             + beta_weekly[2 * n] * cos(2 * pi() * n * dd / 7))) END AS weekly,
         CASE WHEN beta_yearly IS NOT NULL THEN
           list_sum(list_transform(range(1, 11), lambda n: beta_yearly[2 * n - 1] * sin(2 * pi() * n * dd / 365.25)
             + beta_yearly[2 * n] * cos(2 * pi() * n * dd / 365.25))) END AS yearly,
         len(changepoints) * 2 * POWER(CASE WHEN len(delta) > 0 THEN list_sum(list_transform(delta, lambda x: abs(x)))
             / len(delta) ELSE 0 END, 2) * POWER(greatest(t - 1, 0), 3) / 3 AS v
  FROM e JOIN series_models USING (model_id)
)
"""

MODEL_PREDICTIONS_SQL = _MODEL_DAYS_SQL + """
SELECT model_id, ds, trend * (1 + weekly + yearly) AS yhat FROM c
"""

MODEL_PREDICTION_INTERVALS_SQL = _MODEL_DAYS_SQL + """
SELECT model_id, ds, trend * (1 + weekly + yearly) AS yhat,
       trend * (1 + weekly + yearly) - 1.959964 * y_scale * sqrt(sigma * sigma + POWER(1 + weekly + yearly, 2) * v)
         AS yhat_lower,
       trend * (1 + weekly + yearly) + 1.959964 * y_scale * sqrt(sigma * sigma + POWER(1 + weekly + yearly, 2) * v)
         AS yhat_upper
FROM c
"""

MODEL_PREDICTION_COMPONENTS_SQL = _MODEL_DAYS_SQL + """
SELECT model_id, ds, trend * (1 + weekly + yearly) AS yhat,
       trend * (1 + weekly + yearly) - 1.959964 * y_scale * sqrt(sigma * sigma + POWER(1 + weekly + yearly, 2) * v)
         AS yhat_lower,
       trend * (1 + weekly + yearly) + 1.959964 * y_scale * sqrt(sigma * sigma + POWER(1 + weekly + yearly, 2) * v)
         AS yhat_upper,
       trend, trend - 1.959964 * y_scale * sqrt(v) AS trend_lower, trend + 1.959964 * y_scale * sqrt(v) AS trend_upper,
       weekly, yearly, weekly + yearly AS multiplicative_terms, 0.0 AS additive_terms
FROM c
"""

SEASONAL_PROFILES_SQL = """
WITH m AS (SELECT * FROM series_models WHERE status <> 'insufficient_data'),
p AS (
  SELECT model_id, 'weekly' AS component, CAST(i AS INTEGER) AS position, beta_weekly AS b, 7.0 AS period, 3 AS ord
  FROM m, UNNEST(range(0, 7)) AS r(i)
  UNION ALL
  SELECT model_id, 'yearly', CAST(i AS INTEGER), beta_yearly, 365.25, 10 FROM m, UNNEST(range(0, 365)) AS r(i)
)
SELECT model_id, component, position, CAST(DATE '2017-01-01' + position AS DATE) AS ds,
       CASE WHEN b IS NOT NULL THEN list_sum(list_transform(range(1, ord + 1), lambda n:
           b[2 * n - 1] * sin(2 * pi() * n * ((DATE '2017-01-01' + position) - DATE '1970-01-01') / period)
         + b[2 * n] * cos(2 * pi() * n * ((DATE '2017-01-01' + position) - DATE '1970-01-01') / period))) END
         AS effect
FROM p
"""

CALENDAR_90_DAYS_SQL = """
WITH h AS (
  SELECT DISTINCT store, item, date AS ds FROM daily_sales
  WHERE store IS NOT NULL AND item IS NOT NULL AND date IS NOT NULL
), l AS (SELECT store, item, MAX(ds) AS last FROM h GROUP BY store, item)
SELECT store, item, ds FROM h
UNION ALL
SELECT store, item, CAST(last + CAST(i AS INTEGER) AS DATE) FROM l, UNNEST(range(1, 91)) AS r(i)
"""


def _spread(df: DataFrame, key: Sequence[str], n_partitions: int | None) -> DataFrame:
    if n_partitions is None:
        n_partitions = max(
            df.sparkSession.sparkContext.defaultParallelism,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
    return df.repartition(n_partitions, *key)


def _with_whole_arrays(models: DataFrame, columns: Sequence[str]) -> DataFrame:
    return models.withColumns({c: MT.whole_array(F.col(c)) for c in columns})


def with_model_constants(models: DataFrame) -> DataFrame:
    """Add the per-model constants of the interval: changepoint count and mean |delta|.

    An array of coefficients with a missing one becomes null.
    """
    return _with_whole_arrays(models, ("changepoints", "delta", "beta_weekly", "beta_yearly")).select(
        "*",
        MT.changepoint_count(F.col("changepoints")).alias("_n_cp"),
        MT.mean_abs_delta(F.col("delta")).alias("_lambda"),
    )


def score(frame: DataFrame, columns: Sequence[str] = COMPONENT_COLUMNS, further_effect: str | None = None) -> DataFrame:
    """Evaluate the model terms for rows carrying model columns, the constants and ``ds``.

    Model columns are dropped from the output; other columns pass through.
    Null coefficients (a series without a usable model) give null predictions.
    ``further_effect`` names a column that counts beside the seasonal effects.
    """
    ds = F.col("ds")
    # Three projections: the scaled time, then the terms, then the outputs.  Each
    # term is computed once and referenced by name, which keeps the plan small.
    timed = frame.select("*", MT.scaled_time(ds, F.col("first_ds"), F.col("span_days")).alias("_t"))
    t = F.col("_t")
    staged = timed.select(
        "*",
        (F.col("y_scale") * MT.trend_shape("_t", "m", "k", "changepoints", "delta")).alias("_trend"),
        MT.weekly_effect("ds", "beta_weekly").alias("_weekly"),
        MT.yearly_effect("ds", "beta_yearly").alias("_yearly"),
        MT.future_trend_variance(t, F.col("_n_cp"), F.col("_lambda")).alias("_v"),
    )
    trend = F.col("_trend")
    s = F.col("_weekly") + F.col("_yearly")
    if further_effect:
        s = s + F.col(further_effect)
    yhat = trend * (F.lit(1.0) + s)
    z_scale = F.lit(MT.Z_95) * F.col("y_scale")
    half = z_scale * F.sqrt(F.col("sigma") * F.col("sigma") + (F.lit(1.0) + s) * (F.lit(1.0) + s) * F.col("_v"))
    trend_half = z_scale * F.sqrt(F.col("_v"))
    exprs: dict[str, Column] = {
        "yhat": yhat,
        "yhat_lower": yhat - half,
        "yhat_upper": yhat + half,
        "trend": trend,
        "trend_lower": trend - trend_half,
        "trend_upper": trend + trend_half,
        "weekly": F.col("_weekly"),
        "yearly": F.col("_yearly"),
        "multiplicative_terms": s,
        "additive_terms": F.lit(0.0),
    }
    model_cols = {"status", "n_obs", "first_ds", "span_days", "y_scale", "k", "m", "sigma",
                  "changepoints", "delta", "beta_weekly", "beta_yearly"}
    keep = [c for c in frame.columns if not c.startswith("_") and c not in model_cols and c not in exprs]
    return staged.select(*keep, *[exprs[c].alias(c) for c in columns])


def model_days(
    models: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    n_partitions: int | None = None,
    key: Sequence[str] = ("model_id",),
) -> DataFrame:
    """Every day of each usable model's fitted span plus ``horizon`` days after it."""
    usable = with_model_constants(models.where(F.col("status") != F.lit("insufficient_data")))
    spread = _spread(usable, list(key), n_partitions)
    last = F.date_add(F.col("first_ds"), F.col("span_days") + F.lit(horizon))
    return spread.withColumn("ds", F.explode(F.sequence(F.col("first_ds"), last)))


def predict_models(
    models: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    columns: Sequence[str] = PREDICTION_COLUMNS,
    n_partitions: int | None = None,
    key: Sequence[str] = ("model_id",),
) -> DataFrame:
    """Predictions of a model table: ``*key, ds`` and the requested columns.

    Stored models are keyed by ``model_id``; a freshly fitted table by its
    series keys (``key=("store", "item")``).
    """
    scored = score(model_days(models, horizon, n_partitions, key), columns)
    return scored.select(*key, "ds", *columns)


def predict_from_models(models: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Point predictions for every day of each stored model's span and horizon."""
    return predict_models(models, horizon, PREDICTION_COLUMNS)


def predict_intervals(models: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Point predictions with 95% bounds from stored models."""
    return predict_models(models, horizon, INTERVAL_COLUMNS)


def predict_components(models: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Predictions split into trend with bounds, weekly and yearly parts and their sums."""
    return predict_models(models, horizon, COMPONENT_COLUMNS)


def seasonal_profiles(models: DataFrame, key: Sequence[str] = ("model_id",), n_partitions: int | None = None) -> DataFrame:
    """Weekly (7 positions) and yearly (365 positions) relative effects of each model.

    Position 0 is Sunday 2017-01-01; the effect is not multiplied by the trend.
    """
    usable = models.where(F.col("status") != F.lit("insufficient_data")).select(*key, "beta_weekly", "beta_yearly")
    spread = _spread(_with_whole_arrays(usable, ("beta_weekly", "beta_yearly")), list(key), n_partitions)
    weekly = spread.select(
        *key,
        F.lit("weekly").alias("component"),
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("position"),
        "beta_weekly",
    ).withColumn("ds", F.date_add(F.lit(PROFILE_START).cast("date"), F.col("position")))
    weekly = weekly.select(*key, "component", "position", "ds", MT.weekly_effect("ds", "beta_weekly").alias("effect"))
    yearly = spread.select(
        *key,
        F.lit("yearly").alias("component"),
        F.explode(F.sequence(F.lit(0), F.lit(364))).alias("position"),
        "beta_yearly",
    ).withColumn("ds", F.date_add(F.lit(PROFILE_START).cast("date"), F.col("position")))
    yearly = yearly.select(*key, "component", "position", "ds", MT.yearly_effect("ds", "beta_yearly").alias("effect"))
    return weekly.unionByName(yearly)


def future_days(last_days: DataFrame, horizon: int, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The ``horizon`` days after each series' ``last`` day (none when horizon is 0)."""
    if horizon <= 0:
        return last_days.select(*keys, F.col("last").alias("ds")).where(F.lit(False))
    return last_days.select(
        *keys,
        F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("ds"),
    )


def future_calendar(history: DataFrame, horizon: int = DEFAULT_HORIZON, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Each series' observed days plus the ``horizon`` days after its own last day.

    ``history`` has one row per (keys, ds) with non-null keys and days.  It is read
    once: the row of a series' last day turns into that day and those after it.
    """
    last = F.max("ds").over(Window.partitionBy(*keys))
    days = history.select(*keys, "ds").withColumn("_last", last)
    ahead = F.when(F.col("ds") == F.col("_last"), F.sequence("ds", F.date_add("ds", max(horizon, 0)))).otherwise(F.array("ds"))
    return days.select(*keys, F.explode(ahead).alias("ds"))


def sales_calendar(sales: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """The prediction calendar of the sales feed; days whose ``y`` is null are kept."""
    return future_calendar(observed_history(by_series(sales)), horizon)
