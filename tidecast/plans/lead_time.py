"""Stock needed for a lead time: total demand that a stored model won't exceed with a given probability.

Daily bounds don't add up to bounds of a total, because a change of the trend moves
all later days together.  The total's distribution is therefore computed from its
characteristic function: independent daily noise plus changes of the trend's slope at
random times, each of which counts for every day after it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast import SERIES_KEYS
from tidecast.plans.prediction import MODEL_PREDICTIONS_SQL, score, with_model_constants
from tidecast.session import ship_package

LEAD_DAYS = 28
LEVELS = (0.90, 0.95, 0.98)
#: Details of the distribution finer than this share of its deviation are smoothed.
_FINEST = 0.003

EXPECTED_TOTALS_SQL = f"""
WITH p AS ({MODEL_PREDICTIONS_SQL}), latest AS (
  SELECT *, CAST(first_ds + span_days + 1 AS DATE) AS first_day FROM series_models WHERE status = 'ok'
  QUALIFY row_number() OVER (PARTITION BY store, item ORDER BY training_date DESC, model_id DESC) = 1
)
SELECT store, item, l.model_id, first_day, CASE WHEN COUNT(yhat) = 28 THEN SUM(yhat) END AS expected
FROM latest l JOIN p ON p.model_id = l.model_id AND ds >= first_day AND ds < first_day + 28
GROUP BY store, item, l.model_id, first_day
"""


def total_above_mean(seasonal: np.ndarray, span_days: int, sigma: float, changes: float, size: float, levels: Sequence[float]) -> np.ndarray:
    """How far the total may lie above its mean at each of ``levels`` (from 0.5 to 1), in units of ``y_scale``.

    ``seasonal`` holds each day's factor on the trend.  The slope changes ``changes``
    times in ``span_days`` days on average, by Laplace-distributed steps of scale ``size``.
    """
    days = len(seasonal)
    # Effect of a unit step at the end of day 0, 1, ... on the total; it is linear in between.
    effect = np.array([(np.arange(1, days - day + 1) * seasonal[day:]).sum() for day in range(days + 1)]) * size / span_days
    rate = changes / span_days if np.any(effect) else 0.0
    noise = sigma * math.sqrt(days)
    left, right = effect[:-1], effect[1:]
    spread = math.sqrt(noise**2 + rate * 2 * ((left**2 + left * right + right**2) / 3).sum())
    if not spread:
        return np.zeros(len(levels))
    unchanged = math.exp(-rate * days)
    finest = math.hypot(noise, _FINEST * spread)
    step = 0.1 / spread
    w = np.arange(1, int(5 / (finest * step)) + 2) * step
    # Mean over a day of 1 / (1 + (w * effect)^2), the characteristic function of one step.
    a, b = np.outer(w, left), np.outer(w, right)
    apart = np.abs(a - b) > 1e-6
    steps = np.where(apart, (np.arctan(a) - np.arctan(b)) / np.where(apart, a - b, 1), 1 / (1 + a * b))
    changed = (np.exp(rate * (steps.sum(1) - days)) - unchanged) * np.exp(-((w * finest) ** 2) / 2)

    def probability(x: float) -> float:
        quiet = math.erf(x / (noise * math.sqrt(2))) / 2 if noise else 0.5
        return 0.5 + unchanged * quiet + step / math.pi * ((1 - unchanged) * x / 2 + (np.sin(w * x) / w) @ changed)

    found = []
    for level in levels:
        low, high = 0.0, 20 * spread
        for _ in range(30):
            middle = (low + high) / 2
            low, high = (middle, high) if probability(middle) < level else (low, middle)
        found.append(high)
    return np.array(found)


def lead_time_demand(models: DataFrame, days: int = LEAD_DAYS, levels: Sequence[float] = LEVELS) -> DataFrame:
    """Total demand of each series over the ``days`` after its model's history.

    One row per series with a model of status ``ok``; its latest run counts, and of
    that the greatest ``model_id``.  ``expected`` is the mean total, ``level_90`` and
    so on are totals that demand stays at or below with that probability.  A value that
    needs a missing coefficient is null, as is everything but the day for a model of a
    single day.  The models are shuffled once, by series.
    """
    ship_package()
    latest = models.where("status = 'ok'").groupBy(*SERIES_KEYS).agg(
        F.max_by(F.struct(*[c for c in models.columns if c not in SERIES_KEYS]), F.struct("training_date", "model_id")).alias("model")
    )
    model = with_model_constants(latest.select(*SERIES_KEYS, "model.*"))
    first = F.date_add("first_ds", F.col("span_days") + 1)
    constants = F.struct("y_scale", "sigma", "span_days", F.col("_n_cp").alias("changes"), F.col("_lambda").alias("size"))
    ahead = model.withColumns({"first_day": first, "constants": constants}).withColumn("ds", F.explode(F.sequence("first_day", F.date_add("first_day", days - 1))))
    by_day = score(ahead, ("yhat", "multiplicative_terms")).groupBy(*SERIES_KEYS, "model_id", "first_day").agg(
        F.when(F.count("yhat") == days, F.sum("yhat")).alias("expected"),
        F.first("constants").alias("of"),
        F.array_sort(F.collect_list(F.struct("ds", (F.col("multiplicative_terms") + 1).alias("factor")))).getField("factor").alias("seasonal"),
    )

    @F.pandas_udf("array<double>")
    def above_mean(seasonal: pd.Series, span_days: pd.Series, sigma: pd.Series, changes: pd.Series, size: pd.Series) -> pd.Series:
        rows = zip(seasonal, span_days, sigma, changes, size, strict=True)
        return pd.Series([total_above_mean(*row, levels) if np.isfinite([*row[0], *row[1:]]).all() else None for row in rows], dtype=object)

    usable = F.col("expected").isNotNull()
    constants = [F.coalesce(F.col(f"of.{name}").cast("double"), F.lit(float("nan"))) for name in ("span_days", "sigma", "changes", "size")]
    whole = F.transform("seasonal", lambda factor: F.when(usable, factor).otherwise(float("nan")))
    totals = by_day.withColumn("above", above_mean(whole, *constants))
    columns = [(F.col("expected") + F.col("of.y_scale") * F.col("above")[i]).alias(f"level_{level * 100:.0f}") for i, level in enumerate(levels)]
    return totals.select(*SERIES_KEYS, "model_id", "first_day", "expected", *columns)
