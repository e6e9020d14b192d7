"""One forecasting model learned from all series together.

The model knows a series only by its earlier sales and the calendar, so short and new
series profit from the others, and a stored model forecasts series it has never seen.
Sales are compared as shares of the series' recent level.  The model is linear: how far
to trust the last weeks' weekday pattern, last year's course and the course of the year
that all series have in common.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast import SERIES_KEYS
from tidecast.operators.history import before_cutoff, by_series, complete_history
from tidecast.plans.model_fit import fourier_features
from tidecast.plans.prediction import DEFAULT_HORIZON
from tidecast.session import ship_package

#: Periods before the cutoff that the model learns to forecast from the days before each: two years of them.
PAST_PERIODS = 8
YEAR = 364  # whole weeks, so that weekdays match


def day_features(days: np.ndarray, y: np.ndarray, ahead: np.ndarray) -> tuple[float, np.ndarray]:
    """The level of a series with sales ``y`` on ``days``, and a row of features for each later day in ``ahead``."""
    last = days[-1]
    recent = days > last - 28
    level = y[recent].mean()
    if level <= 0:
        return float(level), np.zeros((len(ahead), 1))
    weekday = np.empty((2, 7))
    for row, reach in enumerate((56, YEAR)):
        known = days > last - reach
        total, count = (np.bincount(days[known] % 7, weights, 7) for weights in (y[known], None))
        usual = max(y[known].mean(), 1e-9)
        weekday[row] = (total / usual + 2) / (count + 2)  # few days say little of a weekday
    pattern = weekday[:, ahead % 7]

    # Last year's course from the days that match the recent ones to those that match the day ahead.
    sums, counts = np.zeros(YEAR + 28 + int(ahead[-1] - last)), np.zeros(YEAR + 28 + int(ahead[-1] - last))
    start = last - YEAR - 27
    old = days >= start
    sums[days[old] - start], counts[days[old] - start] = y[old], 1
    sums, counts = np.cumsum([0, *sums]), np.cumsum([0, *counts])
    place = ahead - YEAR - start
    low, high = np.maximum(place - 10, 0), np.minimum(place + 11, last + 1 - start)
    then, seen = sums[high] - sums[low], counts[high] - counts[low]
    known = (seen >= 7) & (counts[28] >= 7) & (sums[28] > 0)
    course = np.where(known, np.clip(then / np.maximum(seen, 1) / max(sums[28] / max(counts[28], 1), 1e-9), 0, 4) - 1, 0)

    season = fourier_features(ahead, 365.25, 3) - fourier_features(days[recent], 365.25, 3).mean(0)
    columns = [pattern[0], pattern[1], pattern[1] * course, known * pattern[1], season * pattern[1][:, None], season * (~known * pattern[1])[:, None]]
    return float(level), np.column_stack(columns)


def _history(sales: DataFrame, cutoff: str) -> DataFrame:
    """``day`` (since 1970) and ``y`` of every series before ``cutoff``."""
    history = complete_history(by_series(before_cutoff(sales, cutoff, "date")))
    return history.select(*SERIES_KEYS, F.unix_date("ds").alias("day"), "y")


def _in_order(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.sort_values("day")
    return rows["day"].to_numpy(np.int64), rows["y"].to_numpy(float)


def _moments(history: DataFrame, first_days: list[int], horizon: int) -> np.ndarray:
    """The weighted sums of products of 1, all features and the share, over every example of every series.

    An example is a day with sales among the ``horizon`` days from one of ``first_days``
    on, seen from the days before.  Least squares need no more of the examples than these
    sums, so each series gives one row of them, however many examples it has.
    """
    ship_package()

    def of_series(rows: pd.DataFrame) -> pd.DataFrame:
        days, y = _in_order(rows)
        total = 0
        for first in first_days:
            known, end = np.searchsorted(days, (first, first + horizon))
            if not known or known == end:
                continue
            level, features = day_features(days[:known], y[:known], np.arange(first, first + horizon))
            if level > 0:
                sold = days[known:end] - first
                columns = np.column_stack([np.ones(len(sold)), features[sold], y[known:end] / level])
                total = total + level * columns.T @ columns
        return pd.DataFrame({"sums": [total.ravel()] if np.ndim(total) else []}, dtype=object)

    sums = history.groupBy(*SERIES_KEYS).applyInPandas(of_series, "sums array<double>")
    found = sums.select(F.posexplode("sums").alias("place", "part")).groupBy("place").agg(F.sum("part")).orderBy("place").collect()
    if not found:
        raise ValueError("no series has sales to learn from")
    width = int(len(found) ** 0.5)
    return np.array([total for _, total in found]).reshape(width, width)


def _same_moments(sums: np.ndarray) -> tuple[np.ndarray, float]:
    """A few points with the mean and covariance that ``sums`` has, and the weight of each.

    Columns that never vary are zero: they tell nothing of the share.
    """
    weight, mean = sums[0, 0], sums[0, 1:] / sums[0, 0]
    square = np.diag(sums)[1:] / weight
    spread = np.sqrt(np.maximum(square - mean**2, 0))
    varies = spread**2 > 1e-12 * square
    scale = np.where(varies, spread, 1)
    alike = (sums[1:, 1:] / weight - np.outer(mean, mean)) / np.outer(scale, scale)
    values, vectors = np.linalg.eigh(alike[np.ix_(varies, varies)])
    steps = np.zeros((len(values), len(mean)))
    steps[:, varies] = (vectors * np.sqrt(np.maximum(values, 0) * len(values))).T * spread[varies]
    centre = np.where(varies, mean, 0)
    centre[-1] = mean[-1]
    points = np.vstack([centre + steps, centre - steps]) if len(steps) else centre[None]
    return points, float(weight / len(points))


def train(sales: DataFrame, path: str, cutoff: str, horizon: int = DEFAULT_HORIZON) -> LinearRegressionModel:
    """Learn the model from all series' sales before ``cutoff`` and store it as ``path``.

    Series count by their level, since large ones vary less around it.
    """
    end = (dt.date.fromisoformat(cutoff) - dt.date(1970, 1, 1)).days
    starts = [end - horizon * n for n in range(1, PAST_PERIODS + 1)]
    points, weight = _same_moments(_moments(_history(sales, cutoff), starts, horizon))
    rows = [(weight, float(point[-1]), Vectors.dense(point[:-1])) for point in points]
    examples = sales.sparkSession.createDataFrame(rows, ["level", "share", "features"])
    model = LinearRegression(labelCol="share", weightCol="level", regParam=1e-4, solver="normal").fit(examples)
    model.save(path)
    return model


def forecast(sales: DataFrame, path: str, cutoff: str, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Forecast the ``horizon`` days from ``cutoff`` on with the model stored as ``path``, for every series with sales before.

    A series whose recent sales are zero, or less for returns, stays at that level.
    """
    ship_package()
    model = LinearRegressionModel.load(path)
    weights, intercept = model.coefficients.toArray(), float(model.intercept)
    first = (dt.date.fromisoformat(cutoff) - dt.date(1970, 1, 1)).days
    ahead = np.arange(first, first + horizon)

    def of_series(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        level, features = day_features(*_in_order(rows), ahead)
        yhat = level * np.maximum(features @ weights + intercept, 0) if level > 0 else level
        return pd.DataFrame({"store": key[0], "item": key[1], "day": ahead, "yhat": yhat})

    days = _history(sales, cutoff).groupBy(*SERIES_KEYS).applyInPandas(of_series, "store int, item int, day int, yhat double")
    return days.select(*SERIES_KEYS, F.date_from_unix_date("day").alias("ds"), "yhat")


def forecast_with_global_model(sales: DataFrame, path: str, cutoff: str, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Learn one model from all series before ``cutoff``, store it as ``path``, and forecast every series with it."""
    train(sales, path, cutoff, horizon)
    return forecast(sales, path, cutoff, horizon)
