"""Forecasts by a function of the user's own, and the one used when none is given."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast import SERIES_KEYS
from tidecast.operators.history import by_series, complete_history
from tidecast.operators.per_series import apply_per_series
from tidecast.plans.prediction import DEFAULT_HORIZON

FORECAST_COLUMNS = "store INT, item INT, ds DATE, yhat DOUBLE"


def weekday_levels(horizon: int = DEFAULT_HORIZON, weight: float = 0.3) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Exponential smoothing of each weekday's sales, as a function from one series' history to its forecast.

    A weekday's level starts at the first ``y`` seen on it; each later one moves the
    level by ``weight`` of the difference.  Missing days change nothing.  A weekday
    that the series never had is forecast with the mean of the levels it has.
    """

    def forecast(history: pd.DataFrame) -> pd.DataFrame:
        ds, y = history["ds"].to_numpy("datetime64[D]"), history["y"].to_numpy(float)
        weekday, levels = ds.astype(np.int64) % 7, np.full(7, np.nan)
        for day in np.unique(weekday):
            values = y[weekday == day]
            # Each value's share of the level after all later ones have moved it.
            shares = weight * (1 - weight) ** np.arange(len(values) - 1, -1, -1.0)
            shares[0] /= weight
            levels[day] = shares @ values
        levels[np.isnan(levels)] = np.nanmean(levels)
        ahead = ds[-1] + np.arange(1, horizon + 1)
        keys = {key: history[key].iloc[0] for key in SERIES_KEYS}
        return pd.DataFrame({**keys, "ds": ahead.astype(object), "yhat": levels[ahead.astype(np.int64) % 7]})

    return forecast


def forecast_with_custom_model(
    sales: DataFrame,
    model: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
    schema: str = FORECAST_COLUMNS,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Forecast every series of a sales feed with ``model``, a pandas function that knows nothing of Spark.

    It gets one series at a time, whole and in date order: a table with the keys,
    ``ds`` (dates) and ``y`` (units), one row for each day that has sales.  What it
    returns must have the columns of ``schema``; they are matched by name.  Without
    a function, ``weekday_levels`` is used.  The feed is shuffled once, by series, and an
    error in the function stops the job with that error.
    """
    history = complete_history(by_series(sales, keys), keys).select(*keys, "ds", F.col("y"))
    return apply_per_series(history, model or weekday_levels(), schema, keys)
