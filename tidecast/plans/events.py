"""Forecasts with the effects of named events, such as holidays or a lockdown.

Each event has one effect per series, fitted together with the trend and the seasons,
so that past events don't bend these, and expected ones count in the forecast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast import SERIES_KEYS
from tidecast.operators.history import complete_history, partition_by_series
from tidecast.plans.fitting import fit_partitioned
from tidecast.plans.model_fit import ModelSpec
from tidecast.plans.prediction import DEFAULT_HORIZON, INTERVAL_COLUMNS, score, with_model_constants


def days_between(first: str, last: str) -> list[dt.date]:
    """All days from ``first`` to ``last``, both included."""
    start, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [start + dt.timedelta(days=n) for n in range((end - start).days + 1)]


def forecast_with_events(sales: DataFrame, events: Mapping[str, Iterable[dt.date]], horizon: int = DEFAULT_HORIZON, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """The ``horizon`` days after each series' last one, with the day's ``event`` and its effect as a share of the trend.

    ``events`` gives the past and expected days of each event.  An event that the series
    never met has no effect on it.  On a day of several events their effects add up, and
    ``event`` names all of them.  Series with fewer than two days of sales have no
    rows; a failed fit gives rows without numbers.  The feed is shuffled once.
    """
    days = [sorted(set(of)) for of in events.values()]
    spec = replace(spec, event_days=tuple(tuple((day - dt.date(1970, 1, 1)).days for day in of) for of in days))
    feed = partition_by_series(sales.select(*SERIES_KEYS, "date", "sales"))
    models = fit_partitioned(complete_history(feed), SERIES_KEYS, spec, ["beta_events"]).where("status <> 'insufficient_data'")

    on: dict[dt.date, list[int]] = {}
    for number, of in enumerate(days):
        for day in of:
            on.setdefault(day, []).append(number)
    names = list(events)
    rows = [(day, ", ".join(names[n] for n in numbers), numbers) for day, numbers in on.items()]
    calendar = sales.sparkSession.createDataFrame(rows, "ds date, event string, _events array<int>")

    last = F.date_add("first_ds", F.col("span_days"))
    ahead = with_model_constants(models).withColumn("ds", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon))))
    total = F.aggregate("_events", F.lit(0.0), lambda effect, number: effect + F.get("beta_events", number))
    frame = ahead.join(F.broadcast(calendar), "ds", "left").withColumn("event_effect", F.when(F.col("_events").isNull(), 0.0).otherwise(total))
    return score(frame, INTERVAL_COLUMNS, "event_effect").select(*SERIES_KEYS, "ds", "event", "event_effect", *INTERVAL_COLUMNS)
