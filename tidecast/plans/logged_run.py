"""A forecast of every series that keeps a log: what was fitted, what failed and why, how many rows were stored.

The run keeps three tables under one folder: ``models``, ``forecasts`` and ``log``,
each with one change per run date.  A run that stopped is started again: what it
published is kept, the rest is done anew, and no series is logged twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast import SERIES_KEYS
from tidecast.operators.history import observed_history, partition_by_series
from tidecast.plans.fitting import FIT_LOG_COLUMNS, MODEL_OUTPUT_COLUMNS, fit_partitioned
from tidecast.plans.forecasting import FORECAST_OUTPUT, forecast_from_models, stamp_training_date
from tidecast.plans.model_fit import ModelSpec
from tidecast.plans.prediction import DEFAULT_HORIZON
from tidecast.sources import changes

LOG_DDL = "training_date DATE, store INT, item INT, status STRING, history_days BIGINT, forecast_rows BIGINT, error STRING, seconds DOUBLE"


def _stored(table: str, run: str, made: DataFrame) -> DataFrame:
    """The change ``run`` of ``table`` as stored; ``made`` is only computed if there is none yet."""
    spark = made.sparkSession
    changes.append(made, table, run)
    change = next(c for c in changes.published(spark, table) if c.name == run)
    return spark.read.schema(made.schema).parquet(change.folder)


def forecast_run_log(sales: DataFrame, path: str, run_date="2018-01-01", horizon: int = DEFAULT_HORIZON, spec: ModelSpec = ModelSpec()) -> DataFrame:
    """Forecast every series of the feed, store the result under ``path`` and return the run's log.

    The log has one row per store and item of the feed: ``status`` is that of the fit,
    or ``failed`` if it raised an error, whose text is in ``error``.  A failed series keeps
    its forecast rows, without numbers, and changes no other.  ``forecast_rows`` add up
    to the rows of the stored forecast; a series that has no dated row has none.
    """
    run, path = f"run-{str(run_date)[:10]}", path.rstrip("/")
    feed = partition_by_series(sales.select(*SERIES_KEYS, "date", "sales"))
    part = observed_history(feed).select(*SERIES_KEYS, "ds", F.col("y").cast("double").alias("y"))
    models = _stored(f"{path}/models", run, fit_partitioned(part, SERIES_KEYS, spec, FIT_LOG_COLUMNS))
    frame = forecast_from_models(part, models.select(*SERIES_KEYS, *MODEL_OUTPUT_COLUMNS), SERIES_KEYS, horizon)
    stored = _stored(f"{path}/forecasts", run, stamp_training_date(frame, run_date).select(*FORECAST_OUTPUT))

    every = sales.where("store IS NOT NULL AND item IS NOT NULL").select(*SERIES_KEYS).distinct()
    rows = stored.groupBy(*SERIES_KEYS).agg(F.count("y").alias("history_days"), F.count(F.lit(1)).alias("forecast_rows"))
    log = every.join(rows, list(SERIES_KEYS), "left").join(models.select(*SERIES_KEYS, "status", *FIT_LOG_COLUMNS), list(SERIES_KEYS), "left")
    few = F.coalesce("history_days", F.lit(0)) < 2
    log = stamp_training_date(log, run_date).select(
        "training_date",
        *SERIES_KEYS,
        F.when(few, "insufficient_data").when(F.col("error").isNotNull(), "failed").otherwise(F.col("status")).alias("status"),
        F.coalesce("history_days", F.lit(0)).alias("history_days"),
        F.coalesce("forecast_rows", F.lit(0)).alias("forecast_rows"),
        F.when(~few, F.col("error")).alias("error"),
        F.when(~few, F.col("seconds")).alias("seconds"),
    )
    return _stored(f"{path}/log", run, log)


def run_logs(spark, path: str) -> DataFrame:
    """The logs of all runs stored under ``path``."""
    return changes.read_changes(spark, changes.published(spark, f"{path.rstrip('/')}/log"), LOG_DDL)
