"""Fit one model per series on Spark.

The daily history is hash-partitioned by series with an explicit partition
count and each series is fitted by ``applyInPandas``.  A group is one series'
days, so its size is bounded by the calendar (at most one row per day) no
matter how many raw rows, resent files or stores the feed holds; the raw rows
were already summed, map-side first, by the daily aggregate.  The fit result is
one row per series with its coefficients in arrays: a table that can be
written, filtered and re-scored like any other.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidecast import SERIES_KEYS
from tidecast.operators.history import by_series, complete_history, partition_by_series
from tidecast.plans.model_fit import FitResult, ModelSpec, fit_series
from tidecast.session import ship_package

FIT_FIELDS = [
    T.StructField("status", T.StringType()),
    T.StructField("n_obs", T.IntegerType()),
    T.StructField("first_d", T.IntegerType()),
    T.StructField("span_days", T.IntegerType()),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("m", T.DoubleType()),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("changepoints", T.ArrayType(T.DoubleType())),
    T.StructField("delta", T.ArrayType(T.DoubleType())),
    T.StructField("beta_weekly", T.ArrayType(T.DoubleType())),
    T.StructField("beta_yearly", T.ArrayType(T.DoubleType())),
    T.StructField("beta_events", T.ArrayType(T.DoubleType())),
    T.StructField("error", T.StringType()),
    T.StructField("seconds", T.DoubleType()),
]

MODEL_OUTPUT_COLUMNS = (
    "status",
    "n_obs",
    "first_ds",
    "span_days",
    "y_scale",
    "k",
    "m",
    "sigma",
    "changepoints",
    "delta",
    "beta_weekly",
    "beta_yearly",
)
#: What else is known of a fit: the text of the error that stopped it, and the time that it took.
FIT_LOG_COLUMNS = ("error", "seconds")

LINEAR_TREND_SQL = """
WITH h AS (
  SELECT store, item, date AS ds, SUM(sales) AS y FROM daily_sales
  WHERE store IS NOT NULL AND item IS NOT NULL AND date IS NOT NULL
  GROUP BY store, item, date HAVING SUM(sales) IS NOT NULL
), x AS (
  SELECT store, item, y, CAST(ds - MIN(ds) OVER (PARTITION BY store, item) AS DOUBLE) AS x, ds FROM h
)
SELECT store, item, CAST(COUNT(*) AS BIGINT) AS n_obs, MIN(ds) AS first_ds,
       CASE WHEN COUNT(*) >= 2 THEN regr_slope(y, x) END AS slope,
       CASE WHEN COUNT(*) >= 2 THEN regr_intercept(y, x) END AS intercept
FROM x GROUP BY store, item
"""


def _fit_row(key: tuple, pdf: pd.DataFrame, spec: ModelSpec, n_keys: int, *known: dict) -> dict:
    error, started = None, time.perf_counter()
    try:
        r = fit_series(pdf["d"].to_numpy(dtype=float), pdf["y"].to_numpy(dtype=float), spec, *known)
    except Exception as failure:
        error = f"{type(failure).__name__}: {failure}"
        d = pdf["d"][pdf["y"].notna()].dropna()
        r = FitResult("not_converged", int(d.nunique()), int(d.min()) if len(d) else 0,
                      int(d.max() - d.min()) if len(d) else 0)
    row = {f"_key{i}": key[i] for i in range(n_keys)}
    row.update(
        status=r.status,
        n_obs=r.n_obs,
        first_d=r.first_d,
        span_days=r.span_days,
        y_scale=r.y_scale,
        k=r.k,
        m=r.m,
        sigma=r.sigma,
        changepoints=r.changepoints,
        delta=r.delta,
        beta_weekly=r.beta_weekly,
        beta_yearly=r.beta_yearly,
        beta_events=r.beta_events,
        error=error,
        seconds=time.perf_counter() - started,
    )
    return row


def fit_models(
    history: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    spec: ModelSpec = ModelSpec(),
    n_partitions: int | None = None,
) -> DataFrame:
    """Fit every series of ``history`` (``*keys, ds, y``) independently.

    Rows with a null key, day or ``y`` are ignored.  Output: the keys, then
    ``status, n_obs, first_ds, span_days, y_scale, k, m, sigma, changepoints,
    delta, beta_weekly, beta_yearly``.  One failing series is reported as
    ``not_converged`` instead of failing the job.
    """
    keys = list(keys)
    cond = F.col("ds").isNotNull() & F.col("y").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    rows = partition_by_series(history.where(cond).select(*keys, "ds", "y"), keys, n_partitions)
    return fit_partitioned(rows, keys, spec)


def fit_partitioned(history: DataFrame, keys: Sequence[str], spec: ModelSpec = ModelSpec(), also: Sequence[str] = ()) -> DataFrame:
    """``fit_models`` for a history already hash-partitioned by ``keys`` (no further shuffle).

    ``history`` has the columns ``*keys, ds, y``.  Rows with a null ``ds`` or
    ``y`` are skipped inside the fit rather than filtered before it, so the
    grouped map reads the partitioned history as it is and Spark can share that
    one exchange with other branches of the same job.  Groups with a null key
    are dropped.  ``also`` names further columns of
    the output: ``beta_events``, ``error``, ``seconds``.
    """
    return _fitted(history, keys, [], [((), None, spec)], also)


def fit_variants(history: DataFrame, keys: Sequence[str], cutoffs: Sequence[dt.date | None], specs: dict[float, ModelSpec]) -> DataFrame:
    """Several models of each series from one pass over its rows (see ``fit_partitioned``).

    Every series is fitted with each of ``specs`` on its days before each of
    ``cutoffs``, where None stands for its whole history.  The output has the columns
    ``cutoff`` and ``variant`` (the key of the spec) after the keys.
    """
    labels = [T.StructField("cutoff", T.DateType()), T.StructField("variant", T.DoubleType())]
    by_scale = sorted(specs.items(), key=lambda named: -named[1].changepoint_prior_scale)  # as fit_series shares most
    return _fitted(history, keys, labels, [((cutoff, name), cutoff, spec) for cutoff in cutoffs for name, spec in by_scale])


def _fitted(history: DataFrame, keys: Sequence[str], labels: list[T.StructField], fits: list[tuple], also: Sequence[str] = ()) -> DataFrame:
    """One row per series and entry of ``fits``: its values for ``labels``, the day its history ends before, its settings."""
    ship_package()
    keys = list(keys)
    key_fields = [
        T.StructField(f"_key{i}", history.schema[k].dataType) for i, k in enumerate(keys)
    ]
    label_fields = [T.StructField(f"_key{i}", f.dataType) for i, f in enumerate(labels, len(keys))]
    schema = T.StructType(key_fields + label_fields + FIT_FIELDS)
    n_keys = len(keys)
    columns = [f.name for f in schema.fields]
    ends = [None if end is None else (end - dt.date(1970, 1, 1)).days for _, end, _ in fits]

    def fit_group(key, pdf):
        rows, days, shared = [], None, []
        for (values, _, spec), end in zip(fits, ends):
            known = pdf if end is None else pdf[pdf["d"] < end]
            if len(fits) > 1 and len(known) != days:  # as many days before another cutoff are the same days
                days, shared = len(known), [{}]
            rows.append(_fit_row((*key, *values), known, spec, n_keys + len(values), *shared))
        return pd.DataFrame(rows, columns=columns)

    # Day numbers are computed on the JVM side (above any exchange, so a shared
    # exchange of the history is still reused) and reach pandas as numbers.
    rows = history.select(*keys, F.unix_date("ds").alias("d"), F.col("y").cast("double").alias("y"))
    fitted = rows.groupBy(*keys).applyInPandas(fit_group, schema)
    key_ok = None
    for i in range(n_keys):
        c = F.col(f"_key{i}").isNotNull()
        key_ok = c if key_ok is None else key_ok & c
    return fitted.where(key_ok).select(
        *[F.col(f"_key{i}").alias(k) for i, k in enumerate([*keys, *[f.name for f in labels]])],
        "status",
        "n_obs",
        F.date_from_unix_date("first_d").alias("first_ds"),
        "span_days",
        "y_scale",
        "k",
        "m",
        "sigma",
        "changepoints",
        "delta",
        "beta_weekly",
        "beta_yearly",
        *also,
    )


def fit_sales_models(sales: DataFrame, spec: ModelSpec = ModelSpec(), n_partitions: int | None = None) -> DataFrame:
    """Fit one model per (store, item) of a sales feed."""
    feed = partition_by_series(sales.select(*SERIES_KEYS, "date", "sales"), SERIES_KEYS, n_partitions)
    return fit_partitioned(complete_history(feed), SERIES_KEYS, spec)


def write_models(models: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Store a model table as Parquet and return it as read back, ready to re-score."""
    models.write.mode(mode).parquet(path)
    return models.sparkSession.read.parquet(path)


def fit_linear_trend(sales: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Least-squares line of daily ``y`` against days since the series' first day.

    The closed-form special case of the model fit (no changepoints, no
    seasonality, flat priors).  ``regr_slope`` is shift-invariant and
    numerically stable, so the slope is computed on days since epoch in one
    aggregate pass; the intercept is then moved to the first day.  Both are
    null for a series with fewer than two days.
    """
    h = complete_history(by_series(sales, keys), keys).withColumn("x", F.unix_date("ds").cast("double"))
    y = F.col("y").cast("double")
    agg = h.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min("ds").alias("first_ds"),
        F.regr_slope(y, F.col("x")).alias("slope"),
        F.avg(y).alias("_ybar"),
        F.avg("x").alias("_xbar"),
        F.min("x").alias("_x0"),
    )
    ok = F.col("n_obs") >= 2
    return agg.select(
        *keys,
        "n_obs",
        "first_ds",
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("_ybar") - F.col("slope") * (F.col("_xbar") - F.col("_x0"))).alias("intercept"),
    )
