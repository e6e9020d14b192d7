"""The forecasting model's terms as Spark column expressions.

A model row holds ``first_ds, span_days, y_scale, k, m, sigma, changepoints,
delta, beta_weekly, beta_yearly``.  With ``t = (ds - first_ds) / span_days`` and
``d`` the days since 1970-01-01:

    g(t)    = m + k*t + sum_j delta_j * max(t - changepoints_j, 0)
    weekly  = sum_{n=1..3}  bw[2n-1] sin(2 pi n d / 7)      + bw[2n] cos(2 pi n d / 7)
    yearly  = sum_{n=1..10} by[2n-1] sin(2 pi n d / 365.25) + by[2n] cos(2 pi n d / 365.25)
    trend   = y_scale * g(t);   yhat = trend * (1 + weekly + yearly)

The future trend's uncertainty is the variance of a random walk of rate
changes at the historical rate: ``V = J * 2 * lambda^2 * max(t - 1, 0)^3 / 3``
for ``J`` changepoints of mean absolute size ``lambda``.  The 95% half-width is
``1.959964 * y_scale * sqrt(sigma^2 + (1 + S)^2 * V)``.

Array positions are unrolled into plain arithmetic so that the expressions
compile into whole-stage generated code; only models with more changepoints
than the fitter ever places fall back to a higher-order ``aggregate``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seasonal periods (days) and Fourier orders of the model.
WEEKLY_PERIOD = 7.0
WEEKLY_ORDER = 3
YEARLY_PERIOD = 365.25
YEARLY_ORDER = 10

# Most changepoints the fitter places; longer arrays are still evaluated exactly.
MAX_CHANGEPOINTS = 25

# Two-sided 95% normal quantile.
Z_95 = 1.959964


def scaled_time(ds: Column, first_ds: Column, span_days: Column) -> Column:
    """``t``: 0 at the first fitted day, 1 at the last; null for a zero span."""
    return F.try_divide(F.datediff(ds, first_ds).cast("double"), span_days.cast("double"))


# The unrolled sums are written as SQL text and parsed once: one expression
# object per term instead of hundreds of small ones built one call at a time.


def trend_shape_sql(t: str, m: str, k: str, changepoints: str, delta: str) -> str:
    """SQL for ``g(t)``; null when either array is missing."""
    terms = " + ".join(
        f"coalesce(get({delta}, {j}) * greatest({t} - get({changepoints}, {j}), 0D), 0D)"
        for j in range(MAX_CHANGEPOINTS)
    )
    beyond = (
        f"CASE WHEN size({changepoints}) > {MAX_CHANGEPOINTS} THEN "
        f"aggregate(slice(arrays_zip({changepoints}, {delta}), {MAX_CHANGEPOINTS + 1}, {1 << 30}), 0D, "
        f"(acc, x) -> acc + x['{delta}'] * greatest({t} - x['{changepoints}'], 0D)) ELSE 0D END"
    )
    return (
        f"CASE WHEN {changepoints} IS NOT NULL AND {delta} IS NOT NULL "
        f"THEN {m} + {k} * {t} + {terms} + {beyond} END"
    )


def trend_shape(t: str, m: str, k: str, changepoints: str, delta: str) -> Column:
    """``g(t)`` of the scaled data: offset, growth and rate changes at changepoints (column names)."""
    return F.expr(trend_shape_sql(t, m, k, changepoints, delta))


def fourier_sum_sql(ds: str, beta: str, period: float, order: int) -> str:
    """SQL for the Fourier sum of ``ds``'s days since epoch; null when ``beta`` is missing.

    ``beta`` is ordered sin 1, cos 1, sin 2, cos 2 and so on.
    """
    d = f"CAST(unix_date({ds}) AS DOUBLE)"
    terms = []
    for n in range(1, order + 1):
        w = repr(2.0 * math.pi * n / period)
        terms.append(f"coalesce(get({beta}, {2 * n - 2}), 0D) * sin({d} * {w}D)")
        terms.append(f"coalesce(get({beta}, {2 * n - 1}), 0D) * cos({d} * {w}D)")
    return f"CASE WHEN {beta} IS NOT NULL THEN {' + '.join(terms)} END"


def weekly_effect(ds: str, beta_weekly: str) -> Column:
    return F.expr(fourier_sum_sql(ds, beta_weekly, WEEKLY_PERIOD, WEEKLY_ORDER))


def yearly_effect(ds: str, beta_yearly: str) -> Column:
    return F.expr(fourier_sum_sql(ds, beta_yearly, YEARLY_PERIOD, YEARLY_ORDER))


def whole_array(values: Column) -> Column:
    """``values``, or null if one of them is missing: what depends on it is then null too.  Evaluate once per model."""
    return F.when(~F.exists(values, lambda value: value.isNull()), values)


def changepoint_count(changepoints: Column) -> Column:
    """``J``; null when the array itself is missing."""
    return F.when(changepoints.isNotNull(), F.size(changepoints).cast("double"))


def mean_abs_delta(delta: Column) -> Column:
    """``lambda``: mean absolute rate change, 0 with no changepoints.  Evaluate once per model."""
    total = F.aggregate(delta, F.lit(0.0), lambda acc, x: acc + F.abs(x))
    return F.when(delta.isNull(), F.lit(None)).when(F.size(delta) > 0, total / F.size(delta)).otherwise(F.lit(0.0))


def future_trend_variance(t: Column, n_changepoints: Column, lam: Column) -> Column:
    """``V``: variance of the scaled trend beyond the fitted history (0 for t <= 1)."""
    ahead = F.greatest(t - F.lit(1.0), F.lit(0.0))
    return n_changepoints * F.lit(2.0) * lam * lam * ahead * ahead * ahead / F.lit(3.0)
