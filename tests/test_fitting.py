import datetime as dt
import math
import re

import numpy as np
import pytest

from tests.compare import assert_matches_sql
from tests.conftest import folder
from tidecast.plans import fitting as FT
from tidecast.plans import model_fit
from tidecast.plans.model_fit import ModelSpec, SquareSums, changepoint_positions, fit_series, fourier_features
from tidecast.sources.tables import read_table

EPOCH_2013 = (dt.date(2013, 1, 1) - dt.date(1970, 1, 1)).days


def planted(store, item, rng, noise=3.0):
    i = np.arange(1826)
    level = 100 + 10 * store + 5 * item + 0.02 * i + 0.04 * np.maximum(i - 900, 0)
    signal = level * (1 + 0.15 * np.sin(2 * np.pi * i / 7) + 0.25 * np.cos(2 * np.pi * i / 365.25))
    return EPOCH_2013 + i, signal, np.round(signal + rng.normal(0, noise, len(i)))


def predict(r, d):
    t = (d - r.first_d) / r.span_days
    cps = np.array(r.changepoints)
    g = r.m + r.k * t + (np.maximum(t[:, None] - cps[None, :], 0) @ np.array(r.delta) if len(cps) else 0)
    s = fourier_features(d, 7, 3) @ np.array(r.beta_weekly) + fourier_features(d, 365.25, 10) @ np.array(r.beta_yearly)
    return r.y_scale * g * (1 + s)


def test_planted_signal_is_recovered():
    rng = np.random.default_rng(7)
    d, signal, y = planted(2, 3, rng)
    r = fit_series(d, y)
    assert r.status == "ok"
    fitted = predict(r, d)
    assert abs(math.sqrt(np.mean((y - fitted) ** 2)) - 3.0) < 0.3
    assert abs(r.sigma * r.y_scale - 3.0) < 0.3
    # Out of sample: 90 more days of the same process.
    i = np.arange(1826, 1916)
    level = 100 + 20 + 15 + 0.02 * i + 0.04 * np.maximum(i - 900, 0)
    truth = level * (1 + 0.15 * np.sin(2 * np.pi * i / 7) + 0.25 * np.cos(2 * np.pi * i / 365.25))
    ahead = predict(r, EPOCH_2013 + i)
    assert np.mean(np.abs(ahead - truth)) / np.mean(truth) < 0.03


def test_flat_priors_without_seasonality_give_least_squares():
    rng = np.random.default_rng(3)
    d = np.sort(rng.choice(np.arange(16000, 16600), 300, replace=False)).astype(float)
    y = 5 + 0.1 * (d - d[0]) + rng.normal(0, 2, len(d))
    spec = ModelSpec(n_changepoints=0, trend_prior_scale=math.inf, seasonality_prior_scale=1e-9)
    r = fit_series(d, y, spec)
    slope, intercept = np.polyfit(d - d[0], y, 1)
    assert r.y_scale * r.k / r.span_days == pytest.approx(slope, rel=1e-6)
    assert r.y_scale * r.m == pytest.approx(intercept, rel=1e-6)


def test_lasso_block_satisfies_optimality():
    rng = np.random.default_rng(11)
    d, _, y = planted(1, 1, rng)
    r = fit_series(d[:900], y[:900])
    t = (d[:900] - r.first_d) / r.span_days
    cps = np.array(r.changepoints)
    a = np.column_stack([np.ones_like(t), t, np.maximum(t[:, None] - cps[None, :], 0)])
    x = np.hstack([fourier_features(d[:900], 7, 3), fourier_features(d[:900], 365.25, 10)])
    w = 1 + x @ np.r_[r.beta_weekly, r.beta_yearly]
    z = y[:900] / r.y_scale
    theta = np.r_[r.m, r.k, r.delta]
    var = r.sigma**2
    grad = -(a * w[:, None]).T @ (z - (a @ theta) * w)
    grad[:2] += var * theta[:2] / 25.0
    lam = var / 0.05
    nz = np.abs(theta[2:]) > 0
    scale = np.max(np.abs((a * w[:, None]).T @ z))
    assert np.all(np.abs(grad[:2]) < 1e-4 * scale)
    assert np.all(np.abs(grad[2:][nz] + lam * np.sign(theta[2:][nz])) < 1e-4 * scale)
    assert np.all(np.abs(grad[2:][~nz]) <= lam * (1 + 1e-4) + 1e-6 * scale)


@pytest.mark.parametrize("n", [2, 30, 700])
def test_sums_by_stretch_equal_the_products_of_all_days(n):
    rng = np.random.default_rng(n)
    d = np.sort(rng.choice(np.arange(16000, 17000), n, replace=False)).astype(float)
    t = (d - d[0]) / (d[-1] - d[0])
    cps = changepoint_positions(t, ModelSpec())
    a = np.column_stack([np.ones_like(t), t, np.maximum(t[:, None] - cps, 0)])
    x = np.hstack([fourier_features(d, 7, 3), np.isin(d, d[::5])[:, None]])
    theta, beta = rng.normal(size=a.shape[1]), rng.normal(size=x.shape[1])
    trend, season = a * (1 + x @ beta)[:, None], x * (a @ theta)[:, None]
    sums = SquareSums(t, x, cps)
    own, mixed = sums.trend(beta, theta)
    assert np.allclose(own, trend.T @ trend) and np.allclose(sums.trend(beta), own)
    assert np.allclose(mixed, trend.T @ season) and np.allclose(sums.seasonal(theta), season.T @ season)


def test_fits_of_the_same_days_share_what_prior_scales_leave_alone(monkeypatch):
    d, rng = np.arange(16000.0, 16900.0), np.random.default_rng(3)
    y = 100 + np.maximum(d - 16450, 0) / 9 + 10 * np.sin(2 * np.pi * d / 7) + rng.normal(0, 5, len(d))
    specs = [ModelSpec(changepoint_prior_scale=scale) for scale in (0.5, 0.05, 0.0002, 0.0001)]
    apart = [fit_series(d, y, spec) for spec in specs]
    made, known = [], {}
    monkeypatch.setattr(model_fit, "SquareSums", lambda *terms: made.append(terms) or SquareSums(*terms))
    together = [fit_series(d, y, spec, known) for spec in specs]
    assert together == apart and len(made) == 1
    assert any(together[1].delta) and together[0].delta != together[1].delta
    assert not any(together[2].delta) and together[3] is together[2]


@pytest.mark.parametrize(
    "d,y,status",
    [
        ([16000], [5.0], "insufficient_data"),
        ([16000, 16003], [5.0, 9.0], "ok"),
        (list(range(16000, 16200)), [7.0] * 200, "ok"),
        (list(range(16000, 16200)), [0.0] * 200, "ok"),
        ([16000, 16000, 16001, 16002], [1.0, 2.0, 3.0, 4.0], "ok"),
        ([16000, 16001, 16002, 16003], [1.0, float("nan"), 3.0, 4.0], "ok"),
    ],
)
def test_edge_series(d, y, status):
    r = fit_series(np.array(d, float), np.array(y, float))
    assert r.status == status
    if status == "ok":
        fitted = predict(r, np.array(sorted(set(d)), float))
        assert np.all(np.isfinite(fitted))


def test_constant_and_zero_series_are_flat():
    d = np.arange(16000, 16200, dtype=float)
    for value in (7.0, 0.0, -3.0):
        r = fit_series(d, np.full(200, value))
        assert np.allclose(predict(r, np.arange(16000, 16300, dtype=float)), value, atol=1e-6)


def test_row_order_and_duplicates_do_not_matter():
    rng = np.random.default_rng(5)
    d, _, y = planted(1, 2, rng)
    p = rng.permutation(len(d))
    a, b = fit_series(d, y), fit_series(d[p], y[p])
    assert a.delta == b.delta and a.beta_yearly == b.beta_yearly


def sales_frame(spark, series):
    rows = []
    for (store, item), (d, y) in series.items():
        for di, yi in zip(d, y):
            rows.append((dt.date(1970, 1, 1) + dt.timedelta(days=int(di)), store, item,
                         None if yi is None else int(yi)))
    return spark.createDataFrame(rows, "date date, store int, item int, sales int")


def test_fit_models_on_spark_matches_numpy(spark):
    rng = np.random.default_rng(1)
    d, _, y = planted(1, 1, rng)
    series = {(1, 1): (d, y), (2, 1): ([16000], [4]), (3, 1): (d[:30], y[:30])}
    models = {(r.store, r.item): r for r in FT.fit_sales_models(sales_frame(spark, series)).collect()}
    assert models[(2, 1)].status == "insufficient_data" and models[(2, 1)].k is None
    local = fit_series(d, y)
    assert models[(1, 1)].delta == pytest.approx(local.delta, abs=1e-12)
    assert models[(1, 1)].first_ds == dt.date(2013, 1, 1)
    assert models[(1, 1)].span_days == 1825


def test_linear_trend_matches_sql_statement(spark):
    for name in ("sf0.001", "odd"):
        df = FT.fit_linear_trend(read_table(spark, folder(name), "daily_sales"))
        assert_matches_sql(df, folder(name), FT.LINEAR_TREND_SQL, rel=1e-7)


def test_fitted_table_is_stored_and_rescored(spark, tmp_path):
    from tidecast.plans.prediction import COMPONENT_COLUMNS, predict_models

    rng = np.random.default_rng(9)
    d, _, y = planted(3, 1, rng)
    sales = sales_frame(spark, {(3, 1): (d, y), (4, 1): (d[:300], y[:300])})
    stored = FT.write_models(FT.fit_sales_models(sales), str(tmp_path / "m"))
    pred = {(r.store, r.ds): r for r in predict_models(stored, 30, COMPONENT_COLUMNS, key=("store", "item")).collect()}
    assert len(pred) == (1826 + 30) + (300 + 30)
    local = fit_series(d, y)
    days = np.arange(d[0], d[-1] + 31, dtype=float)
    expect = predict(local, days)
    got = np.array([pred[(3, dt.date(1970, 1, 1) + dt.timedelta(days=int(x)))].yhat for x in days])
    assert np.allclose(got, expect, rtol=1e-9, atol=1e-9)


def test_profiles_of_fitted_models(spark):
    from tidecast.plans.prediction import seasonal_profiles

    s = read_table(spark, folder("sf0.001"), "daily_sales")
    models = FT.fit_sales_models(s)
    usable = models.where("status <> 'insufficient_data'").count()
    prof = seasonal_profiles(models, key=("store", "item"))
    assert prof.count() == usable * (7 + 365)
