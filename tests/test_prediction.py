import datetime as dt

import pytest

from tests.compare import assert_matches_sql
from tests.conftest import folder
from tidecast.operators.quality import series_coverage, series_gaps
from tidecast.plans import prediction as P
from tidecast.sources.tables import read_table


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "fn,sql",
    [
        (P.predict_from_models, P.MODEL_PREDICTIONS_SQL),
        (P.predict_intervals, P.MODEL_PREDICTION_INTERVALS_SQL),
        (P.predict_components, P.MODEL_PREDICTION_COMPONENTS_SQL),
        (P.seasonal_profiles, P.SEASONAL_PROFILES_SQL),
    ],
)
def test_matches_sql_statement(spark, name, fn, sql):
    assert_matches_sql(fn(read_table(spark, folder(name), "series_models")), folder(name), sql, rel=1e-7)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_calendar_matches_sql_statement(spark, name):
    df = P.sales_calendar(read_table(spark, folder(name), "daily_sales"), 90)
    assert_matches_sql(df, folder(name), P.CALENDAR_90_DAYS_SQL)


def fixed_model(spark):
    # The worked example: one changepoint at t = 0.5 and a weekly cosine term.
    row = (7, 1, 1, dt.date(2017, 1, 1), "ok", 20, dt.date(2017, 1, 5), 28, 100.0, 0.2, 0.5, 0.05,
           [0.5], [0.4], [0.0, 0.1, 0.0, 0.0, 0.0, 0.0], [0.0] * 20)
    schema = ("model_id bigint, store int, item int, training_date date, status string, n_obs int, first_ds date, "
              "span_days int, y_scale double, k double, m double, sigma double, changepoints array<double>, "
              "delta array<double>, beta_weekly array<double>, beta_yearly array<double>")
    return spark.createDataFrame([row], schema)


def test_fixed_coefficients(spark):
    rows = {r.ds: r for r in P.predict_components(fixed_model(spark)).collect()}
    assert len(rows) == 28 + 90 + 1
    expect = {
        dt.date(2017, 1, 5): (50.0, 0.1, 55.0, 9.7998),
        dt.date(2017, 1, 19): (60.0, 0.1, 66.0, 9.7998),
        dt.date(2017, 1, 20): (62.1429, 0.062349, 66.0174, 9.7998),
        dt.date(2017, 2, 2): (90.0, 0.1, 99.0, 9.7998),
        dt.date(2017, 2, 16): (120.0, 0.1, 132.0, 26.7543),
    }
    for d, (trend, weekly, yhat, half) in expect.items():
        r = rows[d]
        assert r.trend == pytest.approx(trend, abs=1e-4)
        assert r.weekly == pytest.approx(weekly, abs=1e-6)
        assert r.yhat == pytest.approx(yhat, abs=1e-4)
        assert r.yhat_upper - r.yhat == pytest.approx(half, abs=1e-4)
        assert r.yhat == pytest.approx(r.trend * (1 + r.multiplicative_terms), rel=1e-12)
        assert r.trend_lower <= r.trend <= r.trend_upper


def test_zero_horizon_adds_no_day(spark):
    s = read_table(spark, folder("sf0.001"), "daily_sales")
    assert P.sales_calendar(s, 0).count() == P.sales_calendar(s, 0).distinct().count()
    from tidecast.operators.history import observed_history
    assert P.sales_calendar(s, 0).count() == observed_history(s).count()


def test_scoring_has_no_python_and_no_extra_shuffle(spark):
    plan = P.predict_components(read_table(spark, folder("sf0.001"), "series_models"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in text and "ArrowEval" not in text
    assert text.count("Exchange") == 1


def test_missing_coefficient_makes_what_needs_it_null(spark):
    # Three models made up for the test: whole, with a missing rate change, with a missing weekly coefficient.
    ok = "'ok' AS status, 10 AS n_obs, date'2017-01-01' AS first_ds, 9 AS span_days, 2D AS y_scale, 1D AS k, 1D AS m, 0.1D AS sigma, array(0.5D) AS changepoints"
    arrays = [("array(0.1D)", "array(0.1D, 0D)"), ("array(CAST(NULL AS DOUBLE))", "array(0.1D)"), ("array(0.1D)", "array(0.1D, NULL)")]
    rows = [f"SELECT {n} AS model_id, {ok}, {delta} AS delta, {weekly} AS beta_weekly, array(0D) AS beta_yearly" for n, (delta, weekly) in enumerate(arrays)]
    models = spark.sql(" UNION ALL ".join(rows))
    found = {r.model_id: r for r in P.predict_components(models, 1).where("ds = date'2017-01-03'").collect()}
    assert None not in found[0]
    assert found[1].trend is None and found[1].yhat is None and found[1].weekly is not None
    assert found[2].trend is not None and found[2].weekly is None and found[2].yhat_upper is None
    weekly = P.seasonal_profiles(models).where("component = 'weekly'").collect()
    assert {r.model_id for r in weekly if r.effect is None} == {2}


def shuffles(df):
    """Shuffles that really ran, once the result has been collected."""
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return final.count("Exchange hashpartitioning") - final.count("ReusedExchange [")
