import pytest

from tests.compare import assert_matches_sql
from tests.conftest import folder
from tidecast.operators import forecast_store as FS
from tidecast.operators import model_store as MS
from tidecast.operators import scoring as SC
from tidecast.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]


def tables(spark, name):
    return (read_table(spark, folder(name), "stored_forecasts"), read_table(spark, folder(name), "daily_sales"))


@pytest.mark.parametrize("name", FOLDERS)
@pytest.mark.parametrize(
    "fn,sql",
    [
        (lambda f, s: FS.publish_forecast(f), FS.PUBLISHED_FORECAST_SQL),
        (lambda f, s: FS.published_actuals(FS.publish_forecast(f)), FS.PUBLISHED_ACTUALS_SQL),
        (FS.attach_actuals, FS.FORECASTS_WITH_ACTUALS_SQL),
        (FS.pair_actual_predicted, FS.ACTUAL_PREDICTED_PAIRS_SQL),
        (lambda f, s: FS.forecast_window(f), FS.LAST_YEAR_AND_HORIZON_WINDOW_SQL),
        (lambda f, s: FS.store_daily_forecast_totals(f), FS.STORE_DAILY_FORECAST_TOTALS_SQL),
        (lambda f, s: FS.store_daily_forecast_intervals(f), FS.STORE_DAILY_FORECAST_INTERVALS_SQL),
        (lambda f, s: FS.forecast_revisions(f), FS.FORECAST_REVISIONS_SQL),
        (lambda f, s: FS.upsert_forecast_store(f), FS.LATEST_RUN_PER_SERIES_DAY_SQL),
        (lambda f, s: FS.forecast_days_of_run(f), FS.LATEST_RUN_FORECAST_DAYS_SQL),
        (SC.forecast_metrics, SC.RUN_2017_10_ERROR_METRICS_SQL),
        (SC.series_metrics, SC.RUN_2017_10_SERIES_ERROR_METRICS_SQL),
        (SC.interval_coverage, SC.INTERVAL_COVERAGE_SQL),
        (SC.forecast_accuracy_by_horizon, SC.ACCURACY_BY_DAYS_AHEAD_SQL),
        (SC.store_forecast_accuracy, SC.STORE_FORECAST_ACCURACY_SQL),
        (SC.forecast_value_added, SC.FORECAST_VALUE_ADDED_SQL),
    ],
)
def test_matches_sql_statement(spark, name, fn, sql):
    f, s = tables(spark, name)
    assert_matches_sql(fn(f, s), folder(name), sql)


@pytest.mark.parametrize("name", FOLDERS)
@pytest.mark.parametrize(
    "fn,sql",
    [
        (MS.latest_models, MS.LATEST_USABLE_MODELS_SQL),
        (MS.model_status_summary, MS.MODEL_STATUS_SUMMARY_SQL),
        (MS.trend_changepoints, MS.TREND_CHANGEPOINTS_SQL),
    ],
)
def test_model_store_matches_sql_statement(spark, name, fn, sql):
    assert_matches_sql(fn(read_table(spark, folder(name), "series_models")), folder(name), sql)


def test_merging_runs_is_order_free_and_idempotent(spark, tmp_path):
    f, _ = tables(spark, "odd")
    runs = sorted(r[0] for r in f.select("training_date").distinct().collect())
    path = str(tmp_path / "store")
    assert FS.current_forecasts(spark, path).count() == 0
    expected = sorted(map(tuple, FS.upsert_forecast_store(f).collect()), key=str)
    for r in (*reversed(runs), runs[0], runs[-1]):
        FS.merge_forecast_run(f.where(f.training_date == r), path)
    assert sorted(map(tuple, FS.current_forecasts(spark, path).collect()), key=str) == expected
    FS.changes.compact(spark, path, FS.FORECAST_STORE_DDL, FS.latest_per_series_day, kept=1)
    assert len(FS.changes.published(spark, path)) == 1
    assert sorted(map(tuple, FS.current_forecasts(spark, path).collect()), key=str) == expected
    assert sorted(map(tuple, FS.merge_all_runs(f, str(tmp_path / "all")).collect()), key=str) == expected


def test_export_round_trip(spark, tmp_path):
    f, _ = tables(spark, "odd")
    path = str(tmp_path / "export")
    back = FS.export_forecast_csv(f, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, FS.forecast_days_of_run(f).collect()), key=str)
    with pytest.raises(Exception):
        FS.export_forecast_csv(f, path)


def test_metrics_of_no_pairs_are_null(spark):
    f, s = tables(spark, "sf0.001")
    r = SC.forecast_metrics(f, s, run="1990-01-01").collect()[0]
    assert (r.n, r.mae, r.mse, r.rmse) == (0, None, None, None)


def test_store_intervals_combine_series_bounds(spark):
    import datetime as dt
    import math

    day = dt.datetime(2017, 10, 2)
    run = dt.date(2017, 10, 1)
    schema = "ds timestamp_ntz, store int, item int, y float, yhat float, yhat_upper float, yhat_lower float, training_date date"
    rows = [
        (day, 1, 1, None, 10.0, 13.0, 6.0, run),
        (day, 1, 1, None, 10.0, 13.0, 6.0, run),  # exact copy, counted once
        (day, 1, 2, None, 20.0, 24.0, 17.0, run),
        (day, 1, 3, None, 5.0, None, None, run),  # no bounds: left out
        (day, 2, 1, None, None, None, None, run),  # failed fit: no row for store 2
    ]
    out = FS.store_daily_forecast_intervals(spark.createDataFrame(rows, schema)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.store, r.series, r.yhat) == (1, 2, 30.0)
    assert math.isclose(r.yhat_lower, 30.0 - math.sqrt(4.0**2 + 3.0**2))
    assert math.isclose(r.yhat_upper, 30.0 + math.sqrt(3.0**2 + 4.0**2))
    assert (r.yhat_lower_summed, r.yhat_upper_summed) == (23.0, 37.0)
    assert r.yhat_lower_summed <= r.yhat_lower <= r.yhat <= r.yhat_upper <= r.yhat_upper_summed


def test_revisions_compare_each_run_with_the_previous_run_of_the_day(spark):
    import datetime as dt

    d1, d2 = dt.datetime(2017, 3, 1), dt.datetime(2017, 3, 2)
    r1, r2, r3 = dt.date(2017, 1, 1), dt.date(2017, 4, 1), dt.date(2017, 7, 1)
    schema = "ds timestamp_ntz, store int, item int, y float, yhat float, yhat_upper float, yhat_lower float, training_date date"
    rows = [
        (d1, 1, 1, None, 10.0, 12.0, 8.0, r1),
        (d1, 1, 1, None, 10.0, 12.0, 8.0, r1),  # exact copy, counted once
        (d1, 1, 1, 9.0, 13.0, 15.0, 11.0, r2),
        (d2, 1, 1, None, 20.0, 22.0, 18.0, r1),
        (d2, 1, 1, 21.0, 18.0, 20.0, 16.0, r2),
        (d2, 1, 1, 21.0, 17.0, 19.0, 15.0, r3),
        (d1, 1, 2, None, None, None, None, r1),  # failed fit: nothing to compare
        (d1, 1, 2, 4.0, 5.0, 6.0, 4.0, r2),
    ]
    out = {
        (r.store, r.item, r.previous_training_date, r.training_date): r
        for r in FS.forecast_revisions(spark.createDataFrame(rows, schema)).collect()
    }
    assert set(out) == {(1, 1, r1, r2), (1, 1, r2, r3)}
    a = out[(1, 1, r1, r2)]
    assert (a.days, a.previous_total, a.total, a.mean_revision, a.mean_abs_revision) == (2, 30.0, 31.0, 0.5, 2.5)
    b = out[(1, 1, r2, r3)]
    assert (b.days, b.previous_total, b.total, b.mean_revision, b.mean_abs_revision) == (1, 18.0, 17.0, -1.0, 1.0)


def test_changepoint_slopes_match_the_trend_equation(spark):
    import datetime as dt

    schema = (
        "model_id bigint, store int, item int, training_date date, status string, n_obs int, first_ds date, "
        "span_days int, y_scale double, k double, m double, sigma double, changepoints array<double>, "
        "delta array<double>, beta_weekly array<double>, beta_yearly array<double>"
    )
    first = dt.date(2016, 1, 1)
    span, scale, k = 100, 50.0, 0.2
    cps, deltas = [0.2, 0.5, 0.7], [0.3, 0.001, -0.8]
    rows = [
        (1, 1, 1, dt.date(2017, 1, 1), "ok", 90, first, span, scale, k, 0.1, 0.1, cps, deltas, [0.0] * 6, [0.0] * 20),
        (2, 1, 2, dt.date(2017, 1, 1), "insufficient_data", 1, first, 0, None, None, None, None, None, None, None, None),
        (3, 1, 3, dt.date(2017, 1, 1), "ok", 90, first, span, scale, k, 0.1, 0.1, None, None, None, None),
    ]
    out = MS.trend_changepoints(spark.createDataFrame(rows, schema)).orderBy("changepoint").collect()
    # The middle change (0.001) is below the threshold; the others are kept.
    assert [(r.model_id, r.changepoint, r.ds, r.delta) for r in out] == [
        (1, 1, first + dt.timedelta(days=20), 0.3),
        (1, 3, first + dt.timedelta(days=70), -0.8),
    ]

    def trend(day):
        t = day / span
        return scale * (0.1 + k * t + sum(d * max(t - c, 0.0) for c, d in zip(cps, deltas)))

    for r in out:
        day = (r.ds - first).days
        assert abs(r.rate_before - (trend(day) - trend(day - 1))) < 1e-9
        assert abs(r.rate_after - (trend(day + 1) - trend(day))) < 1e-9


def test_store_accuracy_lets_item_errors_cancel_in_totals(spark):
    import datetime as dt

    run = dt.date(2017, 10, 1)
    last, d1, d2 = dt.datetime(2017, 9, 30), dt.datetime(2017, 10, 1), dt.datetime(2017, 10, 2)
    fschema = "ds timestamp_ntz, store int, item int, y float, yhat float, yhat_upper float, yhat_lower float, training_date date"
    forecasts = [
        (last, 1, 1, 5.0, 5.0, 6.0, 4.0, run),  # history day: not scored
        (last, 1, 2, 5.0, 5.0, 6.0, 4.0, run),
        (d1, 1, 1, None, 12.0, 14.0, 10.0, run),
        (d1, 1, 2, None, 8.0, 10.0, 6.0, run),
        (d2, 1, 1, None, 10.0, 12.0, 8.0, run),
        (d2, 1, 2, None, None, None, None, run),  # failed value: not scored
        (last, 2, 1, 0.0, 0.0, 1.0, -1.0, run),
        (d1, 2, 1, None, 1.0, 2.0, 0.0, run),
    ]
    sschema = "date date, store int, item int, sales int, file_name string, loaded_at timestamp_ntz"
    loaded = dt.datetime(2017, 10, 9)
    sales = [
        (dt.date(2017, 10, 1), 1, 1, 10, "f", loaded),
        (dt.date(2017, 10, 1), 1, 2, 10, "f", loaded),
        (dt.date(2017, 10, 2), 1, 1, 10, "f", loaded),
        (dt.date(2017, 10, 2), 1, 2, 3, "f", loaded),
        (dt.date(2017, 10, 1), 2, 1, 0, "f", loaded),
    ]
    out = {
        r.store: r
        for r in SC.store_forecast_accuracy(
            spark.createDataFrame(forecasts, fschema), spark.createDataFrame(sales, sschema)
        ).collect()
    }
    a = out[1]
    assert (a.series_days, a.days, a.actual, a.predicted) == (3, 2, 30.0, 30.0)
    # Series errors 2 + 2 + 0 over 30; the day-1 totals (20 against 20) cancel.
    assert abs(a.wape - 4.0 / 30.0) < 1e-12
    assert a.bias == 0.0 and a.total_wape == 0.0
    b = out[2]
    assert (b.series_days, b.actual, b.predicted) == (1, 0.0, 1.0)
    assert b.wape is None and b.bias is None and b.total_wape is None


def _physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_revisions_shuffle_once_and_changepoints_never(spark):
    f, _ = tables(spark, "sf0.001")
    revisions = _physical_plan(FS.forecast_revisions(f))
    assert revisions.count("Exchange") == 1 and "Python" not in revisions
    changepoints = _physical_plan(MS.trend_changepoints(read_table(spark, folder("sf0.001"), "series_models")))
    assert "Exchange" not in changepoints and "Python" not in changepoints


def test_forecast_csv_round_trip_keeps_every_row_and_null(spark, tmp_path):
    f, _ = tables(spark, "odd")
    days = FS.forecast_days_of_run(f)
    path = str(tmp_path / "export")
    FS.write_forecast_csv(days, path)
    back = FS.read_forecast_csv(spark, path)
    assert back.columns == days.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, days.collect()), key=str)
    with pytest.raises(Exception):
        FS.write_forecast_csv(days, path)


def test_value_added_scores_against_the_last_seen_week(spark):
    import datetime as dt

    run = dt.date(2017, 10, 1)
    def day(n):
        return dt.datetime(2017, 9, 1) + dt.timedelta(days=n)

    fschema = "ds timestamp_ntz, store int, item int, y float, yhat float, yhat_upper float, yhat_lower float, training_date date"
    seen = [(day(n), 1, 1, float(n), float(n), n + 1.0, n - 1.0, run) for n in range(7)]  # last seen day: day 6
    ahead = [
        (day(7), 1, 1, None, 10.0, 11.0, 9.0, run),  # naive: day 0 (value 0)
        (day(13), 1, 1, None, 10.0, 11.0, 9.0, run),  # naive: day 6 (value 6)
        (day(14), 1, 1, None, 10.0, 11.0, 9.0, run),  # naive: day 0 again, 2 weeks ahead
    ]
    sschema = "date date, store int, item int, sales int, file_name string, loaded_at timestamp_ntz"
    loaded = dt.datetime(2017, 10, 20)
    sales = [(day(n).date(), 1, 1, 8, "f", loaded) for n in (7, 13, 14)]
    out = SC.forecast_value_added(
        spark.createDataFrame(seen + ahead, fschema), spark.createDataFrame(sales, sschema)
    ).collect()
    assert len(out) == 1
    r = out[0]
    assert r.n == 3 and r.mae == 2.0
    assert abs(r.naive_mae - (8 + 2 + 8) / 3) < 1e-12
    assert abs(r.value_added - (6.0 - 2.0)) < 1e-12 and abs(r.skill - (1 - 2.0 / 6.0)) < 1e-12
