"""Forecasts by custom functions, for hierarchies, disruptions and new series, and models tuned by backtests."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_matches_sql
from tests.conftest import folder
from tests.made_sales import daily_rows, day, feed, weekly_pattern
from tidecast.operators import calibration
from tidecast.operators.history import complete_history, partition_by_series
from tidecast.plans.custom_model import forecast_with_custom_model, weekday_levels
from tidecast.plans.disruption import disruption_impact
from tidecast.plans.fitting import fit_models, fit_variants
from tidecast.plans.model_fit import ModelSpec
from tidecast.plans.new_series import forecast_new_series
from tidecast.plans.reconciliation import add_up, reconciled_forecast
from tidecast.sources.tables import read_table


def by_day(rows, *keys):
    return {tuple(r[k] for k in (*keys, "ds")): r for r in rows}


def test_weekday_levels_smooth_each_weekday(spark):
    mondays = [row for row in daily_rows(1, 1, "2017-01-02", 8, lambda d: {2: 10, 9: 20}.get(d.day, 4)) if row[0].day in (2, 9, 3)]
    found = by_day(forecast_with_custom_model(feed(spark, mondays, daily_rows(None, 1, "2017-01-02", 3, weekly_pattern(5)))).collect(), "store")
    assert len(found) == 90
    assert found[1, day("2017-01-16")].yhat == pytest.approx(13)
    assert found[1, day("2017-01-10")].yhat == pytest.approx(4)
    assert found[1, day("2017-01-11")].yhat == pytest.approx(8.5)  # a weekday never seen: the mean of both levels


def test_weekday_levels_match_the_recursion():
    dates = pd.date_range("2017-01-01", periods=60).delete([3, 17, 18]).date
    y = np.random.default_rng(1).integers(0, 50, len(dates))
    levels = {}
    for d, value in zip(dates, y):
        levels[d.weekday()] = 0.3 * value + 0.7 * levels[d.weekday()] if d.weekday() in levels else value
    found = weekday_levels(14)(pd.DataFrame({"store": 1, "item": 2, "ds": dates, "y": y}))
    assert [levels[d.weekday()] for d in found["ds"]] == pytest.approx(found["yhat"].tolist())


def test_custom_function_gets_each_series_whole_and_in_date_order(spark):
    def facts(history: pd.DataFrame) -> pd.DataFrame:
        ordered = history["ds"].is_monotonic_increasing and history["ds"].is_unique
        return pd.DataFrame({"units": [int(history["y"].sum())], "store": history["store"].iloc[:1], "days": [len(history)], "ordered": [ordered]})

    twice = daily_rows(2, 1, "2017-03-01", 30, weekly_pattern(3))
    sales = feed(spark, daily_rows(1, 1, "2017-01-01", 40, weekly_pattern(7)), twice, twice)
    rows = forecast_with_custom_model(sales, facts, "store INT, days INT, units BIGINT, ordered BOOLEAN").collect()
    assert sorted(map(tuple, rows)) == [(1, 40, 280, True), (2, 30, 180, True)]


def test_error_in_a_custom_function_stops_the_job(spark):
    def broken(history: pd.DataFrame) -> pd.DataFrame:
        raise ValueError("no such model")

    with pytest.raises(Exception, match="no such model"):
        forecast_with_custom_model(feed(spark, daily_rows(1, 1, "2017-01-01", 3, weekly_pattern(7))), broken).collect()


def test_forecasts_that_add_up_match_a_dense_solution(spark):
    rng = np.random.default_rng(3)
    series = [(1, 1), (1, 2), (1, 3), (2, 1), (3, 1), (3, 5)]
    stores = sorted({s for s, _ in series})
    nodes = [("chain", 0, 0), *[("store", s, 0) for s in stores], *[("series", *key) for key in series]]
    own, scale = rng.normal(50, 20, len(nodes)), rng.uniform(1, 100, len(nodes))
    # Rows: nodes as sums of series.  Weighted least squares over the series' forecasts.
    sums = np.array([[level == "chain" or (level == "store" and s == store) or (s, i) == (store, item) for s, i in series] for level, store, item in nodes], float)
    best = np.linalg.solve(sums.T @ (sums / scale[:, None]), sums.T @ (own / scale))
    rows = [(*node, day("2018-01-01"), float(w), float(y)) for node, w, y in zip(nodes, scale, own)]
    rows += [(*node, day("2018-01-02"), float(w), None if node == ("series", 1, 2) else float(y)) for node, w, y in zip(nodes, scale, own)]
    found = add_up(spark.createDataFrame(rows, "level string, _store int, _item int, ds date, y_scale double, yhat_own double")).collect()
    values = {(r.level, r._store, r._item): r.yhat for r in found if r.ds == day("2018-01-01")}
    assert [values[node] for node in nodes] == pytest.approx((sums @ best).tolist())
    assert len(found) == 2 * len(nodes) and all(r.yhat is None for r in found if r.ds == day("2018-01-02"))


def test_chain_stores_and_active_series_add_up(spark):
    sales = feed(
        spark,
        daily_rows(1, 1, "2017-01-01", 200, weekly_pattern(20, 2)),
        daily_rows(1, 2, "2017-01-01", 200, weekly_pattern(40, -3)),
        daily_rows(2, 1, "2017-03-01", 141, weekly_pattern(15)),
        daily_rows(2, 9, "2017-01-01", 100, weekly_pattern(500)),  # stopped long before the last day
        daily_rows(3, 1, "2017-07-19", 1, weekly_pattern(9)),  # one day only
    )
    rows = reconciled_forecast(sales, horizon=5).collect()
    totals = defaultdict(float)
    for r in rows:
        totals[r.level, r.store, r.ds] += r.yhat
        totals[r.level, r.ds] += r.yhat
    assert {(r.level, r.store, r.item) for r in rows} == {("chain", None, None), ("store", 1, None), ("store", 2, None), ("series", 1, 1), ("series", 1, 2), ("series", 2, 1)}
    assert {r.ds for r in rows} == {day("2017-07-20") + dt.timedelta(days=n) for n in range(5)}
    for ds in {r.ds for r in rows}:
        assert totals["chain", ds] == pytest.approx(totals["store", ds]) == pytest.approx(totals["series", ds])
        assert totals["store", 1, ds] == pytest.approx(totals["series", 1, ds])


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_calibrated_bounds_match_sql_statement(spark, name):
    tables = (read_table(spark, folder(name), table) for table in ("stored_forecasts", "daily_sales"))
    assert_matches_sql(calibration.calibrated_intervals(*tables), folder(name), calibration.CALIBRATED_LATEST_RUN_SQL)


def test_calibration_takes_the_score_that_95_percent_do_not_exceed(spark):
    def run(training_date, first, item, n):
        days = [dt.datetime.fromisoformat(first) + dt.timedelta(days=i) for i in range(n)]
        return [(ds, 1, item, None, 100.0, 110.0, 80.0, day(training_date)) for ds in days]

    stored = run("2017-01-01", "2017-01-01", 1, 20) + run("2017-04-01", "2017-04-01", 1, 2) + run("2017-04-01", "2017-04-01", 2, 1)
    forecasts = spark.createDataFrame(stored * 2, "ds timestamp_ntz, store int, item int, y float, yhat float, yhat_upper float, yhat_lower float, training_date date")
    # Misses of 1 to 20 units: above the forecast a bound is 10 units away, below it 20.
    sales = feed(spark, daily_rows(1, 1, "2017-01-01", 20, lambda d: 100 + d.day if d.day % 2 else 100 - d.day))
    found = sorted(map(tuple, calibration.calibrated_intervals(forecasts, sales).collect()))
    scores = sorted(n / 10 if n % 2 else n / 20 for n in range(1, 21))
    assert [row[:3] for row in found] == [(1, 1, day("2017-04-01")), (1, 1, day("2017-04-02")), (1, 2, day("2017-04-01"))]
    assert found[0][3:] == pytest.approx((scores[18], 100, 100 - 20 * scores[18], 100 + 10 * scores[18]))
    assert found[2][3:] == (1, 100, 80, 110)


def test_disruption_counts_closed_days_and_ignores_later_sales_in_what_was_expected(spark):
    closed = {day("2017-10-02"), day("2017-10-03")}
    before = daily_rows(1, 1, "2017-01-01", 273, weekly_pattern(100))
    other = [
        daily_rows(2, 1, "2017-01-01", 100, weekly_pattern(50)),  # stopped long before
        daily_rows(3, 1, "2017-09-30", 30, weekly_pattern(50)),  # one day before the disruption
        daily_rows(4, 1, "2017-01-01", 273, weekly_pattern(30)),  # closed throughout
    ]

    def impact(units):
        rows = disruption_impact(feed(spark, before, daily_rows(1, 1, "2017-10-01", 20, weekly_pattern(units), closed), *other), "2017-10-01", "2017-10-10").collect()
        return {r.store: r for r in rows}

    low, high = impact(60), impact(300)
    assert set(low) == {1, 4}
    assert (low[1].days_observed, low[1].actual, low[1].days_missing) == (8, 480, 2)
    assert low[1].expected_missing == pytest.approx(200, rel=0.02) and low[1].impact == pytest.approx(480 - 1000, rel=0.02)
    assert (low[4].days_observed, low[4].actual, low[4].expected_observed, low[4].days_missing) == (0, 0, 0, 10)
    assert low[4].impact == -low[4].expected_missing == pytest.approx(-300, rel=0.02)
    assert high[1].expected_observed == low[1].expected_observed and high[1].actual == 2400


def test_disruption_gives_the_same_sums_however_spark_joins(spark):
    sales = feed(spark, *[daily_rows(store, 1, "2017-01-01", 340, weekly_pattern(90 + store, store)) for store in range(1, 9)])
    usual = sorted(disruption_impact(sales).collect())
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert sorted(disruption_impact(sales).collect()) == usual
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_new_series_borrow_from_the_same_item_or_from_all(spark):
    peers = [daily_rows(1, 1, "2016-01-01", 400, weekly_pattern(10)), daily_rows(2, 1, "2016-01-01", 500, weekly_pattern(20)), daily_rows(1, 2, "2016-01-01", 400, weekly_pattern(60))]
    new = [
        daily_rows(3, 1, "2017-01-01", 20, weekly_pattern(30)),  # twice the mean of its two peers
        daily_rows(3, 7, "2017-01-01", 10, weekly_pattern(15)),  # half the mean of all three
        daily_rows(4, 1, "2018-01-01", 5, weekly_pattern(30)),  # no day shared with a peer
    ]
    found = by_day(forecast_new_series(feed(spark, *peers, *new), horizon=3).collect(), "store", "item")
    assert len(found) == 9
    same, any_item, apart = found[3, 1, day("2017-01-21")], found[3, 7, day("2017-01-11")], found[4, 1, day("2018-01-08")]
    assert (same.peers, same.ratio) == (2, 2) and same.yhat == pytest.approx(30, rel=0.05)
    assert (any_item.peers, any_item.ratio) == (3, 0.5) and any_item.yhat == pytest.approx(15, rel=0.05)
    assert (apart.peers, apart.ratio, apart.yhat) == (2, None, None)
    alone = by_day(forecast_new_series(feed(spark, *peers, new[0]), horizon=3).collect(), "store", "item")
    assert all(alone[key].yhat == pytest.approx(found[key].yhat) for key in alone) and len(alone) == 3
    nobody = forecast_new_series(feed(spark, new[0]), horizon=3).collect()
    assert [(r.peers, r.ratio, r.yhat) for r in nobody] == [(0, None, None)] * 3


def test_all_candidates_share_one_shuffle(spark):
    sales = feed(spark, daily_rows(1, 1, "2017-01-01", 5, weekly_pattern(5)))
    history = complete_history(partition_by_series(sales.select("store", "item", "date", "sales")))
    fitted = fit_variants(history, ["store", "item"], [day("2017-01-04"), None], {0.05: ModelSpec(), 0.5: ModelSpec(changepoint_prior_scale=0.5)})
    # The made-up feed has an exchange of its own for its three partitions.
    assert fitted._jdf.queryExecution().optimizedPlan().toString().count("RepartitionByExpression") == 1
    assert fitted._jdf.queryExecution().sparkPlan().toString().count("Exchange hashpartitioning") <= 1
    assert sorted((r.cutoff is None, r.variant, r.n_obs) for r in fitted.collect()) == [(False, 0.05, 3), (False, 0.5, 3), (True, 0.05, 5), (True, 0.5, 5)]
