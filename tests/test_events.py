import datetime as dt

import pytest

from tests.made_sales import daily_rows, feed
from tidecast.plans import events as E
from tidecast.plans import fitting

CLOSURE = [*E.days_between("2017-02-06", "2017-03-05"), *E.days_between("2018-01-10", "2018-01-12")]
EVENTS = {"closure": CLOSURE, "fair": [dt.date(2017, 5, 1), dt.date(2018, 1, 12)], "never met": [dt.date(2018, 1, 5)]}


@pytest.fixture(scope="module")
def sales(spark):
    """Made-up sales: 100 a day, 60 while closed, 130 at the fair; a second series never met an event; a third is too short."""
    units = lambda d: 60 if d in CLOSURE else 130 if d == dt.date(2017, 5, 1) else 100
    return feed(spark, daily_rows(1, 1, "2016-01-01", 731, units), daily_rows(2, 1, "2017-06-01", 214, lambda d: 50), daily_rows(3, 1, "2017-12-31", 1, lambda d: 5))


def test_effects_of_past_events_count_on_expected_days(sales):
    rows = {(r.store, r.ds): r for r in E.forecast_with_events(sales, EVENTS, 20).collect()}
    assert len(rows) == 40 and {store for store, _ in rows} == {1, 2}
    closed, both, plain, unknown = (rows[1, dt.date(2018, 1, day)] for day in (10, 12, 8, 5))
    assert (closed.event, both.event, plain.event, unknown.event) == ("closure", "closure, fair", None, "never met")
    assert closed.event_effect == pytest.approx(-0.4, abs=0.01) and closed.yhat == pytest.approx(60, abs=2)
    assert both.event_effect == pytest.approx(-0.1, abs=0.02) and plain.event_effect == unknown.event_effect == 0
    assert plain.yhat == pytest.approx(100, abs=2) and plain.yhat_lower <= plain.yhat <= plain.yhat_upper
    assert rows[2, dt.date(2018, 1, 10)].event_effect == 0


def test_a_failing_series_has_rows_without_numbers(sales, monkeypatch):
    usual = fitting.fit_series

    def fit(days, y, spec):
        if y.max() == 50:
            raise ValueError("made up for the test")
        return usual(days, y, spec)

    monkeypatch.setattr(fitting, "fit_series", fit)
    found = E.forecast_with_events(sales, {}, 5)
    assert found.where("store = 2 and yhat is null and yhat_lower is null").count() == found.where("store = 1 and yhat is not null").count() == 5
