"""No task gets more rows as the sales feed grows."""

import pytest
from tests.made_sales import daily_rows, feed, weekly_pattern

from tidecast.operators import approximate, history, quality, summaries
from tidecast.operators.history import complete_history
from tidecast.plans import custom_model, fitting, new_series, prediction, similar_series

BY_SERIES = [
    custom_model.forecast_with_custom_model,
    prediction.sales_calendar,
    quality.series_gaps,
    approximate.approx_series_quartiles,
    summaries.series_statistics,
    quality.degenerate_series,
    fitting.fit_linear_trend,
    similar_series.series_profiles,
    quality.series_coverage,
]


@pytest.mark.parametrize("job", BY_SERIES, ids=lambda job: job.__name__)
def test_a_larger_feed_gets_more_tasks(spark, monkeypatch, job):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 50, raising=False)
    sales = feed(spark, *[daily_rows(store, 1, "2017-01-01", 40, weekly_pattern(5)) for store in range(30)])
    assert job(sales).rdd.getNumPartitions() == 24  # for 1,200 rows


def _stored_forecasts(sales):
    return sales.selectExpr("store", "item", "date as ds", "date'2016-12-31' as training_date", "sales as y", "1d as yhat", "0d as yhat_lower", "2d as yhat_upper")


def test_peers_are_summed_per_day_before_they_are_grouped(spark, capsys):
    sales = feed(spark, daily_rows(1, 1, "2016-01-01", 400, weekly_pattern(9)), daily_rows(2, 1, "2017-01-01", 40, weekly_pattern(5)))
    new_series.forecast_new_series(sales).explain()
    below = capsys.readouterr().out.split("Generate explode(array(", 1)[1].splitlines()[1:3]
    assert any("HashAggregate(keys=[item" in line for line in below), below
