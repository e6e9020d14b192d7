"""Runnable jobs: each reads the tables of one folder and returns one result.

Every function takes a Spark session and the folder holding the tables
(``<folder>/<table>.parquet``).  Jobs that must store their result write it
under a fresh folder inside the session's shared folder (``spark.checkpoint.dir``)
and return the stored rows as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators import approximate, calibration, forecast_store, history, model_store, quality, scoring, summaries
from tidecast.plans import (
    backtesting, custom_model, disruption, events, exploration, fitting, forecasting, global_model, ingest, lead_time, logged_run, new_series, nightly, prediction, reconciliation, refit, similar_series, tuning,
)
from tidecast.session import fresh_dir
from tidecast.sources import csv_files
from tidecast.sources.tables import read_table

COMPARED_DATES = ("2013-01-08", "2013-03-27")
EVENTS = {
    "new_year": [dt.date(year, 1, 1) for year in range(1970, 2101)],
    "disruption": [*events.days_between("2017-02-06", "2017-03-05"), *events.days_between("2018-02-05", "2018-03-04")],
}


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_sales")


def _forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_forecasts")


def _models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "series_models")


# History and its views.


def daily_history(spark, tables_dir):
    """One row per store, item and day with the summed sales."""
    return history.daily_history(_sales(spark, tables_dir))


def series_history(spark, tables_dir):
    """Raw rows of store 1, item 1 as ds, y in date order."""
    return history.series_history(_sales(spark, tables_dir), 1, 1)


def complete_history(spark, tables_dir):
    """Daily history without rows holding a missing value."""
    return history.complete_history(_sales(spark, tables_dir))


def history_before_cutoff(spark, tables_dir):
    """Daily history before 2018-01-01."""
    return history.history_before_cutoff(_sales(spark, tables_dir), "2018-01-01")


# Summaries.


def series_totals(spark, tables_dir):
    """Total units per store and item over the whole feed."""
    return summaries.series_totals(_sales(spark, tables_dir))


def distinct_stores(spark, tables_dir):
    """The stores present in the feed, ascending."""
    return summaries.distinct_stores(_sales(spark, tables_dir))


def distinct_item_count(spark, tables_dir):
    """Exact number of distinct items, a null item counting once."""
    return summaries.distinct_item_count(_sales(spark, tables_dir))


def top_series(spark, tables_dir):
    """The ten best-selling store and item pairs overall."""
    return summaries.top_series(_sales(spark, tables_dir))


def preview_history(spark, tables_dir):
    """First five daily-history rows by store, item and day."""
    return summaries.preview_history(_sales(spark, tables_dir))


def sales_by_year(spark, tables_dir):
    """Units per calendar year."""
    return summaries.sales_by_year(_sales(spark, tables_dir))


def sales_by_month(spark, tables_dir):
    """Units per calendar month, labelled by its first day."""
    return summaries.sales_by_month(_sales(spark, tables_dir))


def sales_by_day(spark, tables_dir):
    """Units per date over all stores and items."""
    return summaries.sales_by_day(_sales(spark, tables_dir))


def weekday_profile(spark, tables_dir):
    """Mean chain-wide daily total per year and weekday (0 = Sunday)."""
    return summaries.weekday_profile(_sales(spark, tables_dir))


def describe_history(spark, tables_dir):
    """Count, mean, deviation, min, quartiles and max of store, item and y."""
    return summaries.describe_history(_sales(spark, tables_dir))


def series_statistics(spark, tables_dir):
    """Descriptive statistics of daily sales per series."""
    return summaries.series_statistics(_sales(spark, tables_dir))


# Data quality.


def sales_quality_report(spark, tables_dir):
    """One-row health report: nulls, negative sales, repeated and late rows."""
    return quality.sales_quality_report(_sales(spark, tables_dir))


def quarantine_bad_sales_rows(spark, tables_dir):
    """Quarantined feed rows, written to their own table and read back."""
    path = fresh_dir(spark, "quarantine")
    bad = quality.quarantine_bad_sales_rows(_sales(spark, tables_dir))
    quality.write_quarantine(bad, path)
    return spark.read.schema(bad.schema).parquet(path).select(*quality.SALES_COLUMNS, "reason")


def dedupe_sales_rows(spark, tables_dir):
    """The feed without exact repeated rows."""
    return quality.dedupe_sales_rows(_sales(spark, tables_dir))


def late_arrivals(spark, tables_dir):
    """Feed rows loaded more than 14 days after their sales day."""
    return quality.late_arrivals(_sales(spark, tables_dir))


def file_load_summary(spark, tables_dir):
    """Per delivered file: load time, rows, date range, incomplete rows, units."""
    return quality.file_load_summary(_sales(spark, tables_dir))


def series_coverage(spark, tables_dir):
    """Per series: first and last day, days observed and missing, units."""
    return quality.series_coverage(_sales(spark, tables_dir))


def series_gaps(spark, tables_dir):
    """Every run of missing days inside each series' span."""
    return quality.series_gaps(_sales(spark, tables_dir))


def degenerate_series(spark, tables_dir):
    """Series that are too short, constant, all zero or negative."""
    return quality.degenerate_series(_sales(spark, tables_dir))


# Stored forecasts and scoring.


def publish_forecast(spark, tables_dir):
    """Stored forecasts renamed to business names."""
    return forecast_store.publish_forecast(_forecasts(spark, tables_dir))


def published_actuals(spark, tables_dir):
    """Published forecast rows without any missing value."""
    return forecast_store.published_actuals(forecast_store.publish_forecast(_forecasts(spark, tables_dir)))


def attach_actuals(spark, tables_dir):
    """Today's actual daily sales beside every stored prediction."""
    return forecast_store.attach_actuals(_forecasts(spark, tables_dir), _sales(spark, tables_dir))


def pair_actual_predicted(spark, tables_dir):
    """Actual and predicted values paired by series and day."""
    return forecast_store.pair_actual_predicted(_forecasts(spark, tables_dir), _sales(spark, tables_dir))


def forecast_window(spark, tables_dir):
    """The last year of history plus the horizon per series and run."""
    return forecast_store.forecast_window(_forecasts(spark, tables_dir))


def store_daily_forecast_totals(spark, tables_dir):
    """Each run's predictions summed per store and day."""
    return forecast_store.store_daily_forecast_totals(_forecasts(spark, tables_dir))


def store_daily_forecast_intervals(spark, tables_dir):
    """Each run's store totals per day with bounds combined from the series' bounds."""
    return forecast_store.store_daily_forecast_intervals(_forecasts(spark, tables_dir))


def forecast_revisions(spark, tables_dir):
    """Per series and pair of consecutive runs, how much the later run revised shared days."""
    return forecast_store.forecast_revisions(_forecasts(spark, tables_dir))


def upsert_forecast_store(spark, tables_dir):
    """The current forecast table after merging every stored run into it, one at a time."""
    return forecast_store.merge_all_runs(_forecasts(spark, tables_dir), fresh_dir(spark, "forecast-store"))


def export_forecast_csv(spark, tables_dir):
    """The latest run's forecast days, exported as headed CSV and read back."""
    return forecast_store.export_forecast_csv(_forecasts(spark, tables_dir), fresh_dir(spark, "forecast-csv"))


def forecast_metrics(spark, tables_dir):
    """n, MAE, MSE and RMSE of the 2017-10-01 run before 2018-01-01."""
    return scoring.forecast_metrics(_forecasts(spark, tables_dir), _sales(spark, tables_dir))


def series_metrics(spark, tables_dir):
    """The same metrics for every series separately."""
    return scoring.series_metrics(_forecasts(spark, tables_dir), _sales(spark, tables_dir))


def interval_coverage(spark, tables_dir):
    """Share of actual days inside the stored 95% bounds, per series and run."""
    return scoring.interval_coverage(_forecasts(spark, tables_dir), _sales(spark, tables_dir))


def store_forecast_accuracy(spark, tables_dir):
    """Per run and store: weighted absolute error and bias of forecast days, series and store totals."""
    return scoring.store_forecast_accuracy(_forecasts(spark, tables_dir), _sales(spark, tables_dir))


def forecast_value_added(spark, tables_dir):
    """Per series and run: the model's error against a seasonal-naive forecast's error."""
    return scoring.forecast_value_added(_forecasts(spark, tables_dir), _sales(spark, tables_dir))


def forecast_accuracy_by_horizon(spark, tables_dir):
    """Accuracy, bias and coverage by run and days ahead."""
    return scoring.forecast_accuracy_by_horizon(_forecasts(spark, tables_dir), _sales(spark, tables_dir))


# Stored models and predictions from them.


def latest_models(spark, tables_dir):
    """Each series' most recent model with status ok."""
    return model_store.latest_models(_models(spark, tables_dir))


def model_status_summary(spark, tables_dir):
    """Stored models per run and status, with the median days observed."""
    return model_store.model_status_summary(_models(spark, tables_dir))


def trend_changepoints(spark, tables_dir):
    """Material trend changes of every stored model, with the daily slope before and after."""
    return model_store.trend_changepoints(_models(spark, tables_dir))


def predict_from_models(spark, tables_dir):
    """Point predictions of every stored model over its span and 90 days."""
    return prediction.predict_from_models(_models(spark, tables_dir))


def predict_intervals(spark, tables_dir):
    """Stored-model predictions with 95% bounds."""
    return prediction.predict_intervals(_models(spark, tables_dir))


def predict_components(spark, tables_dir):
    """Stored-model predictions split into trend, seasonal parts and bounds."""
    return prediction.predict_components(_models(spark, tables_dir))


def seasonal_profiles(spark, tables_dir):
    """Weekly and yearly curves of every stored model."""
    return prediction.seasonal_profiles(_models(spark, tables_dir))


def future_calendar(spark, tables_dir):
    """Observed days of each series plus 90 days after its last one."""
    return prediction.sales_calendar(_sales(spark, tables_dir), 90)


# Fitting and forecasting.


def fit_models(spark, tables_dir):
    """One fitted model per series, written as a table and read back."""
    models = fitting.fit_sales_models(_sales(spark, tables_dir))
    return fitting.write_models(models, fresh_dir(spark, "models"))


def fit_linear_trend(spark, tables_dir):
    """Least-squares line of daily sales per series."""
    return fitting.fit_linear_trend(_sales(spark, tables_dir))


def forecast_all_series(spark, tables_dir):
    """Flagship: 90-day forecasts of every series, stored as Parquet and read back."""
    return forecasting.forecast_all_series(_sales(spark, tables_dir), fresh_dir(spark, "forecasts"), horizon=90)


def single_series_forecast(spark, tables_dir):
    """Store 1, item 1: forecast with components and intervals; calendar summaries and errors are stored beside it."""
    return forecasting.store_single_series_report(_sales(spark, tables_dir), fresh_dir(spark, "single-series"), 1, 1, 90)


def backtest_holdout(spark, tables_dir):
    """Fit before 2017-10-01, forecast 90 days, score against actuals."""
    return backtesting.backtest_holdout(_sales(spark, tables_dir), "2017-10-01", 90)


def rolling_origin_backtest(spark, tables_dir):
    """The holdout backtest from four quarterly origins in 2017."""
    return backtesting.rolling_origin_backtest(_sales(spark, tables_dir))


def refit_changed_series(spark, tables_dir):
    """The merged model table after refitting changed series, written and read back."""
    merged = refit.refit_changed_series(_sales(spark, tables_dir), _models(spark, tables_dir), "2018-01-01")
    return refit.write_merged_models(merged, fresh_dir(spark, "merged-models")).select(*refit.REFIT_OUTPUT)


def forecast_with_custom_model(spark, tables_dir):
    """90-day forecasts of every series by a function in place of the standard model: smoothed weekday levels."""
    return custom_model.forecast_with_custom_model(_sales(spark, tables_dir))


def nightly_forecast_run(spark, tables_dir):
    """The forecast table after one nightly run: new files loaded, changed series refitted, all series forecast."""
    lines = read_table(spark, tables_dir, "landing_lines")
    tables = _sales(spark, tables_dir), lines, _models(spark, tables_dir), _forecasts(spark, tables_dir)
    return nightly.nightly_forecast_run(*tables, fresh_dir(spark, "nightly"), "2018-02-01")


def reconciled_forecast(spark, tables_dir):
    """90-day forecasts of the chain, every store and every active series that add up."""
    return reconciliation.reconciled_forecast(_sales(spark, tables_dir))


def calibrated_intervals(spark, tables_dir):
    """The latest run's forecast days with bounds rescaled by each series' past misses."""
    return calibration.calibrated_intervals(_forecasts(spark, tables_dir), _sales(spark, tables_dir))


def disruption_impact(spark, tables_dir):
    """Sales lost or won by each series in the last quarter of 2017, closed days included."""
    return disruption.disruption_impact(_sales(spark, tables_dir), "2017-10-01", "2017-12-31")


def forecast_new_series(spark, tables_dir):
    """90-day forecasts of series with less than a year of sales, borrowed from their peers."""
    return new_series.forecast_new_series(_sales(spark, tables_dir))


def tune_trend_flexibility(spark, tables_dir):
    """Backtest errors of three trend settings per series, with the best one chosen and its model stored."""
    return tuning.tune_trend_flexibility(_sales(spark, tables_dir), fresh_dir(spark, "tuned"))


def series_fit_quality(spark, tables_dir):
    """In-sample errors and interval coverage of a fresh fit of every series."""
    return forecasting.series_fit_quality(_sales(spark, tables_dir))


# Approximate statistics and exploration.


def approx_history_quartiles(spark, tables_dir):
    """Approximate quartiles of store, item and y of the daily history."""
    return approximate.approx_history_quartiles(_sales(spark, tables_dir))


def approx_distinct_series(spark, tables_dir):
    """Estimated numbers of distinct series and stores."""
    return approximate.approx_distinct_series(_sales(spark, tables_dir))


def approx_series_quartiles(spark, tables_dir):
    """Approximate median and 90th percentile of daily sales per series."""
    return approximate.approx_series_quartiles(_sales(spark, tables_dir))


def lead_time_demand(spark, tables_dir):
    """Total demand of the next four weeks per series, with the totals that it won't exceed at 90, 95 and 98%."""
    return lead_time.lead_time_demand(_models(spark, tables_dir))


def forecast_with_events(spark, tables_dir):
    """90-day forecasts with the effects of New Year and of a disruption that is expected again."""
    return events.forecast_with_events(_sales(spark, tables_dir), EVENTS)


def forecast_with_global_model(spark, tables_dir):
    """Forecasts from 2017-10-01 on by one model of all series, learned from the days before, stored and loaded again."""
    return global_model.forecast_with_global_model(_sales(spark, tables_dir), fresh_dir(spark, "global-model"), "2017-10-01")


def forecast_run_log(spark, tables_dir):
    """Forecast and store every series, and log what was fitted, what failed and how many rows were stored."""
    return logged_run.forecast_run_log(_sales(spark, tables_dir), fresh_dir(spark, "logged-run"))


def group_similar_series(spark, tables_dir):
    """Eight groups of series whose sales follow the same week and year."""
    return similar_series.group_similar_series(_sales(spark, tables_dir), fresh_dir(spark, "series-groups"))


def sales_exploration(spark, tables_dir):
    """Stores, distinct items, top ten series and history statistics as one long table."""
    return exploration.exploration_report(_sales(spark, tables_dir))


# Landing files and history upkeep.


def landing_bad_lines(spark, tables_dir):
    """Landing data lines that do not parse into four values."""
    return csv_files.bad_landing_lines(read_table(spark, tables_dir, "landing_lines"))


def refresh_daily_history(spark, tables_dir):
    """Daily history of the loaded feed plus the valid landing lines."""
    return ingest.refresh_daily_history(_sales(spark, tables_dir), read_table(spark, tables_dir, "landing_lines"))


def incremental_daily_history(spark, tables_dir):
    """Stored history of rows loaded before 2017-10-01, brought up to date by one increment."""
    return ingest.incremental_daily_history(_sales(spark, tables_dir), fresh_dir(spark, "history"), "2017-10-01 00:00:00")


# Reports without a fixed layout.


def item_store_pivot(spark, tables_dir):
    """Sales per item and day with all stores side by side in one list."""
    return summaries.stores_side_by_side(history.daily_history(_sales(spark, tables_dir)))


def date_store_pivot(spark, tables_dir):
    """Sales per day over all items with all stores side by side, complete rows only."""
    return summaries.stores_side_by_side(summaries.store_days(history.daily_history(_sales(spark, tables_dir))), ["ds"])


def compare_stores_on_dates(spark, tables_dir):
    """All stores side by side, item by item, on 2013-01-08 and 2013-03-27."""
    return summaries.compare_stores_on_dates(_sales(spark, tables_dir), COMPARED_DATES)


def store_lists_on_dates(spark, tables_dir):
    """The same comparison without its item column: one row per item and date."""
    return summaries.without_items(summaries.compare_stores_on_dates(_sales(spark, tables_dir), COMPARED_DATES))


def in_sample_series_metrics(spark, tables_dir):
    """In-sample errors and interval coverage of a fresh fit of every series."""
    return forecasting.in_sample_series_metrics(_sales(spark, tables_dir))


def forecast_components_all_series(spark, tables_dir):
    """90-day forecasts of every series with trend, weekly and yearly components."""
    return forecasting.forecast_components_all_series(_sales(spark, tables_dir))


def fitted_seasonal_profiles(spark, tables_dir):
    """Weekly and yearly curves of a fresh fit of every series, keyed by store and item."""
    models = fitting.write_models(fitting.fit_sales_models(_sales(spark, tables_dir)), fresh_dir(spark, "models"))
    return prediction.seasonal_profiles(models, key=("store", "item"))
