import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidecast.streaming import daily_history, weekly_sales
from tidecast.streaming.sinks import write_batch

SCHEMA = "date date, store int, item int, sales int, file_name string, loaded_at timestamp_ntz"


def feed(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def d(s):
    return dt.date.fromisoformat(s)


def t(s):
    return dt.datetime.fromisoformat(s)


# Feed rows made up for the test, delivered in three waves of increasing load time.
WAVE_1 = [
    (d("2017-01-02"), 1, 1, 5, "f1", t("2017-01-09 03:00:00")),
    (d("2017-01-03"), 1, 1, None, "f1", t("2017-01-09 03:00:00")),
    (d("2017-01-03"), 1, 2, 7, "f1", t("2017-01-09 03:00:00")),
    (d("2017-01-04"), None, 1, 2, "f1", t("2017-01-09 03:00:00")),
]
WAVE_2 = [
    (d("2017-01-09"), 1, 1, 4, "f2", t("2017-01-16 03:00:00")),
    (d("2017-01-03"), 1, 1, 3, "f2", t("2017-01-16 03:00:00")),
]
# Loaded after the first week closed (2017-01-02 + 35 days), and much later still.
WAVE_3 = [
    (d("2017-01-05"), 1, 1, 100, "f3", t("2017-02-06 00:00:00")),
    (d("2017-03-06"), 2, 1, 1, "f3", t("2017-03-07 00:00:00")),
]


def run_waves(spark, tmp_path, start):
    source, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    for wave in (WAVE_1, WAVE_2, WAVE_3):
        feed(spark, wave).write.mode("append").parquet(source)
        start(spark, source, out, ck)
    return out


def test_daily_history_stream_with_restarts(spark, tmp_path):
    out = run_waves(spark, tmp_path, daily_history.stream_daily_history)
    got = {(r.store, r.item, r.ds): r.y for r in daily_history.current_daily_history(spark, out).collect()}
    assert got[(1, 1, d("2017-01-03"))] == 3
    assert got[(1, 1, d("2017-01-02"))] == 5
    assert got[(None, 1, d("2017-01-04"))] == 2
    assert got[(1, 1, d("2017-01-05"))] == 100
    assert len(got) == 7


def test_weekly_stream_closes_weeks_and_drops_late_rows(spark, tmp_path):
    out = run_waves(spark, tmp_path, weekly_sales.stream_weekly_store_sales)
    got = {(r.store, r.week_start): (r.rows, r.sales) for r in weekly_sales.weekly_store_sales(spark, out).collect()}
    assert got == {
        (1, d("2017-01-02")): (4, 15),
        (1, d("2017-01-09")): (1, 4),
        (2, d("2017-03-06")): (1, 1),
    }
    closed = {(r.store, r.week_start) for r in weekly_sales.closed_weeks(spark, out).collect()}
    assert (1, d("2017-01-02")) in closed and (1, d("2017-01-09")) in closed
    assert (2, d("2017-03-06")) not in closed


def test_weekly_stream_is_the_same_for_any_batch_size_and_file_order(spark, tmp_path):
    found = []
    for files in (None, 1):
        source, out, ck = (str(tmp_path / f"{name}-{files}") for name in ("src", "out", "ck"))
        for wave in (WAVE_3, WAVE_2, WAVE_1):
            feed(spark, wave).coalesce(1).write.mode("append").parquet(source)
        weekly_sales.stream_weekly_store_sales(spark, source, out, ck, max_files_per_trigger=files)
        found.append(sorted(map(tuple, weekly_sales.weekly_store_sales(spark, out).collect())))
    assert found[0] == found[1] == [(1, d("2017-01-02"), 4, 15), (1, d("2017-01-09"), 1, 4), (2, d("2017-03-06"), 1, 1)]


def test_replayed_batch_replaces_itself(spark, tmp_path):
    path = str(tmp_path / "sink")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_batch(df, 0, path)
    write_batch(df.limit(1), 1, path)
    write_batch(df, 1, path)
    back = spark.read.parquet(path)
    assert back.count() == 4
    assert back.where(F.col("batch_id") == 1).count() == 2


def weeks(rows):
    return {(r.store, r.week_start): (r.rows, r.sales) for r in rows.collect()}


def test_weekly_stream_without_countable_rows(spark, tmp_path):
    source, out, ck = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "ck")
    assert weekly_sales.weekly_store_sales(spark, out).count() == 0
    feed(spark, [(None, 1, 1, 5, "f1", t("2017-01-09 03:00:00"))]).write.parquet(source)
    weekly_sales.stream_weekly_store_sales(spark, source, out, ck)
    assert weekly_sales.weekly_store_sales(spark, out).count() == weekly_sales.closed_weeks(spark, out).count() == 0


# Forecasts made up for the test: bounds of 5 and 15 units, narrower ones from a later run, and runs that don't count.
FORECASTS = [
    (t("2017-01-02 00:00:00"), 1, 1, None, 10.0, 15.0, 5.0, d("2017-01-01")),
    (t("2017-01-03 00:00:00"), 1, 1, None, 10.0, 15.0, 5.0, d("2017-01-01")),
    (t("2017-01-03 00:00:00"), 1, 1, None, 10.0, 11.0, 9.0, d("2017-01-03")),
    (t("2017-01-03 00:00:00"), 1, 1, None, 50.0, 60.0, 40.0, d("2017-01-04")),
    (t("2017-01-04 00:00:00"), 1, 1, None, 10.0, 15.0, 5.0, d("2017-01-01")),
    (t("2017-01-04 00:00:00"), 1, 1, None, 50.0, None, 40.0, d("2017-01-02")),
]
FORECAST_SCHEMA = "ds timestamp_ntz, store int, item int, y float, yhat float, yhat_upper float, yhat_lower float, training_date date"
