import datetime as dt

import pandas as pd

from tidecast.operators.per_series import apply_per_series
from tidecast.sources.sinks import register_views, write_forecast_parquet


def test_running_total_per_series_sees_sorted_rows(spark):
    # Rows made up for the test, shuffled over partitions, with a null store.
    rows = [(1, 1, dt.date(2017, 1, d), d) for d in (5, 1, 3, 2, 4)] + [(2, 1, dt.date(2017, 1, 1), 7), (None, 1, dt.date(2017, 1, 1), 1)]
    df = spark.createDataFrame(rows, "store int, item int, ds date, y long").repartition(3)

    def running(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.assign(total=pdf["y"].cumsum())

    out = apply_per_series(df, running, "store int, item int, ds date, y long, total long").collect()
    by = {(r.store, r.ds): r.total for r in out}
    assert [by[(1, dt.date(2017, 1, d))] for d in range(1, 6)] == [1, 3, 6, 10, 15]
    assert by[(2, dt.date(2017, 1, 1))] == 7 and by[(None, dt.date(2017, 1, 1))] == 1


def test_partitioned_sink_and_views(spark, tmp_path):
    df = spark.createDataFrame([(dt.date(2018, 1, 1), 1, 1, 2.0, dt.date(2017, 12, 31))],
                               "ds date, store int, item int, yhat double, training_date date")
    path = str(tmp_path / "f")
    write_forecast_parquet(df, path, partition_by=("training_date",))
    back = spark.read.parquet(path)
    assert back.where("training_date = DATE'2017-12-31'").count() == 1
    register_views(df, back)
    assert spark.sql("SELECT COUNT(*) FROM new_forecasts").collect()[0][0] == 1
