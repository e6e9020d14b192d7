import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from tests.conftest import folder
from tests.made_sales import daily_rows, feed, weekly_pattern
from tidecast.operators.history import complete_history
from tidecast.plans import global_model as G
from tidecast.sources.tables import read_table

CUTOFF = "2017-10-01"


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    sales = read_table(spark, folder("sf0.01"), "daily_sales")
    path = str(tmp_path_factory.mktemp("global") / "model")
    return sales, path, G.forecast_with_global_model(sales, path, CUTOFF).cache()


def test_beats_the_latest_value_of_the_weekday(trained):
    sales, _, found = trained
    history = complete_history(sales)
    before = history.where(F.col("ds") < CUTOFF)
    assert found.count() == before.select("store", "item").distinct().count() * 90 == found.where("yhat is not null and not isnan(yhat)").count()
    naive = before.groupBy("store", "item", F.weekday("ds").alias("weekday")).agg(F.max_by("y", "ds").alias("latest"))
    scored = found.join(history, ["store", "item", "ds"]).withColumn("weekday", F.weekday("ds")).join(naive, ["store", "item", "weekday"])
    ours, latest = scored.agg(F.sum(F.abs(F.col("y") - F.col("yhat"))), F.sum(F.abs(F.col("y") - F.col("latest")))).first()
    print(ours / latest)
    assert ours <= 0.9 * latest


def test_later_sales_do_not_count(trained, tmp_path):
    sales, _, found = trained
    changed = sales.withColumn("sales", F.when(F.col("date") >= CUTOFF, 9_999).otherwise(F.col("sales")))
    again = G.forecast_with_global_model(changed, f"{tmp_path}/model", CUTOFF).withColumnRenamed("yhat", "other")
    assert found.join(again, ["store", "item", "ds"]).where("abs(yhat - other) > 1e-6 * (1 + abs(yhat))").count() == 0


def test_stored_model_forecasts_unknown_series(spark, trained):
    """Made-up series: a weekly pattern, a single day, only zeros, and one that begins at the cutoff."""
    sales = feed(spark, daily_rows(901, 1, "2017-06-01", 122, weekly_pattern(50, 5)), daily_rows(902, 1, "2017-09-01", 1, lambda d: 8),
                 daily_rows(903, 1, "2017-06-01", 100, lambda d: 0), daily_rows(904, 1, CUTOFF, 9, lambda d: 4))
    rows = {}
    for r in G.forecast(sales, trained[1], CUTOFF, 14).collect():
        rows.setdefault(r.store, {})[r.ds.weekday()] = r.yhat
    assert set(rows) == {901, 902, 903}
    assert rows[901][6] > rows[901][3] > rows[901][0] and rows[901][3] == pytest.approx(50, rel=0.25)
    assert all(4 < yhat < 14 for yhat in rows[902].values()) and set(rows[903].values()) == {0}


def test_sums_of_examples_give_the_model_that_the_examples_give(spark):
    """Made-up examples with a column that never varies."""
    random = np.random.default_rng(1)
    features, weight = np.column_stack([random.normal(2, 1, (60, 2)), np.ones(60)]), random.uniform(1, 9, 60)
    share = features @ [0.5, -0.2, 3] + random.normal(0, 0.1, 60)
    columns = np.column_stack([np.ones(60), features, share])
    points, each = G._same_moments((columns * weight[:, None]).T @ columns)
    fits = []
    for rows, weights in ((columns[:, 1:], weight), (points, np.full(len(points), each))):
        table = spark.createDataFrame([(float(w), float(r[-1]), Vectors.dense(r[:-1])) for w, r in zip(weights, rows)], ["level", "share", "features"])
        model = LinearRegression(labelCol="share", weightCol="level", regParam=1e-4, solver="normal").fit(table)
        fits.append([*model.coefficients, model.intercept])
    assert fits[1] == pytest.approx(fits[0], abs=1e-8)
