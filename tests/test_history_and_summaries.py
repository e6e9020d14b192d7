import pytest

from tests.compare import assert_matches_sql
from tests.conftest import folder
from tidecast.operators import history as H
from tidecast.operators import summaries as S
from tidecast.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]


def sales(spark, name):
    return read_table(spark, folder(name), "daily_sales")


@pytest.mark.parametrize("name", FOLDERS)
@pytest.mark.parametrize(
    "fn,sql,ordered",
    [
        (H.daily_history, H.DAILY_HISTORY_SQL, False),
        (H.complete_history, H.COMPLETE_HISTORY_SQL, False),
        (lambda s: H.history_before_cutoff(s, "2018-01-01"), H.HISTORY_BEFORE_2018_SQL, False),
        (S.distinct_stores, S.DISTINCT_STORES_SQL, True),
        (S.distinct_item_count, S.DISTINCT_ITEM_COUNT_SQL, True),
        (S.series_totals, S.SERIES_TOTALS_SQL, False),
        (S.top_series, S.TOP_TEN_SERIES_SQL, True),
        (S.preview_history, S.PREVIEW_FIVE_HISTORY_ROWS_SQL, True),
        (S.sales_by_year, S.SALES_BY_YEAR_SQL, True),
        (S.sales_by_month, S.SALES_BY_MONTH_SQL, True),
        (S.sales_by_day, S.SALES_BY_DAY_SQL, True),
        (S.weekday_profile, S.WEEKDAY_PROFILE_SQL, True),
        (S.describe_history, S.DESCRIBE_HISTORY_SQL, False),
        (S.series_statistics, S.SERIES_STATISTICS_SQL, False),
    ],
)
def test_matches_sql_statement(spark, name, fn, sql, ordered):
    assert_matches_sql(fn(sales(spark, name)), folder(name), sql, ordered=ordered)


@pytest.mark.parametrize("name", FOLDERS)
def test_series_history_is_date_ordered(spark, name):
    df = H.series_history(sales(spark, name), 1, 1)
    rows = df.collect()
    assert_matches_sql(df, folder(name), H.SERIES_1_1_HISTORY_SQL)
    days = [r.ds for r in rows]
    nonnull = [d for d in days if d is not None]
    assert nonnull == sorted(nonnull)
    assert days[: len(days) - len(nonnull)] == [None] * (len(days) - len(nonnull))


def hand_sales(spark):
    # A small feed with a year boundary, a duplicate date, a null and short series.
    rows = [
        ("2016-12-31", 1, 1, 10),
        ("2017-01-01", 1, 1, 20),
        ("2017-01-01", 1, 1, 5),
        ("2017-01-01", 2, 1, 7),
        ("2017-01-02", 1, 2, 35),
        ("2017-01-08", 1, 1, 8),
        ("2017-02-01", 2, 1, None),
        ("2017-02-02", 2, 2, 4),
    ]
    return spark.createDataFrame(rows, "d string, store int, item int, sales int").selectExpr(
        "CAST(d AS DATE) AS date", "store", "item", "sales"
    )


def test_hand_feed(spark):
    s = hand_sales(spark)
    assert [tuple(r) for r in S.top_series(s).collect()] == [(1, 1, 43), (1, 2, 35), (2, 1, 7), (2, 2, 4)]
    wp = [tuple(r) for r in S.weekday_profile(s).collect()]
    assert wp == [(2016, 6, 10.0), (2017, 0, 20.0), (2017, 1, 35.0), (2017, 3, None), (2017, 4, 4.0)]
    d = {r.column: r for r in S.describe_history(s).collect()}["y"]
    assert d["count"] == 6 and abs(d.p25 - 7.25) < 1e-12 and d.p50 == 9 and abs(d.p75 - 21.25) < 1e-12
    assert len(S.item_store_pivot(H.daily_history(s), [1, 2]).collect()) == 6
    assert len(S.date_store_pivot(H.daily_history(s), [1, 2]).collect()) == 5
    assert len(H.series_history(s, 1, 1).collect()) == 4


def test_describe_interpolates_like_pandas(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,)], "v int")
    r = S.describe(df, ["v"]).collect()[0]
    assert (r.p25, r.p50, r.p75) == (1.75, 3.0, 5.5)


def test_top_series_plans_as_top_k(spark):
    plan = S.top_series(sales(spark, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", FOLDERS)
def test_pivots_hold_the_history(spark, name):
    from tests.compare import duck_rows

    s = sales(spark, name)
    h = H.daily_history(s)
    stores = [r.store for r in S.distinct_stores(s).collect() if r.store is not None]
    pivot = S.item_store_pivot(h, stores)
    _, rows = duck_rows(folder(name), "SELECT item, date, store, SUM(sales) FROM daily_sales WHERE store IS NOT NULL GROUP BY ALL")
    cells = {(i, d, st): v for i, d, st, v in rows}
    lists = {(r.item, r.ds): [tuple(e) for e in r.stores] for r in S.stores_side_by_side(h).collect()}
    assert {(i, day, st): v for (i, day), found in lists.items() for st, v in found} == {k: v for k, v in cells.items() if v is not None}
    assert all(found == sorted(found) for found in lists.values()) and len(lists) == pivot.count()
    got = {}
    for r in pivot.collect():
        for c in stores:
            if r[str(c)] is not None:
                got[(r.item, r.ds, c)] = r[str(c)]
    assert got == {k: v for k, v in cells.items() if v is not None}
    by_day = S.date_store_pivot(h, stores)
    _, rows = duck_rows(folder(name), """SELECT date, store, SUM(y) FROM (
        SELECT store, item, date, SUM(sales) AS y FROM daily_sales GROUP BY ALL)
        WHERE store IS NOT NULL AND item IS NOT NULL AND date IS NOT NULL AND y IS NOT NULL GROUP BY ALL""")
    expect = {(d, st): v for d, st, v in rows}
    got = {}
    for r in by_day.collect():
        for c in by_day.columns[1:]:
            if r[c] is not None:
                got[(r.ds, int(c))] = r[c]
    assert got == expect


def test_small_views(spark):
    h = H.daily_history(hand_sales(spark))
    assert H.drop_missing(h).count() == 6
    assert H.drop_missing(h, ["store"]).count() == 7
    picked = H.on_dates(h, ["2017-01-01", "2017-02-02"]).collect()
    assert sorted((r.store, r.item, str(r.ds)) for r in picked) == [
        (1, 1, "2017-01-01"), (2, 1, "2017-01-01"), (2, 2, "2017-02-02")]
    pivot = S.item_store_pivot(h, [1, 2])
    assert S.without_items(pivot).columns == ["ds", "1", "2"]
    assert H.before_cutoff(h, "2017-01-02").count() == 3


def test_series_partitioning_puts_each_series_in_one_partition(spark):
    from pyspark.sql import functions as F

    h = H.daily_history(sales(spark, "odd"))
    part = H.partition_by_series(h, ["store", "item"], 7)
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(store" in plan and ", 7)" in plan
    assert part.rdd.getNumPartitions() == 7
    tagged = part.withColumn("pid", F.spark_partition_id())
    placed = tagged.groupBy("store", "item").agg(F.count_distinct("pid").alias("parts"))
    assert placed.where("parts != 1").count() == 0
    assert sorted(map(tuple, part.collect()), key=str) == sorted(map(tuple, h.collect()), key=str)
