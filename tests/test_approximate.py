import pytest

from tests.compare import duck_rows
from tests.conftest import folder
from tidecast.operators import approximate as A
from tidecast.plans.exploration import explore_sales, exploration_report
from tidecast.sources.tables import read_table


def ranks_ok(values, q, p, slack):
    values = sorted(values)
    n = len(values)
    lo = sum(v < q for v in values)
    hi = sum(v <= q for v in values)
    target = p * n
    return q in values and lo - slack <= target <= hi + slack


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_quartiles_are_within_rank_error(spark, name):
    s = read_table(spark, folder(name), "daily_sales")
    _, hist = duck_rows(folder(name), "SELECT store, item, SUM(sales) AS y FROM daily_sales GROUP BY store, item, date")
    for r in A.approx_history_quartiles(s).collect():
        idx = {"store": 0, "item": 1, "y": 2}[r.column]
        vals = [float(h[idx]) for h in hist if h[idx] is not None]
        assert r.n == len(vals)
        for p, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert ranks_ok(vals, q, p, 0.01 * len(vals))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_series_quartiles_are_within_rank_error(spark, name):
    s = read_table(spark, folder(name), "daily_sales")
    _, hist = duck_rows(folder(name), """SELECT store, item, SUM(sales) FROM daily_sales
        WHERE store IS NOT NULL AND item IS NOT NULL AND date IS NOT NULL
        GROUP BY store, item, date HAVING SUM(sales) IS NOT NULL""")
    by = {}
    for st, it, y in hist:
        by.setdefault((st, it), []).append(float(y))
    rows = A.approx_series_quartiles(s).collect()
    assert len(rows) == len(by)
    for r in rows:
        vals = by[(r.store, r.item)]
        assert r.n == len(vals)
        assert ranks_ok(vals, r.p50, 0.5, 0.01 * len(vals) + 1)
        assert ranks_ok(vals, r.p90, 0.9, 0.01 * len(vals) + 1)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_distinct_series_within_five_percent(spark, name):
    s = read_table(spark, folder(name), "daily_sales")
    _, exact = duck_rows(folder(name), """SELECT
        (SELECT COUNT(*) FROM (SELECT DISTINCT store, item FROM daily_sales WHERE store IS NOT NULL AND item IS NOT NULL)),
        (SELECT COUNT(DISTINCT store) FROM daily_sales)""")
    r = A.approx_distinct_series(s).collect()[0]
    assert abs(r.series - exact[0][0]) <= 0.05 * exact[0][0]
    assert abs(r.stores - exact[0][1]) <= 0.05 * exact[0][1]


def test_exploration(spark):
    s = read_table(spark, folder("sf0.001"), "daily_sales")
    e = explore_sales(s)
    stores = [r.store for r in e.stores.collect()]
    assert {r.store for r in e.store_days.select("store").distinct().collect()} == {x for x in stores if x is not None}
    report = exploration_report(s).collect()
    assert sum(r.section == "top_series" for r in report) == 10
    assert sum(r.section == "statistics" for r in report) == 24
    units = {section: sum(r.value for r in report if r.section == section) for section in ("item_store_days", "store_days")}
    assert units["item_store_days"] == s.where("store is not null").agg({"sales": "sum"}).first()[0] >= units["store_days"] > 0
