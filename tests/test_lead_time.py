import datetime as dt

import numpy as np
import pytest

from tests.compare import assert_matches_sql
from tests.conftest import folder
from tidecast.plans import lead_time as L
from tidecast.sources.tables import read_table


def simulated(seasonal, span, sigma, changes, size, runs=200_000):
    """Totals less their mean, drawn day by day as the model describes them."""
    random = np.random.default_rng(3)
    days = len(seasonal)
    total = sigma * random.normal(size=(runs, days)).sum(1)
    run = np.repeat(np.arange(runs), random.poisson(changes * days / span, runs))
    at, step = random.uniform(0, days, len(run)), random.laplace(0, size, len(run))
    for day, factor in enumerate(seasonal, 1):
        total += np.bincount(run, step * np.maximum(day - at, 0) / span * factor, runs)
    return total


@pytest.mark.parametrize("span, sigma, changes, size", [
    (1800, 0.05, 25, 0.3), (1800, 0.001, 25, 2.0), (60, 0.05, 10, 0.2), (4, 0.1, 1, 0.5), (900, 0.1, 0, 0.0), (500, 0.0005, 3, 4.0), (28, 0.0, 40, 0.1),
])
def test_levels_hold_in_simulated_totals(span, sigma, changes, size):
    seasonal = 1 + 0.3 * np.cos(np.arange(28) * 2 * np.pi / 7)
    above = L.total_above_mean(seasonal, span, sigma, changes, size, L.LEVELS)
    totals = simulated(seasonal, span, sigma, changes, size)
    for level, bound in zip(L.LEVELS, above, strict=True):
        assert np.mean(totals <= bound) == pytest.approx(level, abs=0.005)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_expected_total_matches_sql_statement(spark, name):
    found = L.lead_time_demand(read_table(spark, folder(name), "series_models"))
    assert_matches_sql(found.drop("level_90", "level_95", "level_98"), folder(name), L.EXPECTED_TOTALS_SQL, rel=1e-7)
    assert found.where("expected < level_90 and level_90 < level_95 and level_95 < level_98").count() > 0


def test_which_model_counts_and_missing_values(spark):
    """Made-up models of five series."""
    ok = dict(model_id=1, store=1, item=1, training_date=dt.date(2017, 1, 1), status="ok", n_obs=9, first_ds=dt.date(2016, 1, 1), span_days=99, y_scale=10.0,
              k=0.0, m=1.0, sigma=0.1, changepoints=[], delta=[], beta_weekly=[0.0] * 6, beta_yearly=[0.0] * 20)
    rows = [ok, ok | dict(model_id=3, m=2.0), ok | dict(model_id=2), ok | dict(model_id=9, training_date=dt.date(2016, 1, 1)), ok | dict(model_id=10, status="not_converged"),
            ok | dict(model_id=20, item=2, sigma=None), ok | dict(model_id=21, item=3, delta=None), ok | dict(model_id=22, item=4, span_days=0), ok | dict(model_id=23, item=5, beta_weekly=[0.0, None])]
    schema = read_table(spark, folder("sf0.001"), "series_models").select(*ok).schema
    found = {r.item: r for r in L.lead_time_demand(spark.createDataFrame([tuple(r.values()) for r in rows], schema)).collect()}
    first = found[1]
    assert (first.model_id, first.first_day, first.expected) == (3, dt.date(2016, 4, 10), pytest.approx(560))
    assert first.level_95 == pytest.approx(560 + 1.6449 * np.sqrt(28), abs=0.01)
    assert found[2].expected == pytest.approx(280) and found[2].level_90 is None
    assert all(found[i].expected is None and found[i].level_98 is None for i in (3, 4, 5))
