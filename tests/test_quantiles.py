import numpy as np
import pandas as pd
import pytest

from tests.conftest import folder
from tidecast.operators import summaries
from tidecast.operators.quantiles import exact_quantiles
from tidecast.sources.tables import read_table

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


@pytest.mark.parametrize("seed", [1, 3, 17])
def test_matches_pandas_with_duplicates_and_nulls(spark, seed):
    rng = np.random.default_rng(seed)
    rows = [("a", float(v)) for v in rng.integers(0, 5, 400)]
    rows += [("b", None if rng.random() < 0.2 else float(v)) for v in rng.normal(0, 10, 700).round(1)]
    rows += [("c", 42.0), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {(r.g, r.p): r.quantile for r in exact_quantiles(df, "g", "v", PROBS).collect()}
    frame = pd.DataFrame(rows, columns=["g", "v"])
    for g in ("a", "b", "c"):
        values = frame.loc[frame.g == g, "v"].dropna()
        for p in PROBS:
            assert got[(g, p)] == pytest.approx(values.quantile(p), abs=1e-12)
    assert not any(g == "d" for g, _ in got)


def test_describe_plan_has_no_single_task_percentile(spark):
    df = summaries.describe_history(read_table(spark, folder("sf0.001"), "daily_sales"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "percentile" not in plan.lower()
