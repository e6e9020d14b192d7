"""What a disruption cost: actual sales against those expected had earlier demand continued."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidecast import SERIES_KEYS
from tidecast.operators.history import by_series, complete_history, partition_by_series
from tidecast.plans.fitting import fit_partitioned
from tidecast.plans.model_fit import ModelSpec
from tidecast.plans.prediction import PREDICTION_COLUMNS, score, with_model_constants


def disruption_impact(
    sales: DataFrame,
    first_day="2017-10-01",
    last_day="2017-12-31",
    active_days: int = 28,
    spec: ModelSpec = ModelSpec(),
    n_partitions: int | None = None,
) -> DataFrame:
    """Sales lost or won by each series from ``first_day`` to ``last_day``, both included.

    Fitted are series with two days of sales at least before the disruption, the last
    of them at most ``active_days`` days before it, on those days only.  Each
    calendar day of the disruption is predicted.  Days with sales are compared with them; the
    others, such as closures, count as sales lost in full.  ``impact`` is negative for
    lost sales, and null with both expected sums if the fit gave no numbers.
    """
    keys, columns = list(SERIES_KEYS), [*SERIES_KEYS, "date", "sales"]
    first_day, last_day = (dt.date.fromisoformat(str(day)[:10]) for day in (first_day, last_day))
    first, last = F.lit(first_day), F.lit(last_day)
    history = complete_history(partition_by_series(sales.where(F.col("date") < first).select(*columns), keys, n_partitions))
    series = Window.partitionBy(*keys)
    active = history.select("*", F.count("ds").over(series).alias("days"), F.max("ds").over(series).alias("until")).where(
        (F.col("days") >= 2) & (F.col("until") >= F.date_sub(first, active_days))
    )
    models = with_model_constants(fit_partitioned(active.select(*keys, "ds", "y"), keys, spec))
    # Joined series by series, so that a series' days stay together in order and their sums never differ between runs.
    by_day = F.map_from_entries(F.collect_list(F.struct("ds", "y"))).alias("_sold")
    actual = complete_history(by_series(sales.where(F.col("date").between(first, last)))).groupBy(*keys).agg(by_day)
    calendar = F.transform(F.sequence(first, last), lambda ds: F.struct(ds.alias("ds"), F.try_element_at("_sold", ds).alias("y")))
    ahead = models.join(actual, keys, "left").select(*models.columns, F.inline(calendar))
    days = score(ahead, PREDICTION_COLUMNS)
    sold = F.col("y").isNotNull()

    def expected_on(days_of_kind):
        return F.when(F.count_if(days_of_kind) == 0, 0.0).otherwise(F.sum(F.when(days_of_kind, F.col("yhat"))))

    sums = days.groupBy(*keys).agg(
        F.count_if(sold).alias("days_observed"),
        F.coalesce(F.sum("y"), F.lit(0)).cast("bigint").alias("actual"),
        expected_on(sold).alias("expected_observed"),
        F.count_if(~sold).alias("days_missing"),
        expected_on(~sold).alias("expected_missing"),
    )
    return sums.withColumn("impact", F.col("actual") - F.col("expected_observed") - F.col("expected_missing"))
