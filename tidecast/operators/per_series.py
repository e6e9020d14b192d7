"""Run a table-to-table pandas function once per series, on the executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from tidecast import SERIES_KEYS
from tidecast.session import ship_package


def apply_per_series(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema,
    keys: Sequence[str] = SERIES_KEYS,
    order_by: Sequence[str] = ("ds",),
) -> DataFrame:
    """``fn`` applied to each series' rows, sorted by ``order_by``, with a declared output schema.

    Groups arrive in no particular order from the shuffle, so they are sorted
    inside the task before ``fn`` sees them.  A group holds one series; keep
    series bounded (for example by aggregating to one row per day first).
    """
    ship_package()
    order = list(order_by)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        if order:
            pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        return fn(pdf)

    return df.groupBy(*keys).applyInPandas(run, schema)
