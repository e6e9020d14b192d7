"""Sinks and SQL views for forecast results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_forecast_parquet(
    df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()
) -> None:
    """Store a forecast result as Parquet; by default fail if ``path`` exists.

    Partitioning by ``training_date`` lets later reads of one run skip the others.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def register_views(sales: DataFrame, forecasts: DataFrame | None = None) -> None:
    """Expose the sales as view ``train`` and a forecast result as ``new_forecasts`` for SQL."""
    sales.createOrReplaceTempView("train")
    if forecasts is not None:
        forecasts.createOrReplaceTempView("new_forecasts")
