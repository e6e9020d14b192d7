"""The per-series daily history kept current from a stream of loaded feed rows.

Each micro-batch adds its own totals per (store, item, date) to a stored history
as one published change, and a reader sums them up.  So the stream keeps no state,
late rows update their day however late they are, and a batch replayed after a
stop counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.operators.history import daily_history
from tidecast.plans.ingest import add_to_history, read_history_table
from tidecast.sources.tables import LOADED_SALES_SCHEMA
from tidecast.streaming.sinks import batch_name, run_available


def sales_stream(spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Loaded feed rows arriving as Parquet files, with the feed's declared schema."""
    reader = spark.readStream.schema(LOADED_SALES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_path)


def stream_daily_history(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
):
    """Process every feed file that has arrived, then stop; the history is at ``table_path``."""

    def write(feed: DataFrame, batch_id: int) -> None:
        add_to_history(daily_history(feed), table_path, batch_name(feed, batch_id))

    writer = sales_stream(spark, source_path, max_files_per_trigger).writeStream.foreachBatch(write)
    return run_available(writer, checkpoint_path)


def current_daily_history(spark: SparkSession, table_path: str) -> DataFrame:
    """The daily history kept by the stream: ``store, item, ds, y``."""
    return read_history_table(spark, table_path)
