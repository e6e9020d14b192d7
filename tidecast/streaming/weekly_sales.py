"""Weekly sales per store from the streaming feed, each week closed a fixed time after it ends.

A row counts for its week (Monday start) only if it was loaded before the
week's close, ``week_start + 7 + close_after_days`` days at midnight; later
rows are dropped.

The feed's clock is the latest load time seen.  Weeks that it has not passed are kept in
one small table, which every micro-batch replaces; a week that it has passed moves to the
table of closed weeks, once.  So the stored state does not grow with the number of
batches, and a batch replayed after a stop changes nothing.  Should the feed deliver a row that
still counts after its week was closed, the week gets a second entry, and readers add them up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.sources import changes
from tidecast.streaming.daily_history import sales_stream
from tidecast.streaming.sinks import batch_name, run_available

WEEK = ("store", "week_start", "close_at")
WEEKS_DDL = "store INT, week_start DATE, close_at TIMESTAMP_NTZ, rows BIGINT, sales BIGINT"


def batch_totals(feed: DataFrame, close_after_days: int = 28) -> DataFrame:
    """Counted rows and units per store and week, with the week's close."""
    week_start = F.date_trunc("week", F.col("date").cast("timestamp_ntz")).cast("date")
    rows = feed.where(F.col("store").isNotNull() & F.col("date").isNotNull()).withColumn("week_start", week_start)
    rows = rows.withColumn("close_at", F.date_add("week_start", 7 + close_after_days).cast("timestamp_ntz"))
    counted = rows.where(F.col("loaded_at") < F.col("close_at"))
    return counted.groupBy(*WEEK).agg(F.count(F.lit(1)).alias("rows"), F.sum("sales").alias("sales"))


def _added_up(weeks: DataFrame) -> DataFrame:
    return weeks.groupBy(*WEEK).agg(F.sum("rows").alias("rows"), F.sum("sales").alias("sales"))


def _tables(path: str) -> tuple[str, str]:
    """The tables of open and of closed weeks."""
    return f"{path.rstrip('/')}/open", f"{path.rstrip('/')}/closed"


def _add_batch(feed: DataFrame, name: str, path: str, close_after_days: int) -> None:
    """Add one micro-batch to the open weeks and close those whose time has come.

    Closed weeks are published before the open ones.  After a stop between the two, the
    repeated batch starts from the same open weeks, finds the same closed ones and leaves them out.
    """
    spark = feed.sparkSession
    open_table, closed_table = _tables(path)
    if changes.is_published(spark, open_table, name):
        return
    before = changes.published(spark, open_table)
    seen = [c.note for c in before if c.note]
    latest = feed.agg(F.max("loaded_at")).first()[0]
    clock = max([*seen, *([latest.isoformat(timespec="microseconds")] if latest else [])], default=None)
    # Stored once, so that the open and the closed weeks come from one pass over the batch.
    folder = changes.new_folder(open_table)
    _added_up(changes.read_changes(spark, before, WEEKS_DDL).unionByName(batch_totals(feed, close_after_days))).write.parquet(f"{folder}-all")
    weeks = spark.read.schema(WEEKS_DDL).parquet(f"{folder}-all")
    closes = F.lit(False) if clock is None else F.col("close_at") <= F.lit(dt.datetime.fromisoformat(clock)).cast("timestamp_ntz")
    closed = weeks.where(closes)
    if not closed.isEmpty():
        changes.append(closed, closed_table, name)
        changes.compact(spark, closed_table, WEEKS_DDL, _added_up)
    weeks.where(~closes).write.parquet(folder)
    changes.publish(spark, open_table, folder, name, clock, tuple(before))


def stream_weekly_store_sales(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    checkpoint_path: str,
    close_after_days: int = 28,
    max_files_per_trigger: int | None = None,
):
    """Process every feed file that has arrived, then stop."""

    def write(feed: DataFrame, batch_id: int) -> None:
        _add_batch(feed, batch_name(feed, batch_id), output_path, close_after_days)

    writer = sales_stream(spark, source_path, max_files_per_trigger).writeStream.foreachBatch(write)
    return run_available(writer, checkpoint_path)


def _read(spark: SparkSession, *tables: str) -> DataFrame:
    found = [change for table in tables for change in changes.published(spark, table)]
    return _added_up(changes.read_changes(spark, found, WEEKS_DDL)).select("store", "week_start", "rows", "sales")


def weekly_store_sales(spark: SparkSession, output_path: str) -> DataFrame:
    """One row per store and week: its final value if closed, else its value so far.  No feed gives no rows."""
    return _read(spark, *_tables(output_path))


def closed_weeks(spark: SparkSession, output_path: str) -> DataFrame:
    """Weeks whose close the feed's load times have passed."""
    return _read(spark, _tables(output_path)[1])
