"""Alerts for days whose sales leave the bounds of the forecast in force, kept current from the feed stream.

Each micro-batch adds its sales to the days it touches and judges these days again, so a
late row can raise, correct or withdraw an alert.  The stored table has one row per
series, day and judgement; the latest one counts.  A batch becomes visible as a whole
and a replayed one is left out, so a restart neither loses nor repeats anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.operators.forecast_store import as_dates_and_doubles
from tidecast.operators.history import observed_history, partitions_for
from tidecast.session import fresh_dir
from tidecast.sources import changes
from tidecast.streaming.daily_history import sales_stream
from tidecast.streaming.sinks import batch_name, run_available

DAY = ("store", "item", "ds")
FORECAST = ("yhat", "yhat_lower", "yhat_upper", "training_date")
DAYS_DDL = (
    "store INT, item INT, ds DATE, y BIGINT, yhat DOUBLE, yhat_lower DOUBLE, yhat_upper DOUBLE, training_date DATE, "
    "direction STRING, event STRING, version BIGINT"
)


def forecasts_in_force(stored: DataFrame) -> DataFrame:
    """For each series and day, the latest forecast with both bounds that was made on or before that day."""
    usable = as_dates_and_doubles(stored).where("training_date <= ds AND yhat_lower IS NOT NULL AND yhat_upper IS NOT NULL")
    latest = usable.repartition(partitions_for(stored), *DAY).groupBy(*DAY).agg(F.max_by(F.struct(*FORECAST), F.col("training_date")).alias("f"))
    return latest.select(*DAY, *[f"f.{c}" for c in FORECAST])


def _latest(days: DataFrame) -> DataFrame:
    """The last judgement of each series and day."""
    values = [c for c in days.columns if c not in DAY]
    return days.repartition(partitions_for(days), *DAY).groupBy(*DAY).agg(F.max_by(F.struct(*values), F.col("version")).alias("v")).select(*DAY, *[f"v.{c}" for c in values])


def judged_days(feed: DataFrame, before: DataFrame, in_force: DataFrame) -> DataFrame:
    """The days that ``feed`` touches, with all their sales so far and their alert, if any.

    ``before`` has the latest judgement of each day.  ``event`` tells what the batch
    did: ``raised``, ``corrected`` (other sales or direction), ``withdrawn`` or null.
    """
    tasks = max(partitions_for(feed), partitions_for(in_force))
    new = observed_history(feed.repartition(tasks, "store", "item", F.col("date"))).withColumnRenamed("y", "new")
    # Only the days between the batch's first and last one can have changed.
    first, last = new.agg(F.min("ds"), F.max("ds")).first()
    near = F.col("ds").between(F.lit(first).cast("date"), F.lit(last).cast("date"))
    old = before.where(near).select(*DAY, F.col("y").alias("old"), F.col("direction").alias("was"), "version")
    y = F.when(F.col("old").isNotNull() | F.col("new").isNotNull(), F.coalesce("old", F.lit(0)) + F.coalesce("new", F.lit(0)))
    days = new.join(old, list(DAY), "left").withColumn("y", y).join(in_force.where(near).repartition(tasks, *DAY), list(DAY), "left")
    direction = F.when(F.col("y") < F.col("yhat_lower"), "below").when(F.col("y") > F.col("yhat_upper"), "above")
    is_, was = F.col("direction").isNotNull(), F.col("was").isNotNull()
    changed = (F.col("direction") != F.col("was")) | ~F.col("y").eqNullSafe(F.col("old"))
    event = F.when(is_ & ~was, "raised").when(was & ~is_, "withdrawn").when(is_ & changed, "corrected")
    days = days.withColumn("direction", direction).withColumn("event", event)
    return days.select(*DAY, "y", *FORECAST, "direction", "event", (F.coalesce("version", F.lit(0)) + 1).cast("bigint").alias("version"))


def stream_forecast_alerts(
    spark: SparkSession,
    source_path: str,
    forecasts: DataFrame,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
):
    """Judge the days of every feed file that has arrived, then stop; the alerts are at ``table_path``.

    ``forecasts`` are stored forecast rows.  A new run's forecasts count for days
    that are judged after the stream was started with them.
    """
    folder = fresh_dir(spark, "forecasts-in-force")
    forecasts_in_force(forecasts).write.parquet(folder)

    def write(feed: DataFrame, batch_id: int) -> None:
        session, name = feed.sparkSession, batch_name(feed, batch_id)
        if not changes.is_published(session, table_path, name):
            before = _latest(changes.read_changes(session, changes.published(session, table_path), DAYS_DDL))
            changes.append(judged_days(feed, before, session.read.parquet(folder)), table_path, name)
            changes.compact(session, table_path, DAYS_DDL, _latest)

    writer = sales_stream(spark, source_path, max_files_per_trigger).writeStream.foreachBatch(write)
    return run_available(writer, checkpoint_path)


def current_alerts(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per series and day whose sales are outside the bounds of the forecast in force."""
    days = _latest(changes.read_changes(spark, changes.published(spark, table_path), DAYS_DDL))
    return days.where("direction IS NOT NULL").select(*DAY, "y", *FORECAST, "direction")
