"""Idempotent micro-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_batch(df: DataFrame, batch_id: int, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch under ``batch_id=<id>``, replacing any earlier attempt of it."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *partition_by)
        .parquet(path)
    )


def batch_name(df: DataFrame, batch_id: int) -> str:
    """A name for a micro-batch that stays the same when it is replayed after a restart."""
    return f"{df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def run_available(writer, checkpoint_path: str):
    """Start a stream that processes everything available now, then stops; wait for it."""
    query = writer.option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
