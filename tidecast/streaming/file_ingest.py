"""Landing CSV files as a file stream into the sales load table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidecast.plans.ingest import load_new_sales_files, loaded_sales
from tidecast.sources.csv_files import SALES_FIELDS, number_file_lines
from tidecast.streaming.sinks import run_available


def landing_file_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new files under ``landing_path``, with their file metadata, in arrival order."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_path).select("value", "_metadata")


def stream_sales_files(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
):
    """Ingest every landing file that has arrived, then stop; progress is kept in the checkpoint.

    Each micro-batch is a load into the sales table at ``table_path``, the same as
    the batch loader makes: a file that is already in the table is skipped, also
    when its batch is replayed after a stop.
    """

    def write(files: DataFrame, batch_id: int) -> None:
        load_new_sales_files(number_file_lines(files, landing_path), None, table_path)

    writer = landing_file_stream(spark, landing_path, max_files_per_trigger).writeStream.foreachBatch(write)
    return run_available(writer, checkpoint_path)


def streamed_sales_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows of the sales table: ``file_name, line_no, date, store, item, sales``."""
    return loaded_sales(spark, table_path).select("file_name", "line_no", *SALES_FIELDS)
