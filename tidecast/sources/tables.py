"""Schemas of the tables the library works on, and the Parquet scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The sales feed's own four columns, as the delivered CSV files declare them.
SALES_CSV_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("store", T.IntegerType()),
        T.StructField("item", T.IntegerType()),
        T.StructField("sales", T.IntegerType()),
    ]
)

SALES_CSV_DDL = "date DATE, store INT, item INT, sales INT"

# The loaded feed: the CSV columns plus the delivered file and its load time.
LOADED_SALES_SCHEMA = T.StructType(
    SALES_CSV_SCHEMA.fields
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``; filters and projections push down to it."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
