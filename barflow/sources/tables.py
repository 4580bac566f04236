"""Parquet scans and writes of the engine's tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema (no inference)."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = schemas.TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_by_day(df: DataFrame, path: str, time_col: str = "open_time") -> None:
    """Replace the Parquet dataset at ``path`` with ``df`` partitioned by calendar day.

    Rows are clustered by day with a rebalance, so each task writes few files;
    adaptive execution splits a day that is too large for one task and merges
    small ones.
    """
    (
        df.withColumn("day", F.to_date(F.col(time_col)))
        .hint("rebalance", "day")
        .write.mode("overwrite")
        .partitionBy("day")
        .parquet(path)
    )


def read_by_day(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a day-partitioned dataset back whole; ``day`` comes from the folder names."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
