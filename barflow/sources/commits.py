"""Runs of a job that are complete, as a table that each run joins with one row in one file.

A run writes its tables into folders of its own, and adds its row last.  A single file appears
whole or not at all, so readers that look only at listed runs never see half of one,
wherever it stopped.  Folders of runs that did not finish stay unread.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from barflow.sources.paths import path_exists

_RUNS = "number bigint, run string"


def new_run() -> str:
    return f"r{uuid.uuid4().hex}"


def committed_runs(spark: SparkSession, path: str) -> DataFrame:
    """The complete runs listed at ``path``, numbered in order."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], _RUNS)
    return spark.read.schema(_RUNS).parquet(path)


def commit_run(spark: SparkSession, path: str, run: str) -> None:
    """List ``run`` as complete, after all earlier ones."""
    last = committed_runs(spark, path).agg(F.max("number")).first()[0] or 0
    spark.createDataFrame([(last + 1, run)], _RUNS).coalesce(1).write.mode("append").parquet(path)


def latest_run(spark: SparkSession, path: str) -> str | None:
    return committed_runs(spark, path).agg(F.max_by("run", "number")).first()[0]


def write_part(df: DataFrame, table: str, run: str) -> DataFrame:
    """Write ``df`` as the part of ``table`` that belongs to ``run``, and read it back."""
    path = f"{table}/run={run}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_parts(spark: SparkSession, table: str, runs: DataFrame, schema: StructType) -> DataFrame:
    """The rows of ``table`` that complete ``runs`` have written."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields, StructField("run", StringType())])).parquet(table)
    return rows.join(runs.select("run"), "run", "left_semi").drop("run")
