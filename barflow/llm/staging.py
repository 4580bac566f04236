"""Intermediate tables in the shared folder, so that a lost executor never costs more than one step."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barflow.session import new_run_dir

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder in shared storage and read it back, which cuts its lineage.

    The folder goes when the driver's process ends, so save a result that is to outlive it.
    """
    return staged_for_now(df, name)[0]


def staged_for_now(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """As :func:`staged`, with a function that removes the folder once nothing reads it any more.

    The shuffle files of the step go as soon as it is written, so a job of many
    steps needs disk for its largest step only.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)

    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    storage = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    storage.deleteOnExit(folder)

    def remove() -> None:
        storage.delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), remove


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
