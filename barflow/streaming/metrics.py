"""The served model's errors per symbol and day, kept current while bars land.

Every bar is forecast once, as soon as its own features and the price ten bars later
can no longer change, so a metric never has to be taken back.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.functions.columns import all_finite, simple_return
from barflow.schemas import LABEL, MODEL_FEATURES
from barflow.sources.paths import path_exists
from barflow.streaming.features import start_settling
from barflow.streaming.ingest import BATCH, StreamPaths

_ERROR_SUMS = ["forecasts", "squares", "distances", "naive_squares"]
_TOTALS = "symbol string, day date, forecasts bigint, squares double, distances double, naive_squares double"


def forecast_errors(pipeline: PipelineModel, bars: DataFrame) -> DataFrame:
    """Per symbol and day, how many bars were forecast, and the sums that their errors add up to.

    Bars with a missing or infinite input or label are not forecast.
    """
    inputs = bars.withColumn("return", simple_return("close", "prev_close"))
    inputs = inputs.filter(all_finite(F.col(c) for c in [*MODEL_FEATURES, LABEL]))
    error, naive = F.col("prediction") - F.col(LABEL), F.col("close") - F.col(LABEL)
    return pipeline.transform(inputs).groupBy("symbol", F.to_date("open_time").alias("day")).agg(
        F.count("*").alias("forecasts"), F.sum(error * error).alias("squares"),
        F.sum(F.abs(error)).alias("distances"), F.sum(naive * naive).alias("naive_squares"),
    )


def start_model_metrics(
    bars: DataFrame, pipeline: PipelineModel, paths: StreamPaths, allowed_lateness_minutes: int = 60, available_now: bool = True
) -> StreamingQuery:
    """Forecast bars as they settle, and add their errors to the totals of their symbol and day.

    Two tables of totals take turns: each batch adds to those of the batch before it, so a batch
    that is run again counts nothing twice, and one complete table can be read at any time.
    """
    spark = bars.sparkSession

    def add(settled: DataFrame, batch_id: int) -> None:
        totals = forecast_errors(pipeline, settled)
        if batch_id:
            totals = totals.unionByName(spark.read.schema(_TOTALS).parquet(_totals_path(paths, batch_id - 1)))
        totals = totals.groupBy("symbol", "day").agg(*[F.sum(c).alias(c) for c in _ERROR_SUMS])
        totals.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(_totals_path(paths, batch_id))

    return start_settling(
        bars, paths, "model_metrics", add, prices=["high", "low", "open"],
        allowed_lateness_minutes=allowed_lateness_minutes, available_now=available_now,
    )


def _totals_path(paths: StreamPaths, batch_id: int) -> str:
    return paths.table(f"forecast_errors_{batch_id % 2}")


def model_metrics(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Errors of the forecasts so far, beside those of forecasting that prices stay as they are."""
    # Spark adds the _SUCCESS file last, so a table that is being replaced is not read.
    complete = [t for t in (_totals_path(paths, i) for i in range(2)) if path_exists(spark, f"{t}/_SUCCESS")]
    totals = spark.createDataFrame([], f"{_TOTALS}, {BATCH} bigint")
    if complete:
        totals = spark.read.schema(totals.schema).parquet(*complete)
        totals = totals.filter(F.col(BATCH) == totals.agg(F.max(BATCH)).first()[0])
    mean = lambda total: F.col(total) / F.col("forecasts")
    return totals.select(
        "symbol", "day", "forecasts",
        # Rounding must not put the root below the mean where all errors are equal.
        F.greatest(F.sqrt(mean("squares")), mean("distances")).alias("rmse"),
        mean("distances").alias("mae"), F.sqrt(mean("naive_squares")).alias("naive_rmse"),
    )
