"""MLlib models of the ten-bar-ahead close: assembler, scaler, ridge, forest and boosted trees.

A served model is one ``PipelineModel`` of the assembler over the eight raw
feature columns, the scaler fitted on training rows only, and the regressor,
so training and scoring always share one artifact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.ml.ridge import REG_PARAM
from barflow.schemas import MODEL_FEATURES

#: A forest of 100 trees keeps about a kilobyte for every training row, and a task reads all that is kept for its rows.
ROWS_PER_TASK = 50_000

RAW_VECTOR = "features_vec"
SCALED_VECTOR = "features_scaled_vec"


def assembler(features: Sequence[str] = MODEL_FEATURES) -> VectorAssembler:
    """Vector of the raw features; rows with a NULL or NaN feature are skipped."""
    return VectorAssembler(inputCols=list(features), outputCol=RAW_VECTOR, handleInvalid="skip")


def fit_scaler(train_rows: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> StandardScalerModel:
    """Mean and sample standard deviation of the training rows (a constant feature scales to 0)."""
    scaler = StandardScaler(inputCol=RAW_VECTOR, outputCol=SCALED_VECTOR, withMean=True, withStd=True)
    return scaler.fit(assembler(features).transform(train_rows))


def with_scaled(rows: DataFrame, scaler: StandardScalerModel, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Add ``features_scaled`` (array) from the raw columns with a fitted scaler."""
    scaled = scaler.transform(assembler(features).transform(rows))
    return scaled.withColumn("features_scaled", vector_to_array(F.col(SCALED_VECTOR))).drop(RAW_VECTOR, SCALED_VECTOR)


def as_training_input(rows: DataFrame) -> DataFrame:
    """Rows with the ``features_scaled`` array as the vector column the regressors read."""
    return rows.withColumn(SCALED_VECTOR, array_to_vector(F.col("features_scaled")))


def as_tree_input(rows: DataFrame, key: str) -> DataFrame:
    """What tree regressors read of the training rows, dealt by ``key`` over tasks of about :data:`ROWS_PER_TASK` rows.

    Trees draw their rows by place, so the rows of a task are put in order: a task that is run again draws the same.
    """
    needed = as_training_input(rows).select(key, SCALED_VECTOR, "label")
    n = rows.count()
    if n <= ROWS_PER_TASK:
        return needed
    tasks = max(-(-n // ROWS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism)
    return needed.repartition(tasks, key).sortWithinPartitions(key)


def linear_regression(max_iter: int = 100, reg_param: float = REG_PARAM) -> LinearRegression:
    """Ridge regression (no L1) solved by the normal equations; exact and distributed."""
    return LinearRegression(
        featuresCol=SCALED_VECTOR,
        labelCol="label",
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=0.0,
        solver="normal",
        standardization=True,
    )


def random_forest(
    num_trees: int = 100, max_depth: int = 10, min_instances: int = 5, seed: int = 42
) -> RandomForestRegressor:
    """The production forest: variance impurity, 32 bins, bootstrap, a third of the features per split."""
    return RandomForestRegressor(
        featuresCol=SCALED_VECTOR,
        labelCol="label",
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_instances,
        seed=seed,
        impurity="variance",
        maxBins=32,
        bootstrap=True,
        subsamplingRate=1.0,
        featureSubsetStrategy="onethird",
        cacheNodeIds=True,
    )


def gradient_boosted_trees(max_iter: int = 100, max_depth: int = 6, step_size: float = 0.1, seed: int = 42) -> GBTRegressor:
    return GBTRegressor(
        featuresCol=SCALED_VECTOR,
        labelCol="label",
        maxIter=max_iter,
        maxDepth=max_depth,
        stepSize=step_size,
        seed=seed,
    )


def bundle(scaler: StandardScalerModel, model, features: Sequence[str] = MODEL_FEATURES) -> PipelineModel:
    """Fitted stages as one pipeline, without refitting anything."""
    return PipelineModel(stages=[assembler(features), scaler, model])


def save_pipeline(pipeline: PipelineModel, path: str) -> PipelineModel:
    """Save, replacing an earlier copy at ``path``, and load it back."""
    pipeline.write().overwrite().save(path)
    return PipelineModel.load(path)


def coefficient_table(spark, model, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """One row per term of a fitted linear model: 'intercept' and each feature."""
    rows = [("intercept", float(model.intercept))] + [
        (name, float(w)) for name, w in zip(features, model.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "term string, coefficient double")
