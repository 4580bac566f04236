"""Training runs: prepare chronological sets, fit, save, evaluate.

The scheduled run loads all history, keeps usable rows, splits them by time
(train strictly before the time of the k-th row), audits the split, fits the
scaler on training rows only, writes both sets as Parquet, fits the model on
the written training set, saves assembler + scaler + model as one pipeline and
reports RMSE, MAE and R2 on the test set.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScalerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.ml import models as M
from barflow.ml.ridge import (
    MODEL_COLUMNS,
    fit_grouped_ridge,
    grouped_predictions,
    moments,
    regression_metrics,
    running_moments,
    solve_standardised_ridge,
)
from barflow.ml.splits import (
    FAILURE_STATUSES,
    TRAIN_RATIO,
    SplitError,
    audit_columns,
    audit_per_key,
    check_audit,
    split_audit,
    split_by_time,
    split_by_time_per_key,
    split_size,
    usable_rows,
)
from barflow.operators.sequence import cumulative_counts, row_numbers
from barflow.schemas import MODEL_FEATURES

log = logging.getLogger(__name__)

SETS_COLUMNS = ["id", "symbol", "open_time", "time_index", "split", "features", "features_scaled", "label"]


@dataclass
class PreparedSets:
    """Train and test rows (read back from their Parquet copies), the fitted scaler and the audit."""

    train: DataFrame
    test: DataFrame
    scaler: StandardScalerModel
    audit: DataFrame
    features: list[str]

    @property
    def rows(self) -> DataFrame:
        return self.train.unionByName(self.test)


def split_and_scale(
    spark: SparkSession,
    history: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    ratio=TRAIN_RATIO,
    strict: bool = True,
) -> tuple[DataFrame, StandardScalerModel, DataFrame]:
    """Usable rows split by time, numbered, and standardised with a scaler fitted on train rows.

    Returns the rows (history columns plus ``time_index, split, features,
    features_scaled, label``), the scaler and the one-row audit.  With
    ``strict`` a failing audit raises before anything is fitted.
    """
    features = list(features)
    loaded = history.count()
    usable = usable_rows(history, features)
    split = split_by_time(usable, ratio, fail_on_empty=False)
    audit = split_audit(spark, loaded, split)
    check_audit(audit.first(), strict)
    numbered = row_numbers(split.frame.filter(F.col("split").isNotNull()), "open_time", ["id"], name="time_index")
    scaler = M.fit_scaler(numbered.filter(F.col("split") == "train"), features)
    return M.with_scaled(numbered, scaler, features), scaler, audit


def prepare_training_sets(
    spark: SparkSession,
    history: DataFrame,
    out_dir: str,
    features: Sequence[str] = MODEL_FEATURES,
    ratio=TRAIN_RATIO,
    strict: bool = True,
) -> PreparedSets:
    """Assemble, split by time, audit, standardise and write the sets; fail on a bad audit.

    The train and test sets and the scaler are written below ``out_dir``; the
    returned sets are read back from those copies.
    """
    scaled, scaler, audit = split_and_scale(spark, history, features, ratio, strict)
    # One write, partitioned into the train and test sets.
    scaled.write.mode("overwrite").partitionBy("split").parquet(f"{out_dir}/sets")
    scaler.write().overwrite().save(f"{out_dir}/scaler")
    written = spark.read.parquet(f"{out_dir}/sets")
    train = written.filter(F.col("split") == "train")
    test = written.filter(F.col("split") == "test")
    return PreparedSets(train, test, scaler, audit, list(features))


def fit_linear(sets: PreparedSets, max_iter: int = 100, reg_param: float = 0.01):
    """Ridge regression on the standardised training features; logs the training RMSE."""
    model = M.linear_regression(max_iter, reg_param).fit(M.as_training_input(sets.train))
    log.info("linear model training RMSE %.6f", model.summary.rootMeanSquaredError)
    return model


def predict(model, rows: DataFrame) -> DataFrame:
    """Rows with ``prediction`` from a regressor fitted on ``features_scaled``."""
    return model.transform(M.as_training_input(rows)).drop(M.SCALED_VECTOR)


def predicted_vs_actual(model, sets: PreparedSets, limit: int | None = None) -> DataFrame:
    """Test rows with their prediction and its error; with ``limit``, only the earliest, in order of time."""
    scored = predict(model, sets.test).select(
        "id", "symbol", "open_time", "label", "prediction", (F.col("prediction") - F.col("label")).alias("error")
    )
    return scored if limit is None else scored.orderBy("open_time", "id").limit(limit)


def model_roundtrip(sets: PreparedSets, model, path: str) -> tuple[DataFrame, PipelineModel]:
    """Bundle scaler and model with the assembler, save over any earlier copy, reload, rescore.

    Both predictions come from one pass: the in-memory pipeline scores the
    test rows, then the reloaded pipeline scores the same rows again.
    """
    pipeline = M.bundle(sets.scaler, model, sets.features)
    loaded = M.save_pipeline(pipeline, path)
    raw = sets.test.drop("features", "features_scaled", "prediction")
    before = pipeline.transform(raw).withColumnRenamed("prediction", "prediction_before")
    before = before.drop(M.RAW_VECTOR, M.SCALED_VECTOR)
    both = loaded.transform(before).withColumnRenamed("prediction", "prediction_after")
    return both.select("id", "prediction_before", "prediction_after"), loaded


def metrics_row(model_name: str, scored: DataFrame, train_rows: int | None = None) -> DataFrame:
    m = regression_metrics(scored)
    cols = [F.lit(model_name).alias("model")]
    if train_rows is not None:
        cols.append(F.lit(train_rows).cast("bigint").alias("train_rows"))
    return m.select(*cols, F.col("rows").alias("test_rows"), "rmse", "mae", "r2")


def fit_all(estimators: dict, train: DataFrame) -> dict:
    """Fit independent estimators on one cached training set, submitted side by side.

    Each fit is a series of small Spark jobs; submitting them from separate
    threads lets the scheduler use cores that one fit leaves idle.
    """
    with ThreadPoolExecutor(max_workers=len(estimators)) as pool:
        futures = {name: pool.submit(est.fit, train) for name, est in estimators.items()}
        return {name: f.result() for name, f in futures.items()}


def train_forest(spark: SparkSession, history: DataFrame, out_dir: str) -> DataFrame:
    """Scheduled training run with the production random forest; one metrics row."""
    sets = prepare_training_sets(spark, history, f"{out_dir}/sets")
    train = M.as_tree_input(sets.train, "id").cache()
    try:
        forest = M.random_forest().fit(train)
    finally:
        train.unpersist()
    M.save_pipeline(M.bundle(sets.scaler, forest, sets.features), f"{out_dir}/pipeline")
    scored = predict(forest, sets.test)
    return metrics_row("random_forest", scored, sets.train.count())


def compare_models(spark: SparkSession, history: DataFrame, out_dir: str) -> DataFrame:
    """Linear, random-forest and boosted-tree models on one split; one metrics row each."""
    sets = prepare_training_sets(spark, history, f"{out_dir}/sets")
    train = M.as_tree_input(sets.train, "id").cache()
    try:
        fitted = fit_all(
            {
                "linear": M.linear_regression(),
                "random_forest": M.random_forest(),
                "gbt": M.gradient_boosted_trees(),
            },
            train,
        )
    finally:
        train.unpersist()
    rows = [metrics_row(name, predict(model, sets.test)) for name, model in fitted.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


NOTEBOOK_FEATURES = ["close", "MA_10", "MA_5", "prev_close"]


def notebook_training_run(spark: SparkSession, silver: DataFrame, out_dir: str, ratio=TRAIN_RATIO) -> DataFrame:
    """The notebook study: four features, split by row position, three models, test metrics.

    Usable rows have the four features present and not NaN.  Rows are numbered
    by open_time, then symbol, then the remaining columns; the first
    ``floor(n * ratio)`` train.  Rows without a label cannot be fitted or
    scored and are left out of both.
    """
    usable = usable_rows(silver, NOTEBOOK_FEATURES, label=None).withColumn("label", F.col("close_t_plus_10"))
    n = usable.count()
    k = split_size(n, ratio)
    rest = [c for c in silver.columns if c not in ("open_time", "symbol")]
    numbered = row_numbers(usable, "open_time", ["symbol", *rest], name="row_index")
    numbered = numbered.withColumn("split", F.when(F.col("row_index") <= k, "train").otherwise("test"))
    scaler = M.fit_scaler(numbered.filter(F.col("split") == "train"), NOTEBOOK_FEATURES)
    scaled = M.with_scaled(numbered, scaler, NOTEBOOK_FEATURES).filter(F.col("label").isNotNull())
    scaled.write.mode("overwrite").parquet(f"{out_dir}/sets")
    rows = spark.read.parquet(f"{out_dir}/sets")
    train = M.as_tree_input(rows.filter(F.col("split") == "train"), "row_index").cache()
    test = rows.filter(F.col("split") == "test")
    try:
        train_rows = train.count()
        fitted = fit_all(
            {
                "linear": M.linear_regression(),
                "random_forest": M.random_forest(),
                "gbt": M.gradient_boosted_trees(),
            },
            train,
        )
    finally:
        train.unpersist()
    M.save_pipeline(M.bundle(scaler, fitted["linear"], NOTEBOOK_FEATURES), f"{out_dir}/pipeline")
    out = None
    for name, model in fitted.items():
        row = metrics_row(name, predict(model, test), train_rows)
        out = row if out is None else out.unionByName(row)
    return out


# ---------------------------------------------------------------- many models at once

PER_KEY_COLUMNS = ["loaded_rows", "usable_rows", "train_rows", "test_rows", "status", "rmse", "mae", "r2"]


def per_key_linear_models(
    history: DataFrame, keys: Sequence[str], stage: Callable[[DataFrame], DataFrame], model_path: str
) -> DataFrame:
    """For every key: its own time split, audit, scaler, ridge model and test metrics.

    Keys do not affect one another.  ``stage`` stores the split rows once for all later steps.
    Models of keys that pass the audit are written as one table row each to ``model_path``.
    """
    keys = list(keys)
    width = len(MODEL_FEATURES)
    loaded = history.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("loaded_rows"))
    usable = usable_rows(history, MODEL_FEATURES).select(*keys, "id", "open_time", "features", "label")
    frame, table = split_by_time_per_key(usable, keys, stage)
    audit = audit_per_key(loaded, frame, table, keys)
    passing = audit.filter(~F.col("status").isin(*FAILURE_STATUSES)).select(*keys)
    train = frame.filter(F.col("split") == "train").join(passing, keys, "left_semi")
    fit_grouped_ridge(train, keys, width).write.mode("overwrite").parquet(model_path)
    models = history.sparkSession.read.parquet(model_path)
    test = frame.filter(F.col("split") == "test")
    metrics = regression_metrics(grouped_predictions(test, models, keys), keys)
    return audit.join(metrics.drop("rows"), keys, "left").select(
        *keys,
        *[
            F.when(F.col("status").isin(*FAILURE_STATUSES), F.lit(None)).otherwise(F.col(c)).alias(c)
            if c in ("rmse", "mae", "r2")
            else F.col(c)
            for c in PER_KEY_COLUMNS
        ],
    )


def _month_start(c):
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def monthly_cutoffs(history: DataFrame) -> DataFrame:
    """First instant of every month after the earliest bar's month, through the month after the latest."""
    bounds = history.agg(F.min("open_time").alias("lo"), F.max("open_time").alias("hi"))
    return bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(
            F.sequence(
                F.timestamp_add("MONTH", F.lit(1), _month_start(F.col("lo"))),
                F.timestamp_add("MONTH", F.lit(1), _month_start(F.col("hi"))),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("cutoff")
    )


def _instants(times) -> Column:
    return F.array(*[F.lit(t.isoformat(" ")).cast("timestamp_ntz") for t in times]).cast("array<timestamp_ntz>")


def time_segment(times) -> Column:
    """How many of ``times`` are at or before the row's time."""
    return F.size(F.filter(_instants(times), lambda t: t <= F.col("open_time"))).alias("segment")


def _split_at_cutoffs(history: DataFrame, usable: DataFrame, cutoffs: list) -> list[dict]:
    """Per cutoff, in order: rows known, usable rows, training size and the time at which the test rows begin."""
    loaded = dict(history.groupBy(time_segment(cutoffs)).count().collect())
    known = dict(usable.groupBy(time_segment(cutoffs)).count().collect())
    out, n_loaded, n_usable = [], 0, 0
    for i, cutoff in enumerate(cutoffs):
        n_loaded, n_usable = n_loaded + loaded.get(i, 0), n_usable + known.get(i, 0)
        out.append({"cutoff": cutoff, "loaded_rows": n_loaded, "usable_rows": n_usable, "k": split_size(n_usable)})
    sizes = F.array(*[F.lit(k) for k in sorted({row["k"] for row in out})]).cast("array<bigint>")
    reached = lambda k: (k > F.col("rows_before")) & (k <= F.col("rows_before") + F.col("rows_at"))
    cuts = cumulative_counts(usable, "open_time").select(F.explode(F.filter(sizes, reached)), "open_time")
    at = dict(cuts.collect())
    return [row | {"cut_time": at.get(row["k"])} for row in out]


def retrain_on_history(history: DataFrame, cutoffs: DataFrame | None = None, model_path: str | None = None) -> DataFrame:
    """Refit on the history known at each cutoff, independently, and score each refit.

    The training rows of a cutoff are all usable rows before its cut, so each row
    is read once: co-moments are taken per segment of time between cuts, and those
    of a cutoff are merged from its segments.  Only test rows are scored once for
    every cutoff that tests them.  The driver holds a few numbers per cutoff, and
    there is one cutoff a month unless ``cutoffs`` says otherwise.
    """
    spark, width = history.sparkSession, len(MODEL_FEATURES)
    cutoffs = cutoffs if cutoffs is not None else monthly_cutoffs(history)
    instants = sorted(row[0] for row in cutoffs.select("cutoff").dropna().distinct().collect())
    usable = usable_rows(history, MODEL_FEATURES).select("id", "open_time", "features", "label")
    splits = _split_at_cutoffs(history, usable, instants)

    cuts = sorted({row["cut_time"] for row in splits if row["cut_time"]})
    train = usable.withColumn("segment", time_segment(cuts)).filter(F.col("segment") < len(cuts))
    last = train.groupBy("segment").agg(F.max("open_time").alias("train_max_time"))
    parts = moments(train, ["segment"], width, "features", "label").join(last, "segment").toPandas().sort_values("segment")
    merged = dict(zip(parts["segment"], zip(running_moments(parts, width), parts["train_max_time"]), strict=True))
    fits = {}
    for row in splits:
        before = [s for s in merged if row["cut_time"] and s <= cuts.index(row["cut_time"])]
        sums, latest = merged[max(before)] if before else ({"n": 0}, None)
        row["train_rows"] = int(sums["n"])
        row["test_rows"] = row["usable_rows"] - row["train_rows"] if row["cut_time"] else 0
        row["train_max_time"] = latest and latest.to_pydatetime()
        row["test_min_time"] = row["cut_time"]
        if before:
            fits[row["cutoff"]] = solve_standardised_ridge(sums, width, M.REG_PARAM)

    counts = "loaded_rows bigint, usable_rows bigint, k bigint, train_rows bigint, test_rows bigint"
    times = "cutoff timestamp_ntz, cut_time timestamp_ntz, train_max_time timestamp_ntz, test_min_time timestamp_ntz"
    audit = audit_columns(spark.createDataFrame(splits, f"{times}, {counts}"))
    failed = F.col("status").isin(*FAILURE_STATUSES)
    passing = [row[0] for row in audit.filter(~failed).select("cutoff").collect()]
    models = spark.createDataFrame([{"cutoff": c, **fits[c]} for c in passing], f"cutoff timestamp_ntz, {MODEL_COLUMNS}")
    if model_path:
        models.write.mode("overwrite").parquet(f"{model_path}/by_cutoff")
        models = spark.read.parquet(f"{model_path}/by_cutoff")
        latest = models.agg(F.max("cutoff").alias("cutoff"))
        models.join(latest, "cutoff").write.mode("overwrite").parquet(f"{model_path}/served")

    tested = [row for row in splits if row["cutoff"] in set(passing)]
    spans = F.arrays_zip(
        _instants(row["cut_time"] for row in tested).alias("start"), _instants(row["cutoff"] for row in tested).alias("end")
    )
    in_span = lambda span: (span["start"] <= F.col("open_time")) & (F.col("open_time") < span["end"])
    test = usable.withColumn("span", F.explode(F.filter(spans, in_span))).withColumn("cutoff", F.col("span.end"))
    metrics = regression_metrics(grouped_predictions(test, models, ["cutoff"]), ["cutoff"])
    return audit.join(metrics.drop("rows"), "cutoff", "left").select("cutoff", *PER_KEY_COLUMNS)


def walk_forward_backtest(history: DataFrame, out_dir: str) -> DataFrame:
    """Errors per calendar month of the model that was live then, beside those of a no-change forecast.

    The model is refitted at the start of every month, as in :func:`retrain_on_history`; a refit
    that fails its audit never goes live, and the one before stays.  So no row is
    scored by a model that has seen it or any later row.  Every row's prediction is written to
    ``<out_dir>/predictions`` with its label and the cutoff of its model.
    """
    spark = history.sparkSession
    retrain_on_history(history, model_path=f"{out_dir}/models")
    models = spark.read.parquet(f"{out_dir}/models/by_cutoff")
    instants = sorted(row[0] for row in models.select("cutoff").collect())
    live = F.array_max(F.filter(_instants(instants), lambda t: t <= F.col("open_time")))
    rows = usable_rows(history, MODEL_FEATURES).withColumn("cutoff", live).select("id", "open_time", "close", "features", "label", "cutoff")
    predicted = grouped_predictions(rows, models, ["cutoff"]).drop("features", "features_scaled")
    predicted.withColumnRenamed("cutoff", "model_cutoff").write.mode("overwrite").parquet(f"{out_dir}/predictions")
    scored = spark.read.parquet(f"{out_dir}/predictions").withColumn("month", _month_start(F.col("open_time")))
    keys = ["month", "model_cutoff"]
    unchanged = regression_metrics(scored, keys, p="close").select(*keys, F.col("rmse").alias("naive_rmse"))
    return regression_metrics(scored, keys).join(unchanged, keys).select(*keys, "rows", "rmse", "mae", "r2", "naive_rmse")


def feature_drift(history: DataFrame, served: DataFrame) -> DataFrame:
    """Per model feature, how far the values that callers send lie from those of the training rows.

    ``shift`` is the distance of the means in training deviations; ``outside_rows`` counts served
    values beyond the range of the training values, NaN included.  Both tables are read once,
    and only the bounds of the training values pass between them.
    """
    train = split_by_time(usable_rows(history, MODEL_FEATURES), fail_on_empty=False).frame.filter(F.col("split") == "train")
    value = lambda i: F.col("features")[i]
    learned = train.agg(*[
        F.struct(F.avg(value(i)).alias("mean"), F.stddev_samp(value(i)).alias("sd"), F.min(value(i)).alias("low"), F.max(value(i)).alias("high"))
        for i in range(len(MODEL_FEATURES))
    ]).first()
    sent = [F.col("return_val" if c == "return" else c) for c in MODEL_FEATURES]
    sums = [F.count(F.lit(1)).alias("n")]
    for i, (c, known) in enumerate(zip(sent, learned, strict=True)):
        outside = (c < F.lit(known["low"])) | (c > F.lit(known["high"]))
        sums += [F.avg(c).alias(f"mean_{i}"), F.count_if(outside).alias(f"outside_{i}")]
    rows = []
    for i, (name, known) in enumerate(zip(MODEL_FEATURES, learned, strict=True)):
        mean, sd = (F.lit(known[k]).cast("double") for k in ("mean", "sd"))
        rows.append(F.struct(
            F.lit(name).alias("feature"), mean.alias("train_mean"), sd.alias("train_stddev"), F.col(f"mean_{i}").alias("served_mean"),
            F.try_divide(F.col(f"mean_{i}") - mean, sd).alias("shift"), F.col(f"outside_{i}").alias("outside_rows"),
            F.try_divide(F.col(f"outside_{i}"), F.col("n")).alias("outside_share"),
        ))
    return served.agg(*sums).select(F.inline(F.array(*rows)))


__all__ = [
    "PreparedSets",
    "SplitError",
    "split_and_scale",
    "prepare_training_sets",
    "fit_linear",
    "predict",
    "predicted_vs_actual",
    "model_roundtrip",
    "train_forest",
    "compare_models",
    "notebook_training_run",
    "per_key_linear_models",
    "retrain_on_history",
    "monthly_cutoffs",
    "walk_forward_backtest",
    "feature_drift",
]
