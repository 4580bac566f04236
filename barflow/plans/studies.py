"""Studies behind the choice of a model: which features it should read, and what its training labels are worth."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.columns import all_finite
from barflow.ml import models as M
from barflow.ml.ridge import (
    MODEL_COLUMNS,
    grouped_predictions,
    moments,
    regression_metrics,
    running_moments,
    solve_standardised_ridge,
)
from barflow.ml.splits import TRAIN_RATIO, SplitError, check_audit, split_audit, split_by_time
from barflow.operators.features import silver_features
from barflow.operators.integrity import greatest_per_key
from barflow.operators.sequence import cumulative_counts
from barflow.plans.training import metrics_row, time_segment
from barflow.schemas import BAR_VALUES, DERIVED, HISTORY_COLUMNS, LABEL, MODEL_FEATURES
from barflow.sources.commits import commit_run, latest_run, new_run, write_part

# Features of the scheduled training run, of the notebook's study, and of traded volume, in vector order.
FEATURE_LISTS = {
    "scheduled": MODEL_FEATURES,
    "notebook": ["close", "MA_10", "MA_5", "prev_close"],
    "flow": ["return", "MA_5", "MA_10", "taker_ratio", "volume"],
}
PERIODS = 4


def _period_starts(usable: DataFrame, periods: int) -> list:
    """Times of the rows that end the first, second, ... of ``periods + 1`` equal shares."""
    counts = cumulative_counts(usable, "open_time").persist()
    try:
        n = counts.agg(F.sum("rows_at")).first()[0] or 0
        positions = [i * n // (periods + 1) for i in range(1, periods + 1)]
        reached = lambda k: (k > F.col("rows_before")) & (k <= F.col("rows_before") + F.col("rows_at"))
        wanted = F.array(*[F.lit(k) for k in sorted(set(positions))]).cast("array<bigint>")
        at = dict(counts.select(F.explode(F.filter(wanted, reached)), "open_time").collect())
    finally:
        counts.unpersist()
    if not positions[0]:
        raise SplitError(f"{n} usable rows are too few for {periods} periods")
    return [at[k] for k in positions]


def _of_features(sums: dict, positions: Sequence[int]) -> dict:
    """Co-moments of some of the features, taken from those of all."""
    out = {"n": sums["n"], "my": sums["my"], "vy": sums["vy"]}
    for j, a in enumerate(positions):
        out |= {f"{name}{j}": sums[f"{name}{a}"] for name in ("mx", "sx", "cy")}
        out |= {f"c{j}_{j + l}": sums[f"c{min(a, b)}_{max(a, b)}"] for l, b in enumerate(positions[j:])}
    return out


def choose_feature_list(
    spark: SparkSession, history: DataFrame, workspace: str, lists: dict[str, list[str]] = FEATURE_LISTS, periods: int = PERIODS
) -> DataFrame:
    """Mean test error of each feature list over successive periods; the best list is refitted on all rows and saved.

    Every period is tested with models of all rows before it.  Co-moments of all features are taken once per
    period and merged, so the rows are read once for all fits and once for all tests.  Only rows that every list can use
    count.  The saved pipeline takes the place of the one before, see :func:`chosen_pipeline`.
    """
    run, names = new_run(), sorted({c for features in lists.values() for c in features})
    usable = history.filter(all_finite(map(F.col, (*names, LABEL)))).select("open_time", *names, F.col(LABEL).alias("label"))
    usable = write_part(usable, f"{workspace}/rows", run)
    rows = usable.withColumn("segment", time_segment(_period_starts(usable, periods)))
    width = len(names)
    parts = moments(rows.withColumn("features", F.array(*names)), ["segment"], width, "features", "label").toPandas().sort_values("segment")
    if list(parts["segment"]) != list(range(periods + 1)):
        raise SplitError("a period holds no rows of its own")
    known = running_moments(parts, width)
    models = [
        {"feature_list": name, "segment": i + 1, **solve_standardised_ridge(_of_features(known[i], [names.index(c) for c in features]), len(features), M.REG_PARAM)}
        for name, features in lists.items()
        for i in range(periods)
    ]
    models = F.broadcast(spark.createDataFrame(models, f"feature_list string, segment int, {MODEL_COLUMNS}"))
    views = F.array(*[F.struct(F.lit(name).alias("feature_list"), F.array(*features).alias("features")) for name, features in lists.items()])
    tests = rows.filter("segment > 0").select("segment", "label", F.inline(views))
    keys = ["feature_list", "segment"]
    errors = regression_metrics(grouped_predictions(tests, models, keys), keys)
    mean_rmse = dict(errors.groupBy("feature_list").agg(F.avg("rmse")).collect())
    best = min(lists, key=mean_rmse.__getitem__)

    scaler = M.fit_scaler(usable, lists[best])
    model = M.linear_regression().fit(M.as_training_input(M.with_scaled(usable, scaler, lists[best])))
    M.bundle(scaler, model, lists[best]).save(f"{workspace}/pipelines/run={run}")
    commit_run(spark, f"{workspace}/versions", run)
    return spark.createDataFrame([(name, mean_rmse[name], name == best) for name in lists], "feature_list string, mean_rmse double, chosen boolean")


def chosen_pipeline(spark: SparkSession, workspace: str) -> PipelineModel | None:
    """The pipeline that the latest complete choice has saved."""
    run = latest_run(spark, f"{workspace}/versions")
    return PipelineModel.load(f"{workspace}/pipelines/run={run}") if run else None


def label_repair_study(
    spark: SparkSession, history: DataFrame, stage: Callable[[DataFrame], DataFrame], ratio=TRAIN_RATIO
) -> DataFrame:
    """What invented labels and fills cost: a model trained on stored values beside one trained on real ones.

    Stored labels, previous closes, returns and averages were computed and mean-filled within short batches.  The real
    ones run over each symbol's whole series, one row a minute, that with the greatest id.  Rows count if every value is
    finite in both versions.  Both models are tested on later rows with real features and real labels.  ``stage``
    stores the rows, which are read several times.
    """
    derived = [c for c in (*MODEL_FEATURES, LABEL) if c in DERIVED]
    counted = greatest_per_key(history.select(*HISTORY_COLUMNS), ["symbol", "open_time"], ["id"])
    series = counted.select("id", "symbol", "open_time", *BAR_VALUES, F.struct(*derived).alias("stored"))
    rows = silver_features(series, order=["open_time"])
    values = [*map(F.col, (*MODEL_FEATURES, LABEL)), *[F.col("stored")[c] for c in derived]]
    rows = stage(rows.select("id", "symbol", "open_time", *MODEL_FEATURES, LABEL, "stored",
                             all_finite(values).alias("usable")))
    split = split_by_time(rows.filter("usable").drop("usable"), ratio, fail_on_empty=False)
    check_audit(split_audit(spark, rows.count(), split).first())
    train, test = (split.frame.filter(F.col("split") == part).withColumn("label", F.col(LABEL)) for part in ("train", "test"))
    stored = train.withColumns({c: F.col("stored")[c] for c in derived}).withColumn("label", F.col(LABEL))
    wrong = F.count_if(F.col("stored")[LABEL] != F.col(LABEL))
    counts = train.agg(F.count(F.lit(1)).alias("rows"), wrong.alias("wrong")).first()
    results = []
    for name, known, wrong_labels in (("stored", stored, counts["wrong"]), ("real", train, 0)):
        scaler = M.fit_scaler(known)
        model = M.linear_regression().fit(M.as_training_input(M.with_scaled(known, scaler)))
        metrics = metrics_row(name, M.bundle(scaler, model).transform(test), counts["rows"])
        results.append(metrics.withColumn("wrong_labels", F.lit(wrong_labels).cast("bigint")))
    return reduce(DataFrame.unionByName, results).select("model", "train_rows", "test_rows", "wrong_labels", "rmse", "mae", "r2")
