"""The choice of features, and what invented labels cost."""

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from barflow import schemas
from barflow.ml import models as M
from barflow.ml.splits import SplitError
from barflow.plans import etl, studies
from bars import bar, bars_frame


def test_feature_lists_are_judged_as_by_separate_fits(spark, sf001):
    history = spark.read.parquet(f"{sf001}/silver_history.parquet")
    workspace = tempfile.mkdtemp(prefix="barflow-choice-")
    assert studies.chosen_pipeline(spark, workspace) is None
    judged = {r.feature_list: r for r in studies.choose_feature_list(spark, history, workspace).collect()}
    assert [r.chosen for r in sorted(judged.values(), key=lambda r: r.mean_rmse)] == [True, False, False]

    features = studies.FEATURE_LISTS["flow"]
    needed = [*{c for names in studies.FEATURE_LISTS.values() for c in names}, "close_t_plus_10"]
    rows = history.toPandas().sort_values(["open_time", "id"])
    rows = rows[rows[needed].map(math.isfinite).all(axis=1)].rename(columns={"close_t_plus_10": "label"})
    cuts = [rows.open_time.iloc[i * len(rows) // 5 - 1] for i in range(1, 5)]
    errors = []
    for start, end in zip(cuts, [*cuts[1:], None]):
        test = rows[(rows.open_time >= start) & ((rows.open_time < end) if end else True)]
        train = spark.createDataFrame(rows[rows.open_time < start][[*features, "label"]])
        scaler = M.fit_scaler(train, features)
        model = M.linear_regression().fit(M.as_training_input(M.with_scaled(train, scaler, features)))
        scored = M.bundle(scaler, model, features).transform(spark.createDataFrame(test[[*features, "label"]]))
        errors.append(scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).first()[0])
    assert judged["flow"].mean_rmse == pytest.approx(sum(errors) / 4, rel=1e-6)
    best = next(name for name, r in judged.items() if r.chosen)
    assert studies.chosen_pipeline(spark, workspace).stages[0].getInputCols() == studies.FEATURE_LISTS[best]
    with pytest.raises(SplitError):
        studies.choose_feature_list(spark, history.limit(3), workspace)


def test_model_trained_on_invented_labels_is_worse_on_real_prices(spark):
    price = lambda i: 100 + 10 * math.sin(i / 7) + i % 5
    bars = bars_frame(spark, [bar("A", i, price(i)) for i in range(700)])
    workspace = tempfile.mkdtemp(prefix="barflow-study-")
    real = etl.merge_history(spark, spark.createDataFrame([], schemas.SILVER_HISTORY), bars, workspace)
    invented = real.withColumn("close_t_plus_10", F.when(F.col("id") % 3 == 0, 150.0).otherwise(F.col("close_t_plus_10")))
    keep = lambda rows: rows.persist()
    same = {r.model: r for r in studies.label_repair_study(spark, real, keep).collect()}
    assert same["stored"][1:] == same["real"][1:] and same["real"].wrong_labels == 0
    study = {r.model: r for r in studies.label_repair_study(spark, invented, keep).collect()}
    assert study["real"].wrong_labels == 0 and study["stored"].rmse > 2 * study["real"].rmse
    assert study["real"].rmse == pytest.approx(same["real"].rmse)
    assert abs(study["stored"].wrong_labels - study["stored"].train_rows / 3) <= 1
