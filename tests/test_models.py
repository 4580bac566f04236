"""Model fits checked against closed forms, NumPy, each other, and their saved copies."""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from barflow.ml import models as M
from barflow.ml import ridge
from barflow.plans import training
from barflow.sources.tables import read_table


def _ridge_numpy(z, y, lam=0.01):
    """The documented objective, minimised with NumPy's normal equations."""
    zc = z - z.mean(axis=0)
    yc = y - y.mean()
    cov = zc.T @ zc / len(y)
    sd_y = y.std()
    w = np.linalg.solve(cov + (lam / sd_y) * np.diag(np.diag(cov)), zc.T @ yc / len(y))
    return y.mean() - w @ z.mean(axis=0), w


def test_one_feature_ridge_matches_closed_form(spark):
    df = spark.createDataFrame([([-1.0], 2.0), ([0.0], 5.0), ([1.0], 5.0)], "features_scaled array<double>, label double")
    model = M.linear_regression().fit(M.as_training_input(df))
    assert model.coefficients[0] == pytest.approx(1.489468, abs=1e-6)
    assert model.intercept == pytest.approx(4.0, abs=1e-9)


def test_linear_fit_matches_numpy_on_history(spark, sf01):
    history = read_table(spark, sf01, "silver_history")
    scaled, _, _ = training.split_and_scale(spark, history, strict=False)
    train = scaled.filter("split = 'train'").select("features_scaled", "label").collect()
    z = np.array([r["features_scaled"] for r in train])
    y = np.array([r["label"] for r in train])
    b, w = _ridge_numpy(z, y)
    model = M.linear_regression().fit(M.as_training_input(scaled.filter("split = 'train'")))
    assert model.intercept == pytest.approx(b, rel=1e-6)
    np.testing.assert_allclose(model.coefficients.toArray(), w, rtol=1e-5, atol=1e-6 * np.abs(w).max())


def test_grouped_ridge_equals_mllib_per_group(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g, n in (("A", 300), ("B", 50)):
        x = rng.normal(size=(n, 3)) * [1.0, 10.0, 0.1] + [5.0, -2.0, 0.0]
        y = x @ [2.0, -0.5, 30.0] + rng.normal(size=n)
        rows += [(g, [float(v) for v in xi], float(yi)) for xi, yi in zip(x, y)]
    df = spark.createDataFrame(rows, "g string, features array<double>, label double")
    grouped = {r["g"]: r for r in ridge.fit_grouped_ridge(df, ["g"], 3).collect()}
    for g in ("A", "B"):
        part = df.filter(F.col("g") == g)
        scaler = M.StandardScaler(inputCol="v", outputCol=M.SCALED_VECTOR, withMean=True, withStd=True)
        vec = part.withColumn("v", array_to_vector("features"))
        scaled = scaler.fit(vec).transform(vec)
        model = M.linear_regression().fit(scaled)
        assert grouped[g]["intercept"] == pytest.approx(model.intercept, rel=1e-7)
        np.testing.assert_allclose(grouped[g]["coefficients"], model.coefficients.toArray(), rtol=1e-6)


def test_metrics_case(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)], "label double, prediction double")
    m = ridge.regression_metrics(df).first()
    assert m["rows"] == 3
    assert m["rmse"] == pytest.approx(1.154701, abs=1e-6)
    assert m["mae"] == pytest.approx(0.666667, abs=1e-6)
    assert m["r2"] == pytest.approx(-1.0)


def test_constant_label_has_no_r2(spark):
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "label double, prediction double")
    assert ridge.regression_metrics(df).first()["r2"] is None


def test_scaler_uses_training_rows_only(spark, sf01):
    history = read_table(spark, sf01, "silver_history")
    a, _, _ = training.split_and_scale(spark, history, strict=False)
    # Change every test row's features: training outputs must not move.
    cut = a.filter("split = 'test'").agg(F.min("open_time")).first()[0]
    shifted = history.withColumn("high", F.when(F.col("open_time") >= F.lit(cut), F.col("high") * 3).otherwise(F.col("high")))
    b, _, _ = training.split_and_scale(spark, shifted, strict=False)
    left = {r["id"]: r["features_scaled"] for r in a.filter("split = 'train'").collect()}
    right = {r["id"]: r["features_scaled"] for r in b.filter("split = 'train'").collect()}
    assert left.keys() == right.keys()
    assert all(np.allclose(left[k], right[k]) for k in left)
    means = np.mean(np.array(list(left.values())), axis=0)
    np.testing.assert_allclose(means, 0.0, atol=1e-9)


def test_pipeline_round_trip_scores_the_same(spark, sf001):
    history = read_table(spark, sf001, "silver_history")
    out_dir = tempfile.mkdtemp(prefix="barflow-test-")
    sets = training.prepare_training_sets(spark, history, out_dir, strict=False)
    model = training.fit_linear(sets)
    pairs, loaded = training.model_roundtrip(sets, model, os.path.join(out_dir, "pipeline"))
    rows = pairs.collect()
    assert len(rows) == sets.test.count() and rows
    assert all(r["prediction_before"] == r["prediction_after"] for r in rows)
    # Saving again over the same folder replaces it.
    again, _ = training.model_roundtrip(sets, model, os.path.join(out_dir, "pipeline"))
    assert again.count() == len(rows)


def test_forest_predictions_stay_within_training_labels(spark, sf001):
    history = read_table(spark, sf001, "silver_history")
    out_dir = tempfile.mkdtemp(prefix="barflow-test-")
    sets = training.prepare_training_sets(spark, history, out_dir, strict=False)
    forest = M.random_forest(num_trees=10).fit(M.as_training_input(sets.train))
    lo, hi = sets.train.agg(F.min("label"), F.max("label")).first()
    scored = training.predict(forest, sets.test)
    p_lo, p_hi = scored.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo - 1e-9 <= p_lo and p_hi <= hi + 1e-9
    m = ridge.regression_metrics(scored).first()
    assert 0 <= m["mae"] <= m["rmse"] and (m["r2"] is None or m["r2"] <= 1)


def test_models_beat_the_mean_on_a_learnable_series(spark):
    n = 2000
    closes = [100 + 10 * math.sin(i / 20) for i in range(n + 10)]
    rows = []
    for i in range(10, n):
        prev = closes[i - 1]
        ma5 = sum(closes[i - 5 : i]) / 5
        ma10 = sum(closes[i - 10 : i]) / 10
        feats = [ma5, closes[i] + 0.5, closes[i] - 0.5, prev, closes[i], ma10, prev, (closes[i] - prev) / prev]
        rows.append((i, feats, closes[i + 10] if i + 10 < len(closes) else closes[-1]))
    df = spark.createDataFrame(rows, "id long, features array<double>, label double")
    train = df.filter("id < 1600")
    test = df.filter("id >= 1600")
    scaler = M.StandardScaler(inputCol="v", outputCol=M.SCALED_VECTOR, withMean=True, withStd=True)
    fitted_scaler = scaler.fit(train.withColumn("v", array_to_vector("features")))

    def prep(d):
        return fitted_scaler.transform(d.withColumn("v", array_to_vector("features")))

    baseline = test.agg(F.stddev_pop("label")).first()[0]
    for est in (M.linear_regression(), M.random_forest(num_trees=20), M.gradient_boosted_trees(max_iter=20)):
        scored = est.fit(prep(train)).transform(prep(test))
        rmse = ridge.regression_metrics(scored).first()["rmse"]
        assert rmse < baseline


def test_no_task_holds_more_of_the_training_rows_as_these_grow(spark, monkeypatch):
    monkeypatch.setattr(M, "ROWS_PER_TASK", 500)
    for n in (500, 20_000):
        rows = spark.range(n).coalesce(1).selectExpr("id", "array(double(id)) features_scaled", "double(id) label")
        tasks = M.as_tree_input(rows, "id").rdd.map(lambda r: r.label).glom().collect()
        assert max(map(len, tasks)) < 700 and sorted(sum(tasks, [])) == list(range(n))
