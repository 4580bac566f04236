"""Training and scoring jobs by value: against NumPy fits on the same rows, and with small trees for the long fits."""

from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow import jobs
from barflow.ml import models as M
from barflow.ml import splits as S
from barflow.plans import training
from barflow.schemas import MODEL_FEATURES

METRICS = ["rmse", "mae", "r2"]


class NumpyFit:
    """Ridge on standardised features, fitted to the train rows of a history that is split by time."""

    def __init__(self, history):
        sets = S.split_by_time(S.usable_rows(history)).frame.select("id", "open_time", "split", "features", "label").toPandas()
        self.test = sets[sets["split"] == "test"]
        train = sets[sets["split"] == "train"]
        x, y = np.stack(train["features"]), train["label"].to_numpy()
        self.mean, self.sd, self.bias = x.mean(axis=0), x.std(axis=0, ddof=1), y.mean()
        z = (x - self.mean) / self.sd
        cov = z.T @ z / len(y)
        self.weights = np.linalg.solve(cov + 0.01 / y.std() * np.diag(np.diag(cov)), z.T @ (y - self.bias) / len(y))

    def predict(self, x):
        return self.bias + (x - self.mean) / self.sd @ self.weights

    def metrics(self):
        y = self.test["label"].to_numpy()
        error = self.predict(np.stack(self.test["features"])) - y
        return [np.sqrt((error**2).mean()), np.abs(error).mean(), 1 - (error**2).mean() / y.var()]


@pytest.fixture(scope="module")
def fit(spark, sf01):
    return NumpyFit(jobs.history(spark, sf01))


def test_predictions_stand_beside_their_labels(spark, sf01, fit):
    found = jobs.predicted_vs_actual_job(spark, sf01).toPandas().set_index("id").loc[fit.test["id"]]
    np.testing.assert_allclose(found["prediction"], fit.predict(np.stack(fit.test["features"])), rtol=1e-6)
    np.testing.assert_array_equal(found["label"], fit.test["label"])
    np.testing.assert_allclose(found["error"], found["prediction"] - found["label"])
    metrics = jobs.regression_metrics_job(spark, sf01).first()
    np.testing.assert_allclose([metrics[m] for m in METRICS], fit.metrics(), rtol=1e-6)


def test_preview_holds_the_earliest_rows_in_order(spark, sf001):
    sets, model = jobs._linear_run(spark, sf001, "preview")
    every = [(r["open_time"], r["id"]) for r in training.predicted_vs_actual(model, sets).collect()]
    preview = [(r["open_time"], r["id"]) for r in training.predicted_vs_actual(model, sets, limit=5).collect()]
    assert preview == sorted(every)[:5]


def test_scores_follow_from_the_request_alone(spark, sf01, fit):
    requests = jobs.validate_requests_job(spark, sf01).filter("valid").toPandas().set_index("request_id")
    found = jobs.score_batch_job(spark, sf01).toPandas().set_index("request_id").loc[requests.index]
    inputs = requests[[*MODEL_FEATURES[:-1], "return_val"]].to_numpy()
    np.testing.assert_allclose(found["prediction"], fit.predict(inputs), rtol=1e-6)


def test_models_per_symbol_equal_separate_fits(spark, sf01):
    history = jobs.history(spark, sf01)
    rows = [r for r in jobs.per_symbol_linear_models_job(spark, sf01).orderBy(F.desc("train_rows")).collect() if r["r2"] is not None]
    for row in rows[:2]:
        expected = NumpyFit(history.filter(F.col("symbol") == row["symbol"])).metrics()
        np.testing.assert_allclose([row[m] for m in METRICS], expected, rtol=1e-5)


def test_refits_at_cutoffs_equal_separate_fits(spark, sf01):
    history = jobs.history(spark, sf01)
    rows = jobs.retrain_on_history_job(spark, sf01).orderBy("cutoff").collect()
    for row in (rows[len(rows) // 2], rows[-1]):
        known = history.filter(F.col("open_time") < F.lit(str(row["cutoff"])).cast("timestamp_ntz"))
        np.testing.assert_allclose([row[m] for m in METRICS], NumpyFit(known).metrics(), rtol=1e-5)


def test_estimated_cut_lies_within_a_hundredth_of_the_rows(spark, sf01):
    found = jobs.approx_split_cut_job(spark, sf01).first()
    times = np.sort(S.usable_rows(jobs.history(spark, sf01)).select("open_time").toPandas()["open_time"].to_numpy())
    cut = np.datetime64(found["cut_time"])
    assert (found["n"], found["k"]) == (len(times), len(times) * 4 // 5) and cut in times
    assert (times < cut).sum() <= found["k"] + 0.01 * found["n"] and (times <= cut).sum() >= found["k"] - 0.01 * found["n"]


def test_production_parameters(spark):
    forest, boosted = M.random_forest(), M.gradient_boosted_trees()
    assert (forest.getNumTrees(), forest.getMaxDepth(), forest.getMinInstancesPerNode(), forest.getSeed()) == (100, 10, 5, 42)
    assert (boosted.getMaxIter(), boosted.getMaxDepth(), boosted.getStepSize(), boosted.getSeed()) == (100, 6, 0.1, 42)


def test_tree_jobs_with_small_trees(spark, sf001, monkeypatch):
    monkeypatch.setattr(M, "random_forest", partial(M.random_forest, num_trees=3, max_depth=3))
    monkeypatch.setattr(M, "gradient_boosted_trees", partial(M.gradient_boosted_trees, max_iter=3, max_depth=2))
    forest, boosted = jobs.fit_random_forest_job(spark, sf001).first(), jobs.fit_gbt_job(spark, sf001).first()
    assert (forest["trees"], boosted["trees"]) == (3, 3)
    compared = {r["model"]: r for r in jobs.compare_models_job(spark, sf001).collect()}
    trained = jobs.train_forest_job(spark, sf001).first()
    assert set(compared) == {"linear", "random_forest", "gbt"}
    for other in (compared["random_forest"], trained):
        assert [other[m] for m in METRICS] == pytest.approx([forest[m] for m in METRICS])
    assert compared["gbt"]["rmse"] == pytest.approx(boosted["rmse"])
    assert [compared["linear"][m] for m in METRICS] == pytest.approx(NumpyFit(jobs.history(spark, sf001)).metrics())
    study = jobs.notebook_training_run_job(spark, sf001).collect()
    assert {r["model"] for r in study} == set(compared) and len({(r["train_rows"], r["test_rows"]) for r in study}) == 1
    assert all(0 < r["mae"] <= r["rmse"] for r in study)


def test_missing_column_is_named_before_any_job_runs(spark, sf001):
    with pytest.raises(S.SplitError, match="MA_5"):
        S.usable_rows(jobs.history(spark, sf001).drop("MA_5"))
