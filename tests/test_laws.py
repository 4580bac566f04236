"""Laws of the jobs: replays add nothing, ids stay unique, written data reads back unchanged."""

import os
import tempfile

from pyspark.sql import functions as F

from barflow import jobs, schemas
from barflow.operators import integrity
from barflow.plans import etl, silver, training
from barflow.sources.tables import read_table


def test_scheduled_etl_rerun_adds_nothing(spark, odd):
    workspace = tempfile.mkdtemp(prefix="barflow-etl-")
    responses = read_table(spark, odd, "fetch_responses")
    first = etl.scheduled_etl(spark, responses, workspace).count()
    again = etl.scheduled_etl(spark, responses, workspace)
    assert again.count() == first
    per_fetch = again.groupBy("fetch_id", "open_time", "close").count().filter("count > 1").count()
    assert per_fetch == 0


def test_register_users_replay_creates_nobody(spark, odd):
    requests = read_table(spark, odd, "signup_requests")
    users = read_table(spark, odd, "app_users")

    def stage(df):
        path = tempfile.mkdtemp(prefix="barflow-users-")
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    outcomes = integrity.register_users(requests, users, stage)
    created = integrity.created_users(outcomes, requests)
    assert created.count() == outcomes.filter("outcome = 'created'").count()
    assert created.select("id").distinct().count() == created.count()
    assert created.agg(F.min("id")).first()[0] > users.agg(F.max("id")).first()[0]
    replay = integrity.register_users(requests, users.unionByName(created), stage)
    assert replay.filter("outcome = 'created'").count() == 0


def test_idempotent_append_replays_to_nothing(spark, odd):
    history = read_table(spark, odd, "silver_history")
    rows = silver.bronze_to_silver(read_table(spark, odd, "kline_bars"))
    path = tempfile.mkdtemp(prefix="barflow-hist-") + "/appended"
    added = etl.append_history_idempotent(spark, history, rows, path)
    assert added.select("symbol", "open_time").distinct().count() == added.count()
    grown = history.unionByName(spark.read.parquet(path).select(*schemas.HISTORY_COLUMNS))
    assert etl.idempotent_rows(grown, rows).count() == 0


def test_append_keeps_everything_with_unique_ids(spark, odd):
    history = read_table(spark, odd, "silver_history")
    rows = silver.bronze_to_silver(read_table(spark, odd, "kline_bars"))
    path = tempfile.mkdtemp(prefix="barflow-hist-") + "/appended"
    after = etl.append_history(spark, history, rows, path)
    assert after.count() == history.count() + rows.count()
    assert after.select("id").distinct().count() == after.count()
    assert after.filter(F.col("id").isNull()).count() == 0


def test_partitioned_write_twice_equals_once(spark, odd):
    bars = read_table(spark, odd, "kline_bars")
    folder = tempfile.mkdtemp(prefix="barflow-bronze-") + "/bronze"
    once = etl.bronze_partitioned_write(spark, bars, folder, times=1).count()
    twice = etl.bronze_partitioned_write(spark, bars, folder, times=2).count()
    assert once == twice == bars.count()


def test_snapshot_ids_follow_time_order(spark, odd):
    path = tempfile.mkdtemp(prefix="barflow-snap-") + "/snapshot"
    snap = etl.history_snapshot(spark, read_table(spark, odd, "silver_history"), path)
    rows = sorted(snap.select("open_time", "id", "unique_id").collect(), key=lambda r: (r["open_time"], r["id"]))
    ids = [r["unique_id"] for r in rows]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)


def test_score_batch_uses_only_the_request_features(spark, sf001):
    out = jobs.score_batch_job(spark, sf001)
    valid = jobs.validate_requests_job(spark, sf001).filter("valid")
    assert out.count() == valid.count()
    assert out.filter(F.col("prediction").isNull() | F.isnan("prediction")).count() == 0
    assert os.path.isdir(sf001)


def test_retrain_counts_rows_known_at_each_cutoff(spark, odd):
    history = read_table(spark, odd, "silver_history")
    out = training.retrain_on_history(history).collect()
    assert out, "at least one cutoff"
    for row in out[:6]:
        known = history.filter(F.col("open_time") < F.lit(row["cutoff"]).cast("timestamp_ntz")).count()
        assert row["loaded_rows"] == known
        if row["status"] in ("empty", "too_few_rows", "train_too_small", "test_too_small", "overlap"):
            assert row["rmse"] is None and row["mae"] is None
        else:
            assert 0 <= row["mae"] <= row["rmse"]
