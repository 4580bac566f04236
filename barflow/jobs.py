"""Runnable jobs: each takes a session and the folder of input tables and returns its result.

The input folder holds one Parquet dataset per table (``kline_bars.parquet``,
``silver_history.parquet``, ...).  Jobs that write tables or models put them
in a fresh run folder below the session's output root (see
:mod:`barflow.session`), and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import schemas
from barflow.ml import models as M
from barflow.ml import splits as S
from barflow.ml.ridge import regression_metrics as grouped_metrics
from barflow.operators import features as feat
from barflow.operators import integrity, quality, reports
from barflow.operators.sequence import row_numbers
from barflow.plans import backfill, etl, serving, silver, studies, training
from barflow.session import new_run_dir
from barflow.sources import events as event_bars
from barflow.sources import payloads
from barflow.sources.tables import read_table, write_by_day

# ---------------------------------------------------------------- inputs


def bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kline_bars")


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "silver_history")


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_responses")


def users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_users")


# ---------------------------------------------------------------- single features


def _single_feature(spark, tables_dir, features, columns) -> DataFrame:
    rows = feat.distinct_bars(bars(spark, tables_dir))
    out = feat.with_sequence(rows, features, order=feat.close_order(rows))
    return out.select(*columns)


def prev_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous close of each deduplicated bar within its symbol."""
    return _single_feature(
        spark, tables_dir, [feat.prev_close_feature()], ["symbol", "open_time", "close", "prev_close"]
    )


def simple_return_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous close and simple return of each deduplicated bar within its symbol."""
    out = prev_close_job(spark, tables_dir)
    return feat.with_simple_return(out).select("symbol", "open_time", "close", "prev_close", "return")


def future_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label: close ten bars later within the symbol."""
    return _single_feature(
        spark, tables_dir, [feat.label_feature()], ["symbol", "open_time", "close", "close_t_plus_10"]
    )


def moving_average_5_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the five previous closes, current bar excluded."""
    return _single_feature(
        spark, tables_dir, [feat.moving_average_feature(5, "MA_5")], ["symbol", "open_time", "close", "MA_5"]
    )


def moving_average_10_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the ten previous closes, current bar excluded."""
    return _single_feature(
        spark, tables_dir, [feat.moving_average_feature(10, "MA_10")], ["symbol", "open_time", "close", "MA_10"]
    )


def taker_ratio_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taker share of each landed bar's base volume."""
    b = bars(spark, tables_dir)
    return feat.with_taker_ratio(b).select("symbol", "open_time", "fetch_id", "taker_ratio")


def history_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver features over each symbol's whole series, no fills, known labels only."""
    return feat.history_features(bars(spark, tables_dir)).select(*schemas.SILVER_COLUMNS)


def time_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-based position of every history row by (open_time, id), all symbols together."""
    h = history(spark, tables_dir).select("id", "open_time")
    return row_numbers(h, "open_time", ["id"]).select("id", "open_time", "time_index")


# ---------------------------------------------------------------- events


def bars_from_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute bars from the shared event log (each event is a trade)."""
    return event_bars.bars_from_events(read_table(spark, tables_dir, "events"))


def events_hourly_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars from events, cleaned as for Silver, then mean close by hour of day, which needs no features."""
    derived = event_bars.bars_from_events(read_table(spark, tables_dir, "events"))
    return silver.hourly_close(silver.clean_bars(derived))


# ---------------------------------------------------------------- payloads and Bronze


def decode_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every element of every status-200 body, cast leniently."""
    return payloads.decode_bars(responses(spark, tables_dir))


def rejected_payloads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses and elements that yield no Bronze bar, with one reason each."""
    return payloads.rejected_payloads(responses(spark, tables_dir))


def ingest_bronze_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode responses, write Bronze and the quarantine, return Bronze."""
    return etl.ingest_bronze(spark, responses(spark, tables_dir), new_run_dir(spark, "ingest_bronze"))


def bronze_partitioned_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write Bronze partitioned by day twice over the same folder and read it back once."""
    path = new_run_dir(spark, "bronze_partitioned_write") + "/bronze"
    return etl.bronze_partitioned_write(spark, bars(spark, tables_dir), path, times=2)


# ---------------------------------------------------------------- Silver and history


def _staging(spark: SparkSession, folder: str):
    """A stage function: write a frame once below ``folder`` and continue from the written copy."""
    counter = iter(range(1_000_000))

    def stage(df: DataFrame) -> DataFrame:
        path = f"{folder}/stage-{next(counter)}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return stage


def bronze_to_silver_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled Silver per symbol, written partitioned by day and read back."""
    run = new_run_dir(spark, "bronze_to_silver")
    rows = silver.bronze_to_silver(bars(spark, tables_dir), stage=_staging(spark, f"{run}/staging"))
    write_by_day(rows, f"{run}/silver")
    return spark.read.schema(schemas.SILVER).parquet(f"{run}/silver").select(*schemas.SILVER_COLUMNS)


def silver_notebook_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notebook Silver per symbol (null policy between feature steps), written and read back."""
    path = new_run_dir(spark, "silver_notebook") + "/silver"
    silver.silver_notebook(bars(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.SILVER).parquet(path)


def _stored_silver(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    """Silver written once, since an append reads it several times."""
    rows = silver.bronze_to_silver(bars(spark, tables_dir))
    rows.write.parquet(f"{run}/silver")
    return spark.read.schema(rows.schema).parquet(f"{run}/silver")


def append_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History after appending Silver built from Bronze; overlaps and repeats kept."""
    run = new_run_dir(spark, "append_history")
    new_rows = _stored_silver(spark, tables_dir, run)
    path = f"{run}/history"
    return etl.append_history(spark, history(spark, tables_dir), new_rows, path)


def append_history_idempotent_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows appended because history lacked their (symbol, minute)."""
    run = new_run_dir(spark, "append_history_idempotent")
    new_rows = _stored_silver(spark, tables_dir, run)
    path = f"{run}/history"
    return etl.append_history_idempotent(spark, history(spark, tables_dir), new_rows, path)


def scheduled_etl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed fetch decoded, turned into Silver on its own and appended to history once."""
    return etl.scheduled_etl(spark, responses(spark, tables_dir), new_run_dir(spark, "scheduled_etl"))


def rebuild_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History built anew from all landed responses: last versions, real labels only."""
    return etl.rebuild_history(spark, responses(spark, tables_dir), new_run_dir(spark, "rebuild_history"))


def merge_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History with the landed bars merged in, and labels and features over the merged series."""
    return etl.merge_history(spark, history(spark, tables_dir), bars(spark, tables_dir), new_run_dir(spark, "merge_history"))


def backfill_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests for the minutes that no response delivered complete."""
    stage = _staging(spark, new_run_dir(spark, "backfill_plan"))
    return backfill.backfill_plan(stage(backfill.received_minutes(responses(spark, tables_dir))))


def conform_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History in the declared table's names, types and column order."""
    return etl.conform_history(history(spark, tables_dir))


def history_jdbc_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History appended over JDBC to an in-process database and read back by id ranges."""
    run = new_run_dir(spark, "history_jdbc_roundtrip").rsplit("/", 1)[-1].replace("-", "_")
    url = f"jdbc:derby:memory:{run};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    return etl.jdbc_roundtrip(spark, history(spark, tables_dir), url, "SILVER_HISTORY", properties=props)


def history_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All history in time order with a stable unique id, written as a snapshot."""
    path = new_run_dir(spark, "history_snapshot") + "/snapshot"
    return etl.history_snapshot(spark, history(spark, tables_dir), path)


# ---------------------------------------------------------------- quality


def null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_profile(bars(spark, tables_dir))


def impute_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.impute_mean(bars(spark, tables_dir), schemas.BAR_NUMERIC)


def impute_mode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.impute_mode(bars(spark, tables_dir), "number_of_trades")


def drop_null_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.drop_null_rows(bars(spark, tables_dir), ["volume"])


def null_policy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_policy(bars(spark, tables_dir)).frame


def duplicate_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_report(bars(spark, tables_dir))


def dedup_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedup_rows(bars(spark, tables_dir))


def bar_quality_by_symbol_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.bar_quality_by_symbol(bars(spark, tables_dir))


def revised_minutes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.revised_minutes(bars(spark, tables_dir))


# ---------------------------------------------------------------- reports


def gap_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing minutes and outages of each symbol's landed series, per day."""
    return reports.gap_report(bars(spark, tables_dir))


def label_horizon_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many minutes ahead each symbol's ten-row label lies."""
    return reports.label_horizon_report(bars(spark, tables_dir))


def hourly_close_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_close_report(history(spark, tables_dir))


def daily_volume_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_volume_report(history(spark, tables_dir))


def hourly_close_by_symbol_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hourly_close_by_symbol(history(spark, tables_dir))


def daily_volume_by_symbol_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_volume_by_symbol(history(spark, tables_dir))


def daily_volume_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_volume_dedup(history(spark, tables_dir))


def history_overlap_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.history_overlap_report(history(spark, tables_dir))


def late_bar_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_bar_report(bars(spark, tables_dir))


def resample_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly candles from the landed minute bars."""
    return reports.resample_bars(bars(spark, tables_dir))


def correlation_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.correlation_matrix(history(spark, tables_dir))


def user_directory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_directory(users(spark, tables_dir))


def prediction_activity_by_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.prediction_activity_by_user(read_table(spark, tables_dir, "prediction_log"), users(spark, tables_dir))


def orphan_predictions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return integrity.orphan_predictions(read_table(spark, tables_dir, "prediction_log"), users(spark, tables_dir))


def register_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every signup request; created users are appended to a user table."""
    requests = read_table(spark, tables_dir, "signup_requests")
    path = new_run_dir(spark, "register_users")
    outcomes = integrity.register_users(requests, users(spark, tables_dir), _staging(spark, path))
    outcomes.write.mode("overwrite").parquet(f"{path}/outcomes")
    stored = spark.read.parquet(f"{path}/outcomes")
    integrity.created_users(stored, requests).write.mode("append").parquet(f"{path}/app_users")
    return stored


# ---------------------------------------------------------------- training sets


def assemble_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.assemble_features(history(spark, tables_dir))


def split_by_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = S.split_by_time(S.usable_rows(history(spark, tables_dir)))
    return split.frame.select("id", "symbol", "open_time", "split")


def split_by_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.split_by_rows(S.usable_rows(history(spark, tables_dir))).select("id", "symbol", "open_time", "split")


def split_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = history(spark, tables_dir)
    split = S.split_by_time(S.usable_rows(h), fail_on_empty=False)
    return S.split_audit(spark, h.count(), split)


def approx_split_cut_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.approx_split_cut(S.usable_rows(history(spark, tables_dir)))


def purged_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = S.split_by_time(S.usable_rows(history(spark, tables_dir)))
    return S.purged_split(split.frame.select("id", "symbol", "open_time", "split"), purge_rows=10)


def scale_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    scaled, _, _ = training.split_and_scale(spark, history(spark, tables_dir), strict=False)
    return scaled.select("id", "split", "features_scaled")


def prepare_training_sets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sets = training.prepare_training_sets(spark, history(spark, tables_dir), new_run_dir(spark, "prepare_training_sets"))
    return sets.rows.select(*training.SETS_COLUMNS)


def _linear_run(spark: SparkSession, tables_dir: str, job: str):
    sets = training.prepare_training_sets(spark, history(spark, tables_dir), new_run_dir(spark, job))
    return sets, training.fit_linear(sets)


def fit_linear_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge coefficients on the standardised training features ('intercept' and the eight features)."""
    _, model = _linear_run(spark, tables_dir, "fit_linear")
    return M.coefficient_table(spark, model)


def regression_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sets, model = _linear_run(spark, tables_dir, "regression_metrics")
    return grouped_metrics(training.predict(model, sets.test))


def predicted_vs_actual_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sets, model = _linear_run(spark, tables_dir, "predicted_vs_actual")
    return training.predicted_vs_actual(model, sets)


def model_roundtrip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    sets, model = _linear_run(spark, tables_dir, "model_roundtrip")
    out, _ = training.model_roundtrip(sets, model, new_run_dir(spark, "model_roundtrip") + "/pipeline")
    return out


def _tree_summary(spark, name, model, sets) -> DataFrame:
    scored = training.predict(model, sets.test)
    nodes = int(getattr(model, "totalNumNodes", 0))
    trees = int(getattr(model, "getNumTrees", len(getattr(model, "trees", []))))
    return grouped_metrics(scored).select(
        F.lit(name).alias("model"),
        F.lit(trees).cast("bigint").alias("trees"),
        F.lit(nodes).cast("bigint").alias("total_nodes"),
        F.lit(sets.train.count()).cast("bigint").alias("train_rows"),
        F.col("rows").alias("test_rows"),
        "rmse",
        "mae",
        "r2",
    )


def fit_random_forest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The production forest on the standardised training features: size and test metrics."""
    sets = training.prepare_training_sets(spark, history(spark, tables_dir), new_run_dir(spark, "fit_random_forest"))
    model = M.random_forest().fit(M.as_tree_input(sets.train, "id"))
    return _tree_summary(spark, "random_forest", model, sets)


def fit_gbt_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The notebook's boosted trees on the standardised training features: size and test metrics."""
    sets = training.prepare_training_sets(spark, history(spark, tables_dir), new_run_dir(spark, "fit_gbt"))
    model = M.gradient_boosted_trees().fit(M.as_tree_input(sets.train, "id"))
    return _tree_summary(spark, "gbt", model, sets)


def train_forest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.train_forest(spark, history(spark, tables_dir), new_run_dir(spark, "train_forest"))


def compare_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training.compare_models(spark, history(spark, tables_dir), new_run_dir(spark, "compare_models"))


def notebook_training_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = new_run_dir(spark, "notebook_training_run")
    notebook = silver.silver_notebook(bars(spark, tables_dir))
    notebook.write.mode("overwrite").parquet(f"{run}/silver")
    return training.notebook_training_run(spark, spark.read.parquet(f"{run}/silver"), run)


def per_symbol_linear_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A model of its own for every symbol, with its test metrics."""
    path = new_run_dir(spark, "per_symbol_linear_models")
    return training.per_key_linear_models(history(spark, tables_dir), ["symbol"], _staging(spark, path), f"{path}/models")


def retrain_on_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_run_dir(spark, "retrain_on_history")
    return training.retrain_on_history(history(spark, tables_dir), model_path=path)


def walk_forward_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the periodically refitted model was worth, month by month."""
    return training.walk_forward_backtest(history(spark, tables_dir), new_run_dir(spark, "walk_forward_backtest"))


def feature_drift_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served feature values against those the model was trained on."""
    return training.feature_drift(history(spark, tables_dir), read_table(spark, tables_dir, "prediction_log"))


# ---------------------------------------------------------------- scoring


def _served_pipeline(spark: SparkSession, tables_dir: str, job: str):
    sets, model = _linear_run(spark, tables_dir, job)
    _, loaded = training.model_roundtrip(sets, model, new_run_dir(spark, job) + "/pipeline")
    return loaded


def validate_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.validate_requests(read_table(spark, tables_dir, "prediction_requests"))


def request_rejections_by_reason_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    validated = serving.validate_requests(read_table(spark, tables_dir, "prediction_requests"))
    return serving.rejections_by_reason(serving.request_outcomes(validated, users(spark, tables_dir)))


def score_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pipeline = _served_pipeline(spark, tables_dir, "score_batch")
    validated = serving.validate_requests(read_table(spark, tables_dir, "prediction_requests"))
    return serving.score_valid(pipeline, validated).select("request_id", "prediction")


def label_repair_study_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test errors of a model trained on stored labels and fills, and of one trained on recomputed values."""
    stage = _staging(spark, new_run_dir(spark, "label_repair_study"))
    return studies.label_repair_study(spark, history(spark, tables_dir), stage)


def choose_feature_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean test error of each feature list over the history; the best one is refitted and saved."""
    return studies.choose_feature_list(spark, history(spark, tables_dir), new_run_dir(spark, "choose_feature_list"))


def latest_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every symbol's price ten minutes ahead, from its newest landed bars."""
    return serving.latest_forecast(_served_pipeline(spark, tables_dir, "latest_forecast"), bars(spark, tables_dir))


def _score_and_log(spark: SparkSession, tables_dir: str, job: str):
    pipeline = _served_pipeline(spark, tables_dir, job)
    return serving.score_and_log(
        pipeline,
        read_table(spark, tables_dir, "prediction_requests"),
        users(spark, tables_dir),
        read_table(spark, tables_dir, "prediction_log"),
        new_run_dir(spark, job),
    )


def score_and_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    replies, _ = _score_and_log(spark, tables_dir, "score_and_log")
    return replies


def prediction_log_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, log_after = _score_and_log(spark, tables_dir, "prediction_log_append")
    return log_after


# ---------------------------------------------------------------- streams
#
# Each stream job runs its query until the input available now is processed,
# then starts it again from the same checkpoint, as a restart would; the
# second run finds nothing new.  The result is read from the sink.


def _stream(spark: SparkSession, tables_dir: str, name: str):
    from barflow.streaming.ingest import table_stream

    return table_stream(spark, tables_dir, name, schemas.TABLES[name])


def _run_twice(start) -> None:
    from barflow.streaming.ingest import run_available

    for _ in range(2):
        started = start()
        for query in started if isinstance(started, list) else [started]:
            run_available(query)


def stream_bronze_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze and quarantine kept current from a stream of landed responses."""
    from barflow.streaming import ingest

    paths = ingest.StreamPaths(new_run_dir(spark, "stream_bronze_ingest"))
    _run_twice(lambda: ingest.start_bronze_ingest(_stream(spark, tables_dir, "fetch_responses"), paths))
    return ingest.bronze_table(spark, paths)


def stream_silver_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed fetch turned into Silver on its own and appended to history once."""
    from barflow.streaming import ingest

    paths = ingest.StreamPaths(new_run_dir(spark, "stream_silver_batches"))
    _run_twice(lambda: ingest.start_silver_batches(spark, _stream(spark, tables_dir, "fetch_responses"), paths))
    return ingest.silver_history_table(spark, paths)


def stream_bar_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars with replayed copies dropped, exactly once."""
    from barflow.streaming import ingest

    paths = ingest.StreamPaths(new_run_dir(spark, "stream_bar_dedup"))
    _run_twice(lambda: ingest.start_bar_dedup(_stream(spark, tables_dir, "kline_bars"), paths))
    return ingest.deduplicated_bars(spark, paths)


def stream_daily_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily volume per symbol kept current as bars land, late bars included."""
    from barflow.streaming import ingest

    paths = ingest.StreamPaths(new_run_dir(spark, "stream_daily_volume"))
    _run_twice(lambda: ingest.start_daily_volume(_stream(spark, tables_dir, "kline_bars"), paths))
    return ingest.daily_volume_table(spark, paths)


def stream_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features on arriving bars per symbol, continued across fetches, late bars dropped."""
    from barflow.streaming import features as stream_feat
    from barflow.streaming.ingest import StreamPaths

    paths = StreamPaths(new_run_dir(spark, "stream_features"))
    _run_twice(lambda: stream_feat.start_stream_features(spark, _stream(spark, tables_dir, "kline_bars"), paths))
    return stream_feat.counted_features(spark, paths)


def stream_feature_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows appended once each, when final; bars land in four parts, and the stream restarts after each."""
    from barflow.streaming import features as stream_feat
    from barflow.streaming.ingest import StreamPaths, run_available

    paths = StreamPaths(new_run_dir(spark, "stream_feature_rows"))
    landing = paths.table("landing")
    for _ in stream_feat.land_in_order(bars(spark, tables_dir), landing, parts=4):
        landed = spark.readStream.schema(schemas.KLINE_BARS).parquet(landing)
        run_available(stream_feat.start_feature_rows(landed, paths))
    return stream_feat.feature_rows(spark, paths)


def stream_model_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served model's errors per symbol and day; bars land in four parts, and the stream restarts after each."""
    from barflow.streaming import features as stream_feat
    from barflow.streaming import metrics
    from barflow.streaming.ingest import StreamPaths, run_available

    pipeline = _served_pipeline(spark, tables_dir, "stream_model_metrics")
    paths = StreamPaths(new_run_dir(spark, "stream_model_metrics"))
    landing = paths.table("landing")
    for _ in stream_feat.land_in_order(bars(spark, tables_dir), landing, parts=4):
        landed = spark.readStream.schema(schemas.KLINE_BARS).parquet(landing)
        run_available(metrics.start_model_metrics(landed, pipeline, paths))
    return metrics.model_metrics(spark, paths)


def stream_scoring_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests answered and logged as they arrive, each exactly once."""
    from barflow.streaming import scoring
    from barflow.streaming.ingest import StreamPaths

    pipeline = _served_pipeline(spark, tables_dir, "stream_scoring")
    paths = StreamPaths(new_run_dir(spark, "stream_scoring"))
    _run_twice(
        lambda: scoring.start_stream_scoring(
            spark,
            _stream(spark, tables_dir, "prediction_requests"),
            pipeline,
            users(spark, tables_dir),
            read_table(spark, tables_dir, "prediction_log"),
            paths,
        )
    )
    return scoring.replies_table(spark, paths)


def stream_hourly_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean close by hour of day kept current from a stream of history rows."""
    from barflow.streaming import ingest

    paths = ingest.StreamPaths(new_run_dir(spark, "stream_hourly_close"))
    _run_twice(lambda: ingest.start_hourly_close(_stream(spark, tables_dir, "silver_history"), paths))
    return ingest.hourly_close_table(spark, paths)
