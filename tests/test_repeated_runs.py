"""Jobs that run again and again: nothing is lost, nothing repeats, and odd payloads stop no run."""

import tempfile

import pytest
from pyspark.sql import functions as F

from barflow import schemas
from barflow.plans import etl

BAR = '[{t},"1","2","0.5","1.5","10",{c},"15",3,"4","6","0"]'


def _body(minute: int, rows: int = 3) -> str:
    return "[" + ",".join(BAR.format(t=(minute + i) * 60_000, c=(minute + i) * 60_000 + 59_999) for i in range(rows)) + "]"


def _responses(spark, rows):
    """Made-up exchange responses: (fetch id, status, body)."""
    schema = "fetch_id bigint, symbol string, interval string, requested_limit int, fetched_at timestamp, status int, body string"
    return spark.createDataFrame([(i, "ABCDUSD", "1m", 15, None, status, body) for i, status, body in rows], schema)


def test_scheduled_runs_keep_every_fetch_when_an_early_one_was_rejected(spark):
    workspace = tempfile.mkdtemp(prefix="barflow-etl-")
    landed = [(1, 500, "down"), (2, 200, _body(100)), (3, 200, _body(200))]
    assert etl.scheduled_etl(spark, _responses(spark, landed), workspace).select("fetch_id").distinct().count() == 2
    landed += [(4, 200, _body(300))]
    history = etl.scheduled_etl(spark, _responses(spark, landed), workspace)
    assert {r[0]: r[1] for r in history.groupBy("fetch_id").count().collect()} == {2: 3, 3: 3, 4: 3}
    assert etl.scheduled_etl(spark, _responses(spark, landed), workspace).count() == 9


def test_first_run_with_only_rejects_gives_no_rows(spark):
    responses = _responses(spark, [(1, 500, "down"), (2, 200, "[]")])
    assert etl.scheduled_etl(spark, responses, tempfile.mkdtemp(prefix="barflow-etl-")).count() == 0
    assert etl.ingest_bronze(spark, responses, tempfile.mkdtemp(prefix="barflow-bronze-")).count() == 0


class _Stopped(Exception):
    pass


def _stop_at(monkeypatch, step, half_written):
    """Let the run stop at its n-th write, which leaves nothing, or part of its files, behind."""
    writes, done = (etl.write_part, etl.commit_run), []

    def stopping(write):
        def run(*args):
            done.append(write)
            if len(done) == step:
                if half_written and write is etl_write:
                    df, table, part = args
                    df.limit(1).write.parquet(f"{table}/run={part}")
                elif half_written:
                    args[0].range(0).selectExpr("id AS number", "'' AS run").limit(0).write.mode("append").parquet(args[1])
                raise _Stopped
            return write(*args)

        return run

    etl_write = writes[0]
    monkeypatch.setattr(etl, "write_part", stopping(writes[0]))
    monkeypatch.setattr(etl, "commit_run", stopping(writes[1]))


@pytest.mark.parametrize("half_written", [False, True])
def test_scheduled_run_stopped_at_any_write_loses_and_repeats_nothing(spark, monkeypatch, half_written):
    landed = [(1, 500, "down"), (2, 200, _body(100)), (3, 200, _body(200))]
    workspace = tempfile.mkdtemp(prefix="barflow-etl-")
    for step in range(1, 7):
        with monkeypatch.context() as patch:
            _stop_at(patch, step, half_written)
            with pytest.raises(_Stopped):
                etl.scheduled_etl(spark, _responses(spark, landed), workspace)
    for _ in range(2):
        history = etl.scheduled_etl(spark, _responses(spark, landed), workspace)
        assert {r[0]: r[1] for r in history.groupBy("fetch_id").count().collect()} == {2: 3, 3: 3}


def test_stopped_rebuild_leaves_the_history_before_it(spark, monkeypatch):
    workspace = tempfile.mkdtemp(prefix="barflow-rebuild-")
    landed = _responses(spark, [(1, 200, _body(100, 13))])
    assert etl.rebuilt_history(spark, workspace).count() == 0
    assert etl.rebuild_history(spark, landed, workspace).count() == 3
    more = _responses(spark, [(1, 200, _body(100, 13)), (2, 200, _body(110, 5))])
    for step in range(1, 5):
        with monkeypatch.context() as patch:
            _stop_at(patch, step, half_written=True)
            with pytest.raises(_Stopped):
                etl.rebuild_history(spark, more, workspace)
        assert etl.rebuilt_history(spark, workspace).count() == 3
    assert etl.rebuild_history(spark, more, workspace).count() == etl.rebuilt_history(spark, workspace).count() == 5


def _silver(spark, minutes):
    rows = [(None, "ABCDUSD", m) for m in minutes]
    frame = spark.createDataFrame(rows, "id bigint, symbol string, minute int")
    frame = frame.withColumn("open_time", F.timestamp_add("MINUTE", "minute", F.expr("TIMESTAMP_NTZ'2020-01-01 00:00:00'")))
    return frame.select(*[
        F.col(f.name) if f.name in ("id", "symbol", "open_time") else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schemas.SILVER_HISTORY.fields
    ])


def test_appends_to_one_target_never_repeat_ids_or_keys(spark):
    history = _silver(spark, [0]).withColumn("id", F.lit(7).cast("bigint"))
    path = tempfile.mkdtemp(prefix="barflow-append-")
    for times in (1, 2):
        after = etl.append_history(spark, history, _silver(spark, [1, 2]), f"{path}/all")
        assert after.count() == after.select("id").distinct().count() == 1 + 2 * times
        assert etl.append_history_idempotent(spark, history, _silver(spark, [0, 1, 2]), f"{path}/new").count() == 2
