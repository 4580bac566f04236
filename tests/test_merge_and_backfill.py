"""Merging landed bars into the history, and planning what to fetch again."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from barflow import schemas
from barflow.plans import backfill, etl
from bars import T0, bar, bars_frame


def _history(spark, rows):
    """Made-up history: (id, symbol, minute, close), all else null or derived from the close."""
    frame = spark.createDataFrame(rows, "id bigint, symbol string, minute int, close double")
    frame = frame.withColumn("open_time", F.timestamp_add("MINUTE", "minute", F.lit(str(T0)).cast("timestamp_ntz")))
    given = {"id", "symbol", "open_time", "close"}
    return frame.select(*[
        F.col(f.name) if f.name in given else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.SILVER_HISTORY.fields
    ])


def _day(n):
    return dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)


def test_landed_bars_join_or_replace_stored_ones(spark):
    history = _history(spark, [(1, "A", 0, 1.0), (4, "A", 0, 2.0), (3, "A", 2, 3.0), (2, "B", 0, 9.0)])
    landed = bars_frame(spark, [
        bar("A", 1, 5.0, ingested=_day(3)), bar("A", 1, 5.0, ingested=_day(3)),
        bar("A", 1, 4.0, ingested=_day(2), fetch_id=9), bar("A", 2, None, ingested=_day(2)), bar("a", 0, 7.0),
    ])
    workspace = tempfile.mkdtemp(prefix="barflow-merge-")
    assert etl.merged_history(spark, workspace).count() == 0
    merged = etl.merge_history(spark, history, landed, workspace)
    rows = {(r.symbol, r.open_time.minute): r for r in merged.collect()}
    assert {key: (r.id, r.close, r.prev_close) for key, r in rows.items()} == {
        ("A", 0): (4, 2.0, None), ("A", 1): (6, 5.0, 2.0), ("A", 2): (3, None, 5.0), ("B", 0): (2, 9.0, None), ("a", 0): (5, 7.0, None),
    }
    again = etl.merge_history(spark, merged, landed, workspace)
    assert sorted(again.collect(), key=str) == sorted(rows.values(), key=str)


def test_merge_into_nothing_and_of_nothing(spark):
    workspace = tempfile.mkdtemp(prefix="barflow-merge-")
    none, one = _history(spark, []), bars_frame(spark, [bar("A", 1, 5.0)])
    assert [r.id for r in etl.merge_history(spark, none, one, workspace).collect()] == [1]
    assert etl.merge_history(spark, _history(spark, [(8, "A", 0, 1.0)]), one.limit(0), workspace).first().id == 8
    assert etl.merge_history(spark, none, one.limit(0), workspace).count() == 0


def _plan(spark, minutes, longest):
    rows = [("A", m, complete) for m, complete in minutes.items()]
    plan = backfill.backfill_plan(spark.createDataFrame(rows, "symbol string, minute bigint, complete boolean"), longest)
    zero = dt.datetime(1970, 1, 1)
    at = lambda time: int((time - zero).total_seconds()) // 60
    return sorted((at(r.start_time), at(r.end_time), r.minutes, r.unfinished_minutes) for r in plan.collect())


@pytest.mark.parametrize("longest", [1, 3, 7, 1000])
def test_plan_wants_each_incomplete_minute_once(spark, longest):
    first = 28_401_117
    kinds = "u.c" + "." * 9 + "u..uu" + "c" * 3 + "uuu" + "c" + "." * 1500 + "u" + "." * 1500 + "cucu"
    minutes = {first + i: kind == "c" for i, kind in enumerate(kinds) if kind != "."}
    expected, start = [], None
    for i, kind in enumerate(kinds + "c"):
        if kind == "c" or (start is not None and i - start == longest):
            if start is not None:
                expected.append((first + start, first + i - 1, i - start, kinds[start:i].count("u")))
            start = None
        if kind != "c" and start is None:
            start = i
    assert _plan(spark, minutes, longest) == expected


def test_nothing_to_fetch_when_all_minutes_are_complete(spark):
    assert _plan(spark, {5: True, 6: True, 7: True}, 1000) == []
