"""Which minutes the exchange must be asked for again, as requests of bounded length.

A minute is complete once one of its bars was fetched after it had closed.  What lies between
two complete minutes of a symbol is wanted, whether no bar arrived or only unfinished ones.
So the plan looks at pairs of neighbouring complete minutes and never lists the minutes of a gap.
Minutes are counted from 1970.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.columns import EPOCH_NTZ
from barflow.operators.sequence import Feature, add_sequence_features, lag_of
from barflow.plans.etl import received_bars

LONGEST_REQUEST = 1000
_DAY = 24 * 60


def _micros(time: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), F.col(time))


def _block(minute: str | Column, size: int) -> Column:
    return F.floor((F.col(minute) if isinstance(minute, str) else minute) / size)


def received_minutes(responses: DataFrame) -> DataFrame:
    """``symbol, minute, complete`` of every minute that some response holds a bar of."""
    closed = F.coalesce(F.unix_micros("fetched_at") > _micros("close_time"), F.lit(False))
    minute = F.floor(_micros("open_time") / 60_000_000)
    return received_bars(responses).groupBy("symbol", minute.alias("minute")).agg(F.max(closed).alias("complete"))


def backfill_plan(minutes: DataFrame, longest: int = LONGEST_REQUEST) -> DataFrame:
    """Requests for all minutes between a symbol's first and last received one that are not complete.

    ``minutes`` is a stored copy of :func:`received_minutes`, which is read three times.  Every stretch of wanted
    minutes is cut from its start into requests of ``longest`` minutes.
    """
    ends = minutes.groupBy("symbol").agg(F.min("minute").alias("first"), F.max("minute").alias("last"))
    around = ends.select("symbol", F.explode(F.array(F.col("first") - 1, F.col("last") + 1)).alias("minute"))
    marks = minutes.filter("complete").select("symbol", "minute").unionByName(around)
    before = Feature("before", "back", lag_of("minute"))
    stretches = add_sequence_features(marks, ["symbol"], ["minute"], [before], reach=1, bucket=_block("minute", _DAY))
    starts = F.sequence(F.col("before") + 1, F.col("minute") - 1, F.lit(longest).cast("bigint"))
    requests = (
        stretches.filter(F.col("minute") - F.col("before") > 1)
        .select("symbol", F.explode(starts).alias("start"), (F.col("minute") - 1).alias("stretch_end"))
        .select("symbol", "start", F.least(F.col("start") + (longest - 1), "stretch_end").alias("end"))
    )
    return _with_unfinished(requests, minutes.filter(~F.col("complete")), longest).select(
        "symbol",
        F.timestamp_add("MINUTE", "start", F.expr(EPOCH_NTZ)).alias("start_time"),
        F.timestamp_add("MINUTE", "end", F.expr(EPOCH_NTZ)).alias("end_time"),
        (F.col("end") - F.col("start") + 1).alias("minutes"),
        "unfinished_minutes",
    )


def _with_unfinished(requests: DataFrame, unfinished: DataFrame, longest: int) -> DataFrame:
    """Requests with the number of unfinished minutes in them.

    An unfinished minute belongs to the last request that starts at it or before.  Both are dealt over blocks of
    ``longest`` minutes, of which a request touches two at most, so a window holds one block.
    """
    blocks = F.sequence(_block("start", longest), _block("end", longest))
    opened = requests.select("symbol", "start", "end", F.explode(blocks).alias("block"))
    opened = opened.withColumn("minute", F.greatest("start", F.col("block") * longest))
    nothing = F.lit(None).cast("bigint")
    found = unfinished.select("symbol", nothing.alias("start"), nothing.alias("end"), _block("minute", longest).alias("block"), "minute")
    in_order = Window.partitionBy("symbol", "block").orderBy("minute", F.col("start").isNull())
    dealt = opened.unionByName(found).select(
        "symbol", "end", F.col("start").isNull().alias("is_minute"), F.last("start", ignorenulls=True).over(in_order).alias("start")
    )
    return dealt.groupBy("symbol", "start").agg(F.max("end").alias("end"), F.count_if("is_minute").alias("unfinished_minutes"))
