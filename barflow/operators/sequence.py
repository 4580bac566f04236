"""Row-order windows that stay exact without putting a whole series in one task.

A plain ``Window.partitionBy(symbol).orderBy(open_time)`` sends every bar of a
symbol to one task; one hot symbol then decides the run time of the stage.
Features of bars only look a bounded number of rows back or ahead (``reach``),
so we run the window over buckets of one key and one calendar day instead:

* pass A: window per ``(keys, day)``; it is exact for every row whose whole
  reach lies inside its own bucket;
* pass B: only the rows within ``reach`` of a bucket edge (at most
  ``2 * reach`` rows per bucket) are ordered per key by ``(day, position)``.
  The edge rows of neighbouring buckets form contiguous runs there, so
  backward features of the first ``reach`` rows of a bucket and forward
  features of its last ``reach`` rows are exact in pass B.

The two passes are combined with a union, not a join.  The order must be
total up to rows that are equal in every column, so callers pass the
remaining columns as tie-breakers.

``row_numbers`` numbers a whole table without a single-partition window: it
counts rows per distinct order value, turns the counts into offsets with a
prefix sum per day plus a prefix sum over days, and numbers rows within one
order value only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_BUCKET = "__bf_bucket"
_POS = "__bf_pos"
_COUNT = "__bf_count"


@dataclass(frozen=True)
class Feature:
    """A windowed column: ``direction`` is 'back' (uses earlier rows) or 'ahead'."""

    name: str
    direction: str
    build: Callable[[WindowSpec], Column]


def lag_of(column: str, offset: int = 1) -> Callable[[WindowSpec], Column]:
    return lambda w: F.lag(column, offset).over(w)


def lead_of(column: str, offset: int) -> Callable[[WindowSpec], Column]:
    return lambda w: F.lead(column, offset).over(w)


def trailing_mean(column: str, rows: int) -> Callable[[WindowSpec], Column]:
    """Mean of the up to ``rows`` previous values, current row excluded."""
    return lambda w: F.avg(column).over(w.rowsBetween(-rows, -1))


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def add_sequence_features(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    features: Sequence[Feature],
    reach: int,
    bucket: Column | None = None,
    small_keys: bool = False,
) -> DataFrame:
    """Add ``features`` computed over rows of each key in ``order``.

    ``reach`` bounds how many rows any feature looks back or ahead.  ``bucket``
    groups rows into chunks whose order agrees with ``order`` (default: the
    calendar day of the first order column).  With ``small_keys``, for keys of few
    rows each, one window over the whole key replaces the two passes.
    """
    if reach < 1:
        raise ValueError("reach must be at least 1")
    if small_keys:
        whole = Window.partitionBy(*keys).orderBy(*_order_cols(order))
        return df.select("*", *[f.build(whole).alias(f.name) for f in features])
    first = order[0]
    first_col = F.col(first) if isinstance(first, str) else first
    bucket_expr = bucket if bucket is not None else F.to_date(first_col)
    ordered = _order_cols(order)

    staged = df.withColumn(_BUCKET, bucket_expr)
    base_cols = [c for c in staged.columns]
    in_bucket = Window.partitionBy(*keys, _BUCKET)
    w_a = in_bucket.orderBy(*ordered)
    pass_a = staged.select(
        *base_cols,
        *[f.build(w_a).alias(f.name) for f in features],
        (F.row_number().over(w_a) - 1).alias(_POS),
        F.count(F.lit(1)).over(in_bucket).alias(_COUNT),
    )
    head = F.col(_POS) < reach
    tail = F.col(_POS) >= F.col(_COUNT) - reach
    edge = head | tail

    w_b = Window.partitionBy(*keys).orderBy(F.col(_BUCKET).asc(), F.col(_POS).asc())
    fixed = pass_a.filter(edge).select(
        *base_cols,
        *[
            F.when(head if f.direction == "back" else tail, f.build(w_b)).otherwise(F.col(f.name)).alias(f.name)
            for f in features
        ],
    )
    interior = pass_a.filter(~edge).select(*base_cols, *[f.name for f in features])
    return interior.unionByName(fixed).drop(_BUCKET)


def row_numbers(
    df: DataFrame,
    time_col: str,
    tiebreak: Sequence[str | Column],
    name: str = "time_index",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Number rows 1..n (per key) by ``time_col`` then ``tiebreak``, as one sequence.

    Only rows sharing one key and one ``time_col`` value meet in one window
    partition; offsets come from :func:`cumulative_counts`.  Rows with a NULL
    ``time_col`` are not numbered.
    """
    keys = list(keys)
    offsets = cumulative_counts(df, time_col, keys).select(*keys, time_col, F.col("rows_before").alias("__offset"))
    w = Window.partitionBy(*keys, time_col).orderBy(*_order_cols(tiebreak))
    return (
        df.join(offsets, [*keys, time_col])
        .withColumn(name, (F.col("__offset") + F.row_number().over(w)).cast("bigint"))
        .drop("__offset")
    )


def cumulative_counts(df: DataFrame, time_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Per key and distinct ``time_col`` value: ``rows_at`` it and ``rows_before`` it.

    The prefix sums run per key over days (one row per day) and within each
    day over its distinct values, so no window partition grows with the data.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, time_col).agg(F.count(F.lit(1)).alias("rows_at"))
    with_day = counts.withColumn("__day", F.to_date(F.col(time_col)))
    days = with_day.groupBy(*keys, "__day").agg(F.sum("rows_at").alias("__day_n"))
    before_day = Window.partitionBy(*keys).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    day_offsets = days.select(
        *keys, "__day", F.coalesce(F.sum("__day_n").over(before_day), F.lit(0)).alias("__day_offset")
    )
    in_day = Window.partitionBy(*keys, "__day").orderBy(time_col).rowsBetween(Window.unboundedPreceding, -1)
    return with_day.join(day_offsets, [*keys, "__day"]).select(
        *keys,
        time_col,
        "rows_at",
        (F.col("__day_offset") + F.coalesce(F.sum("rows_at").over(in_day), F.lit(0))).alias("rows_before"),
    )


_TASK, _PLACE = "__task", "__place"


def with_task_places(df: DataFrame) -> DataFrame:
    """Add to each row the task that wrote it and its place there; store the result before numbering it."""
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return df.withColumns({_TASK: F.spark_partition_id(), _PLACE: place})


def numbered_by_task(placed: DataFrame, first: int, name: str) -> DataFrame:
    """Number stored rows of :func:`with_task_places` from ``first`` upward without gaps, in no special order.

    Only one count per task passes through the driver, and stored rows always get the same numbers.
    """
    starts, start = [], first
    for task, rows in sorted(placed.groupBy(_TASK).count().collect()):
        starts.append((task, start))
        start += rows
    starts = F.broadcast(placed.sparkSession.createDataFrame(starts, f"{_TASK} int, __start bigint"))
    return placed.join(starts, _TASK).withColumn(name, F.col("__start") + F.col(_PLACE)).drop(_TASK, _PLACE, "__start")

