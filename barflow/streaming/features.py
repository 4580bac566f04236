"""Silver features on arriving bars, continued across fetches, with late bars dropped.

Rows are taken per symbol in order of landing (``ingested_at``, then
``fetch_id``).  A row is late, and ignored, when its ``open_time`` is more than
``allowed_lateness`` before the greatest ``open_time`` of its symbol among rows
that landed earlier.  Among the rows of one minute that are not late, the last
one taken counts.

The stream stores what it receives, and beside it the greatest ``open_time`` of
every landing.  Lateness is judged from those stored landings when the features
are read, so neither the order in which files arrive nor the way they are cut
into micro-batches changes the result.  A batch writes only its own partitions
and replaces them whole, so replaying it after a failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.functions.columns import ratio, simple_return
from barflow.operators import features as feat
from barflow.streaming.ingest import BATCH, StreamPaths, write_batch

COUNTED_COLUMNS = ["symbol", "open_time", "close", "volume", "taker_buy_base_volume", "ingested_at", "fetch_id"]

_DAY_MICROS = 86_400_000_000


def mark_late(rows: DataFrame, landings: DataFrame, allowed_lateness_minutes: int) -> DataFrame:
    """Add ``late``: the row's minute is too far behind what its symbol landed before it.

    ``landings`` has the greatest minute (``max_open_time``) per symbol and
    ``ingested_at``.  What landed before is a running maximum within each day of
    landing, then one over the days, so no task holds all landings of a symbol.
    """
    day = F.floor(F.unix_micros("ingested_at") / _DAY_MICROS).alias("__day")
    landings = landings.groupBy("symbol", "ingested_at", day).agg(F.max("max_open_time").alias("__max"))
    earlier = lambda keys, order: Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    days = landings.groupBy("symbol", "__day").agg(F.max("__max").alias("__max"))
    days = days.select("symbol", "__day", F.max("__max").over(earlier(["symbol"], "__day")).alias("__days_before"))
    same_day = F.max("__max").over(earlier(["symbol", "__day"], "ingested_at"))
    before = landings.withColumn("__same_day", same_day).join(days, ["symbol", "__day"]).select(
        "symbol", "ingested_at", F.greatest("__same_day", "__days_before").alias("__before")
    )
    limit = F.col("__before") - F.expr(f"INTERVAL {int(allowed_lateness_minutes)} MINUTES")
    late = F.coalesce(F.col("open_time") < limit, F.lit(False))
    return rows.join(before, ["symbol", "ingested_at"]).withColumn("late", late).drop("__before")


def last_taken(rows: DataFrame) -> DataFrame:
    """One row per (symbol, open_time): the one landed last (ingested_at, then fetch_id)."""
    cols = [c for c in COUNTED_COLUMNS if c not in ("symbol", "open_time")]
    best = rows.groupBy("symbol", "open_time").agg(
        F.max_by(F.struct(*cols), F.struct("ingested_at", "fetch_id")).alias("__row")
    )
    return best.select("symbol", "open_time", *[F.col(f"__row.{c}").alias(c) for c in cols])


def received_writer(spark: SparkSession, paths: StreamPaths):
    """Stores the rows of a micro-batch, and the greatest minute of each of its landings."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*COUNTED_COLUMNS), batch_id, paths.table("received"))
        stored = spark.read.parquet(paths.table("received")).filter(F.col(BATCH) == batch_id)
        landings = stored.groupBy("symbol", "ingested_at").agg(F.max("open_time").alias("max_open_time"))
        write_batch(landings, batch_id, paths.table("landings"))

    return write


def start_stream_features(
    spark: SparkSession, bars: DataFrame, paths: StreamPaths, available_now: bool = True
) -> StreamingQuery:
    writer = bars.writeStream.foreachBatch(received_writer(spark, paths)).option(
        "checkpointLocation", paths.checkpoint("features")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _feature_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "symbol",
        "open_time",
        "close",
        "close_t_plus_10",
        "prev_close",
        simple_return("close", "prev_close").alias("return"),
        "MA_5",
        "MA_10",
        ratio("taker_buy_base_volume", "volume").alias("taker_ratio"),
    )


def counted_features(spark: SparkSession, paths: StreamPaths, allowed_lateness_minutes: int = 60) -> DataFrame:
    """Features of the counted bars (one per minute per symbol), rows with a known label."""
    received = spark.read.parquet(paths.table("received")).drop(BATCH)
    marked = mark_late(received, spark.read.parquet(paths.table("landings")), allowed_lateness_minutes)
    counted = last_taken(marked.filter(~F.col("late"))).drop("ingested_at", "fetch_id")
    feats = [
        feat.label_feature(),
        feat.prev_close_feature(),
        feat.moving_average_feature(feat.SHORT_MA, "MA_5"),
        feat.moving_average_feature(feat.LONG_MA, "MA_10"),
    ]
    out = feat.with_sequence(counted, feats, order=["open_time"])
    return _feature_columns(out.filter(F.col("close_t_plus_10").isNotNull()))


# ---------------------------------------------------------------- rows given out once

#: What is kept of a bar until it has its row and no later row looks back to it.
_OPEN_BARS = "symbol string, open_time timestamp_ntz, close double, volume double, taker_buy_base_volume double, ingested_at timestamp, fetch_id bigint, given boolean"
_LANDINGS = "symbol string, ingested_at timestamp, max_open_time timestamp_ntz"


def _last_landings(landings: DataFrame) -> DataFrame:
    """Two rows per symbol say all that later bars are judged by: its last landing, and what came before it."""
    last = landings.groupBy("symbol").agg(F.max("ingested_at").alias("__last"))
    marked = landings.join(last, "symbol").withColumn("__is_last", F.col("ingested_at") == F.col("__last"))
    return marked.groupBy("symbol", "__is_last").agg(
        F.max("ingested_at").alias("ingested_at"), F.max("max_open_time").alias("max_open_time")
    ).drop("__is_last")


def settle_rows(
    batch: DataFrame, open_bars: DataFrame, landings: DataFrame, allowed_lateness_minutes: int = 60
) -> tuple[DataFrame, DataFrame]:
    """The bars that are open after ``batch``, with their features, and the last landings of every symbol.

    A bar ``settles`` when the tenth bar after it is too old for any row that may still land
    to count.  Bars that settle in this batch have ``given`` false.  The bars to keep for the
    next batch have ``needed`` true.  ``open_bars`` says which columns of a bar are kept.
    """
    landed = batch.groupBy("symbol", "ingested_at").agg(F.max("open_time").alias("max_open_time"))
    landings = landings.unionByName(landed)
    landed_columns = [c for c in open_bars.columns if c != "given"]
    timely = mark_late(batch.select(*landed_columns), landings, allowed_lateness_minutes).filter(~F.col("late")).drop("late")
    bars = open_bars.unionByName(timely.withColumn("given", F.lit(False)))
    values = [c for c in bars.columns if c not in ("symbol", "open_time")]
    last = F.max_by(F.struct(*values), F.struct("ingested_at", "fetch_id")).alias("__bar")
    counted = bars.groupBy("symbol", "open_time").agg(last).select("symbol", "open_time", "__bar.*")

    after = lambda rows, name: feat.Feature(name, "ahead", feat.lead_of("open_time", rows))
    features = [
        feat.label_feature(), feat.prev_close_feature(), feat.moving_average_feature(feat.SHORT_MA, "MA_5"),
        feat.moving_average_feature(feat.LONG_MA, "MA_10"), after(feat.HORIZON, "__tenth"), after(feat.HORIZON + feat.LONG_MA, "__later"),
    ]
    rows = feat.with_sequence(counted, features, order=["open_time"], reach=feat.HORIZON + feat.LONG_MA)
    landings = _last_landings(landings)
    before = F.when(F.count("*") > 1, F.min_by("max_open_time", "ingested_at"))
    final = landings.groupBy("symbol").agg((before - F.expr(f"INTERVAL {int(allowed_lateness_minutes)} MINUTES")).alias("__final"))
    is_final = lambda time: F.coalesce(F.col(time) < F.col("__final"), F.lit(False))
    rows = rows.join(final, "symbol").withColumns({"settles": is_final("__tenth"), "needed": ~is_final("__later")})
    return rows.drop("__tenth", "__later", "__final"), landings


def start_settling(
    bars: DataFrame,
    paths: StreamPaths,
    name: str,
    take: Callable[[DataFrame, int], None],
    prices: Sequence[str] = (),
    allowed_lateness_minutes: int = 60,
    available_now: bool = True,
) -> StreamingQuery:
    """Hand each bar with a label to ``take`` once, with its features, as soon as no later bar can change them.

    ``take`` gets the bars that settle in a micro-batch and the batch's number; for the same number it
    must leave the same result however often it is called.  ``prices`` names columns that the bars carry besides.

    Between batches the stream keeps, per symbol, the bars of about the last hour and the
    twenty before them, however long the series is.  Two copies of that state take turns: a batch
    reads the one that the batch before it wrote and replaces the other, so a batch
    that is run again starts from the same state and gives the same bars.  Bars must arrive in order of
    landing from batch to batch; within a batch any order will do.
    """
    spark = bars.sparkSession
    open_bars = ", ".join([_OPEN_BARS, *[f"{price} double" for price in prices]])

    def state(batch_id: int, table: str) -> str:
        return paths.table(f"{name}_{table}_{batch_id % 2}")

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = lambda table, schema: (
            spark.read.schema(schema).parquet(state(batch_id - 1, table)) if batch_id else spark.createDataFrame([], schema)
        )
        before = stored("open_bars", open_bars)
        rows, landings = settle_rows(batch, before, stored("last_landings", _LANDINGS), allowed_lateness_minutes)
        rows = rows.persist()
        try:
            take(rows.filter("settles and not given and close_t_plus_10 is not null"), batch_id)
            kept = rows.filter("needed").withColumn("given", F.col("given") | F.col("settles"))
            kept.select(*before.columns).write.mode("overwrite").parquet(state(batch_id, "open_bars"))
            landings.write.mode("overwrite").parquet(state(batch_id, "last_landings"))
        finally:
            rows.unpersist()

    writer = bars.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint(name))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_feature_rows(
    bars: DataFrame, paths: StreamPaths, allowed_lateness_minutes: int = 60, available_now: bool = True
) -> StreamingQuery:
    """Append each bar's features to a table once, as soon as no later bar can change them."""

    def append(settled: DataFrame, batch_id: int) -> None:
        write_batch(_feature_columns(settled), batch_id, paths.table("feature_rows"))

    return start_settling(
        bars, paths, "feature_rows", append, allowed_lateness_minutes=allowed_lateness_minutes, available_now=available_now
    )


def feature_rows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """All rows that :func:`start_feature_rows` has given out."""
    return spark.read.parquet(paths.table("feature_rows")).drop(BATCH)


def land_in_order(bars: DataFrame, folder: str, parts: int) -> Iterator[None]:
    """Add the rows of a table to ``folder`` in order of landing, one part at each step of the iteration."""
    cuts = bars.agg(F.percentile_approx("ingested_at", [i / parts for i in range(1, parts)], 1000)).first()[0] or []
    edges = [None, *sorted(set(cuts)), None]
    for after, until in zip(edges, edges[1:], strict=False):
        part = bars if after is None else bars.filter(F.col("ingested_at") > F.lit(after))
        part = part if until is None else part.filter(F.col("ingested_at") <= F.lit(until))
        part.write.mode("append").parquet(folder)
        yield
