"""Aggregate reports over bars and history.

Every report is one or two grouped aggregations; Spark combines them
map-side, so a hot symbol only adds partial-aggregate rows, never a hot task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.columns import ntz_epoch_seconds, zoned_epoch_seconds
from barflow.operators.integrity import greatest_per_key
from barflow.operators.sequence import Feature, add_sequence_features, lag_of, lead_of

HISTORY_NUMERIC = [
    "open",
    "high",
    "low",
    "close",
    "volume",
    "quote_asset_volume",
    "number_of_trades",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
    "close_t_plus_10",
    "prev_close",
    "return",
    "MA_5",
    "MA_10",
    "taker_ratio",
]


def hour_of(col: str = "open_time"):
    return F.hour(col).cast("int")


def day_of(col: str = "open_time"):
    return F.to_date(col)


def hourly_close_report(history: DataFrame) -> DataFrame:
    """Mean close by hour of day, pooled over days and symbols (at most 24 rows), in order of hours."""
    return history.groupBy(hour_of().alias("hour")).agg(F.avg("close").alias("avg_close")).orderBy("hour")


def daily_volume_report(history: DataFrame) -> DataFrame:
    """Total base volume per calendar day, every row counted, in order of days."""
    return history.groupBy(day_of().alias("day")).agg(F.sum("volume").alias("total_volume")).orderBy("day")


def hourly_close_by_symbol(history: DataFrame) -> DataFrame:
    """Mean close and row count per symbol and hour of day."""
    return history.groupBy("symbol", hour_of().alias("hour")).agg(
        F.avg("close").alias("avg_close"), F.count(F.lit(1)).cast("bigint").alias("bars")
    )


def daily_volume_by_symbol(history: DataFrame) -> DataFrame:
    """Total base volume and row count per symbol and calendar day."""
    return history.groupBy("symbol", day_of().alias("day")).agg(
        F.sum("volume").alias("total_volume"), F.count(F.lit(1)).cast("bigint").alias("bars")
    )


def daily_volume_dedup(history: DataFrame) -> DataFrame:
    """Daily volume per symbol counting each minute once (its latest append)."""
    kept = history.groupBy("symbol", "open_time").agg(F.max_by("volume", "id").alias("volume"))
    return kept.groupBy("symbol", day_of().alias("day")).agg(
        F.sum("volume").alias("total_volume"), F.count(F.lit(1)).cast("bigint").alias("bars")
    )


def history_overlap_report(history: DataFrame) -> DataFrame:
    """Per symbol: rows, minutes, repeated minutes, extra rows and the volume they add."""
    minutes = history.groupBy("symbol", "open_time").agg(
        F.count(F.lit(1)).alias("__n"),
        F.sum("volume").alias("__all"),
        F.max_by("volume", "id").alias("__last"),
    )
    # A minute without repeats adds 0, or NaN if its volume is not finite, as the difference of the two sums would.
    excess = F.coalesce(F.col("__all"), F.lit(0.0)) - F.coalesce(F.col("__last"), F.lit(0.0))
    return minutes.groupBy("symbol").agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("minutes"),
        F.count_if(F.col("__n") > 1).cast("bigint").alias("repeated_minutes"),
        (F.sum("__n") - F.count(F.lit(1))).cast("bigint").alias("extra_rows"),
        F.sum(excess).alias("excess_volume"),
    )


def late_bar_report(bars: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Per symbol and day: rows, rows landed more than ``threshold_seconds`` after closing,
    rows landed before closing, and the greatest delay."""
    delay = zoned_epoch_seconds("ingested_at") - ntz_epoch_seconds("close_time")
    return (
        bars.select("symbol", day_of().alias("day"), delay.alias("__delay"))
        .groupBy("symbol", "day")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_if(F.col("__delay") > threshold_seconds).cast("bigint").alias("late_rows"),
            F.count_if(F.col("__delay") < 0).cast("bigint").alias("early_rows"),
            F.max("__delay").cast("double").alias("max_delay_seconds"),
        )
    )


def correlation_matrix(history: DataFrame, columns: Sequence[str] = HISTORY_NUMERIC) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` in one aggregation.

    Each pair uses the rows where both values are neither NULL nor NaN; it is NULL when
    either column is constant over them or there are fewer than 2.  Rows are grouped by which of their
    columns hold a value.  Within a group all pairs have the same rows, so it needs one
    co-moment per pair; those of the groups, few in practice, are merged on the driver.
    """
    columns, width = list(columns), len(columns)
    value = [F.col(c).cast("double") for c in columns]
    value = [F.when(~F.isnan(v), v) for v in value]
    present = reduce(lambda a, b: a.bitwiseOR(b), [F.when(v.isNotNull(), 1 << i).otherwise(0).cast("long") for i, v in enumerate(value)])
    clean = history.select(present.alias("present"), *[v.alias(f"c{i}") for i, v in enumerate(value)])
    pairs = [(i, j) for i in range(width) for j in range(i + 1)]
    sums = [F.count(F.lit(1)).alias("n")]
    sums += [f(f"c{i}").alias(f"{name}{i}") for i in range(width) for name, f in (("mean", F.avg), ("low", F.min), ("high", F.max))]
    sums += [F.covar_pop(f"c{i}", f"c{j}").alias(f"cov{i}_{j}") for i, j in pairs]
    groups = clean.groupBy("present").agg(*sums).toPandas()

    def correlation(i: int, j: int) -> float | None:
        both = groups[(groups["present"].to_numpy() >> i & groups["present"].to_numpy() >> j & 1) == 1]
        n = both["n"].to_numpy(float)
        constant = any(both[f"low{k}"].min() == both[f"high{k}"].max() for k in (i, j))
        if n.sum() < 2 or constant:
            return None
        if i == j:
            return 1.0

        def merged(a: int, b: int) -> float:
            x, y = (both[f"mean{k}"].to_numpy() - n @ both[f"mean{k}"].to_numpy() / n.sum() for k in (a, b))
            return float(n @ (both[f"cov{max(a, b)}_{min(a, b)}"].to_numpy() + x * y))

        return merged(i, j) / math.sqrt(merged(i, i) * merged(j, j))

    found = {pair: correlation(*pair) for pair in pairs}
    rows = [(a, b, found[max(i, j), min(i, j)]) for i, a in enumerate(columns) for j, b in enumerate(columns)]
    return history.sparkSession.createDataFrame(rows, "col_a string, col_b string, corr double")


def user_directory(users: DataFrame) -> DataFrame:
    """Every user's id and name with the total number of users on each row."""
    total = users.count()
    return users.select("id", "username", F.lit(total).cast("bigint").alias("total_users"))


def prediction_activity_by_user(log: DataFrame, users: DataFrame) -> DataFrame:
    """Per registered user with predictions: count, first and last time, mean predicted price.

    The log is aggregated per user id before the join, so the join sees one
    row per user whatever the skew of the log.
    """
    per_user = (
        log.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("predictions"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            F.avg("predicted_price").alias("avg_predicted_price"),
        )
    )
    return per_user.join(users.select("id", "username"), per_user.user_id == users.id).select(
        "id", "username", "predictions", "first_at", "last_at", "avg_predicted_price"
    )


def gap_report(bars: DataFrame) -> DataFrame:
    """Per symbol and day: distinct minutes, gaps before them, missing minutes and the longest gap.

    A gap ends at a bar whose previous distinct minute of the same symbol is
    more than one minute earlier; it is counted on the day of the bar that
    ends it.  Offsets of the features count rows, so these gaps are how far
    beyond ten minutes a label can lie.
    """
    minutes = bars.select("symbol", "open_time").filter(F.col("open_time").isNotNull()).distinct()
    with_prev = add_sequence_features(
        minutes, ["symbol"], ["open_time"], [Feature("__prev", "back", lag_of("open_time", 1))], reach=1
    )
    step = F.timestamp_diff("SECOND", F.col("__prev"), F.col("open_time")) / 60.0
    missing = F.when(step > 1, step - 1)
    return (
        with_prev.select("symbol", day_of().alias("day"), missing.alias("__missing"))
        .groupBy("symbol", "day")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("minutes"),
            F.count("__missing").cast("bigint").alias("gaps"),
            F.coalesce(F.sum("__missing"), F.lit(0.0)).alias("missing_minutes"),
            F.coalesce(F.max("__missing"), F.lit(0.0)).alias("longest_gap_minutes"),
        )
    )


def label_horizon_report(bars: DataFrame, horizon: int = 10) -> DataFrame:
    """Per symbol: how many minutes ahead the ``horizon``-row label lies on its distinct minutes.

    ``labelled`` counts minutes that have a label; ``mean_minutes`` and
    ``max_minutes`` describe the distance; ``beyond_horizon`` counts labels more
    than ``horizon`` minutes ahead, which a purge of ``horizon`` rows would not
    fully cover.
    """
    minutes = bars.select("symbol", "open_time").filter(F.col("open_time").isNotNull()).distinct()
    ahead = add_sequence_features(
        minutes, ["symbol"], ["open_time"], [Feature("__label_time", "ahead", lead_of("open_time", horizon))], reach=horizon
    )
    span = F.timestamp_diff("SECOND", F.col("open_time"), F.col("__label_time")) / 60.0
    return (
        ahead.select("symbol", span.alias("__span"))
        .groupBy("symbol")
        .agg(
            F.count("__span").cast("bigint").alias("labelled"),
            F.avg("__span").alias("mean_minutes"),
            F.max("__span").alias("max_minutes"),
            F.count_if(F.col("__span") > horizon).cast("bigint").alias("beyond_horizon"),
        )
    )


def resample_bars(bars: DataFrame, minutes: int = 60) -> DataFrame:
    """Longer candles from minute bars: one per symbol and interval of ``minutes`` that holds a bar.

    Of several rows for one minute the one landed last counts.  Intervals follow each other from
    midnight.  The first bar gives the open and the last one the close, even if null; gaps are
    not filled, ``minutes`` tells how many bars a candle has.
    """
    if minutes < 1 or 1440 % minutes:
        raise ValueError("an interval must divide the day evenly")
    counted = greatest_per_key(bars, ["symbol", "open_time"], ["ingested_at", "fetch_id"])
    day = F.to_date("open_time").cast("timestamp_ntz")
    place = F.floor(F.timestamp_diff("MINUTE", day, F.col("open_time")) / minutes) * minutes
    start = F.timestamp_add("MINUTE", place, day)
    summed = ["quote_asset_volume", "number_of_trades", "taker_buy_base_volume", "taker_buy_quote_volume"]
    candles = counted.groupBy("symbol", start.alias("__start")).agg(
        F.min_by("open", "open_time").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "open_time").alias("close"), F.sum("volume").alias("volume"), *[F.sum(c).alias(c) for c in summed],
        F.count(F.lit(1)).alias("minutes"),
    )
    close_time = F.timestamp_add("MILLISECOND", F.lit(minutes * 60_000 - 1), F.col("__start")).alias("close_time")
    return candles.select(
        "symbol", F.col("__start").alias("open_time"), "open", "high", "low", "close", "volume", close_time, *summed, "minutes"
    )
