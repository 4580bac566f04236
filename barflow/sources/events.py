"""One-minute bars derived from a generic event stream.

Each event is read as a trade of quantity ``k`` (the integer under key ``k`` of
its JSON ``props``) at price ``value``; events are grouped by type and minute.
This gives the engine bar-shaped input wherever only an event log exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.columns import EPOCH_NTZ, INTEGER_TEXT


def truncate_to_minute(ts) -> F.Column:
    """A zone-less timestamp truncated to its minute, independent of the session zone."""
    epoch = F.expr(EPOCH_NTZ)
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_add("MICROSECOND", micros - F.pmod(micros, F.lit(60_000_000)), epoch)


def bars_from_events(events: DataFrame) -> DataFrame:
    """Bars per ``(event_type, minute)``; events with a null time, value or type are ignored."""
    k_text = F.get_json_object("props", "$.k")
    k = F.when(k_text.rlike(INTEGER_TEXT), k_text.try_cast("bigint"))
    even = (F.col("user_id") % 2) == 0
    trades = events.filter(F.col("ts").isNotNull() & F.col("value").isNotNull() & F.col("event_type").isNotNull()).select(
        F.col("event_type").alias("symbol"),
        truncate_to_minute("ts").alias("open_time"),
        "ts",
        "value",
        k.alias("k"),
        even.alias("even"),
    )
    exact = F.col("value").try_cast("decimal(20,9)") * F.col("k").try_cast("decimal(17,0)")

    def quote_total(counts: F.Column) -> F.Column:
        """The sum of value times quantity: exact to nine places, or in doubles if a number is too large for that."""
        kept, plain = F.when(counts, exact), F.when(counts, F.col("value") * F.col("k"))
        return F.when(F.count(kept) == F.count(plain), F.sum(kept).cast("double")).otherwise(F.sum(plain))

    bars = trades.groupBy("symbol", "open_time").agg(
        F.min_by("value", F.struct("ts", "value")).alias("open"),
        F.max("value").alias("high"),
        F.min("value").alias("low"),
        F.max_by("value", F.struct("ts", "value")).alias("close"),
        F.sum("k").cast("double").alias("volume"),
        quote_total(F.lit(True)).alias("quote_asset_volume"),
        F.count(F.lit(1)).cast("bigint").alias("number_of_trades"),
        F.sum(F.when(F.col("even"), F.col("k"))).alias("__taker"),
        quote_total(F.col("even")).alias("__taker_quote"),
    )
    return bars.select(
        "symbol",
        "open_time",
        "open",
        "high",
        "low",
        "close",
        "volume",
        F.timestamp_add("MILLISECOND", F.lit(59_999), F.col("open_time")).alias("close_time"),
        "quote_asset_volume",
        "number_of_trades",
        F.coalesce(F.col("__taker").cast("double"), F.lit(0.0)).alias("taker_buy_base_volume"),
        F.coalesce("__taker_quote", F.lit(0.0)).alias("taker_buy_quote_volume"),
        F.lit("0").alias("ignore"),
    )
