"""Silver features of bars: label, previous close, return, moving averages, taker ratio.

Offsets count rows, not minutes: after a gap in a series the label lies more
than ``horizon`` minutes ahead and the previous close may be hours old.  All
windows run per key through :func:`barflow.operators.sequence.add_sequence_features`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.columns import ratio, simple_return
from barflow.operators.sequence import Feature, add_sequence_features, lag_of, lead_of, trailing_mean

HORIZON = 10
SHORT_MA = 5
LONG_MA = 10


def bar_order(df: DataFrame, first: Sequence[str] = ("open_time",), keys: Sequence[str] = ("symbol",)) -> list[str]:
    """``first`` columns, then every other column in table order, as tie-breakers."""
    taken = set(first) | set(keys)
    return [*first, *[c for c in df.columns if c not in taken]]


def label_feature(horizon: int = HORIZON, name: str = "close_t_plus_10") -> Feature:
    return Feature(name, "ahead", lead_of("close", horizon))


def prev_close_feature() -> Feature:
    return Feature("prev_close", "back", lag_of("close", 1))


def moving_average_feature(rows: int, name: str | None = None) -> Feature:
    return Feature(name or f"MA_{rows}", "back", trailing_mean("close", rows))


def with_sequence(
    df: DataFrame,
    features: Sequence[Feature],
    keys: Sequence[str] = ("symbol",),
    order: Sequence[str] | None = None,
    reach: int = max(HORIZON, LONG_MA),
) -> DataFrame:
    """Add windowed ``features`` per key; ``order`` defaults to time, then all columns.

    ``reach`` bounds how far any of the features looks back or ahead.
    """
    order = list(order) if order is not None else bar_order(df, keys=keys)
    return add_sequence_features(df, list(keys), order, list(features), reach=reach)


def with_simple_return(df: DataFrame) -> DataFrame:
    return df.withColumn("return", simple_return("close", "prev_close"))


def with_taker_ratio(df: DataFrame) -> DataFrame:
    return df.withColumn("taker_ratio", ratio("taker_buy_base_volume", "volume"))


def silver_features(
    df: DataFrame,
    keys: Sequence[str] = ("symbol",),
    order: Sequence[str] | None = None,
    horizon: int = HORIZON,
    short: int = SHORT_MA,
    long: int = LONG_MA,
    small_keys: bool = False,
) -> DataFrame:
    """Add the six Silver columns in their table order.

    ``close_t_plus_10`` is the close ``horizon`` rows later; ``prev_close`` the
    previous row's close; ``return`` the simple return against it; ``MA_5`` and
    ``MA_10`` the means of the previous ``short`` / ``long`` closes (current row
    excluded, short frames accepted); ``taker_ratio`` the taker share of volume.
    ``small_keys`` says that each key has few rows.
    """
    order = list(order) if order is not None else bar_order(df, keys=keys)
    feats = [
        label_feature(horizon),
        prev_close_feature(),
        moving_average_feature(short, "MA_5"),
        moving_average_feature(long, "MA_10"),
    ]
    out = add_sequence_features(df, list(keys), order, feats, reach=max(horizon, long, short, 1), small_keys=small_keys)
    cols = [c for c in df.columns]
    return out.select(
        *cols,
        "close_t_plus_10",
        "prev_close",
        simple_return("close", "prev_close").alias("return"),
        "MA_5",
        "MA_10",
        ratio("taker_buy_base_volume", "volume").alias("taker_ratio"),
    )


def distinct_bars(bronze: DataFrame) -> DataFrame:
    """Bronze without landing metadata, rows equal in every remaining column collapsed.

    Spark's distinct treats NULL as equal to NULL and NaN as equal to NaN.
    """
    return bronze.drop("fetch_id", "ingested_at", "ignore").distinct()


def close_order(df: DataFrame) -> list[str]:
    """Order of bars for single-feature reports: time, then close, then the rest."""
    return bar_order(df, first=("open_time", "close"))


def history_features(bronze: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Features over each symbol's whole continuous series, no fills, known labels only."""
    bars = distinct_bars(bronze)
    return silver_features(bars, keys=keys).filter(F.col("close_t_plus_10").isNotNull())
