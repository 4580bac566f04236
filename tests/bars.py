"""Small bar tables built inside tests."""

from __future__ import annotations

import datetime as dt

from barflow import schemas

T0 = dt.datetime(2024, 1, 1, 0, 0)


def bar(symbol, i, close, *, minute=None, volume=10.0, taker=5.0, trades=3, high=None, fetch_id=1, ignore="0", ingested=None):
    """One bar; ``minute`` defaults to ``i`` minutes after midnight of 2024-01-01."""
    t = T0 + dt.timedelta(minutes=i if minute is None else minute)
    return (
        symbol,
        t,
        close,
        close if high is None else high,
        close,
        close,
        volume,
        t + dt.timedelta(milliseconds=59_999),
        None if close is None or volume is None else close * volume,
        trades,
        taker,
        None if close is None else close * taker,
        ignore,
        fetch_id,
        ingested or dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc),
    )


def bars_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.KLINE_BARS)


def ramp(spark, n, symbol="RAMP", start=100.0):
    return bars_frame(spark, [bar(symbol, i, start + i) for i in range(n)])
