"""Explicit schemas and column lists of every table the engine reads or writes.

Bars carry one-minute prices of one symbol.  Times of bars are zone-less
(``timestamp_ntz``) and hold UTC wall time; service times are zoned UTC
timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten value columns of a bar, in table order.
BAR_VALUES = [
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time",
    "quote_asset_volume",
    "number_of_trades",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
]

# Numeric value columns (everything but the close time).
BAR_NUMERIC = [c for c in BAR_VALUES if c != "close_time"]

# Columns derived by the Silver step, in the order they are added.
DERIVED = ["close_t_plus_10", "prev_close", "return", "MA_5", "MA_10", "taker_ratio"]

# Bronze as landed: the typed bar plus its landing metadata.
BRONZE_COLUMNS = ["symbol", "open_time", *BAR_VALUES, "ignore", "fetch_id", "ingested_at"]

# Silver: a cleaned bar with its derived features.
SILVER_COLUMNS = ["symbol", "open_time", *BAR_VALUES, *DERIVED]

# History: appended Silver rows with a unique id.
HISTORY_COLUMNS = ["id", *SILVER_COLUMNS]

# The eight model inputs of the production model, in vector order.
MODEL_FEATURES = ["MA_5", "high", "low", "open", "close", "MA_10", "prev_close", "return"]
LABEL = "close_t_plus_10"

D = T.DoubleType()
L = T.LongType()
NTZ = T.TimestampNTZType()
TS = T.TimestampType()
S = T.StringType()


def _bar_fields():
    return [
        T.StructField("open", D),
        T.StructField("high", D),
        T.StructField("low", D),
        T.StructField("close", D),
        T.StructField("volume", D),
        T.StructField("close_time", NTZ),
        T.StructField("quote_asset_volume", D),
        T.StructField("number_of_trades", L),
        T.StructField("taker_buy_base_volume", D),
        T.StructField("taker_buy_quote_volume", D),
    ]


KLINE_BARS = T.StructType(
    [
        T.StructField("symbol", S),
        T.StructField("open_time", NTZ),
        *_bar_fields(),
        T.StructField("ignore", S),
        T.StructField("fetch_id", L),
        T.StructField("ingested_at", TS),
    ]
)

SILVER = T.StructType(
    [
        T.StructField("symbol", S),
        T.StructField("open_time", NTZ),
        *_bar_fields(),
        *[T.StructField(c, D) for c in DERIVED],
    ]
)

SILVER_HISTORY = T.StructType([T.StructField("id", L), *SILVER.fields])

FETCH_RESPONSES = T.StructType(
    [
        T.StructField("fetch_id", L),
        T.StructField("symbol", S),
        T.StructField("interval", S),
        T.StructField("requested_limit", T.IntegerType()),
        T.StructField("fetched_at", TS),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", S),
    ]
)

# Bronze bars decoded from responses, keyed by fetch and element position.
DECODED_BARS = T.StructType(
    [
        T.StructField("fetch_id", L),
        T.StructField("element_index", T.IntegerType()),
        T.StructField("symbol", S),
        T.StructField("open_time", NTZ),
        *_bar_fields(),
        T.StructField("ignore", S),
    ]
)

APP_USERS = T.StructType(
    [
        T.StructField("id", L),
        T.StructField("username", S),
        T.StructField("created_at", TS),
    ]
)

SIGNUP_REQUESTS = T.StructType(
    [
        T.StructField("request_id", L),
        T.StructField("username", S),
        T.StructField("requested_at", TS),
    ]
)

PREDICTION_REQUESTS = T.StructType(
    [
        T.StructField("request_id", L),
        T.StructField("user_id", L),
        T.StructField("received_at", TS),
        T.StructField("body", S),
    ]
)

# Inputs of a logged prediction; ``return`` is stored as ``return_val``.
LOGGED_INPUTS = ["MA_5", "high", "low", "open", "close", "MA_10", "prev_close", "return_val"]

PREDICTION_LOG = T.StructType(
    [
        T.StructField("id", L),
        *[T.StructField(c, D) for c in LOGGED_INPUTS],
        T.StructField("predicted_price", D),
        T.StructField("timestamp", TS),
        T.StructField("user_id", L),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", L),
        T.StructField("ts", NTZ),
        T.StructField("user_id", L),
        T.StructField("event_type", S),
        T.StructField("value", D),
        T.StructField("props", S),
    ]
)

TABLES = {
    "kline_bars": KLINE_BARS,
    "fetch_responses": FETCH_RESPONSES,
    "silver_history": SILVER_HISTORY,
    "app_users": APP_USERS,
    "signup_requests": SIGNUP_REQUESTS,
    "prediction_requests": PREDICTION_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "events": EVENTS,
}


# Silver of one fetch: the fetch id in front of the Silver columns.
FETCH_SILVER = T.StructType([T.StructField("fetch_id", L), *SILVER.fields])
