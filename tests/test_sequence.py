"""Bucketed windows and distributed numbering equal the plain single-partition versions."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from barflow.operators.sequence import Feature, add_sequence_features, lag_of, lead_of, row_numbers, trailing_mean


def _series(spark, seed=7):
    rng = random.Random(seed)
    rows = []
    for sym, n in (("HOT", 900), ("B", 60), ("C", 7)):
        t = dt.datetime(2024, 1, 1)
        for _ in range(n):
            # Gaps from one minute to two days, so buckets hold from one to many rows.
            t += dt.timedelta(minutes=rng.choice([1, 1, 1, 2, 5, 60, 600, 2000, 3000]))
            close = None if rng.random() < 0.05 else round(rng.uniform(1, 100), 2)
            rows.append((sym, t, close, rng.random()))
            if rng.random() < 0.1:
                rows.append((sym, t, close, rng.random()))  # a second version of the same minute
    return spark.createDataFrame(rows, "symbol string, open_time timestamp_ntz, close double, tie double")


FEATURES = [
    Feature("lag1", "back", lag_of("close", 1)),
    Feature("lead10", "ahead", lead_of("close", 10)),
    Feature("ma5", "back", trailing_mean("close", 5)),
    Feature("ma10", "back", trailing_mean("close", 10)),
]


def test_bucketed_windows_equal_plain_windows(spark):
    df = _series(spark)
    order = ["open_time", "tie"]
    got = add_sequence_features(df, ["symbol"], order, FEATURES, reach=10)
    w = Window.partitionBy("symbol").orderBy(*order)
    want = df.select("*", *[f.build(w).alias(f.name) for f in FEATURES])
    cols = ["symbol", "open_time", "tie", *[f.name for f in FEATURES]]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_bucketed_windows_with_hourly_buckets(spark):
    df = _series(spark, seed=11)
    order = ["open_time", "tie"]
    got = add_sequence_features(df, ["symbol"], order, FEATURES, reach=10, bucket=F.date_trunc("hour", "open_time"))
    w = Window.partitionBy("symbol").orderBy(*order)
    want = df.select("*", *[f.build(w).alias(f.name) for f in FEATURES])
    cols = ["symbol", "open_time", "tie", *[f.name for f in FEATURES]]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_one_window_per_small_key_equals_bucketed_windows(spark):
    df = _series(spark, seed=13)
    without_key = df.filter("symbol = 'C'").withColumn("symbol", F.lit(None).cast("string"))
    without_time = df.filter("symbol = 'B'").limit(12).withColumn("open_time", F.lit(None).cast("timestamp_ntz"))
    df = df.unionByName(without_key).unionByName(without_time).localCheckpoint()
    bucketed, whole = [
        add_sequence_features(df, ["symbol"], ["open_time", "tie", "close"], FEATURES, reach=10, small_keys=s).collect()
        for s in (False, True)
    ]
    assert sorted(map(repr, whole)) == sorted(map(repr, bucketed))


def test_row_numbers_equal_a_global_row_number(spark):
    df = _series(spark).withColumn("id", F.monotonically_increasing_id())
    got = {r["id"]: r["time_index"] for r in row_numbers(df, "open_time", ["id"]).collect()}
    want = {r["id"]: r["rn"] for r in df.select("id", F.row_number().over(Window.orderBy("open_time", "id")).alias("rn")).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, df.count() + 1))


def test_row_numbers_per_key(spark):
    df = _series(spark).withColumn("id", F.monotonically_increasing_id())
    got = {r["id"]: r["pos"] for r in row_numbers(df, "open_time", ["id"], name="pos", keys=["symbol"]).collect()}
    w = Window.partitionBy("symbol").orderBy("open_time", "id")
    want = {r["id"]: r["rn"] for r in df.select("id", F.row_number().over(w).alias("rn")).collect()}
    assert got == want
