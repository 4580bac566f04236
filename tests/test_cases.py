"""Hand-computed cases for the semantics that are easy to get wrong."""

import math

import pytest
from pyspark.sql import functions as F

from bars import bar, bars_frame, ramp
from barflow.ml import splits as S
from barflow.operators import features as feat
from barflow.operators import quality, reports
from barflow.plans import silver
from barflow.sources.events import bars_from_events


def by_index(rows):
    return sorted(rows, key=lambda r: r["open_time"])


def test_windows_on_a_ramp(spark):
    out = by_index(feat.silver_features(feat.distinct_bars(ramp(spark, 15))).collect())
    assert out[0]["prev_close"] is None and out[0]["MA_5"] is None and out[0]["MA_10"] is None
    assert out[1]["MA_5"] == 100 and out[1]["MA_10"] == 100
    assert out[1]["return"] == pytest.approx(0.01)
    assert out[6]["MA_5"] == pytest.approx(103) and out[6]["MA_10"] == pytest.approx(102.5)
    assert [r["close_t_plus_10"] for r in out] == [110, 111, 112, 113, 114] + [None] * 10


def test_scheduled_silver_fills_labels_with_their_mean(spark):
    out = by_index(silver.bronze_to_silver(ramp(spark, 15)).collect())
    assert len(out) == 15
    assert all(r["close_t_plus_10"] == pytest.approx(112) for r in out[5:])
    first = out[0]
    assert first["prev_close"] == pytest.approx(106.5)
    assert first["MA_5"] == pytest.approx(104.857143, abs=1e-6)
    assert first["MA_10"] == pytest.approx(103.607143, abs=1e-6)
    assert first["return"] == pytest.approx(0.009403, abs=1e-6)


def test_notebook_silver_trims_rows_between_steps(spark):
    out = by_index(silver.silver_notebook(ramp(spark, 1000)).collect())
    assert len(out) == 988
    first = out[0]
    assert first["close"] == 102
    assert first["prev_close"] == 101 and first["MA_5"] == 101 and first["MA_10"] == 101
    assert first["close_t_plus_10"] == 112


@pytest.mark.parametrize("n, kept", [(200, 200), (201, 191)])
def test_five_percent_is_filled_not_dropped(spark, n, kept):
    labelled = feat.with_sequence(ramp(spark, n), [feat.label_feature()])
    assert quality.null_policy(labelled).frame.count() == kept


def test_null_policy_column_order_matters(spark):
    rows = [(i, None if i < 4 else float(i), None if i < 6 else float(i)) for i in range(100)]
    ab = spark.createDataFrame(rows, "symbol_id long, a double, b double").withColumn("symbol", F.lit("S"))
    assert quality.null_policy(ab.select("symbol", "a", "b")).frame.count() == 94
    assert quality.null_policy(ab.select("symbol", "b", "a")).frame.count() == 96


def test_integer_mean_fill_truncates(spark):
    df = spark.createDataFrame([("S", 1), ("S", 2), ("S", None)], "symbol string, n long")
    assert sorted(r["n"] for r in quality.impute_mean(df, ["n"]).collect()) == [1, 1, 2]


def test_means_of_small_keys_equal_joined_means(spark):
    nan = float("nan")
    rows = [(1, 1, 1.0), (1, 2, None), (1, 2, None), (1, None, 4.0), (2, 3, nan), (2, None, None), (3, None, None), (None, 5, 5.0), (None, None, None)]
    df = spark.createDataFrame(rows, "fetch_id long, n long, x double")
    joined, windowed = [sorted(map(repr, quality.impute_mean(df, keys=["fetch_id"], small_keys=s).collect())) for s in (False, True)]
    assert windowed == joined
    assert "Row(fetch_id=None, n=None, x=None)" in windowed


def test_mode_tie_goes_to_lowest_and_null_stays_without_values(spark):
    df = spark.createDataFrame(
        [("S", "b"), ("S", "a"), ("S", None), ("S", None), ("T", None)], "symbol string, v string"
    )
    out = {(r["symbol"], r["v"]) for r in quality.impute_mode(df, "v").collect()}
    assert ("S", "a") in out and ("S", None) not in out and ("T", None) in out


def test_zero_divisors_give_null(spark):
    rows = [bar("Z", 0, 0.0, volume=0.0), bar("Z", 1, 5.0)]
    out = by_index(feat.silver_features(feat.distinct_bars(bars_frame(spark, rows))).collect())
    assert out[0]["taker_ratio"] is None
    assert out[1]["prev_close"] == 0.0 and out[1]["return"] is None


def test_nan_propagates_into_ratios_and_means(spark):
    rows = [bar("N", 0, float("nan")), bar("N", 1, 5.0), bar("N", 2, 6.0, volume=float("nan"))]
    out = by_index(feat.silver_features(feat.distinct_bars(bars_frame(spark, rows))).collect())
    assert math.isnan(out[1]["return"]) and math.isnan(out[2]["MA_5"])
    assert math.isnan(out[2]["taker_ratio"])


def test_revised_minute_keeps_both_versions(spark):
    rows = [bar("R", 0, 10.0, fetch_id=1), bar("R", 0, 11.0, fetch_id=2), bar("R", 0, 11.0, fetch_id=2)]
    df = bars_frame(spark, rows)
    assert quality.dedup_rows(df).count() == 2
    revised = quality.revised_minutes(df).collect()
    assert len(revised) == 1 and revised[0]["versions"] == 2
    assert (revised[0]["min_close"], revised[0]["max_close"]) == (10.0, 11.0)


def _history(spark, times):
    import datetime as dt

    rows = []
    for i, t in enumerate(times):
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=t)
        rows.append((i + 1, "S", ts, *[float(i + 1)] * 7, 0.001 * (i + 1), float(i + 2)))
    schema = (
        "id long, symbol string, open_time timestamp_ntz, MA_5 double, high double, low double, open double, "
        "close double, MA_10 double, prev_close double, return double, close_t_plus_10 double"
    )
    return spark.createDataFrame(rows, schema)


def test_time_and_row_splits(spark):
    usable = S.usable_rows(_history(spark, list(range(15))))
    split = S.split_by_time(usable)
    counts = {r["split"]: r["count"] for r in split.frame.groupBy("split").count().collect()}
    assert counts == {"train": 11, "test": 4}
    by_rows = {r["split"]: r["count"] for r in S.split_by_rows(usable).groupBy("split").count().collect()}
    assert by_rows == {"train": 12, "test": 3}


def test_tie_at_the_cut_goes_to_test(spark):
    h = _history(spark, [1, 2, 3, 4, 5, 6, 7, 7, 7, 8])
    usable = S.usable_rows(h)
    split = S.split_by_time(usable)
    counts = {r["split"]: r["count"] for r in split.frame.groupBy("split").count().collect()}
    assert counts == {"train": 6, "test": 4}
    rows = S.split_by_rows(usable)
    counts = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    assert counts == {"train": 8, "test": 2}
    train_max = rows.filter("split = 'train'").agg(F.max("open_time")).first()[0]
    test_min = rows.filter("split = 'test'").agg(F.min("open_time")).first()[0]
    assert train_max >= test_min


@pytest.mark.parametrize("n, status, train", [(126, "train_too_small", 99), (127, "small_history", 100)])
def test_size_guard(spark, n, status, train):
    h = _history(spark, list(range(n)))
    split = S.split_by_time(S.usable_rows(h))
    audit = S.split_audit(spark, n, split).first()
    assert audit["status"] == status and audit["train_rows"] == train
    if status in S.FAILURE_STATUSES:
        with pytest.raises(S.SplitError):
            S.check_audit(audit, strict=True)


def test_pairwise_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (4.0, 3.0), (None, 9.0), (7.0, None)], "a double, b double")
    out = {(r["col_a"], r["col_b"]): r["corr"] for r in reports.correlation_matrix(df, ["a", "b"]).collect()}
    assert out[("a", "b")] == pytest.approx(0.755929, abs=1e-6) and out[("b", "a")] == out[("a", "b")]
    assert out[("a", "a")] == 1.0


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "a double, b double")
    out = {(r["col_a"], r["col_b"]): r["corr"] for r in reports.correlation_matrix(df, ["a", "b"]).collect()}
    assert out[("a", "b")] is None and out[("a", "a")] is None and out[("b", "b")] == 1.0


def test_assemble_skips_null_and_nan_then_scales(spark):
    from barflow.ml import models as M

    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,), (float("nan"),)], "x double")
    scaler = M.fit_scaler(df, ["x"])
    out = sorted(r["features_scaled"][0] for r in M.with_scaled(df, scaler, ["x"]).collect())
    assert out == pytest.approx([-1.0, 0.0, 1.0])


def test_gap_report_counts_missing_minutes(spark):
    # Minutes 0, 1, 5 and 6 on one day, then 1440 + 2 on the next (a gap across midnight).
    rows = [bar("G", i, 10.0, minute=m) for i, m in enumerate([0, 1, 5, 6, 6, 1442])]
    out = {r["day"].isoformat(): r for r in reports.gap_report(bars_frame(spark, rows)).collect()}
    first, second = out["2024-01-01"], out["2024-01-02"]
    assert (first["minutes"], first["gaps"], first["missing_minutes"], first["longest_gap_minutes"]) == (4, 1, 3.0, 3.0)
    assert (second["minutes"], second["gaps"], second["missing_minutes"]) == (1, 1, 1435.0)


def test_label_horizon_counts_labels_beyond_ten_minutes(spark):
    minutes = list(range(10)) + [100] + list(range(101, 111))
    rows = [bar("H", i, 10.0, minute=m) for i, m in enumerate(minutes)]
    out = reports.label_horizon_report(bars_frame(spark, rows)).first()
    assert out["labelled"] == len(minutes) - 10
    assert out["max_minutes"] == 100.0
    assert out["beyond_horizon"] == 10


def test_event_bars_sum_small_and_huge_prices(spark):
    rows = [("a", "2024-01-01 00:00:10", 0.123456789, 2, '{"k": 1}'), ("b", "2024-01-01 00:00:10", 1e15, 1, '{"k": 3}')]
    table = spark.createDataFrame(rows, "event_type string, ts string, value double, user_id long, props string")
    out = {r["symbol"]: r for r in bars_from_events(table.withColumn("ts", F.col("ts").cast("timestamp_ntz"))).collect()}
    assert out["a"]["quote_asset_volume"] == out["a"]["taker_buy_quote_volume"] == 0.123456789
    assert out["b"]["quote_asset_volume"] == 3e15 and out["b"]["taker_buy_quote_volume"] == 0.0


def test_volume_that_is_not_a_number_shows_in_the_overlap(spark):
    rows = [(1, "a", 1, float("nan")), (2, "a", 2, 5.0), (3, "a", 2, 6.0), (4, "b", 1, 5.0), (5, "b", 1, 6.0)]
    table = spark.createDataFrame(rows, "id long, symbol string, open_time long, volume double")
    out = {r["symbol"]: r["excess_volume"] for r in reports.history_overlap_report(table).collect()}
    assert math.isnan(out["a"]) and out["b"] == 5.0
