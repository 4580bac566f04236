"""The null policy agrees with a direct column-by-column reading of its rules."""

import math

from barflow.operators import quality
from barflow.sources.tables import read_table


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def test_null_policy_decisions_and_rows_match_rules(spark, odd):
    bars = read_table(spark, odd, "kline_bars")
    result = quality.null_policy(bars)
    rows = bars.collect()
    n = len(rows)
    alive = list(range(n))
    for c in bars.columns:
        nulls = sum(1 for i in alive if rows[i][c] is None)
        if nulls and 100.0 * nulls / n < 5.0:
            alive = [i for i in alive if not _missing(rows[i][c])]
            assert result.actions[c] == "drop"
        elif nulls:
            assert result.actions[c] in ("fill", "keep")
        else:
            assert result.actions[c] == "none"
    assert result.frame.count() == len(alive)


def test_null_policy_fills_with_means_of_surviving_rows(spark):
    rows = [("S", float(i) if i % 10 else None, None if i < 2 else float(i)) for i in range(40)]
    df = spark.createDataFrame(rows, "symbol string, a double, b double")
    out = quality.null_policy(df)
    # a: 4 nulls of 40 (10%) and b: 2 of 40 (exactly 5%) are both filled.
    assert out.actions == {"symbol": "none", "a": "fill", "b": "fill"}
    got = out.frame.collect()
    mean_a = sum(float(i) for i in range(40) if i % 10) / 36
    assert len(got) == 40 and all(r["a"] is not None for r in got)
    assert sum(1 for r in got if abs(r["a"] - mean_a) < 1e-9) == 4


def test_fill_means_ignore_rows_dropped_earlier(spark):
    # Row 0 is dropped for its null a (1 of 40); its b of 1000 must not reach the mean used to fill b.
    rows = [("S", None if i == 0 else 1.0, 1000.0 if i == 0 else (None if i < 4 else float(i))) for i in range(40)]
    df = spark.createDataFrame(rows, "symbol string, a double, b double")
    out = quality.null_policy(df)
    assert out.actions["a"] == "drop" and out.actions["b"] == "fill"
    mean = sum(float(i) for i in range(4, 40)) / 36
    got = sorted(r["b"] for r in out.frame.collect())
    assert got == sorted([float(i) for i in range(4, 40)] + [mean] * 3)


def test_null_policy_takes_wide_tables(spark):
    # 70 columns: c40 is null in one row of 40, c65 in four.
    rows = [("S", *[None if (c, i) == (40, 0) or c == 65 and i < 4 else float(i) for c in range(69)]) for i in range(40)]
    out = quality.null_policy(spark.createDataFrame(rows, "symbol string, " + ", ".join(f"c{c} double" for c in range(69))))
    assert {c: a for c, a in out.actions.items() if a != "none"} == {"c40": "drop", "c65": "fill"}
    got = {r["c1"]: r["c65"] for r in out.frame.collect()}
    mean = sum(range(4, 40)) / 36
    assert len(got) == 39 and all(abs(v - (mean if i < 4 else i)) < 1e-9 for i, v in got.items())
