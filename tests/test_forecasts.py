"""Forecasts, backtests, candles and streamed feature rows keep their promises when other rows change."""

import random
import tempfile

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barflow import jobs, schemas
from barflow.operators import reports
from barflow.plans import training
from barflow.streaming import metrics
from test_training_runs import NumpyFit


def test_backtest_uses_only_the_months_before(spark, sf01):
    history = jobs.history(spark, sf01)
    before = training.walk_forward_backtest(history, tempfile.mkdtemp(prefix="barflow-walk-")).orderBy("month").collect()
    row = before[0]
    start = F.lit(str(row["month"])).cast("timestamp_ntz")
    fit = NumpyFit(history.filter(F.col("open_time") < F.lit(str(row["model_cutoff"])).cast("timestamp_ntz")))
    known = training.usable_rows(history).filter((F.col("open_time") >= start) & (F.col("open_time") < start + F.expr("INTERVAL 1 MONTH")))
    rows = known.select("features", "label", "close").toPandas()
    errors = fit.predict(np.array(rows["features"].tolist())) - rows["label"].to_numpy()
    assert row["rows"] == len(rows) and row["rmse"] == pytest.approx(np.sqrt((errors**2).mean()), rel=1e-5)
    assert row["naive_rmse"] == pytest.approx(np.sqrt(((rows["close"] - rows["label"]) ** 2).mean()))

    later = F.col("open_time") >= start + F.expr("INTERVAL 1 MONTH")
    changed = history.withColumn("close_t_plus_10", F.when(later, F.col("close_t_plus_10") * 7).otherwise(F.col("close_t_plus_10")))
    after = training.walk_forward_backtest(changed, tempfile.mkdtemp(prefix="barflow-walk-")).orderBy("month").collect()
    assert after[0] == row and after[1:] != before[1:]


class _Sum:
    """Stands in for a fitted pipeline: predicts the sum of the inputs."""

    def transform(self, rows):
        return rows.withColumn("prediction", sum(F.col(c) for c in schemas.MODEL_FEATURES))


def test_candles_of_one_minute_are_the_counted_bars(spark, odd):
    bars = jobs.bars(spark, odd)
    columns = ["symbol", "open_time", *[c for c in schemas.BAR_VALUES if c != "close_time"]]
    counted = reports.greatest_per_key(bars, ["symbol", "open_time"], ["ingested_at", "fetch_id"]).select(*columns)
    candles = reports.resample_bars(bars, 1)
    assert candles.select(*columns).exceptAll(counted).count() == 0 and candles.count() == counted.count()
    assert candles.filter("minutes <> 1").count() == 0
    with pytest.raises(ValueError, match="divide"):
        reports.resample_bars(bars, 7)


def _errors_of_settled_bars(bars: pd.DataFrame) -> dict:
    """Forecasts of :class:`_Sum` and their errors, from the whole table at once."""
    errors = []
    for symbol, rows in bars.sort_values(["ingested_at", "fetch_id"]).groupby("symbol"):
        newest = rows.groupby("ingested_at")["open_time"].max().cummax().shift()
        limit = newest - pd.Timedelta(minutes=60)
        timely = rows[~(rows["open_time"] < rows["ingested_at"].map(limit))]
        counted = timely.drop_duplicates("open_time", keep="last").sort_values("open_time").reset_index(drop=True)
        for i in range(len(counted) - 10):
            if not counted["open_time"][i + 10] < limit.iloc[-1]:
                break
            row, closes, price = counted.loc[i], counted["close"][max(i - 10, 0) : i], counted["close"][i + 10]
            last = closes.iloc[-1] if len(closes) else np.nan
            change = (row.close - last) / last if last else np.nan
            inputs = [closes.iloc[-5:].mean(), row.high, row.low, row.open, row.close, closes.mean(), last, change]
            if np.isfinite([*inputs, price]).all():
                errors.append((symbol, row.open_time.date(), sum(inputs) - price, row.close - price))
    table = pd.DataFrame(errors, columns=["symbol", "day", "error", "naive"])
    root = lambda e: np.sqrt((e**2).mean())
    return {key: (len(e), root(e["error"]), e["error"].abs().mean(), root(e["naive"])) for key, e in table.groupby(["symbol", "day"])}
