"""Bronze to Silver: the scheduled rules and the notebook variant.

Scheduled Silver (``bronze_to_silver``): per symbol, mean-fill every numeric
column, drop landing metadata and collapse equal rows, add the six features,
then mean-fill again, derived columns included.

Notebook Silver (``silver_notebook``): no deduplication; the label, then
previous close and return, then the moving averages are added, with the 5%
null policy applied after each step, so later windows only see surviving rows.
The taker ratio is added last and never cleaned.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.columns import ratio, simple_return
from barflow.operators import features as feat
from barflow.operators.quality import impute_mean, null_policy, numeric_columns
from barflow.operators.sequence import add_sequence_features
from barflow.schemas import BAR_NUMERIC, SILVER_COLUMNS

LANDING_COLUMNS = ("ignore", "fetch_id", "ingested_at")


def clean_bars(bronze: DataFrame, keys: Sequence[str] = ("symbol",), small_keys: bool = False) -> DataFrame:
    """Bars with missing numbers filled by their key's mean, without landing metadata, equal rows once."""
    filled = impute_mean(bronze, [c for c in BAR_NUMERIC if c in bronze.columns], list(keys), small_keys=small_keys)
    return filled.drop(*[c for c in LANDING_COLUMNS if c in filled.columns and c not in keys]).distinct()


def bronze_to_silver(
    bronze: DataFrame,
    keys: Sequence[str] = ("symbol",),
    stage: Callable[[DataFrame], DataFrame] | None = None,
    small_keys: bool = False,
) -> DataFrame:
    """Scheduled Silver rows of ``bronze``, per key, in Silver column order.

    The second fill needs the means of the derived columns, so the feature
    table is read twice (once for the means, once for the rows).  ``stage``,
    when given, materialises it once (for example by writing it to a
    staging folder and reading it back) so the scan, fill, deduplication and
    windows run a single time.  Where each key has few rows, ``small_keys`` does
    the same in one pass, without staging.
    """
    keys = list(keys)
    with_features = feat.silver_features(clean_bars(bronze, keys, small_keys), keys=keys, small_keys=small_keys)
    if stage is not None:
        with_features = stage(with_features)
    refilled = impute_mean(with_features, numeric_columns(with_features, exclude=keys), keys, small_keys=small_keys)
    extra = [c for c in refilled.columns if c not in SILVER_COLUMNS]
    return refilled.select(*extra, *[c for c in SILVER_COLUMNS if c in refilled.columns])


def silver_notebook(bronze: DataFrame, keys: Sequence[str] = ("symbol",), checkpoint: bool = True) -> DataFrame:
    """Notebook Silver rows of ``bronze``: features interleaved with the null policy.

    With ``checkpoint`` the rows surviving each cleaning step are checkpointed
    to the session's checkpoint folder, so each step scans its input once.
    """
    keys = list(keys)
    bars = bronze.drop(*[c for c in LANDING_COLUMNS if c in bronze.columns and c not in keys])

    def settle(df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True) if checkpoint else df

    order = feat.bar_order(bars, keys=keys)
    step = add_sequence_features(bars, keys, order, [feat.label_feature()], reach=feat.HORIZON)
    step = settle(null_policy(step, keys).frame)

    order = feat.bar_order(step, keys=keys)
    step = add_sequence_features(step, keys, order, [feat.prev_close_feature()], reach=1)
    step = step.withColumn("return", simple_return("close", "prev_close"))
    step = settle(null_policy(step, keys).frame)

    order = feat.bar_order(step, keys=keys)
    step = add_sequence_features(
        step,
        keys,
        order,
        [feat.moving_average_feature(feat.SHORT_MA, "MA_5"), feat.moving_average_feature(feat.LONG_MA, "MA_10")],
        reach=feat.LONG_MA,
    )
    step = null_policy(step, keys).frame
    step = step.withColumn("taker_ratio", ratio("taker_buy_base_volume", "volume"))
    return step.select(*[c for c in SILVER_COLUMNS if c in step.columns])


def hourly_close(silver: DataFrame) -> DataFrame:
    """Mean close by hour of day of ``open_time``, pooled over days and keys."""
    return (
        silver.groupBy(F.hour("open_time").cast("int").alias("hour"))
        .agg(F.avg("close").alias("avg_close"))
    )
