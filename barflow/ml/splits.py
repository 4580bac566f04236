"""Training rows and chronological splits.

``usable_rows`` keeps history rows with all eight features present and not
NaN and a known label.  Splits never sort the whole table in one task: the
cut of a time split comes from counts per distinct time (prefix sums), and
row positions from :func:`barflow.operators.sequence.row_numbers`.
Everything works per key as well (``keys=("symbol",)``), one split per key.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.columns import ntz_epoch_seconds, ntz_literal
from barflow.operators.sequence import cumulative_counts, row_numbers
from barflow.schemas import LABEL, MODEL_FEATURES

log = logging.getLogger(__name__)

TRAIN_RATIO = Fraction(4, 5)

# Audit statuses in the order they are checked; those before 'small_history' fail a run.
FAILURE_STATUSES = ("empty", "too_few_rows", "train_too_small", "test_too_small", "overlap")
MIN_USABLE = 120
MIN_TRAIN = 100
MIN_TEST = 20
MIN_LOADED = 500


class SplitError(RuntimeError):
    """A split or audit found the training data unusable."""


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail before any job runs if a column is missing (names are case-sensitive)."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise SplitError(f"missing columns: {missing}")


def _not_missing(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))


def usable_rows(
    history: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    label: str | None = LABEL,
) -> DataFrame:
    """History rows whose features are all present and not NaN and whose label is present.

    Adds ``features`` (the values as ``array<double>``, in order) and ``label``;
    the original columns are kept.
    """
    features = list(features)
    require_columns(history, [*features, *([label] if label else [])])
    keep = reduce(lambda a, b: a & b, [_not_missing(c) for c in features])
    if label:
        keep = keep & F.col(label).isNotNull()
    out = history.filter(keep).withColumn("features", F.array(*[F.col(c).cast("double") for c in features]))
    if label:
        out = out.withColumn("label", F.col(label).cast("double"))
    return out


def assemble_features(history: DataFrame, features: Sequence[str] = MODEL_FEATURES, label: str = LABEL) -> DataFrame:
    """``id, symbol, open_time, features, label`` of every usable history row."""
    return usable_rows(history, features, label).select("id", "symbol", "open_time", "features", "label")


def split_size(n: int, ratio: Fraction | float = TRAIN_RATIO) -> int:
    """``floor(n * ratio)`` computed exactly."""
    r = ratio if isinstance(ratio, Fraction) else Fraction(str(ratio))
    return (n * r.numerator) // r.denominator


def _ratio_fraction(ratio) -> Fraction:
    return ratio if isinstance(ratio, Fraction) else Fraction(str(ratio))


@dataclass
class TimeSplit:
    frame: DataFrame  # usable rows plus ``split``
    n: int
    k: int
    cut: object  # open_time of the k-th row, None when k < 1


def split_by_time(usable: DataFrame, ratio=TRAIN_RATIO, fail_on_empty: bool = True) -> TimeSplit:
    """Train is every row strictly before the time of the k-th row; that time and later is test.

    One pass counts rows per distinct time; ``n``, ``k`` and the cut all come
    from that small table.
    """
    counts = cumulative_counts(usable, "open_time").persist()
    try:
        n = counts.agg(F.sum("rows_at")).first()[0] or 0
        k = split_size(n, _ratio_fraction(ratio))
        if k < 1:
            if fail_on_empty:
                raise SplitError(f"cannot split {n} usable rows: k = {k}")
            return TimeSplit(usable.withColumn("split", F.lit(None).cast("string")), n, k, None)
        hit = counts.filter((F.col("rows_before") < k) & (F.col("rows_before") + F.col("rows_at") >= k))
        cut = hit.agg(F.min("open_time")).first()[0]
    finally:
        counts.unpersist()
    frame = usable.withColumn("split", F.when(F.col("open_time") < ntz_literal(cut), "train").otherwise("test"))
    return TimeSplit(frame, n, k, cut)


def split_by_rows(usable: DataFrame, ratio=TRAIN_RATIO) -> DataFrame:
    """The first ``floor(n * ratio)`` rows by (open_time, id) train, the rest test."""
    n = usable.count()
    k = split_size(n, _ratio_fraction(ratio))
    numbered = row_numbers(usable, "open_time", ["id"], name="time_index")
    return numbered.withColumn("split", F.when(F.col("time_index") <= k, "train").otherwise("test"))


def status_column(loaded, usable, train, test, train_max, test_min) -> Column:
    """The first audit status that applies, as a column expression."""
    return (
        F.when(loaded == 0, "empty")
        .when(usable < MIN_USABLE, "too_few_rows")
        .when(train < MIN_TRAIN, "train_too_small")
        .when(test < MIN_TEST, "test_too_small")
        .when(train_max >= test_min, "overlap")
        .when(loaded < MIN_LOADED, "small_history")
        .otherwise("ok")
    )


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("loaded_rows", T.LongType()),
        T.StructField("usable_rows", T.LongType()),
        T.StructField("k", T.LongType()),
        T.StructField("cut_time", T.TimestampNTZType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("train_max_time", T.TimestampNTZType()),
        T.StructField("test_min_time", T.TimestampNTZType()),
    ]
)


def audit_columns(df: DataFrame) -> DataFrame:
    """Derive ratio, lost rows, gap and status from the counted audit columns."""
    keys = [c for c in df.columns if c not in AUDIT_SCHEMA.fieldNames()]
    return df.select(
        *keys,
        "loaded_rows",
        "usable_rows",
        "k",
        "cut_time",
        "train_rows",
        "test_rows",
        F.try_divide(F.col("train_rows").cast("double"), F.col("usable_rows").cast("double")).alias("actual_ratio"),
        (F.col("usable_rows") - F.col("train_rows") - F.col("test_rows")).alias("lost_rows"),
        "train_max_time",
        "test_min_time",
        (ntz_epoch_seconds("test_min_time") - ntz_epoch_seconds("train_max_time")).cast("double").alias("gap_seconds"),
        status_column(
            F.col("loaded_rows"),
            F.col("usable_rows"),
            F.col("train_rows"),
            F.col("test_rows"),
            F.col("train_max_time"),
            F.col("test_min_time"),
        ).alias("status"),
    )


def split_audit(spark: SparkSession, loaded_rows: int, split: TimeSplit) -> DataFrame:
    """One-row audit of a time split: sizes, ratio, lost rows, time bounds, gap and status."""
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    row = split.frame.agg(
        F.count_if(is_train).alias("train"),
        F.count_if(is_test).alias("test"),
        F.max(F.when(is_train, F.col("open_time"))).alias("train_max"),
        F.min(F.when(is_test, F.col("open_time"))).alias("test_min"),
    ).first()
    values = [
        (
            loaded_rows,
            split.n,
            split.k,
            split.cut,
            row["train"] or 0,
            row["test"] or 0,
            row["train_max"],
            row["test_min"],
        )
    ]
    return audit_columns(spark.createDataFrame(values, AUDIT_SCHEMA))


def check_audit(audit_row, strict: bool = True) -> str:
    """Raise on a failure status when ``strict``; warn on a small history.  Returns the status."""
    status = audit_row["status"]
    if strict and status in FAILURE_STATUSES:
        raise SplitError(f"training split rejected: {status}")
    if status == "small_history":
        log.warning("history has only %s rows", audit_row["loaded_rows"])
    return status


def purged_split(split_frame: DataFrame, purge_rows: int = 10, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Drop each key's ``purge_rows`` latest train rows (by open_time, id); test rows stay.

    Latest rows are found from per-key positions (:func:`row_numbers`) and
    per-key train counts, never by sorting a whole key in one task.
    """
    keys = list(keys)
    train = split_frame.filter(F.col("split") == "train")
    numbered = row_numbers(train, "open_time", ["id"], name="__pos", keys=keys)
    sizes = train.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    kept_train = (
        numbered.join(sizes, keys).filter(F.col("__pos") <= F.col("__n") - purge_rows).drop("__pos", "__n")
    )
    return kept_train.unionByName(split_frame.filter(F.col("split") != "train")).select(*split_frame.columns)


def approx_split_cut(usable: DataFrame, ratio=TRAIN_RATIO, accuracy: int = 10_000) -> DataFrame:
    """Exact ``n`` and ``k`` with an approximate cut time from a rank summary.

    ``percentile_approx`` returns a value of the data whose rank is within
    ``n / accuracy`` of the requested one.
    """
    ratio = _ratio_fraction(ratio)
    micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("open_time"))
    stats = usable.agg(F.count(F.lit(1)).alias("n"))
    n = stats.first()["n"]
    k = split_size(n, ratio)
    q = (k / n) if n else 0.0
    summary = usable.agg(F.percentile_approx(micros, max(min(q, 1.0), 0.0), accuracy).alias("__cut"))
    return summary.select(
        F.lit(n).cast("bigint").alias("n"),
        F.lit(k).cast("bigint").alias("k"),
        F.when(
            F.lit(k) >= 1,
            F.timestamp_add("MICROSECOND", F.col("__cut"), F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")),
        ).alias("cut_time"),
    )


# ---------------------------------------------------------------- per-key splits


def split_by_time_per_key(
    usable: DataFrame, keys: Sequence[str], stage: Callable[[DataFrame], DataFrame], ratio=TRAIN_RATIO
) -> tuple[DataFrame, DataFrame]:
    """A separate chronological split for every key.

    Returns the rows with ``split`` and a table of ``keys, usable_rows, k, cut_time``, both
    stored by ``stage``, so that later steps do not split again.
    """
    keys = list(keys)
    r = _ratio_fraction(ratio)
    sizes = usable.groupBy(*keys).agg(F.count(F.lit(1)).alias("usable_rows")).withColumn(
        "k", F.expr(f"(usable_rows * {r.numerator}) div {r.denominator}").cast("bigint")
    )
    cc = cumulative_counts(usable, "open_time", keys).join(sizes, keys)
    cuts = (
        cc.filter((F.col("rows_before") < F.col("k")) & (F.col("rows_before") + F.col("rows_at") >= F.col("k")))
        .groupBy(*keys)
        .agg(F.min("open_time").alias("cut_time"))
    )
    table = stage(sizes.join(cuts, keys, "left"))
    frame = usable.join(table.select(*keys, "cut_time"), keys, "left").withColumn(
        "split",
        F.when(F.col("cut_time").isNull(), F.lit(None).cast("string"))
        .when(F.col("open_time") < F.col("cut_time"), "train")
        .otherwise("test"),
    ).drop("cut_time")
    return stage(frame), table


def audit_per_key(loaded: DataFrame, frame: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``split_audit`` for every key: ``loaded`` holds ``keys, loaded_rows``."""
    keys = list(keys)
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    counted = frame.groupBy(*keys).agg(
        F.count_if(is_train).cast("bigint").alias("train_rows"),
        F.count_if(is_test).cast("bigint").alias("test_rows"),
        F.max(F.when(is_train, F.col("open_time"))).alias("train_max_time"),
        F.min(F.when(is_test, F.col("open_time"))).alias("test_min_time"),
    )
    joined = (
        loaded.join(table, keys, "left")
        .join(counted, keys, "left")
        .select(
            *keys,
            F.col("loaded_rows").cast("bigint").alias("loaded_rows"),
            F.coalesce("usable_rows", F.lit(0)).cast("bigint").alias("usable_rows"),
            F.coalesce("k", F.lit(0)).cast("bigint").alias("k"),
            "cut_time",
            F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows"),
            F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"),
            "train_max_time",
            "test_min_time",
        )
    )
    return audit_columns(joined)
