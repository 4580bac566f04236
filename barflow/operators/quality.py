"""Profiling and cleaning of bars: null profile, fills, drops, the 5% null policy, duplicates.

Fills are per key (``symbol`` by default): statistics come from one grouped
aggregation, which Spark combines map-side, and are joined back on the key.
Adaptive execution broadcasts the statistics when their measured size is
small and keeps a shuffle join (with skew splitting) otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.schemas import BAR_VALUES

NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DecimalType)
FLOAT_TYPES = (T.DoubleType, T.FloatType)
INTEGRAL_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def _dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in exclude]


def null_or_nan(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(_dtype(df, name), FLOAT_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _cast_fill(df: DataFrame, name: str, value: Column) -> Column:
    """A mean as a fill of the column's type; integral means are truncated toward zero."""
    dtype = _dtype(df, name)
    if isinstance(dtype, INTEGRAL_TYPES):
        return value.try_cast(dtype)
    return value.cast(dtype)


def _join_stats(df: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    if keys:
        return df.join(stats, list(keys), "left")
    # One global row of statistics: a single small row, read as literals.
    row = stats.first()
    return df.select("*", *[F.lit(row[c]).cast(stats.schema[c].dataType).alias(c) for c in stats.columns])


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: its null count (NaN is not null) and share of all rows in percent."""
    total = F.count(F.lit(1))
    counts = df.agg(
        total.alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)],
    )
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(df.columns))
    return counts.select(
        F.expr(f"stack({len(df.columns)}, {pairs}) as (column, null_count)"), F.col("__rows")
    ).select(
        "column",
        F.col("null_count").cast("bigint").alias("null_count"),
        F.try_divide(F.col("null_count") * 100.0, F.col("__rows")).alias("null_pct"),
    )


def impute_mean(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    keys: Sequence[str] = ("symbol",),
    where: Column | None = None,
    small_keys: bool = False,
) -> DataFrame:
    """Replace nulls of numeric ``columns`` with the key's mean of non-null values.

    Every row counts, repeats included.  Integral means are truncated toward
    zero.  NaN in a column makes its mean NaN, so its nulls become NaN.  A
    column without any value for a key stays null, and so do rows without a key.
    ``where`` restricts which rows the means are taken over.

    With ``small_keys``, for keys of few rows each, the means come from a window, so
    ``df`` is computed once instead of twice and nothing is joined.
    """
    columns = list(columns) if columns is not None else numeric_columns(df, exclude=keys)
    if not columns:
        return df
    means = {
        f"__mean_{i}": F.avg(F.col(c) if where is None else F.when(where, F.col(c))) for i, c in enumerate(columns)
    }
    if small_keys and keys:
        has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        of_key = Window.partitionBy(*keys)
        joined = df.select("*", *[F.when(has_key, mean.over(of_key)).alias(name) for name, mean in means.items()])
    else:
        stats = df.groupBy(*keys).agg(*[mean.alias(name) for name, mean in means.items()])
        joined = _join_stats(df, stats, keys)
    index = {c: i for i, c in enumerate(columns)}
    return joined.select(
        *[
            F.coalesce(F.col(c), _cast_fill(df, c, F.col(f"__mean_{index[c]}"))).alias(c) if c in index else F.col(c)
            for c in df.columns
        ]
    )


def mode_values(df: DataFrame, column: str, keys: Sequence[str] = ("symbol",), where: Column | None = None) -> DataFrame:
    """Per key, the most frequent non-null value of ``column``; ties go to the lowest value.

    Counted with two grouped aggregations, so no group ever holds more than
    one row per distinct value.
    """
    source = df if where is None else df.filter(where)
    counts = source.filter(F.col(column).isNotNull()).groupBy(*keys, column).agg(F.count(F.lit(1)).alias("__n"))
    return counts.groupBy(*keys).agg(
        F.min_by(F.col(column), F.struct((-F.col("__n")).alias("n"), F.col(column).alias("v"))).alias("__mode")
    )


def impute_mode(
    df: DataFrame, column: str = "number_of_trades", keys: Sequence[str] = ("symbol",), where: Column | None = None
) -> DataFrame:
    """Replace nulls of ``column`` with the key's most frequent non-null value (lowest on ties)."""
    modes = mode_values(df, column, keys, where)
    joined = _join_stats(df, modes, keys)
    return joined.select(
        *[F.coalesce(F.col(c), F.col("__mode")).alias(c) if c == column else F.col(c) for c in df.columns]
    )


def drop_null_rows(df: DataFrame, columns: Sequence[str] = ("volume",)) -> DataFrame:
    """Keep rows in which none of ``columns`` is null or NaN."""
    keep = reduce(lambda a, b: a & b, [~null_or_nan(df, c) for c in columns], F.lit(True))
    return df.filter(keep)


def dedup_rows(df: DataFrame) -> DataFrame:
    """Rows distinct over every column (NULL equals NULL, NaN equals NaN)."""
    return df.distinct()


def duplicate_report(df: DataFrame) -> DataFrame:
    """One row: rows, distinct rows over all columns, and their difference."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
    ).select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicates"))


# ---------------------------------------------------------------- null policy


@dataclass
class NullPolicyResult:
    """Output rows and, per visited column, the action taken ('drop', 'fill', 'keep' or 'none')."""

    frame: DataFrame
    actions: dict[str, str] = field(default_factory=dict)


NEVER_FILLED = ("symbol", "open_time", "close_time", "fetch_id", "ingested_at")


def null_policy(
    df: DataFrame,
    keys: Sequence[str] = ("symbol",),
    threshold_pct: float = 5.0,
    never_fill: Sequence[str] = NEVER_FILLED,
) -> NullPolicyResult:
    """Visit columns in order: drop rows when nulls are rare, otherwise fill them per key.

    ``n`` is the row count on entry and stays fixed.  A column's null count is
    taken over the rows still present.  Under ``threshold_pct`` percent, rows
    null or NaN in the column are dropped; at or above it, numeric columns get
    the key's mean and other columns its most frequent value.  Columns in
    ``never_fill`` are left alone in that case.

    Each row's null and NaN cells are packed into bit masks, one for every 31
    columns; the masks are counted once into a small table, from which every
    sequential decision is taken without scanning the rows again.  All values to
    fill in are gathered per key first and joined to the rows once.
    """
    columns = list(df.columns)
    masks = [f"__mask{i}" for i in range(-(-len(columns) // 31))]
    place = {c: (masks[i // 31], 1 << 2 * (i % 31)) for i, c in enumerate(columns)}
    marks: dict[str, list[Column]] = {m: [] for m in masks}
    for c, (mask, null_bit) in place.items():
        nan = F.isnan(F.col(c)) if isinstance(_dtype(df, c), FLOAT_TYPES) else F.lit(False)
        mark = F.when(F.col(c).isNull(), F.lit(null_bit)).when(nan, F.lit(2 * null_bit)).otherwise(F.lit(0))
        marks[mask].append(mark.cast("bigint"))
    marked = df.withColumns({m: reduce(lambda a, b: a.bitwiseOR(b), terms) for m, terms in marks.items()})

    def is_null(c: str) -> Column:
        mask, null_bit = place[c]
        return F.col(mask).bitwiseAND(F.lit(null_bit)) != 0

    def alive(dropped: Sequence[str]) -> Column:
        """Whether a row has neither a null nor a NaN in the ``dropped`` columns."""
        bits = {m: sum(3 * place[c][1] for c in dropped if place[c][0] == m) for m in masks}
        tests = [F.col(m).bitwiseAND(F.lit(b).cast("bigint")) == 0 for m, b in bits.items() if b]
        return reduce(lambda a, b: a & b, tests, F.lit(True))

    counted = marked.groupBy(*masks).agg(F.count(F.lit(1)).alias("n")).cache()
    try:
        n, *nulls = counted.agg(F.sum("n"), *[F.sum(F.when(is_null(c), F.col("n"))) for c in columns]).first()
        with_nulls = {c for c, k in zip(columns, nulls, strict=True) if k}
        dropped: list[str] = []
        actions = dict.fromkeys(columns, "none")
        fills: list[tuple[str, list[str]]] = []
        for c in [c for c in columns if c in with_nulls]:
            left = counted.filter(alive(dropped) & is_null(c)).agg(F.sum("n")).first()[0]
            if not left:
                continue
            if 100.0 * left / n < threshold_pct:
                actions[c] = "drop"
                dropped.append(c)
            elif c in never_fill or c in keys:
                actions[c] = "keep"
            else:
                actions[c] = "fill"
                fills.append((c, list(dropped)))
    finally:
        counted.unpersist()

    out = marked
    if fills:
        means = [(c, before) for c, before in fills if isinstance(_dtype(df, c), NUMERIC_TYPES)]
        stats = marked.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("__rows"), *[F.avg(F.when(alive(before), F.col(c))).alias(f"__fill_{c}") for c, before in means]
        )
        values = {c: _cast_fill(df, c, F.col(f"`__fill_{c}`")) for c, _ in means}
        for c, before in fills:
            if c not in values:
                modes = mode_values(marked, c, keys, alive(before)).withColumnRenamed("__mode", f"__fill_{c}")
                stats, values[c] = _join_stats(stats, modes, keys), F.col(f"`__fill_{c}`")
        filled = [F.coalesce(F.col(c), values[c]).alias(c) if c in values else F.col(c) for c in marked.columns]
        out = _join_stats(marked, stats, keys).select(*filled)
    return NullPolicyResult(out.filter(alive(dropped)).drop(*masks), actions)


# ---------------------------------------------------------------- per-symbol profiles


def revised_minutes(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Minutes holding more than one version (distinct value columns) of a key's bar."""
    versions = bars.groupBy(*keys, "open_time", *BAR_VALUES).agg(F.max("ingested_at").alias("__last"))
    return (
        versions.groupBy(*keys, "open_time")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            F.max("__last").alias("last_ingested_at"),
        )
        .filter(F.col("versions") >= 2)
        .select(*keys, "open_time", F.col("versions").cast("bigint"), "min_close", "max_close", "last_ingested_at")
    )


def bar_quality_by_symbol(bars: DataFrame) -> DataFrame:
    """Per symbol: rows, exact repeats, minutes, revised minutes, null cells, zero-volume rows, time span."""
    rows = bars.groupBy(*bars.columns).agg(F.count(F.lit(1)).alias("__n"))
    null_cells = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("bigint") for c in BAR_VALUES])
    per_symbol = rows.groupBy("symbol").agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("__distinct"),
        F.sum(null_cells * F.col("__n")).cast("bigint").alias("null_cells"),
        F.coalesce(F.sum(F.when(F.col("volume") == 0, F.col("__n"))), F.lit(0)).cast("bigint").alias("zero_volume_rows"),
        F.min("open_time").alias("first_open_time"),
        F.max("open_time").alias("last_open_time"),
    )
    minutes = (
        rows.select("symbol", "open_time", *BAR_VALUES)
        .distinct()
        .groupBy("symbol", "open_time")
        .agg(F.count(F.lit(1)).alias("__versions"))
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("minutes"),
            F.count_if(F.col("__versions") > 1).cast("bigint").alias("revised_minutes"),
        )
    )
    return per_symbol.join(minutes, "symbol", "left").select(
        "symbol",
        "rows",
        (F.col("rows") - F.col("__distinct")).alias("duplicates"),
        F.coalesce("minutes", F.lit(0)).cast("bigint").alias("minutes"),
        F.coalesce("revised_minutes", F.lit(0)).cast("bigint").alias("revised_minutes"),
        "null_cells",
        "zero_volume_rows",
        "first_open_time",
        "last_open_time",
    )
