"""Joins on keys that a third of all rows may share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is common if it has more than one in so many of all rows, so there are fewer common keys than that.
_COMMON = 1000
#: The rows of a common key are dealt over so many parts.
_PARTS = 64
#: A listed value has more than one in so many of all rows, and more rows than one task takes with ease.
_LISTED, _EASY = 10_000, 4096


def spread_join(rows: DataFrame, listed: DataFrame, keys: list[str], size_col: str, total: int, dealt_by: list[str]) -> DataFrame:
    """Inner merge join of ``rows`` with ``listed``, which has one row per key and in ``size_col`` its number of rows.

    Rows of common keys are dealt over several tasks by a hash of ``dealt_by``, and their
    listed row goes to each of them.  ``total`` is the number of all rows, so the list of common
    keys, the only thing broadcast, has less than a thousand entries.  Rows with a null key join with nothing.
    """
    is_common = F.col(size_col) > total / _COMMON
    common = F.broadcast(listed.filter(is_common).select(*keys, F.lit(True).alias("__common")))
    part = F.when(F.col("__common"), F.pmod(F.xxhash64(*dealt_by), F.lit(_PARTS)).cast("int")).otherwise(0)
    parts = F.when(is_common, F.sequence(F.lit(0), F.lit(_PARTS - 1))).otherwise(F.array(F.lit(0)))
    rows = rows.join(common, keys, "left").withColumn("__part", part).drop("__common")
    listed = listed.withColumn("__part", F.explode(parts))
    return rows.join(listed.hint("merge"), [*keys, "__part"]).drop("__part")


def common_values(rows: DataFrame, column: str, total: int) -> list:
    """The values of ``column`` that too many of all ``total`` rows share to leave them to one task.

    The list has less than ten thousand values at any size.  Hashes of the values are counted first, in
    few classes, so that only rows of crowded classes are counted by value.
    """
    hashed = F.pmod(F.xxhash64(column), F.lit(2 * _LISTED))

    def crowded(some: DataFrame, value: Column) -> list:
        sizes = some.groupBy(value.alias("value")).agg(F.count("*").alias("size"))
        return [row.value for row in sizes.filter(F.col("size") > max(total / _LISTED, _EASY)).collect()]

    return crowded(rows.filter(hashed.isin(crowded(rows, hashed))), F.col(column))
