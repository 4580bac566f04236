"""Column expressions shared by the jobs; all are built-in Spark functions (JVM side)."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent, or NaN / Infinity in any case; white space around it is allowed.
DECIMAL_TEXT = r"^\s*[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|[nN][aA][nN]|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$"

# An integer as text, as epoch times and trade counts are written.
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """``num / den``; NULL if either is NULL or ``den`` is 0, NaN if either is NaN."""
    return F.try_divide(col(num), col(den))


def simple_return(close, prev_close) -> Column:
    """``(close - prev_close) / prev_close``; NULL on a NULL or zero previous close."""
    return F.try_divide(col(close) - col(prev_close), col(prev_close))


def all_finite(values: Iterable[Column]) -> Column:
    """Whether no value is NULL, NaN or infinite."""
    return reduce(lambda a, b: a & b, [F.coalesce(F.abs(v) < F.lit(float("inf")), F.lit(False)) for v in values])


def epoch_ms_to_ntz(ms) -> Column:
    """Epoch milliseconds as a zone-less timestamp of UTC wall time, milliseconds kept.

    Independent of the session time zone.  NULL outside the years 1 to 9999.
    """
    in_range = col(ms).between(-62_135_596_800_000, 253_402_300_799_999)
    return F.when(in_range, F.timestamp_add("MILLISECOND", F.when(in_range, col(ms)), F.expr(EPOCH_NTZ)))


def lenient_double(text) -> Column:
    """Text to double; anything that does not convert gives NULL, 'NaN' gives NaN."""
    return F.when(is_decimal_text(text), F.trim(col(text)).try_cast("double"))


def lenient_long(text) -> Column:
    """Text to bigint; anything that does not convert gives NULL."""
    return F.trim(col(text)).try_cast("bigint")


def only_json_value(text, value_type: str) -> Column:
    """``text`` parsed as ``value_type``; NULL unless the text is one JSON value of that type and nothing else.

    The parser stops where its value ends and never sees what follows.  So the text is put into
    an array, which only ``]`` can end too early, and into an object, which only ``}`` can;
    text that follows the value breaks at least one of them.
    """
    in_array = F.from_json(F.concat(F.lit('{"v":['), col(text), F.lit("]}")), f"v array<{value_type}>")["v"]
    in_object = F.from_json(F.concat(F.lit('{"v":'), col(text), F.lit(',"whole":1}')), "whole int")["whole"]
    # Naming the parsed array twice would parse it twice.
    alone = F.get(F.filter(F.array(in_array), lambda values: F.size(values) == 1), 0)
    return F.when(in_object == 1, F.get(alone, 0))


def is_decimal_text(text) -> Column:
    return col(text).rlike(DECIMAL_TEXT)


def is_integer_text(text) -> Column:
    return col(text).rlike(INTEGER_TEXT)


def round_half_away(x, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, halves away from zero (Spark's ``round``)."""
    return F.round(col(x), digits)


def ntz_epoch_seconds(ts) -> Column:
    """Seconds since the epoch of a zone-less timestamp read as UTC wall time."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), col(ts)) / 1e6


def zoned_epoch_seconds(ts) -> Column:
    """Seconds since the epoch of a zoned timestamp (independent of the session zone)."""
    return F.unix_micros(col(ts)) / 1e6


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a naive datetime, independent of any time zone setting."""
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'")
