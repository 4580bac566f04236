"""Secrets in texts: known forms by pattern, unknown ones by the entropy of sliding windows.

Passwords after their name, access keys and long hexadecimal digests have forms of
their own.  Other keys only look random: somewhere in them, a window of characters is
spread over its class (hexadecimal digits, or the Base64 alphabet) more evenly than
words ever are.  Everything is one expression per text, so a scan is a single pass
over the documents without a shuffle, whatever their number.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, the group whose length counts, and its least length.
FORMS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", "AKIA[A-Z0-9]{12,}+", 0, 16),
    ("hex", "[0-9a-f]{32,}+", 0, 32),
]

#: Kind, characters of the class, and the bits per character from which a window counts as random.
CLASSES = [
    ("random_hex", "0123456789abcdefABCDEF", 3.1),
    ("random_base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_", 4.1),
]

#: Strings that look random but are no secrets: samples from manuals, the alphabet, UUIDs.
ALLOWED = [
    "(?i)example",
    "(?i)abcdefghijklm",
    "0123456789",
    "(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
]

_BLOCK = 128
_MATCHES = "array<struct<start:int,end:int,match:string,part:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is named."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(numbers: Column) -> Column:
    """Sum of each number and all before it; block by block, so long arrays take no quadratic time."""
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)

    def cut(numbers: Column) -> Column:
        last = ((F.size(numbers) - 1) / _BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(numbers, k * _BLOCK + 1, F.lit(_BLOCK)))

    def within(blocks: Column, before: Column) -> Column:
        return F.flatten(F.zip_with(blocks, before, lambda block, start: F.transform(
            block, lambda _, i: start + total(F.slice(block, F.lit(1), i + 1))
        )))

    def over(blocks: Column) -> Column:
        before = _let(F.transform(blocks, total), lambda sums: F.transform(sums, lambda _, k: total(F.slice(sums, F.lit(1), k))))
        return within(blocks, before)

    return _let(_let(numbers, cut), over)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Every match, leftmost first: ``start`` and ``end`` in characters, the ``match`` and one ``part`` of it."""

    def placed(found: Column) -> Column:
        sizes = F.zip_with(F.split(text, pattern, -1), found, lambda gap, m: F.length(gap) + F.coalesce(F.length(m), F.lit(0)))
        parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
        row = lambda ends, parts: F.transform(found, lambda m, i: F.struct(
            (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("match"), F.get(parts, i).alias("part")
        ))
        return _let(running_totals(sizes), lambda ends: _let(parts, lambda parts: row(ends, parts)))

    found = _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_MATCHES))


def highest_entropy(word: Column, alphabet: str, window: int) -> Column:
    """Bits per character of the most random window of the word; null if it is shorter than one.

    The window moves on by one character at a time.  Each step changes two of its counts,
    and with them the sum of ``n * log2(n)`` from which the entropy follows.
    """
    weights = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)])
    weight = lambda n: F.get(weights, n)

    def step(codes: Column, state: Column, i: Column) -> Column:
        new, old = F.get(codes, i), F.when(i >= window, F.get(codes, i - window))
        counts = state["counts"]
        more, less = F.get(counts, new), F.get(counts, old)
        change = weight(more + 1) - weight(more) + F.coalesce(weight(less - 1) - weight(less), F.lit(0.0))
        spread = state["spread"] + F.when(old.eqNullSafe(new), 0.0).otherwise(change)
        moved = F.transform(counts, lambda n, code: n + (code == new).cast("int") - F.coalesce(code == old, F.lit(False)).cast("int"))
        return _let(spread, lambda s: F.struct(
            moved.alias("counts"), s.alias("spread"),
            F.when(i >= window - 1, F.least(state["least"], s)).otherwise(state["least"]).alias("least"),
        ))

    start = F.struct(
        F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("spread"), F.lit(None).cast("double").alias("least")
    )
    scan = lambda codes: F.aggregate(
        F.sequence(F.lit(0), F.size(codes) - 1), start, lambda state, i: step(codes, state, i), lambda state: state["least"]
    )
    codes = F.transform(F.split(word, ""), lambda c: F.position(c, F.lit(alphabet)) - 1)
    return math.log2(window) - _let(codes, scan) / window


def _known(text: Column, pattern: str, group: int, least: int) -> Column:
    return F.filter(matches(text, pattern, group), lambda m: F.length(m["part"]) >= least)


def _random(text: Column, alphabet: str, bits: float, window: int, allowed: Sequence[str]) -> Column:
    def random(m: Column) -> Column:
        # A word of fewer different characters than that cannot reach the limit.
        possible = F.size(F.array_distinct(F.split(m["match"], ""))) >= 2**bits
        for pattern in allowed:
            possible = possible & ~m["match"].rlike(pattern)
        return F.when(possible, highest_entropy(m["match"], alphabet, window) >= bits).otherwise(False)

    return F.filter(matches(text, f"[{re.escape(alphabet)}]{{{window},}}+"), random)


def _ranked(spans: Column, rank: int, kind: str) -> Column:
    return F.transform(spans, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")
    ))


def find_secrets(
    docs: DataFrame,
    window: int = 24,
    allowed: Sequence[str] = tuple(ALLOWED),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its id and ``secrets``, an array of ``start``, ``end`` and ``kind``, never the secret itself.

    Places count characters from 0, the end excluded.  Secrets are in order of
    their start, then of their kind as in :data:`FORMS` and :data:`CLASSES`.  Matches of
    one kind do not overlap; those of different kinds may, and are all listed.
    A string of one class is a secret if any ``window`` characters of it are random
    enough, unless one of the ``allowed`` patterns is found in it; known forms are always
    listed.  A null or empty text has no secrets.  Repeated rows give repeated rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = [(kind, _known(text, pattern, group, least)) for kind, pattern, group, least in FORMS]
    found += [(kind, _random(text, alphabet, bits, window, allowed)) for kind, alphabet, bits in CLASSES]
    listed = F.array_sort(F.concat(*[_ranked(spans, rank, kind) for rank, (kind, spans) in enumerate(found)]))
    return docs.select(F.col(id_col), F.transform(listed, lambda s: s.dropFields("rank")).alias("secrets"))
