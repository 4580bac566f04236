"""Removal of byte strings that repeat anywhere in a corpus, exactly and at any offset.

The question asked at every byte is whether the next ``length`` bytes, its window,
also start earlier.  Sorting every suffix of the corpus would answer it, but needs
many times the corpus in sort keys.  Here each window instead names an anchor: of
the short strings inside it, the one with the least hash.  Equal windows have equal
anchors at equal offsets, and neighbouring windows mostly share theirs, so a text
falls into runs of some thirty-five windows with one anchor.

Runs are judged as a whole where that is possible, and cut finer where it is not:

* a run whose anchor stands nowhere else holds nothing that repeats;
* of equal runs, all but the first repeat throughout;
* of different runs with one anchor, as at the edges of a repeated passage, the
  first copies are cut into pieces of eight windows and judged again by the bytes
  that those windows share; what is still mixed is cut into single windows.

Rows with one hash meet in one task, where windows compare them.  Rows of common hashes are
aggregated and joined over several tasks instead, so a string that a third of all documents share
costs no more than its rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.skew import common_values, spread_join
from barflow.llm.staging import staged, staged_for_now

_BLOCK = 1 << 19
_ANCHOR = 32
_POSITION = np.uint64((1 << 20) - 1)
_STEP = 0xD6E8FEB86659FD93
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int) -> np.ndarray:
    powers = np.full(_BLOCK + 4096, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_UP, _DOWN = _powers(_STEP), _powers(pow(_STEP, -1, 1 << 64))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


class _Hashes:
    """Hashes of any substring of a block, from one running sum."""

    def __init__(self, part: np.ndarray):
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_CODES[part] * _DOWN[: len(part)], dtype=np.uint64)))

    def at(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * _UP[: len(self.sums)][starts])


def _blocks(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text that hold each of its windows once."""
    for start in range(0, len(data) - length + 1, _BLOCK):
        yield start, data[start : start + _BLOCK + length - 1]


def anchor_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first window, number of windows, place and hash of the anchor, hash of the run,
    and whether an equal run stands earlier in the text."""
    found = []
    for offset, part in _blocks(data, length):
        hashes, size = _Hashes(part), len(part) - length + 1
        n_anchors = len(part) - _ANCHOR + 1
        value = hashes.at(slice(0, n_anchors), slice(_ANCHOR, None))
        least = (value & ~_POSITION) | np.arange(n_anchors, dtype=np.uint64)
        width, span = 1, length - _ANCHOR + 1
        while width * 2 <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        anchor = (np.minimum(least[:size], least[span - width : span - width + size]) & _POSITION).astype(np.int64)
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        count = np.diff(np.append(first, size))
        at = anchor[first]
        shape = ((at - first) * 1024 + count).astype(np.uint64) * np.uint64(_STEP)
        whole = _mixed(hashes.at(first, first + count + length - 1) + shape)
        found.append((first + offset, count.astype(np.int32), at + offset, value[at], whole))
    start, count, at, key, whole = (np.concatenate(column) for column in zip(*found, strict=True))
    return start, count, at, key, whole, ~_first_of_each(whole, key)


def _first_of_each(*keys: np.ndarray) -> np.ndarray:
    """Whether each row is the first with its keys; rows stand in order of position."""
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    if len(order):
        new[1:] = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
    first = np.zeros(len(order), bool)
    first[order] = new
    return first


def _rows(ids: list, id_type: pa.DataType, groups: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.RecordBatch:
    sizes = [len(group[0]) for group in groups]
    doc = pa.array(ids, id_type).take(pa.array(np.repeat(np.arange(len(ids)), sizes)))
    columns = [np.concatenate(column) for column in zip(*groups, strict=True)]
    columns = [column.view(np.int64) if column.dtype == np.uint64 else column for column in columns]
    return pa.RecordBatch.from_arrays([doc, *map(pa.array, columns)], names)


def _in_parts(batch: pa.RecordBatch, work, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to each document, and hand over its rows whenever enough have gathered."""
    ids, groups, size = [], [], 0
    for i in range(batch.num_rows):
        found = work(batch, i)
        if found is not None:
            ids.append(batch.column("id")[i].as_py())
            groups.append(found)
            size += len(found[0])
        if groups and (size > 200_000 or i == batch.num_rows - 1):
            yield _rows(ids, batch.column("id").type, groups, names)
            ids, groups, size = [], [], 0


def _pieces(data: np.ndarray, length: int, runs: pa.StructArray, width: int) -> tuple[np.ndarray, ...]:
    """Open runs cut into pieces of up to ``width`` windows, aligned to their anchors.

    The key of a piece hashes the bytes that all windows of its place have in common,
    so windows of pieces with different keys differ.
    """
    start, n, at = (runs.field(name).to_numpy() for name in ("start", "n", "at"))
    order = np.argsort(start)
    start, n, at = start[order], n[order], at[order]
    window = np.repeat(start, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    at = np.repeat(at, n)
    place = (at - window) // width
    new = (np.diff(place, prepend=-1) != 0) | (np.diff(at, prepend=-1) != 0) | (np.diff(window // _BLOCK, prepend=-1) != 0)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(window)))
    start, at, place = window[first], at[first], place[first]
    key, whole = np.zeros(len(first), np.uint64), np.zeros(len(first), np.uint64)
    for offset, part in _blocks(data, length):
        own = slice(*np.searchsorted(start, (offset, offset + _BLOCK)))
        if own.start < own.stop:
            hashes, low = _Hashes(part), at[own] - place[own] * width - offset
            key[own] = _mixed(hashes.at(low, low + length - width + 1) + place[own].astype(np.uint64))
            low = start[own] - offset
            shape = ((at[own] - start[own]) * 1024 + count[own]).astype(np.uint64) * np.uint64(_STEP)
            whole[own] = _mixed(hashes.at(low, low + count[own] + length - 1) + shape)
    return start, count.astype(np.int32), at, key, whole, ~_first_of_each(whole, key)


def _compared(rows: DataFrame) -> DataFrame:
    """Add whether a key has ``several`` different pieces, and of equal pieces the ``first`` document.

    Both windows use one order, so rows are dealt and sorted once.
    """
    of_key = Window.partitionBy("key").orderBy("hash").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    several = rows.withColumn("several", F.min("hash").over(of_key) < F.max("hash").over(of_key))
    return several.withColumn("first", F.min("id").over(Window.partitionBy("key", "hash")))


def _compared_by_join(rows: DataFrame, total: int, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """As :func:`_compared`, for keys with too many rows for one task; also returns what removes its table."""
    firsts, remove_firsts = staged_for_now(
        rows.groupBy("key", "hash").agg(F.min("id").alias("first"), F.count("*").alias("size")), f"{name}-distinct"
    )
    several = firsts.groupBy("key").agg((F.min("hash") < F.max("hash")).alias("several"))
    return spread_join(rows, firsts.join(several, "key"), ["key", "hash"], "size", total, ["id", "start"]), remove_firsts


def _judged(pieces: DataFrame, name: str) -> DataFrame:
    """Pieces that repeat as a whole (``gone``), and first copies that may hold single windows that do."""
    rows, remove_rows = staged_for_now(pieces, name)
    total = rows.count()
    is_common = F.col("key").isin(common_values(rows, "key", total))
    later = F.col("again") | (F.col("id") > F.col("first"))

    # Most common pieces are later copies, and a part of the documents is enough to show it.
    part = F.pmod(F.xxhash64("id"), F.lit(64))
    first_of_part = F.min("id").over(Window.partitionBy("key", "hash", part))
    common, remove_common = staged_for_now(
        rows.filter(is_common).withColumn("first", first_of_part).withColumn("gone", later).drop("first"), f"{name}-common"
    )
    left, remove_firsts = _compared_by_join(common.filter("not gone").drop("gone"), total, name)

    columns = ["id", "start", "n", "at"]
    compared = _compared(rows.filter(~is_common)).select(*columns, later.alias("gone"), "several")
    compared = compared.unionByName(left.select(*columns, later.alias("gone"), "several")).filter("gone or several")
    copies = common.filter("gone").select(*columns, "gone", F.lit(False).alias("several"))
    judged = staged(compared.unionByName(copies), f"{name}-judged")
    for remove in (remove_rows, remove_common, remove_firsts):
        remove()
    return judged


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and the ``kept`` bytes.

    A byte is removed if some ``length``-byte string that covers it also starts
    earlier: in a document with a smaller id, or further up in the same one.
    Strings are judged on the input and never cross documents.  A null text counts
    as empty.  Rows that share an id are not compared with each other, and rows
    without an id are kept whole and compared with nothing.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    long_enough = rows.filter((F.octet_length("text") >= length) & F.col("id").isNotNull())
    names = ["id", "start", "n", "at", "key", "hash", "again"]
    schema = f"id {id_type}, start bigint, n int, at bigint, key bigint, hash bigint, again boolean"

    def data_of(batch: pa.RecordBatch, i: int) -> np.ndarray:
        return np.frombuffer(batch.column("text")[i].as_py(), np.uint8)

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _in_parts(batch, lambda b, i: anchor_runs(data_of(b, i), length), names)

    def cut_runs(width: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _in_parts(batch, lambda b, i: _pieces(data_of(b, i), length, b.column("runs")[i].values, width), names)

        return run

    judged = _judged(long_enough.mapInArrow(find_runs, schema), "runs")
    gone = judged.filter("gone").select("id", "start", "n")
    for width in (8, 1):
        mixed = judged.filter("not gone").groupBy("id").agg(F.collect_list(F.struct("start", "n", "at")).alias("runs"))
        pieces = long_enough.join(mixed.hint("merge"), "id").mapInArrow(cut_runs(width), schema)
        judged = _judged(pieces, f"pieces-{width}")
        gone = gone.unionByName(judged.filter("gone").select("id", "start", "n"))
    repeated = staged(gone.groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("repeats")), "repeats")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, repeats in zip(batch.column("text"), batch.column("repeats"), strict=True):
                raw = text.as_py()
                removed = spans = 0
                if repeats.is_valid:
                    start, n = (repeats.values.field(name).to_numpy() for name in ("start", "n"))
                    change = np.bincount(start, minlength=len(raw) + 1) - np.bincount(start + n + length - 1, minlength=len(raw) + 1)
                    gone = np.cumsum(change)[: len(raw)] > 0
                    removed, spans = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    raw = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                out.append((removed, spans, hashlib.sha256(raw).hexdigest(), raw))
            removed, spans, digests, kept = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests, pa.string()), pa.array(kept, pa.binary())],
                ["id", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    schema = f"id {id_type}, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
    return rows.join(repeated.hint("merge"), "id", "left").select("id", "text", "repeats").mapInArrow(cut, schema).select(
        F.col("id").alias(id_col), (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed", "n_spans", "kept_sha256", "kept",
    )
