"""SimHash near-duplicates, found by meeting in the middle between fingerprints.

Two fingerprints that differ in at most d bits have a value within d/2 bits of
both; for an odd d, half a bit less from one and half a bit more from the other.  So every distinct fingerprint emits all its variants within that half
radius; a shuffle brings equal variants together, and fingerprints that share one
are compared.  No bits are left out of the search, so no pair within d is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.components import connected_components
from barflow.llm.staging import staged

_BLOCK = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Bit i is set if it is set in over half of the XXH64 hashes (seed 42) of the text's word shingles."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - span].tolist(), ends[span:].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), _BLOCK):
        shingles = [joined[a:b] for a, b in zip(starts[i : i + _BLOCK], ends[i : i + _BLOCK], strict=True)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(shingles))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.uint64)[0])


def ball(radius: int) -> np.ndarray:
    """All 64-bit masks with at most ``radius`` bits set."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(64), r)]
    return np.array(masks, np.uint64)


def _fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "fp"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp long")


def _bit_labels(bits: int) -> np.ndarray:
    """A random label of ``bits`` bits for each of the 64 positions."""
    return np.random.default_rng(64).integers(0, 1 << bits, 64, np.int64)


def bucket_of(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The labels of all set bits, xored: so the bucket of ``a ^ b`` is that of ``a`` xor that of ``b``."""
    out = np.zeros(len(values), np.int64)
    for i, label in enumerate(labels):
        out ^= np.where(values >> np.uint64(i) & np.uint64(1), label, 0)
    return out


def linked_fingerprints(fps: DataFrame, max_bits: int = 4, bucket_variants: int = 1 << 22) -> DataFrame:
    """Links (``src``, ``dst``) that join all distinct values of ``fp`` within ``max_bits`` of each other.

    Variants are dealt into buckets of about ``bucket_variants`` by a linear hash.
    The bucket of a variant is then known from its fingerprint and its mask alone,
    so a fingerprint travels once to each bucket that some of its variants fall
    into, and the variants themselves are written out only there.  Fingerprints
    that share a variant are linked to the least of those within the smaller half of
    ``max_bits`` from it, which is near enough to all of them, not pair by pair.  With
    many buckets the search runs in several passes, to bound the disk it needs.
    """
    masks = ball((max_bits + 1) // 2)
    labels = _bit_labels(int(np.ceil(np.log2(max(1, fps.count() * len(masks) / bucket_variants)))))
    groups = bucket_of(masks, labels)
    masks, groups = masks[np.argsort(groups)], np.sort(groups)
    kinds, first = np.unique(groups, return_index=True)
    parts = np.split(masks, first[1:])
    passes = -(-len(kinds) // 256)

    def emit(number: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = batch.column("fp").to_numpy(zero_copy_only=False)
                to = bucket_of(own.view(np.uint64), labels)[:, None] ^ kinds
                row, column = np.nonzero(to % passes == number)
                to = to[row, column]
                order = np.argsort(to, kind="stable")
                to, sent = to[order], own[row[order]]
                start = np.flatnonzero(np.diff(to, prepend=-1))
                blobs = [x.tobytes() for x in np.split(sent, start[1:])] if len(start) else []
                yield pa.RecordBatch.from_arrays([pa.array(to[start]), pa.array(blobs, pa.binary())], ["bucket", "fps"])

        return run

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        own = np.frombuffer(b"".join(table["fps"].to_pylist()), np.uint64)
        at = bucket_of(own, labels)
        own, at = own[np.argsort(at)], np.sort(at)
        low, high = (np.searchsorted(at, kinds ^ key[0].as_py(), side) for side in ("left", "right"))
        some = [i for i in range(len(kinds)) if low[i] < high[i]]
        variants = np.concatenate([(own[low[i] : high[i], None] ^ parts[i]).ravel() for i in some])
        ordered = np.sort(variants)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(shared):
            return pa.table({"src": pa.array([], pa.int64()), "dst": pa.array([], pa.int64())})
        place = np.minimum(np.searchsorted(shared, variants), len(shared) - 1)
        found = np.flatnonzero(shared[place] == variants)
        sender = np.concatenate([np.repeat(own[low[i] : high[i]], len(parts[i])) for i in some])[found]
        place = place[found]
        inner = np.bitwise_count(sender ^ shared[place]) <= max_bits // 2
        least, some_inner = np.full(len(shared), np.iinfo(np.uint64).max), np.zeros(len(shared), bool)
        np.minimum.at(least, place[inner], sender[inner])
        some_inner[place[inner]] = True
        near = some_inner[place] & (sender != least[place])
        links = np.unique(np.stack([sender[near], least[place][near]], axis=1), axis=0).view(np.int64)
        return pa.table({"src": links[:, 0], "dst": links[:, 1]})

    found = None
    for number in range(passes):
        sent = fps.select("fp").mapInArrow(emit(number), "bucket long, fps binary")
        links = staged(sent.groupBy("bucket").applyInArrow(meet, "src long, dst long").distinct(), "fingerprint-links")
        found = links if found is None else found.unionByName(links)
    return found


def near_duplicates(
    docs: DataFrame, max_bits: int = 4, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``, the least id of its group.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits, and groups are what links reach.  A null text counts as empty; texts
    without words have fingerprint zero, which links like any other.  Rows with a
    null id belong to a group but never name it.
    """
    marked = staged(_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = staged(marked.groupBy("fp").agg(F.min("id").alias("least")), "distinct-fingerprints")
    groups = connected_components(linked_fingerprints(distinct, max_bits))
    rooted = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("root")
    )
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return marked.join(named.select("fp", "component_id"), "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
