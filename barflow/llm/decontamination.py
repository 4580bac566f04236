"""Benchmark decontamination: n-gram seeds find passages, Smith-Waterman alignment judges them.

A copy of a test item that was edited or paraphrased still shares some runs of
words with it.  Those runs are the seeds: a filter of fixed size finds them in the
documents, and only the passages around them leave the scan.  Every passage that
shares a seed with an item is aligned with it word by word.  Seeds are rare among the
items, so no phrase pairs every passage with every item; among documents they may be
common, for an often copied item makes them so.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.staging import staged

#: Signs other than letters and digits part words; bytes of other scripts are letters.
_LETTERS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
_FILTER_BITS = 1 << 26
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def word_codes(text: str | None) -> np.ndarray:
    """A checksum of each lower-cased word."""
    words = (text or "").lower().encode().translate(_LETTERS).split()
    return np.fromiter(map(zlib.crc32, words), np.uint32, len(words))


def seed_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every run of ``n`` words."""
    size = max(0, len(codes) - n + 1)
    h = np.zeros(size, np.uint64)
    for j in range(n):
        h = (h ^ codes[j : j + size]) * _PRIME
        h ^= h >> np.uint64(29)
    return h


def _filter_bits(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = np.uint64(_FILTER_BITS)
    return (hashes % size).astype(np.int64), ((hashes >> np.uint64(32)) * np.uint64(3) % size).astype(np.int64)


def alignment_score(item: np.ndarray, passage: np.ndarray) -> float:
    """Smith-Waterman score of the best local alignment, as a share of the item's words.

    A matching word counts 1; a replaced, missing or added one takes 1 off.
    """
    if not len(item) or not len(passage):
        return 0.0
    steps = np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        up = row - 1
        up[1:] = np.maximum(up[1:], row[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum.accumulate(np.maximum(up, 0) + steps) - steps
        best = max(best, int(row.max()))
    return best / len(item)


def _reach(n_words: int) -> int:
    """How far from a seed the rest of an item of that length may lie; few different values, so items share a scan."""
    reach = 64
    while reach < n_words:
        reach *= 8
    return reach


def _rare_seeds(tests: DataFrame, seed_words: int, max_items: int) -> DataFrame:
    """Seeds of every item (``item``, ``seed``, its number of words ``n``, and the item's ``reach``).

    A run of ``seed_words`` words is a seed unless more than ``max_items`` items hold it, as they do a
    common phrase.  Then it is doubled in length until it is rare enough or the item ends.
    What counts is in how many items a seed stands, not in how many documents: copies of an
    item make its seeds common there.  An item shorter than a seed is its own.
    """

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, at, sizes, seeds, reach = [], [], [], [], []
            for item, text in zip(batch.column("item"), batch.column("item_text"), strict=True):
                codes = word_codes(text.as_py())
                n = min(seed_words, len(codes))
                while 0 < n <= len(codes):
                    found = seed_hashes(codes, n)
                    items += [item.as_py()] * len(found)
                    at.append(np.arange(len(found), dtype=np.int32))
                    sizes.append(np.full(len(found), n, np.int32))
                    seeds.append(found.view(np.int64))
                    reach.append(np.full(len(found), _reach(len(codes)), np.int32))
                    n *= 2
            columns = [np.concatenate(c) if c else np.zeros(0, kind) for c, kind in ((at, np.int32), (sizes, np.int32), (seeds, np.int64), (reach, np.int32))]
            yield pa.RecordBatch.from_arrays([pa.array(items, batch.column("item").type), *map(pa.array, columns)], ["item", "at", "n", "seed", "reach"])

    item_type = tests.schema["item"].dataType.simpleString()
    runs = staged(tests.mapInArrow(grams, f"item {item_type}, at int, n int, seed bigint, reach int"), "benchmark-runs")
    shared = runs.groupBy("n", "seed").agg(F.count("*").alias("places")).filter(F.col("places") > max_items)
    one = F.struct("n", "seed")
    chosen = F.coalesce(F.min(F.when(F.col("places").isNull(), one)), F.max(one))
    seeds = runs.join(shared, ["n", "seed"], "left").groupBy("item", "at", "reach").agg(chosen.alias("seed"))
    return staged(seeds.select("item", "reach", "seed.n", "seed.seed").distinct(), "benchmark-seeds")


def _filters(seeds: DataFrame) -> dict[int, tuple[list[int], np.ndarray]]:
    """Per reach the seeds' lengths, and a filter of fixed size that tells which hashes may be seeds."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled: dict[int, np.ndarray] = {}
        for batch in batches:
            reaches, hashes = batch.column("reach").to_numpy(), batch.column("seed").to_numpy().view(np.uint64)
            for reach in np.unique(reaches):
                bits = filled.setdefault(int(reach), np.zeros(_FILTER_BITS, bool))
                for at in _filter_bits(hashes[reaches == reach]):
                    bits[at] = True
        for reach, bits in filled.items():
            words = np.packbits(bits).view(np.int64)
            used = np.flatnonzero(words)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), reach, np.int32)), pa.array(used), pa.array(words[used])], ["reach", "at", "word"])

    merged = seeds.select("reach", "seed").mapInArrow(fill, "reach int, at long, word long").groupBy("reach", "at").agg(F.bit_or("word").alias("word"))
    filled = {}
    for reach, rows in merged.toPandas().groupby("reach"):
        words = np.zeros(_FILTER_BITS // 64, np.int64)
        words[rows["at"].to_numpy(np.int64)] = rows["word"].to_numpy(np.int64)
        filled[int(reach)] = words
    sizes = dict(seeds.groupBy("reach").agg(F.sort_array(F.collect_set("n"))).collect())
    return {reach: (sizes[reach], words) for reach, words in filled.items()}


def _passages(codes: np.ndarray, reach: int, sizes: list[int], listed: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Parts of a text around hits of the filter: first word, words, and the hashes that hit."""
    at, found, ends = [], [], []
    for n in sizes:
        hashes = seed_hashes(codes, n)
        first, second = _filter_bits(hashes)
        hits = np.flatnonzero((listed[first >> 3] << (first & 7)) & (listed[second >> 3] << (second & 7)) & 128)
        at.append(hits)
        found.append(hashes[hits])
        ends.append(hits + n)
    order = np.argsort(np.concatenate(at), kind="stable")
    at, found, ends = (np.concatenate(column)[order] for column in (at, found, ends))
    if len(at):
        for group in np.split(np.arange(len(at)), np.flatnonzero(np.diff(at) > reach) + 1):
            low, high = max(0, at[group[0]] - reach), ends[group].max() + reach
            yield int(low), codes[low:high].astype(np.int64), np.unique(found[group]).view(np.int64)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_score: float = 0.5,
    seed_words: int = 4,
    max_items: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and test item that it holds: both ids and the alignment ``score`` (0 to 1).

    An item counts as held from a score of ``min_score``.  Runs of ``seed_words`` words that an item
    shares with a document find it there; those that stand in more than ``max_items`` items are
    lengthened first.  An item of fewer words is found where all of them stand together.  Null texts, and
    texts without a word, match nothing.  Repeated rows give one result per pair of ids.
    """
    tests = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("item_text")).dropna().distinct()
    item_type = tests.schema["item"].dataType.simpleString()
    seeds = _rare_seeds(tests, seed_words, max_items)
    shared = docs.sparkSession.sparkContext.broadcast(_filters(seeds))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for doc, text in zip(batch.column("id"), batch.column("text"), strict=True):
                codes = word_codes(text.as_py())
                for reach, (sizes, listed) in shared.value.items():
                    out += [(doc.as_py(), reach, *found) for found in _passages(codes, reach, sizes, listed.view(np.uint8))]
            ids, reaches, starts, near, found = zip(*out, strict=True) if out else ((), (), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, batch.column("id").type), pa.array(reaches, pa.int32()), pa.array(starts, pa.int32()),
                 pa.array(near, pa.list_(pa.int64())), pa.array(found, pa.list_(pa.int64()))],
                ["id", "reach", "start", "codes", "seeds"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null and id is not null")
    id_type = rows.schema["id"].dataType.simpleString()
    near = staged(rows.mapInArrow(passages, f"id {id_type}, reach int, start int, codes array<bigint>, seeds array<bigint>"), "passages")

    place = ["id", "reach", "start"]
    hits = near.select(*place, F.explode("seeds").alias("seed"))
    pairs = staged(hits.join(seeds.drop("n"), ["reach", "seed"]).select(*place, "item").distinct(), "passage-items")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for text, codes in zip(batch.column("item_text"), batch.column("codes"), strict=True):
                item, passage = word_codes(text.as_py()), codes.values.to_numpy()
                # No alignment matches more of the item's words than the passage holds.
                possible = np.isin(item, passage).sum() / len(item) >= min_score
                scores.append(alignment_score(item, passage) if possible else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("item"), pa.array(scores, pa.float64())], ["id", "item", "score"]
            )

    compared = pairs.join(near.select(*place, "codes"), place).join(tests, "item")
    scored = compared.select("id", "item", "item_text", "codes").mapInArrow(align, f"id {id_type}, item {item_type}, score double")
    return (
        scored.filter(F.col("score") >= min_score).groupBy("id", "item").agg(F.max("score").alias("score"))
        .withColumnsRenamed({"id": id_col, "item": item_col})
    )
