"""Vector codes: each vector as a few bytes, by Ball k-means over its parts.

A vector is cut into parts, and each part is written as the index of its nearest entry
in a small codebook.  The codebooks are fitted by k-means, which costs most where every
part meets every entry.  Ball k-means avoids that with plain geometry.  The parts held
by an entry form a ball.  Only entries less than twice the ball's radius away are its
neighbours.  A part nearer to its entry than half the way to the closest neighbour, in
the ball's stable core, stays without any comparison.  Around the core lie rings, one for
each further neighbour, and a part is compared with just those neighbours whose rings
it has reached.  All distances are integers, so the result is exact and the same on any cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.staging import staged_for_now

#: Greatest absolute value of a quantised component; greater ones are held there, so that sums fit 64 bits.
LIMIT = 1 << 26
#: Below this bound, sums of products are exact in floating point, which is faster.
_EXACT = 1 << 20


def _finite(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def quantise(vector: np.ndarray, scale: int) -> np.ndarray:
    """Each component as the integer at or below ``scale`` times it."""
    return np.clip(np.floor(vector.astype(np.float64) * scale), -LIMIT, LIMIT).astype(np.int32)


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of ``x`` to all entries."""
    small = max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0)) < _EXACT
    x, entries = (a.astype(np.float64 if small else np.int64) for a in (x, entries))
    out = (x * x).sum(axis=1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(axis=1)
    return out.astype(np.int64)


class Balls:
    """The entries of one codebook, each with the others in order of their distance."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        apart = _distances(entries, entries)
        np.fill_diagonal(apart, np.iinfo(np.int64).max)
        self.neighbours = np.argsort(apart, axis=1, kind="stable")[:, :-1]
        self.apart = np.take_along_axis(apart, self.neighbours, axis=1)

    def reassign(self, x: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry (the lower of equally near ones) of every row and its squared distance.

        ``held`` is the entry whose ball each row lies in now; any entry will do, a near one saves work.
        """
        best = held.copy()
        gap = x.astype(np.int64) - self.entries[held]
        distance = (gap * gap).sum(axis=1)
        order = np.argsort(held, kind="stable")
        for ball in np.split(order, np.flatnonzero(np.diff(held[order])) + 1) if len(order) else []:
            own = held[ball[0]]
            radius = distance[ball].max()
            # An entry at most twice as far from the ball's own as a part is may be as near to that part.
            apart = self.apart[own][self.apart[own] <= 4 * radius]
            rings = np.searchsorted(apart, 4 * distance[ball], side="right")
            # Rings are taken together by powers of two: no part meets twice the candidates of its own ring.
            widths = np.minimum(1 << np.ceil(np.log2(np.maximum(rings, 1))).astype(int), len(apart))
            for width in np.unique(widths[rings > 0]):
                ring = ball[(widths == width) & (rings > 0)]
                candidates = np.sort(np.append(self.neighbours[own, :width], own))
                found = _distances(x[ring], self.entries[candidates])
                nearest = found.argmin(axis=1)
                best[ring], distance[ring] = candidates[nearest], found[np.arange(len(ring)), nearest]
        return best, distance


def _rows(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), width)


def _moved(totals: list, books: np.ndarray) -> np.ndarray:
    """Every entry at the mean of its parts, rounded down; entries without parts stay."""
    books = books.copy()
    for row in totals:
        books[row["part"], row["entry"]] = [total // row["n"] for total in row["total"]]
    return books


def encode_vectors(
    vectors: DataFrame,
    n_parts: int = 4,
    n_entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    keep: tuple[str, ...] = (),
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, position) that decode them.

    The codes have one row per vector: its id, the columns to ``keep``, ``codes`` (the
    index of the nearest entry for each part) and ``error`` (the squared distance to
    these entries).  Components are multiplied by ``scale`` and rounded down first.
    Codebooks start from the vectors with the ``n_entries`` least ids and move ``rounds`` times.

    Vectors that are null or hold a null or non-finite component are left out.  Shorter
    vectors are filled up with zeros to the length of the longest, which is rounded up to a
    multiple of ``n_parts``.  Components beyond :data:`LIMIT` after scaling count as that limit.
    Rows that repeat an id are all encoded; rows without an id count as the last ones.
    Without any vector both results are empty.
    """
    if not 1 <= n_entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    spark = vectors.sparkSession
    carried = F.struct(F.col(id_col), *[F.col(c) for c in keep]).alias("row")
    usable = vectors.filter(_finite(F.col(vector_col))).select(carried, F.col(vector_col).cast("array<double>").alias("vector"))
    longest = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // n_parts)
    full = width * n_parts
    usable = usable.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(full) - F.size("vector"))))
    row_type = usable.schema["row"].dataType.simpleString()
    state = f"row {row_type}, vector array<int>, codes array<int>, error bigint"

    first = usable.orderBy(F.col(f"row.{id_col}").asc_nulls_last(), "vector").select("vector").head(n_entries)
    start = quantise(np.array([r["vector"] for r in first]).reshape(len(first), full), scale).astype(np.int64)
    books = start.reshape(len(start), n_parts, width).transpose(1, 0, 2)
    if not len(start):
        return spark.createDataFrame([], state).select("row.*", "codes", "error"), books

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = quantise(_rows(batch.column("vector"), full, np.float64), scale)
            none = pa.array(np.zeros((batch.num_rows, n_parts), np.int32).tolist(), pa.list_(pa.int32()))
            vector = pa.ListArray.from_arrays(np.arange(batch.num_rows + 1, dtype=np.int32) * full, whole.ravel())
            error = pa.array(np.zeros(batch.num_rows, np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("row"), vector, none, error], ["row", "vector", "codes", "error"])

    def assigned(rows: DataFrame, books: np.ndarray) -> DataFrame:
        shared = spark.sparkContext.broadcast(books)

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            balls = [Balls(book) for book in shared.value]
            for batch in batches:
                x = _rows(batch.column("vector"), full, np.int64)
                codes = _rows(batch.column("codes"), n_parts, np.int64)
                error = np.zeros(len(x), np.int64)
                for part, book in enumerate(balls):
                    codes[:, part], apart = book.reassign(x[:, part * width : (part + 1) * width], codes[:, part])
                    error += apart
                ends = np.arange(len(x) + 1, dtype=np.int32) * n_parts
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("vector"), pa.ListArray.from_arrays(ends, codes.astype(np.int32).ravel()), pa.array(error)],
                    ["row", "vector", "codes", "error"],
                )

        return rows.mapInArrow(assign, state)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            x, codes = _rows(batch.column("vector"), full, np.int64), _rows(batch.column("codes"), n_parts, np.int64)
            for part in range(n_parts):
                np.add.at(totals[part], codes[:, part], x[:, part * width : (part + 1) * width])
                counts[part] += np.bincount(codes[:, part], minlength=books.shape[1])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), pa.array(list(totals[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "n", "total"],
        )

    total = F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).cast("array<bigint>").alias("total")
    rows = usable.mapInArrow(prepared, state)
    remove_last = None
    for _ in range(rounds):
        rows, remove = staged_for_now(assigned(rows, books), "vector-codes")
        if remove_last:
            remove_last()
        remove_last = remove
        # At most one row per entry, however many vectors there are.
        moved = rows.mapInArrow(summed, "part int, entry int, n bigint, total array<bigint>").groupBy("part", "entry")
        books = _moved(moved.agg(F.sum("n").alias("n"), total).collect(), books)
    codes, _ = staged_for_now(assigned(rows, books).select("row.*", "codes", "error"), "vector-codes")
    if remove_last:
        remove_last()
    return codes, books


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components of the codebooks, in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
