"""Exact token counts of whole documents, with huge ones encoded in overlapping chunks.

A tokenizer file of the ``tokenizers`` library with byte-level pre-tokenization
never merges across pre-tokens, and its scan for them runs from left to right.  So
once two overlapping encodings agree on the start of a pre-token, everything after
it is the same in both, and their counts can be spliced there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A pre-token never runs from a visible character on into white space, so text may be cut there.
#: (The control characters 1C-1F are white space to Python only.)
_PIECES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


class TokenCounter:
    """Counts tokens as ``Tokenizer.encode(text, add_special_tokens=False)`` would list them."""

    def __init__(self, tokenizer_json: str, chunk_chars: int = 1 << 15, overlap_chars: int = 256, cache_size: int = 500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap, self.cache_size = chunk_chars, overlap_chars, cache_size
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: A special string cut by a chunk's end is read as plain text there, so boundaries that near count for nothing.
        self.margin = 1 + max(map(len, special), default=0)
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        return self._count_short(text) if len(text) <= self.chunk else self._count_long(text)

    def _count_short(self, text: str) -> int:
        pieces = _PIECES.findall(text)
        new = list(set(pieces).difference(self.known))
        if new:
            if len(self.known) + len(new) > self.cache_size:
                self.known.clear()
                new = list(set(pieces))
            # One by one: a batch would be dealt over threads on all cores, which other tasks are using.
            self.known.update((piece, len(self.tokenizer.encode(piece, add_special_tokens=False))) for piece in new)
        return sum(map(self.known.__getitem__, pieces))

    def _boundaries(self, text: str, start: int, end: int) -> tuple[dict[int, int], int]:
        """Starts of the pre-tokens of text[start:end], each with the number of tokens before it; all tokens."""
        encoding = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        starts, last = {}, None
        for i, (word, (at, _)) in enumerate(zip(encoding.word_ids, encoding.offsets, strict=True)):
            if word != last or word is None:
                starts.setdefault(start + at, i)
            last = word
        return starts, len(encoding)

    def _count_long(self, text: str) -> int:
        begin, end, chunk = 0, self.chunk, self.chunk
        left, n_left = self._boundaries(text, begin, end)
        total = 0
        while end < len(text):
            overlap, new_end = self.overlap, min(len(text), end + chunk)
            while True:
                start = max(begin, end - overlap)
                right, n_right = self._boundaries(text, start, new_end)
                if start == begin:  # the overlap has grown over all of the left chunk, whose start is certain
                    # One word may be longer than any chunk; doubling it keeps the work in proportion to the text.
                    splice, chunk = begin, chunk * 2
                    break
                common = [p for p in right if start < p <= end - self.margin and p in left]
                if common:
                    splice, chunk = max(common), self.chunk
                    break
                overlap *= 8
            total += left[splice] - left[begin]
            begin, end, left, n_left = splice, new_end, right, n_right
        return total + n_left - left[begin]


@lru_cache(maxsize=1)
def _counter(tokenizer_json: str) -> TokenCounter:
    return TokenCounter(tokenizer_json)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, limit: int = 512, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and whether they are over ``limit``.

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library, read
    by the driver and sent along.  A null text counts as empty: no bytes, no tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("__text"))
    rows = rows.toDF("id", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64())], ["id", "n_tokens"])

    id_type = rows.schema["id"].dataType.simpleString()
    sized = rows.select(F.struct("id", F.octet_length("text").cast("long").alias("n_bytes")).alias("id"), "text")
    out = sized.mapInArrow(count, f"id struct<id:{id_type},n_bytes:bigint>, n_tokens bigint")
    return out.select(
        F.col("id.id").alias(id_col), F.col("id.n_bytes").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
