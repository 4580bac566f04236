"""SentencePiece encoding and decoding, with the ids that the vocabulary's own encoder gives.

The scores of a BPE vocabulary are merge ranks, so its texts are segmented by merging
in the order of rank.  For other vocabularies the scores of a segmentation add up, and
an Aho-Corasick automaton over the pieces drives a single-pass Viterbi.  The automaton reads the normalised text once.  At every position its output links
give all pieces that end there, and each relaxes the best score of a segmentation
up to that position.  Where no piece of the model can span a place, as before a
space, the text is cut, and each distinct part is solved once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Cuts before every space that follows another sign, and there or after every run of Latin letters.
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_PARTS = re.compile(f"{SPACE}*[^{SPACE}{_LATIN}]*[{_LATIN}]+|{SPACE}*[^{SPACE}{_LATIN}]+|{SPACE}+")


class PieceCoder:
    """Encodes texts to piece ids, by merge rank or greatest total score as the vocabulary asks, and decodes them."""

    def __init__(self, model: bytes, cache_size: int = 100_000):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.vocab_size())
        names = [self.library.id_to_piece(i) for i in ids]
        special = {i for i in ids if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_unused(i)}
        spelled = {int(names[i][1:-1], 16): i for i in ids if self.library.is_byte(i)}
        pieces = {names[i]: i for i in ids if i not in special and not self.library.is_byte(i)}
        self.scores = np.array([self.library.get_score(i) for i in ids])
        self.lengths = np.array([len(name) for name in names])
        across = lambda pattern: any(re.search(pattern, piece) for piece in pieces)
        self.parts = re.compile("(?s).+") if across(f"[^{SPACE}]{SPACE}") else (
            _WORDS if across(f"[{_LATIN}][^{SPACE}{_LATIN}]") else _PARTS
        )
        #: A character outside all pieces scores less than any piece, and is spelled in bytes if the model has them.
        self.unknown_score = self.scores[list(pieces.values())].min() - 10
        self.unknown, self.spelled = self.library.unk_id(), spelled
        for byte, i in spelled.items():
            if byte < 128 and chr(byte) not in pieces:
                pieces[chr(byte)], self.scores[i], self.lengths[i] = i, self.unknown_score, 1
        self.pieces = pieces
        self.gap = next(c for c in map(chr, range(0xE000, 0xF8FF)) if c not in set("".join(pieces)))
        self.surface = [name.replace(SPACE, " ").encode() if i not in special else b"" for i, name in enumerate(names)]
        for byte, i in spelled.items():
            self.surface[i] = bytes([byte])
        self.surface[self.unknown] = " ⁇ ".encode()
        self.prefix = self.library.normalize("a").startswith(SPACE)
        self.model = model
        self.known: dict[str, bytes] = {}
        self.cache_size = cache_size

    @cached_property
    def merger(self):
        """The library's own merging for BPE vocabularies; only encoding needs this second copy of the vocabulary."""
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        proto = ModelProto.FromString(self.model)
        if proto.trainer_spec.model_type != TrainerSpec.BPE:
            return None
        # It gets words that are normalised already, and must leave them as they are.
        proto.normalizer_spec.Clear()
        proto.normalizer_spec.name = "identity"
        for change in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
            setattr(proto.normalizer_spec, change, False)
        return SentencePieceProcessor(model_proto=proto.SerializeToString())

    @cached_property
    def automaton(self):
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for piece, i in self.pieces.items():
            automaton.add_word(piece, i)
        automaton.make_automaton()
        return automaton

    def segment(self, words: list[str]) -> list[bytes]:
        """The best segmentation of every word, as 32-bit ids.

        The automaton passes once over all words, which no piece can span.  Then the
        words are solved side by side: step t relaxes what ends at their t-th character.
        """
        if not words:
            return []
        text = self.gap.join(words) + self.gap
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        start = np.cumsum(sizes + 1) - sizes - 1
        found = np.fromiter(chain.from_iterable(self.automaton.iter(text)), np.int64).reshape(-1, 2)
        single = np.delete(np.arange(len(text)), start + sizes)
        to = np.concatenate((found[:, 0], single)) + 1
        piece = np.concatenate((found[:, 1], np.full(len(single), -1)))
        source = to - np.where(piece < 0, 1, self.lengths[piece])
        score = np.where(piece < 0, self.unknown_score, self.scores[piece])
        step = to - np.repeat(start, sizes + 1)[to - 1]

        best = np.full(len(text) + 1, -np.inf)
        best[start] = 0
        back = np.zeros(len(text) + 1, np.int64)
        order = np.lexsort((to, step))
        for edges in np.split(order, np.flatnonzero(np.diff(step[order])) + 1) if len(order) else []:
            total, end = best[source[edges]] + score[edges], to[edges]
            first = np.flatnonzero(np.append(True, end[1:] != end[:-1]))
            top = np.maximum.reduceat(total, first)
            best[end[first]] = top
            winner = np.flatnonzero(total == np.repeat(top, np.diff(np.append(first, len(end)))))[::-1]
            back[end[winner]] = edges[winner]

        chosen, word, at = [], np.flatnonzero(sizes), (start + sizes)[sizes > 0]
        while len(word):
            edge = back[at]
            chosen.append((word, at, piece[edge]))
            at = source[edge]
            going = at > start[word]
            word, at = word[going], at[going]
        if not chosen:
            return [b""] * len(words)
        word, at, ids = (np.concatenate(column) for column in zip(*chosen, strict=True))
        order = np.argsort(at)
        word, at, ids = word[order], at[order], ids[order].astype(np.int32)
        ends = np.cumsum(np.bincount(word, minlength=len(words))) * 4
        packed = ids.tobytes()
        out = [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
        for i in np.unique(word[ids < 0]):
            spelled = [
                [piece] if piece >= 0 else [self.spelled.get(b, self.unknown) for b in text[end - 1].encode()] if self.spelled else [self.unknown]
                for piece, end in zip(ids[ends[i - 1] // 4 * (i > 0) : ends[i] // 4], at[ends[i - 1] // 4 * (i > 0) : ends[i] // 4], strict=True)
            ]
            out[i] = np.array([x for row in spelled for x in row], np.int32).tobytes()
        return out

    def merge(self, words: list[str]) -> list[bytes]:
        """Every word's segmentation by merge rank, as 32-bit ids."""
        return [np.array(ids, np.int32).tobytes() for ids in self.merger.encode(words, num_threads=1)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        normal = [self.library.normalize(text) for text in texts]
        words = [self.parts.findall(text) for text in normal]
        new = set().union(*words).difference(self.known)
        if len(self.known) + len(new) > self.cache_size:
            self.known.clear()
            new = set().union(*words)
        new = list(new)
        self.known.update(zip(new, self.merge(new) if self.merger else self.segment(new), strict=True))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, row)), np.int32) for row in words]

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.surface.__getitem__, ids)).decode(errors="replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


#: Rows converted and handed over at a time.
_ROWS = 512


@lru_cache(maxsize=1)
def _coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def _with_model(rows: DataFrame, model_file: str, columns: dict[str, str], convert) -> DataFrame:
    """``rows`` (id and a value) with the value replaced by ``columns`` (name to type), which ``convert(coder, value)`` gives."""
    with open(model_file, "rb") as f:
        shared = rows.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(start, _ROWS)
                yield pa.RecordBatch.from_arrays([batch.column(0), *convert(coder, batch.column(1))], ["id", *columns])

    kinds = ", ".join(f"{name} {kind}" for name, kind in columns.items())
    return rows.mapInArrow(run, f"id {rows.schema[0].dataType.simpleString()}, {kinds}")


def _encoded(coder: PieceCoder, texts: pa.Array) -> pa.ListArray:
    ids, part, size = [], [], 0
    for i, text in enumerate(texts):
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size > 1 << 16 or i == len(texts) - 1:
            ids += coder.encode(part)
            part, size = [], 0
    offsets = np.cumsum([0, *map(len, ids)])
    flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))


def _decoded(coder: PieceCoder, rows: pa.ListArray) -> pa.Array:
    return pa.array([coder.decode(row.values.to_numpy().tolist() if row.is_valid else []) for row in rows], pa.string())


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``piece_ids``. A null or empty text has no pieces."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    encoded = _with_model(rows, model_file, {"piece_ids": "array<int>"}, lambda coder, texts: [_encoded(coder, texts)])
    return encoded.withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, model_file: str, id_col: str = "doc_id", ids_col: str = "piece_ids") -> DataFrame:
    """One row per encoded document: its id and ``text``. Null ids give an empty text."""
    rows = encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    decoded = _with_model(rows, model_file, {"text": "string"}, lambda coder, ids: [_decoded(coder, ids)])
    return decoded.withColumnRenamed("id", id_col)


def encode_and_decode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``piece_ids``, and the ``text`` that they decode to.

    The same as :func:`decode` after :func:`encode`, in one pass, so that a task needs
    one Python process instead of two and the ids travel once.
    """

    def convert(coder: PieceCoder, texts: pa.Array) -> list[pa.Array]:
        ids = _encoded(coder, texts)
        return [ids, _decoded(coder, ids)]

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    both = _with_model(rows, model_file, {"piece_ids": "array<int>", "text": "string"}, convert)
    return both.withColumnRenamed("id", id_col)
