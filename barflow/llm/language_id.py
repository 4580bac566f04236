"""Language identification from averaged hashed subword embeddings with a linear softmax.

A text is the mean of the embeddings of its subwords (runs of two to four bytes that
do not cross a word), hashed into a fixed number of buckets; a linear layer scores
the languages.  The model is fitted in NumPy by stochastic gradient descent on a
bounded sample of labelled texts.  A part of the sample that training never sees
sets the temperature of the softmax, so that a score of 0.9 is right nine times in
ten, and texts whose best language is more likely wrong than right are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
UNKNOWN = "und"

_BLOCK = 1 << 20
_LENGTHS = (2, 3, 4)
#: A-Z lower-cased, other ASCII signs as a word boundary, the bytes of other scripts as they are.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def subword_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of all subwords of a text, in blocks, so that a very long text needs little memory."""
    for start in range(0, max(1, len(text)), _BLOCK):
        part = text[max(0, start - 1) : start + _BLOCK + max(_LENGTHS) - 1]
        codes = np.full(len(part) + 2, 32, np.uint8)
        codes[1:-1] = _FOLD[np.frombuffer(part, np.uint8)]
        letter = codes != 32
        wide = codes.astype(np.uint32)
        for n in _LENGTHS:
            size = len(codes) - n + 1
            if size <= 0:
                continue
            h, inside = np.full(size, n, np.uint32), np.ones(size, bool)
            for j in range(n):
                h = (h ^ wide[j : j + size]) * np.uint32(0x01000193)
                if 0 < j < n - 1 or n == 2:
                    inside &= letter[j : j + size]
            yield ((h ^ (h >> np.uint32(15))) % np.uint32(BUCKETS))[inside]


@dataclass
class LanguageModel:
    """Score of every bucket for every language: the embeddings times the linear layer, temperature applied."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    min_score: float = 0.5

    def predict(self, text: bytes) -> tuple[str, float]:
        total, n = np.zeros(len(self.languages)), 0
        for buckets in subword_buckets(text):
            total += np.bincount(buckets, minlength=BUCKETS) @ self.scores if len(buckets) > BUCKETS else (
                self.scores[buckets].sum(axis=0, dtype=np.float64)
            )
            n += len(buckets)
        p = _softmax((total / max(n, 1) + self.bias)[None])[0]
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _sample(docs: DataFrame, text_col: str, lang_col: str, per_language: int) -> DataFrame:
    """About ``per_language`` different texts of each language, chosen by a hash, as counted subword buckets.

    The languages' sizes are few enough to stand in the filter itself, so texts are shuffled only
    once they are chosen, and copies of a chosen text count once.  Each sampled text also gives one of its lines as an example of its own, for short texts are harder.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    shares = [F.lit(x) for lang, n in labelled.groupBy("lang").count().collect() for x in (lang, per_language / n)]
    pick = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*shares)[F.col("lang")] if shares else F.lit(0.0)
    chosen = labelled.filter(pick < share).distinct()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, buckets, counts = [], [], []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                lines = text.split("\n")
                for example in {text, lines[len(lines) // 2]}:
                    total = np.zeros(BUCKETS, np.int64)
                    for part in subword_buckets(example.encode()):
                        total += np.bincount(part, minlength=BUCKETS)
                    used = np.flatnonzero(total)
                    if len(used):
                        langs.append(lang)
                        buckets.append(used)
                        counts.append(total[used] / total.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(buckets, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.float32()))],
                ["lang", "buckets", "shares"],
            )

    return chosen.select("lang", "text").mapInArrow(counted, "lang string, buckets array<int>, shares array<float>")


def fit(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 400,
    dim: int = 8,
    epochs: int = 8,
    seed: int = 7,
) -> LanguageModel | None:
    """Fit the model on about ``per_language`` labelled texts of each language; None without any.

    Rows with a null text or language teach nothing and are left out.
    """
    sample = _sample(docs, text_col, lang_col, per_language).toPandas()
    if sample.empty:
        return None
    rng = np.random.default_rng(seed)
    sample = sample.iloc[rng.permutation(len(sample))]
    languages = sorted(sample["lang"].unique())
    y = np.searchsorted(languages, sample["lang"].to_numpy().astype(str))
    rows = [(np.asarray(at), np.asarray(share)) for at, share in zip(sample["buckets"], sample["shares"], strict=True)]
    n_held = len(rows) // 5
    held, train = range(n_held), np.arange(n_held, len(rows))

    emb = rng.normal(0, 0.1, (BUCKETS, dim))
    out, bias = rng.normal(0, 0.1, (dim, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        rate = 20.0 * (1 - epoch / epochs)
        for i in rng.permutation(train):
            at, share = rows[i]
            hidden = share @ emb[at]
            grad = _softmax((hidden @ out + bias)[None])[0]
            grad[y[i]] -= 1
            step = out @ grad
            out -= 0.01 * rate * np.outer(hidden, grad)
            bias -= 0.001 * rate * grad
            emb[at] -= rate * share[:, None] * step
    scores = emb @ out
    check = held if n_held else train
    logits = np.array([rows[i][1] @ scores[rows[i][0]] + bias for i in check])
    truth = y[list(check)]
    sharpness = np.geomspace(0.1, 30, 60)
    loss = [-np.log(_softmax(logits * s)[np.arange(len(truth)), truth] + 1e-9).mean() + 1e-4 * s for s in sharpness]
    best = sharpness[int(np.argmin(loss))]
    return LanguageModel(languages, (scores * best).astype(np.float32), bias * best)


def identify(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    A text that is null or has no letter is ``und`` with score 0 and rejected.
    Others get the likeliest language the model has learned, and are rejected when
    its score is below the model's least.  Without a model every text is ``und``
    with score 0, and only those without a letter are rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), F.when(has_letter, F.col(text_col)).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            found = [
                (UNKNOWN, 0.0, text is None) if text is None or known is None
                else (*(guess := known.predict(text)), guess[1] < known.min_score)
                for text in (x.as_py() for x in batch.column("text").cast(pa.binary()))
            ]
            langs, scores, rejected = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                ["id", "lang_pred", "score", "rejected"],
            )

    id_type = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(predict, f"id {id_type}, lang_pred string, score double, rejected boolean")
    return out.withColumnRenamed("id", id_col)
