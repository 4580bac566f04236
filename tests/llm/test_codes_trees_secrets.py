"""Vector codes, conversation trees and secret scans against plain versions, on small rows made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.llm import conversation_trie, secret_scan, vector_codes

VECTORS = "vec_id bigint, embedding array<float>, label int, codes string"


def _nearest(x, book):
    apart = ((x[:, None].astype(object) - book[None].astype(object)) ** 2).sum(axis=2)
    return apart.argmin(axis=1), apart.min(axis=1)


@pytest.mark.parametrize("size", [1.0, 3000.0])
def test_vector_codes_equal_plain_k_means(spark, size):
    """Small components are compared in floating point, great ones in integers; both must be exact."""
    rng = np.random.default_rng(5)
    centres = rng.normal(0, size, (12, 8))
    x = (centres[rng.integers(0, 12, 300)] + rng.normal(0, size / 5, (300, 8))).astype(np.float32)
    x[40:60] = x[3]
    order = rng.permutation(300)
    rows = [(int(i), x[i].tolist(), None, "x") for i in order]
    bad = [(-1, None, 1, "x"), (-2, [1.0, None] * 4, 1, "x"), (-3, [float("nan")] * 8, 1, "x"), (-4, [float("-inf")] * 8, 1, "x")]
    codes, books = vector_codes.encode_vectors(spark.createDataFrame(rows + bad, VECTORS), n_parts=2, n_entries=20, keep=("label",))
    found = {r.vec_id: (r.codes, r.error) for r in codes.collect()}

    whole = np.floor(x.astype(np.float64) * 1024).astype(np.int64)
    parts = [whole[:, :4], whole[:, 4:]]
    expected = [part[:20].copy() for part in parts]
    for _ in range(4):
        for part, book in zip(parts, expected, strict=True):
            held, _ = _nearest(part, book)
            for entry in set(held):
                book[entry] = part[held == entry].sum(axis=0) // (held == entry).sum()
    nearest = [_nearest(part, book) for part, book in zip(parts, expected, strict=True)]
    assert (books == np.array(expected)).all()
    assert found == {i: ([int(n[0][i]) for n in nearest], int(sum(n[1][i] for n in nearest))) for i in range(300)}


def test_vectors_of_unequal_length_repeated_ids_and_none_at_all(spark):
    rows = [(1, [1.0], 1, "x"), (1, [1.0, 0.0], 1, "x"), (None, [5.0] * 5, 1, "x"), (2, [], 1, "x"), (3, [1e30, -1e30], 1, "x")]
    codes, books = vector_codes.encode_vectors(spark.createDataFrame(rows, VECTORS))
    assert codes.count() == 5 and books.shape == (4, 5, 2)
    empty, books = vector_codes.encode_vectors(spark.createDataFrame([], VECTORS))
    assert empty.columns == ["vec_id", "codes", "error"] and empty.count() == 0 and books.size == 0


def _tree(conversations):
    members, children = defaultdict(list), defaultdict(int)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return {(m[0], len(n), members[n[:-1]][0] if n else None, len(m), children.get(n, 0), leaves[n], saved[n]) for n, m in members.items()}


def test_conversation_tree_over_many_bands(spark):
    """Some conversations are hundreds of turns deep and part late, so several bands of bands are summed."""
    rng = random.Random(4)
    trunk = [(rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "größer", ""])) for _ in range(150)]
    conversations = {i: trunk[: rng.randint(0, 150)] + [("user", str(rng.randint(0, 3)))] * rng.randint(0, 4) for i in range(40)}
    conversations[50] = conversations[7]
    rows = [(i, t if t else None, r, x or None, 1) for i, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id bigint, turn bigint, role string, text string, depth int")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id bigint")
    found = [tuple(r)[:7] for r in conversation_trie.prefix_tree(turns, ids, height=4).collect()]
    assert len(found) == len(set(found)) and set(found) == _tree(conversations)
    assert conversation_trie.prefix_tree(turns.limit(0)).count() == 0


def test_turns_in_several_buckets_keep_their_order(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "_BUCKET", 3)
    conversations = {i: [("user", str(t if t < 12 else t * i)) for t in range(20)] for i in range(1, 9)}
    rows = [(i, t, r, x) for i, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    assert {tuple(r)[:7] for r in conversation_trie.prefix_tree(turns).collect()} == _tree(conversations)


def _entropy(word):
    return -sum(n / len(word) * math.log2(n / len(word)) for n in Counter(word).values())


def _plain_scan(text, window=24):
    spans = []
    for rank, (kind, pattern, group, least) in enumerate([
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]):
        spans += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text, re.ASCII) if len(m.group(group)) >= least]
    for rank, (kind, alphabet, bits) in enumerate(secret_scan.CLASSES, 3):
        for m in re.finditer(f"[{re.escape(alphabet)}]{{{window},}}", text):
            word = m.group()
            allowed = any(re.search(p, word) for p in secret_scan.ALLOWED)
            if not allowed and max(_entropy(word[i : i + window]) for i in range(len(word) - window + 1)) >= bits:
                spans.append((m.start(), rank, m.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


def test_secrets_equal_a_plain_scan(spark):
    """All keys here are random strings made up for the test."""
    rng = random.Random(8)
    key = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    hexa, base = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    makers = [
        lambda: key("aeinrst", 9), lambda: "é𓀀\n", lambda: f"Token = '{key(base, rng.randint(5, 12))}'", lambda: "token=token=ab",
        lambda: "AKIA" + key(base[:26], rng.randint(9, 16)), lambda: key(hexa, rng.randint(28, 40)), lambda: key(base, rng.randint(20, 60)),
        lambda: "Donaudampfschifffahrtsgesellschaft", lambda: "EXAMPLE" + key(base, 30), lambda: "a" * 30 + key(base, 24), lambda: "secret: pass_word",
    ]
    texts = ["", None, "f" * 40, " ".join("0a" * 16 for _ in range(700))]
    texts += [rng.choice(["", " "]).join(rng.choice(makers)() for _ in range(rng.randint(1, 30))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("secrets", F.lit(1))
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secret_scan.find_secrets(docs).collect()}
    expected = {i: _plain_scan(text or "") for i, text in enumerate(texts)}
    assert found == expected
    assert {kind for spans in expected.values() for *_, kind in spans} == {"assign", "access", "hex", "random_hex", "random_base64"}
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0
