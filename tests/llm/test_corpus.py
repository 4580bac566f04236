"""Corpus operators against brute force, round trips and held-out texts, on small rows made up for the tests."""

import hashlib
import math
import os
import random
import tempfile

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from barflow.llm import (
    decontamination,
    embedding_dedup,
    jobs,
    language_id,
    line_dedup,
    pieces,
    simhash,
    skew,
    substring_dedup,
    token_counts,
    url_filter,
    warc,
)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = {
    "en": "the of and with that thing nation rather over house under water light stone".split(),
    "de": "der und nicht schön über straße wieder zwischen größe haus licht stein wasser für".split(),
}
ODD = [None, "", " \t\n", "¿? 123 --", "é日本𓀀", "a" * 3000, "\n\n\n"]


def _text(rng: random.Random, n: int, lang: str = "en") -> str:
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", ",", ".\n"]) for _ in range(n))


def _docs(spark, texts, langs=None):
    rows = [(i, t, (langs or {}).get(i), None, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    shared = _text(rng, 80)
    out = [_text(rng, rng.randint(5, 120)) for _ in range(25)]
    return out + [out[0], out[0], _text(rng, 9) + shared, shared + _text(rng, 30), shared + shared, out[3].replace("the", "her"), *ODD]


@pytest.mark.parametrize("rows_of_common_key", [4096, 1])
def test_repeated_strings_match_brute_force(spark, texts, rows_of_common_key, monkeypatch):
    monkeypatch.setattr(skew, "_EASY", rows_of_common_key)
    docs = _docs(spark, texts).withColumns({"key": F.lit(1), "start": F.lit(None).cast("string")})
    found = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    seen, removed_any = set(), False
    for i, text in enumerate(texts):
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            gone |= set(range(at, at + 100)) if window in seen else set()
            seen.add(window)
        kept = bytes(b for j, b in enumerate(data) if j not in gone)
        spans = sum(j - 1 not in gone for j in gone)
        row = found[i]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), len(gone), spans)
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest() and bytes(row.kept) == kept
        removed_any |= bool(gone)
    assert removed_any and len(found) == len(texts)


def test_runs_are_dealt_and_sorted_once(spark):
    rows = spark.range(9).selectExpr("id", "id % 2 AS key", "id % 3 AS hash")
    compared = substring_dedup._compared(rows)
    plan = compared._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert all(row.several and row.first == row.id % 6 for row in compared.collect())


def test_fingerprints_and_groups_match_brute_force(spark, texts):
    rows = {r.doc_id: r for r in simhash.near_duplicates(_docs(spark, texts)).collect()}
    prints = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    assert [(rows[i].fingerprint, rows[i].component_id) for i in rows] == [(f"{prints[i]:016x}", group[i]) for i in rows]


def test_fingerprint_search_misses_no_pair_within_four_bits(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(300)]
    near = [b ^ sum(1 << i for i in rng.sample(range(64), bits)) for b, bits in zip(base, [1, 2, 3, 4, 5, 6] * 50, strict=True)]
    values = np.unique(np.array(base + near, np.uint64))
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp bigint")
    found = {frozenset(r) for r in simhash.linked_fingerprints(frame, bucket_variants=1 << 14).collect()}
    signed = np.array([base, near], np.uint64).view(np.int64).T.tolist()
    expected = {frozenset(p) for p, bits in zip(signed, [1, 2, 3, 4, 5, 6] * 50, strict=True) if bits <= 4}
    assert found == expected


@pytest.mark.parametrize("max_bits", [1, 3])
def test_fingerprint_search_links_odd_distances(spark, max_bits):
    values = [5, 8, 12, 13, 1 << 40, (1 << 40) + 7, (1 << 40) + 127, 255 << 50]
    links = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), max_bits).collect()
    groups = lambda pairs: {v: min(reached(v, pairs)) for v in values}

    def reached(value, pairs):
        seen, new = set(), {value}
        while new:
            seen |= new
            new = {b for pair in pairs for a, b in (pair, pair[::-1]) if a in seen} - seen
        return seen

    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= max_bits]
    assert all((a ^ b).bit_count() <= max_bits for a, b in links)
    assert groups([tuple(x) for x in links]) == groups(near)


def test_token_counts_equal_the_library(spark, texts):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rng = random.Random(11)
    marks = [" ", "  ", "\n\n ", "<|endoftext|>", " <|endoftext|> ", "it's", "\x1c", " ", "日本", "12 ", "x" * 90, " " * 70, "!?", "\t"]
    mixed = ["".join(rng.choice(marks) for _ in range(60)) for _ in range(30)]
    rows = token_counts.count_tokens(_docs(spark, texts + mixed), path).collect()
    assert [r.n_tokens for r in sorted(rows)] == [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts + mixed]
    with open(path, encoding="utf-8") as f:
        counter = token_counts.TokenCounter(f.read(), chunk_chars=120, overlap_chars=16)
    assert [counter.count(t) for t in mixed] == [len(tokenizer.encode(t, add_special_tokens=False)) for t in mixed]


def test_pieces_round_trip_and_best_score(spark, texts):
    path = jobs.tokenizer_path("piece_bpe_32k.model")
    rows = jobs.encoded_with_round_trip(_docs(spark, texts), path).collect()
    assert len(rows) == len(texts) and all(r.round_trip for r in rows)
    with open(path, "rb") as f:
        coder = pieces.PieceCoder(f.read())
    for word in ["▁nation", "▁lights", "ththe", "▁straße", "\nab𓀀c"]:
        best = [0.0] + [-math.inf] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(end):
                piece = coder.pieces.get(word[start:end])
                score = coder.scores[piece] if piece is not None else coder.unknown_score if end - start == 1 else -math.inf
                best[end] = max(best[end], best[start] + score)
        ids = np.frombuffer(coder.segment([word])[0], np.int32)
        spelled = sum(i in coder.spelled.values() and coder.scores[i] == 0 for i in ids)
        assert coder.scores[ids].sum() + (coder.unknown_score if spelled else 0) == pytest.approx(best[-1])


def test_pieces_equal_the_library(spark, texts):
    from sentencepiece import SentencePieceProcessor

    path = jobs.tokenizer_path("piece_bpe_32k.model")
    rng = random.Random(13)
    marks = ["nation", "Überstraße", " ", "  ", "\n", "▁", "日本", "𓀀", "12", "don't", "é", ".", "<s>", "\t", "x" * 40, "internationally"]
    mixed = texts + ["".join(rng.choice(marks) for _ in range(60)) for _ in range(40)]
    rows = pieces.encode(_docs(spark, mixed), path).collect()
    library = SentencePieceProcessor(model_file=path)
    assert [r.piece_ids for r in sorted(rows)] == [library.encode(t or "") for t in mixed]


def test_pieces_decode_alike_in_one_pass_and_in_two(spark, texts):
    path, docs = jobs.tokenizer_path("piece_bpe_32k.model"), _docs(spark, [*texts, None, "", " two  spaces ", "日本 𓀀"])
    encoded = pieces.encode(docs, path)
    two = encoded.join(pieces.decode(encoded, path), "doc_id")
    assert sorted(pieces.encode_and_decode(docs, path).collect()) == sorted(two.collect())


def test_leaks_found_whole_and_edited_and_clean_documents_left(spark):
    rng = random.Random(2)
    item = " ".join(f"w{rng.randint(0, 500)}" for _ in range(30)).split()
    edited = [("new" if i % 9 == 4 else w) for i, w in enumerate(item)]
    noise = lambda: " ".join(f"v{rng.randint(0, 500)}" for _ in range(50))
    texts = [noise() + " " + " ".join(item).upper() + "! " + noise(), " ".join(edited), noise(), " ".join(item[:6]) + noise(), None, ""]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.find_leaks(_docs(spark, texts), items).collect()}
    assert set(found) == {(0, 7), (1, 7)} and found[0, 7] == 1.0
    assert decontamination.find_leaks(_docs(spark, texts), items.limit(0)).count() == 0


def test_leaks_found_however_many_share_an_edit(spark):
    words = [f"w{i}" for i in range(30)]
    one_in_six = " ".join("new" if i % 6 == 5 else w for i, w in enumerate(words))
    one_seed_left = " ".join("new" if i % 4 == 0 and i else w for i, w in enumerate(words))
    texts = [" ".join(words)] + [one_in_six] * 15 + [one_seed_left] * 15 + ["w0 w1 w2 w3 and more"] * 15
    items = spark.createDataFrame([(7, " ".join(words))], "item_id bigint, text string")
    found = {r.doc_id for r in decontamination.find_leaks(_docs(spark, texts), items).collect()}
    assert found == set(range(31))


def test_alignment_score_matches_the_plain_table():
    rng = np.random.default_rng(1)
    for _ in range(20):
        a, b = rng.integers(0, 4, 9), rng.integers(0, 4, 14)
        h = np.zeros((10, 15), int)
        for i in range(1, 10):
            for j in range(1, 15):
                h[i, j] = max(0, h[i - 1, j - 1] + (1 if a[i - 1] == b[j - 1] else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
        assert decontamination.alignment_score(a, b) == h.max() / 9


def test_held_out_languages(spark):
    rng = random.Random(4)
    langs = {i: "de" if i % 2 else "en" for i in range(120)}
    docs = _docs(spark, [_text(rng, 30, langs[i]) for i in range(120)], langs)
    model = language_id.fit(docs.filter("doc_id < 80"))
    judged = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(judged[i].lang_pred == langs[i] and not judged[i].rejected for i in range(80, 120))
    odd = language_id.identify(_docs(spark, ODD), model).collect()
    assert [r.lang_pred == "und" for r in sorted(odd)] == [True, True, True, True, False, False, True]
    assert language_id.fit(docs.limit(0)) is None and language_id.identify(docs, None).filter("rejected").count() == 0


@pytest.mark.parametrize("common", [1000, 1])
def test_repeated_line_chunks_go_and_the_rest_stays(spark, common, monkeypatch):
    monkeypatch.setattr(line_dedup, "_COMMON", common)
    rng = random.Random(8)
    passage = [f"shared line {i}" for i in range(12)]
    own = lambda n: [_text(rng, 6).replace("\n", " ") + str(rng.random()) for _ in range(n)]
    made = ["\n".join(own(4) + passage + own(3)) for _ in range(3)] + list(ODD)
    docs = _docs(spark, made).withColumns({"doc": F.lit("x"), "hash": F.lit(2), "gone": F.lit(3)})
    out = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    assert out[0].text == made[0] and out[0].doc == "x" and len(out) == len(made)
    for i in (1, 2):
        lines, kept = made[i].split("\n"), out[i].text.split("\n")
        assert [x for x in lines if x in kept] == kept and [x for x in lines if "shared" not in x] == [x for x in kept if "shared" not in x]
        assert len(kept) < len(lines) - 3
    assert [out[i].text for i in range(3, len(made))] == [*ODD]


def test_short_repeated_passages_go_whole(spark):
    rng = random.Random(12)
    own = lambda n: [f"own {rng.random()}" for _ in range(n)]
    passages = [[f"passage {k} line {i}" for i in range(2 + k % 7)] for k in range(28)]
    made = [own(3) + p + own(2) for p in passages] + [own(1) + p + own(4) for p in passages] + [own(2) + ["passage 3 line 1"] + own(2)]
    out = {r.doc_id: r.text for r in line_dedup.dedup_lines(_docs(spark, ["\n".join(x) for x in made])).collect()}
    for i, lines in enumerate(made):
        gone = 28 <= i < 56
        assert out[i].split("\n") == [x for x in lines if not gone or x.startswith("own")]


def test_urls_and_archive_match_their_sql(spark):
    urls = ["http://a.org/x", "https://WWW.Example.org/en/12?q=://", "http://example.org/es/", "x://b.com/fr/1#a", "b.com/de/", None,
            "http://b.com/de/z", "http://xcom/fr/", "http://example.org", "ftp://org/", "http://user.example.org/en/2"]
    html = ["x" * 1200, "é" * 600, "small", "small", None, "", "x" * 1200, "é" * 600, "x" * 1200, "y" * 999, "y" * 999]
    pages = spark.createDataFrame(list(zip(range(11), urls, html, strict=True)), "page_id bigint, url string, html string")
    folder = tempfile.mkdtemp(prefix="barflow-pages-")
    pages.write.parquet(f"{folder}/pages.parquet")
    db = duckdb.connect()
    db.sql(f"CREATE VIEW pages AS FROM '{folder}/pages.parquet/*.parquet'")
    for job, sql in ((jobs.url_verdicts, url_filter.VERDICTS_SQL), (jobs.warc_records, warc.RECORDS_SQL)):
        expected = db.sql(sql)
        found = job(spark, folder).select(*expected.columns).collect()
        assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected.fetchall()))
    warc.write_archive(pages, f"{folder}/archive")
    rebuilt = warc.rebuild_records(spark, f"{folder}/archive").collect()
    assert sorted(r.payload for r in rebuilt) == sorted(h or "" for h in html)
    assert spark.read.parquet(f"{folder}/archive/payloads").count() == len({h or "" for h in html})
    assert all(r.record.startswith("WARC/1.1\r\n") and r.record.endswith("\r\n\r\n") for r in rebuilt)


@pytest.mark.parametrize("cell_rows", [4096, 60])
def test_vector_links_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(150, 32))
    near = base[:60] + rng.normal(size=(60, 32)) * 0.05
    x = np.concatenate([base, near, base[:5], base[:5]]).astype(np.float32)
    rows = [(i, v.tolist(), i % 3 if i >= 300 else 1) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, [None] * 32, 1), (904, x[0].tolist(), None), (905, [1.0, 2.0], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int")
    found = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(frame, cell_rows=cell_rows, block_rows=50).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    link = unit @ unit.T >= 0.93
    np.fill_diagonal(link, False)
    counts = np.array([found[i].n_links for i in range(len(x))])
    assert (counts <= link.sum(axis=1)).all() and counts.sum() >= (1.0 if cell_rows == 4096 else 0.9) * link.sum()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(900, 906))
    assert all(found[210 + i].component_id == i for i in range(5))


def test_pipeline_keeps_one_clean_copy(spark):
    rng = random.Random(9)
    langs = {i: "de" if i % 2 else "en" for i in range(60)}
    texts = [_text(rng, 60, langs[i]) for i in range(60)]
    item = " ".join(f"word{rng.randint(0, 900)}" for _ in range(30))
    texts += [texts[0].replace("\n", " "), texts[0].replace("\n", " "), texts[2] + " " + item, "123", None]
    folder = tempfile.mkdtemp(prefix="barflow-corpus-")
    _docs(spark, texts, langs).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(range(60)) <= kept and not kept & {61, 62, 63, 64}


def test_empty_tables(spark):
    docs, none = _docs(spark, []), spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    model = jobs.tokenizer_path("piece_bpe_32k.model")
    for out in (
        substring_dedup.remove_repeats(docs), simhash.near_duplicates(docs), line_dedup.dedup_lines(docs), jobs.encoded_with_round_trip(docs, model),
        token_counts.count_tokens(docs, os.path.join(os.path.dirname(model), "byte_bpe_50k.json")), embedding_dedup.near_duplicate_vectors(none),
    ):
        assert out.count() == 0
