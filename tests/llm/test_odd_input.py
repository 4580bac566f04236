"""Corpus operators on empty tables, clashing columns, repeated ids and outsized words, and against plain versions."""

import os
import random
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from barflow.llm import (
    conversation_trie,
    decontamination,
    embedding_dedup,
    jobs,
    language_id,
    line_dedup,
    pieces,
    secret_scan,
    simhash,
    skew,
    substring_dedup,
    token_counts,
    url_filter,
    vector_codes,
    warc,
)

TEXTS = ["the water under the light " * 9, "the water under the light " * 9, None, "", "one\ntwo\nthree", "one\ntwo\nthree\nfour", "http://a.org/x"]


def _archived(rows):
    folder = tempfile.mkdtemp(prefix="barflow-archive-") + "/archive"
    warc.write_archive(rows, folder, id_col="doc_id", url_col="text", payload_col="text")
    return warc.rebuild_records(rows.sparkSession, folder)


def _languages(rows):
    return language_id.identify(rows, language_id.fit(rows, lang_col="source", epochs=1))


OPERATORS = {
    "strings": substring_dedup.remove_repeats,
    "pieces": lambda rows: pieces.encode(rows, jobs.tokenizer_path("piece_bpe_32k.model")),
    "leaks": lambda rows: decontamination.find_leaks(rows, rows, item_col="doc_id").toDF("doc_id", "other", "score"),
    "simhash": simhash.near_duplicates,
    "urls": lambda rows: url_filter.judge_urls(rows, url_filter.parse_rules(rows.sparkSession, jobs.URL_RULES), "doc_id", "text"),
    "languages": _languages,
    "tokens": lambda rows: token_counts.count_tokens(rows, jobs.tokenizer_path("byte_bpe_50k.json")),
    "vectors": lambda rows: embedding_dedup.near_duplicate_vectors(rows, id_col="doc_id", vector_col="vector", label_col="source"),
    "archive": _archived,
    "lines": lambda rows: line_dedup.dedup_lines(rows).select("doc_id", "text"),
    "codes": lambda rows: vector_codes.encode_vectors(rows, id_col="doc_id", vector_col="vector")[0],
    "tree": lambda rows: conversation_trie.prefix_tree(rows, id_col="doc_id", turn_col="doc_id", role_col="source"),
    "secrets": secret_scan.find_secrets,
}
CLASHING = ["id", "item", "seed", "codes", "key", "hash", "size", "part", "host", "path", "node", "row", "conv", "depth", "start", "n", "payload", "sha256", "url", "lang_pred", "score"]


@pytest.mark.parametrize("name", OPERATORS)
def test_other_columns_and_empty_tables(spark, name):
    run = OPERATORS[name]
    rows = spark.createDataFrame(
        [(i, t, "en", [1.0, float(i % 2)]) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, source string, vector array<float>"
    )
    plain = run(rows)
    clashing = run(rows.withColumns({c: F.lit("x") for c in CLASHING}))
    assert sorted(map(repr, clashing.select(plain.columns).collect())) == sorted(map(repr, plain.collect()))
    empty = run(rows.limit(0))
    assert empty.columns == plain.columns and empty.count() == 0
    assert run(rows.unionByName(rows.filter("doc_id < 2"))).count() >= plain.count()


def test_leaks_equal_an_alignment_of_every_pair(spark):
    rng = random.Random(6)
    words = lambda n: [f"w{rng.randint(0, 40)}" for _ in range(n)]
    phrase = "which of the following is true about".split()
    items = {i: phrase + words(rng.randint(3, 25)) for i in range(12)} | {20: ["blue", "heron"], 21: ["flamingo"], 22: words(900)}
    docs = {}
    for i in range(80):
        held = list(items[rng.choice([*range(12), 20, 21])])
        for _ in range(rng.randint(0, len(held) // 5)):
            held[rng.randrange(len(held))] = "new"
        docs[i] = [f"v{rng.randint(0, 9)}" for _ in range(rng.randint(0, 90))] + (held if i % 3 else phrase)
    frame = lambda rows, name: spark.createDataFrame([(i, " ".join(t)) for i, t in rows.items()], f"{name} bigint, text string")
    found = decontamination.find_leaks(frame(docs, "doc_id"), frame(items, "item_id"), max_items=3).collect()
    expected, codes = {}, lambda t: decontamination.word_codes(" ".join(t))
    for d, doc in docs.items():
        for i, item in items.items():
            score, n = decontamination.alignment_score(codes(item), codes(doc)), min(len(item), 4)
            runs = {tuple(doc[k : k + n]) for k in range(len(doc))} - ({tuple(phrase[k : k + 4]) for k in range(4)} if n == 4 else set())
            if score >= 0.5 and any(tuple(item[k : k + n]) in runs for k in range(len(item) - n + 1)):
                expected[d, i] = score
    assert {(r.doc_id, r.item_id): r.score for r in found}.items() >= expected.items() and {i for _, i in expected} >= {20, 21}
    assert all(r.score >= 0.5 for r in found)


def test_lines_equal_a_search_of_every_pair(spark):
    rng = random.Random(9)
    docs = ["\n".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(1, 14))) for _ in range(60)]
    found = {r.doc_id: r.text for r in line_dedup.dedup_lines(spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string")).collect()}
    seen = set()
    for i, doc in enumerate(docs):
        lines, gone = doc.split("\n"), set()
        for at, pair in enumerate(zip(lines, lines[1:], strict=False)):
            gone |= {at, at + 1} if pair in seen else set()
            seen.add(pair)
        assert found[i] == "\n".join(line for at, line in enumerate(lines) if at not in gone)


def test_work_on_one_long_word_grows_with_its_length():
    with open(jobs.tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read(), chunk_chars=64, overlap_chars=8)
    rng, encoded = random.Random(2), []
    boundaries = counter._boundaries
    counter._boundaries = lambda text, start, end: (encoded.append(end - start), boundaries(text, start, end))[1]
    for length in (500, 8000):
        text = "a few words " * 30 + "".join(rng.choice("abcdef") for _ in range(length)) + " and more" * 40
        encoded.clear()
        assert counter.count(text) == len(counter.tokenizer.encode(text, add_special_tokens=False))
        assert sum(encoded) < 20 * len(text)


def test_long_hosts_are_judged_by_their_last_labels(spark):
    url = "http://" + "a." * 50_000 + "example.org/es/1"
    pages = spark.createDataFrame([(1, url)], "page_id bigint, url string")
    row = url_filter.judge_urls(pages, url_filter.parse_rules(spark, jobs.URL_RULES)).first()
    assert (row.rule, row.verdict) == ("example.org/es/", "block")


def test_spread_join_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(skew, "_COMMON", 4)
    rows = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 10}") for i in range(300)], "id bigint, key string")
    listed = rows.groupBy("key").agg(F.count("*").alias("size")).filter("key <> 'k3'")
    found = skew.spread_join(rows, listed, ["key"], "size", 300, ["id"])
    assert sorted(found.collect()) == sorted(rows.join(listed, "key").select(found.columns).collect())


def test_pipeline_on_an_empty_table(spark):
    import corpus_pipeline

    folder = tempfile.mkdtemp(prefix="barflow-empty-")
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{source}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_counting_tokens_starts_no_threads():
    script = """if True:
        import os, sys
        from barflow.llm.token_counts import TokenCounter
        counter = TokenCounter(open(sys.argv[1], encoding="utf-8").read())
        before = len(os.listdir("/proc/self/task"))
        counter.count(" ".join(map(str, range(5000))))
        print(len(os.listdir("/proc/self/task")) - before)
    """
    done = subprocess.run([sys.executable, "-c", script, jobs.tokenizer_path("byte_bpe_50k.json")], capture_output=True, text=True, check=True)
    assert done.stdout.strip() == "0"
