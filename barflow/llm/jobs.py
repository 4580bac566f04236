"""The corpus operators on the tables of a folder: each function takes (spark, tables_dir) and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    line_dedup,
    pieces,
    secret_scan,
    simhash,
    substring_dedup,
    token_counts,
    url_filter,
    vector_codes,
    warc,
)
from barflow.llm.staging import table
from barflow.session import new_run_dir

URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the site rules."""
    return url_filter.judge_urls(table(spark, tables_dir, "pages"), url_filter.parse_rules(spark, URL_RULES))


def warc_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page with each payload stored once, and describe the records rebuilt from it."""
    path = new_run_dir(spark, "web-archive")
    warc.write_archive(table(spark, tables_dir, "pages"), path)
    size = F.octet_length("payload").cast("long")
    return warc.rebuild_records(spark, path).select(
        F.col("page_id").cast("long").alias("page_id"), "url", size.alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every whole document, for budgets and context limits."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def in_held_out_fold(id_col: str = "doc_id"):
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out fifth."""
    docs = table(spark, tables_dir, "documents")
    model = language_id.fit(docs.filter(~in_held_out_fold()))
    return language_id.identify(docs, model).withColumn("held_out", in_held_out_fold())


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most four bits."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label that point almost the same way, with the one to keep."""
    return embedding_dedup.near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the runs of lines that already stand in an earlier one."""
    return line_dedup.dedup_lines(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a test item, whole or edited."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def encoded_with_round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Piece ids of every document, their number, and whether decoding them gives the text back."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    rows = docs.select(F.struct("doc_id", digest.alias("digest")).alias("key"), "text")
    return pieces.encode_and_decode(rows, model_file, id_col="key").select(
        "key.doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
        (F.sha2("text", 256) == F.col("key.digest")).alias("round_trip"),
    )


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, checked by decoding them."""
    return encoded_with_round_trip(table(spark, tables_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def repeated_strings_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text of 100 bytes or more, and a digest of what is left."""
    return substring_dedup.remove_repeats(table(spark, tables_dir, "documents")).drop("kept")


def vector_codes_with_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding as four bytes, with the error this makes, of the vector and of its whole label."""
    codes, books = vector_codes.encode_vectors(table(spark, tables_dir, "embeddings"), keep=("label",))
    by_label = codes.groupBy(F.col("label").alias("its_label")).agg(F.sum("error").alias("label_error"))
    digits = F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("its_label"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(vector_codes.books_digest(books)).alias("codebooks_sha256"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of each known form, a digest of their places, and all places."""
    found = secret_scan.find_secrets(table(spark, tables_dir, "documents"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    forms = [kind for kind, *_ in secret_scan.FORMS]
    known = F.filter("secrets", lambda s: s["kind"].isin(forms))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in forms],
        F.sha2(places(known), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"),
    )
