"""A training corpus from raw documents: known languages, no repeated lines, no near copies, no test items, encoded.

Every stage takes (session, documents, folder of tables).  ``run`` writes the result
of each and reads it back as the documents of the next.  All stages but the last
return the columns of ``documents``.  A row without an id is never dropped as a copy
or a leak, since nothing can name it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import decontamination, jobs, language_id, line_dedup, simhash
from barflow.llm.staging import staged, table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and those whose language the model cannot tell."""
    model = language_id.fit(docs.filter(~jobs.in_held_out_fold()))
    judged = language_id.identify(docs.select(F.struct("*").alias("doc"), "text"), model, id_col="doc")
    return judged.filter(~F.col("rejected")).select("doc.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document holds already; ``n_chars`` follows the text."""
    return line_dedup.dedup_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with nearly equal fingerprints, keep the one with the least id."""
    copies = simhash.near_duplicates(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or edited."""
    leaks = decontamination.find_leaks(docs, table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the remaining texts for training."""
    return jobs.encoded_with_round_trip(docs, jobs.tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("lines", without_repeated_lines),
    ("near copies", one_of_each_group),
    ("test items", without_test_items),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
