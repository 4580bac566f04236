"""Content-addressed web archive: payloads once by digest, exact record headers apart, records through a join.

Crawls fetch the same bytes again and again.  The archive keeps two tables:
``payloads`` holds each distinct payload under its SHA-256, and ``records`` holds
the exact WARC header of every record with the digest of its payload.  Joining the
two gives back each record as it would stand in a ``.warc`` file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.skew import spread_join
from barflow.llm.staging import _CLEANUP

#: Payloads below this size are stored with every record; a reference would save nothing.
MIN_REVISIT_BYTES = 1000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS_SQL = """
WITH p AS (SELECT page_id, coalesce(html, '') AS body FROM pages),
d AS (SELECT page_id, strlen(body) AS n, sha1(body) AS digest,
        max(page_id) OVER (PARTITION BY body) AS newest FROM p)
SELECT page_id, n AS payload_bytes, digest AS payload_digest,
  CASE WHEN n >= 1000 AND page_id <> newest THEN 'revisit' ELSE 'response' END AS record_type,
  CASE WHEN n >= 1000 AND page_id <> newest THEN newest END AS refers_to
FROM d
"""


def _header(fields: list[tuple[str, Column]]) -> Column:
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")) for name, value in fields]
    return F.concat(F.lit("WARC/1.1\r\n"), *[F.coalesce(line, F.lit("")) for line in lines], F.lit("\r\n"))


def write_archive(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per page below ``path``, and every distinct payload once.

    Of the pages with equal payloads of at least :data:`MIN_REVISIT_BYTES`, the one
    with the greatest id is the ``response`` and the others are ``revisit`` records
    that name it.  A null payload is empty.  A null URL leaves its header line out;
    line breaks in a URL are percent-encoded.  Pages that share an id and a payload
    get equal records.  Before a payload stands for others it is compared with them
    byte by byte: should two ever share a digest, the job fails instead of mixing them.
    """
    spark = pages.sparkSession
    body = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), body.alias("payload"))
    rows = rows.withColumn("sha256", F.sha2("payload", 256))
    same = F.min("payload") == F.max("payload")
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        (
            rows.groupBy("sha256")
            .agg(F.max("id").alias("newest_id"), F.max("payload").alias("payload"), same.alias("same"), F.count("*").alias("n_records"))
            .withColumn("payload", F.when(F.col("same"), F.col("payload")).otherwise(
                F.raise_error(F.lit("two payloads share a SHA-256 digest"))))
            .select("sha256", "newest_id", "n_records", "payload", F.sha1("payload").alias("sha1"),
                    F.octet_length("payload").cast("long").alias("n_bytes"))
            .write.parquet(f"{path}/payloads")
        )
        stored = spark.read.parquet(f"{path}/payloads").select("sha256", "newest_id", "n_records", "sha1", "n_bytes")
        total = stored.agg(F.sum("n_records")).first()[0] or 0
        revisit = (F.col("n_bytes") >= MIN_REVISIT_BYTES) & (F.col("id") < F.col("newest_id"))
        urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
        uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
        shared = [("WARC-Record-ID", urn("id")), ("WARC-Target-URI", uri), ("WARC-Date", F.lit(captured_at)),
                  ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1"))]
        headers = F.when(revisit, _header([
            ("WARC-Type", F.lit("revisit")), *shared, ("WARC-Profile", F.lit(_REVISIT_PROFILE)),
            ("WARC-Refers-To", urn("newest_id")), ("Content-Length", F.lit(0)),
        ])).otherwise(_header([
            ("WARC-Type", F.lit("response")), *shared, ("Content-Type", F.lit("text/html; charset=utf-8")),
            ("Content-Length", F.col("n_bytes")),
        ]))
        (
            spread_join(rows.select("id", "url", "sha256"), stored, ["sha256"], "n_records", total, ["id", "url"])
            .select(headers.alias("header"), "sha256").write.parquet(f"{path}/records")
        )
    finally:
        spark.conf.set(_CLEANUP, before)


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1), F.lit(""))


def rebuild_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record as it was written, with the full payload that it stands for.

    ``record`` is the text that a ``.warc`` file holds: header, block and closing blank
    lines.  ``payload`` is the page's body, which a revisit's record does not repeat; its bytes are
    checked against their digest.  The header's fields stand beside them: ``page_id``, ``url``,
    ``record_type`` and ``refers_to``.
    """
    stored = spark.read.parquet(f"{path}/payloads").select(
        "sha256", "n_records",
        F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("payload"))
        .otherwise(F.raise_error(F.lit("a stored payload does not match its digest"))).alias("payload"),
    )
    total = stored.agg(F.sum("n_records")).first()[0] or 0
    records = spread_join(spark.read.parquet(f"{path}/records"), stored, ["sha256"], "n_records", total, ["header"])
    block = F.when(_field("WARC-Type") == "response", F.col("payload")).otherwise("")
    page = lambda name: F.nullif(F.regexp_extract(_field(name), "^<urn:page:(.*)>$", 1), F.lit(""))
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        _field("WARC-Target-URI").alias("url"),
        _field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        "header",
        "payload",
        F.concat("header", block, F.lit("\r\n\r\n")).alias("record"),
    )
