"""URL filter: allow and block rules for hosts and paths, looked up through a blocked Bloom filter.

A rule names a host and a path prefix and covers the host's subdomains.  Every
URL is looked up under each of its (host suffix, path prefix) pairs.  A Bloom
filter of the listed pairs, small enough for every executor whatever the length
of the list, drops nearly all pairs that no rule holds; an exact hash join with
the rules removes its false positives, so the filter never changes a verdict.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

#: Odd multipliers that pick one bit in each of a block's eight 64-bit words.
_SALTS = [0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D, 0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31]

#: Largest number of 64-byte blocks: 16 MB. A longer list fills the filter more and sends more pairs to the join.
MAX_BLOCKS = 1 << 18

VERDICTS_SQL = r"""
WITH rules(rule, r_host, r_path, action) AS (VALUES
  ('org/', 'org', '/', 'allow'), ('example.org/es/', 'example.org', '/es/', 'block'),
  ('example.org/en/1', 'example.org', '/en/1', 'block'), ('com/fr/', 'com', '/fr/', 'allow'),
  ('com/de/', 'com', '/de/', 'block')),
parts AS (
  SELECT page_id,
    coalesce(translate(regexp_extract(url, '^(?s:.*?)://([^/?#]*)', 1),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
    coalesce(regexp_extract(url, '^(?s:.*?)://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages),
fits AS (
  SELECT page_id, rule, action, row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) AS place
  FROM parts JOIN rules ON (host = r_host OR ends_with(host, '.' || r_host)) AND starts_with(path, r_path))
SELECT parts.page_id, host, path, rule, coalesce(action, 'allow') AS verdict
FROM parts LEFT JOIN fits ON parts.page_id = fits.page_id AND place = 1
"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def parse_rules(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules (``host/path prefix``, ``allow`` or ``block``) as the table that :func:`judge_urls` takes."""
    rows = [(rule, rule.partition("/")[0], "/" + rule.partition("/")[2], action) for rule, action in rules]
    return spark.createDataFrame(rows, "rule string, host string, path string, action string")


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each hash, and the mask of its bit in each of the block's eight words."""
    h = hashes.view(np.uint64)
    low = (h & np.uint64(0xFFFFFFFF))[:, None] * np.array(_SALTS, np.uint64)
    bit = (low & np.uint64(0xFFFFFFFF)) >> np.uint64(26)
    return (h >> np.uint64(32)) % np.uint64(blocks), np.uint64(1) << bit


def _bloom_filter(keys: DataFrame, blocks: int) -> np.ndarray:
    """The filter of the keys' hashes: each task fills its own, and a bitwise or joins them block by block."""

    def fill(batches):
        words = np.zeros((blocks, 8), np.uint64)
        for batch in batches:
            at, masks = _bits(batch["h"].to_numpy(), blocks)
            np.bitwise_or.at(words, at, masks)
        used = np.flatnonzero(words.any(axis=1))
        yield pd.DataFrame({"block": used} | {f"w{i}": words[used, i].view(np.int64) for i in range(8)})

    schema = "block long, " + ", ".join(f"w{i} long" for i in range(8))
    merged = keys.mapInPandas(fill, schema).groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(8)])
    rows = merged.toPandas()
    words = np.zeros((blocks, 8), np.uint64)
    words[rows["block"].to_numpy(np.int64)] = rows.drop(columns="block").to_numpy(np.int64).view(np.uint64)
    return words


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, ``host``, ``path``, the longest ``rule`` that fits, and its ``verdict``.

    ``rules`` has ``rule``, ``host``, ``path`` and ``action``.  Of equally long
    rules the one with the longer host wins, then ``block``.  A URL that no rule
    lists is allowed; a null URL, or one without ``://``, has an empty host and
    path.  Repeated pages are judged alike, each in its own row.
    """
    rules = rules.select("rule", "host", "path", "action").filter("host is not null and path is not null")
    urls = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    facts = rules.agg(F.count("*").alias("n"), F.collect_set(F.length("path")).alias("lengths"),
                      F.collect_set(F.size(F.split("host", r"\."))).alias("labels")).first()
    blocks = min(MAX_BLOCKS, max(1, facts["n"] // 32))
    listed = _bloom_filter(rules.select(F.xxhash64("host", "path").alias("h")), blocks)
    shared = pages.sparkSession.sparkContext.broadcast(listed)

    @F.pandas_udf(BooleanType())
    def may_be_listed(hashes: pd.Series) -> pd.Series:
        at, masks = _bits(hashes.to_numpy(), blocks)
        return pd.Series(((shared.value[at] & masks) == masks).all(axis=1))

    labels = F.split("host", r"\.")
    # Only host suffixes and path prefixes as long as some rule's can be listed.
    sizes = F.array(*[F.lit(n) for n in sorted(facts["labels"])]).cast("array<int>")
    hosts = F.transform(
        F.filter(sizes, lambda n: n <= F.size(labels)), lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), ".")
    )
    lengths = F.array(*[F.lit(n) for n in sorted(facts["lengths"])]).cast("array<int>")
    paths = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), 1, n))
    pairs = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.struct(h.alias("h"), p.alias("p")))))
    hits = (
        urls.select("host", "path", F.explode(pairs).alias("pair"))
        .select("host", "path", F.col("pair.h").alias("rule_host"), F.col("pair.p").alias("rule_path"))
        .filter(may_be_listed(F.xxhash64("rule_host", "rule_path")))
    )
    exact = rules.withColumnsRenamed({"host": "rule_host", "path": "rule_path"})
    rank = F.struct(F.length("rule"), F.length("rule_host"), F.col("action") == "block", "rule", "action")
    best = (
        hits.join(exact, ["rule_host", "rule_path"])
        .groupBy("host", "path")
        .agg(F.max(rank).alias("best"))
        .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.action").alias("action"))
    )
    return urls.join(best, ["host", "path"], "left").select(
        id_col, "host", "path", "rule", F.coalesce("action", F.lit("allow")).alias("verdict")
    )
