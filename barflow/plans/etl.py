"""Ingest and history jobs: Bronze from responses, Silver per fetch, history appends, snapshots.

Every sink is Parquet with a declared schema.  Appends are keyed so that a
rerun after a stop neither loses nor repeats work:

* each run of the scheduled ETL lists the fetches that it has handled, and
  its Bronze, quarantine, Silver and history rows count from its commit on;
* a rebuilt or merged history takes the place of the one before when it is complete;
* the idempotent history append only adds (symbol, minute) keys that history
  does not hold yet.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from barflow import schemas
from barflow.operators.features import silver_features
from barflow.operators.integrity import greatest_per_key, new_keys_only
from barflow.operators.sequence import row_numbers
from barflow.plans.silver import bronze_to_silver
from barflow.sources.commits import commit_run, committed_runs, latest_run, new_run, read_parts, write_part
from barflow.sources.paths import path_exists
from barflow.sources.payloads import accepted_bars, parse_bodies, rejected_payloads
from barflow.sources.tables import read_by_day, write_by_day

log = logging.getLogger(__name__)


def ingest_bronze(spark: SparkSession, responses: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted bars as the Bronze table and rejects to the quarantine; return Bronze.

    Bodies are parsed once and kept for both outputs.
    """
    parsed = parse_bodies(responses).drop("body").persist()
    try:
        rejected_payloads(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
        accepted = accepted_bars(parsed)
        write_by_day(accepted, f"{out_dir}/bronze")
    finally:
        parsed.unpersist()
    bronze = read_by_day(spark, f"{out_dir}/bronze", accepted.schema.add("day", "date"))
    return bronze.select(*schemas.DECODED_BARS.fieldNames())


def fetch_silver(bronze: DataFrame) -> DataFrame:
    """Silver of each fetch on its own: the fetch is the whole series (scheduled rules).

    A fetch holds the bars of one response body, so each fits one task.
    """
    bars = bronze.drop("element_index", "ingest_batch")
    return bronze_to_silver(bars, keys=["fetch_id"], small_keys=True)


FETCHES = StructType([StructField("fetch_id", LongType())])


def scheduled_etl(spark: SparkSession, responses: DataFrame, workspace: str) -> DataFrame:
    """Process every landed fetch that no earlier run has handled; return all history rows.

    Each run writes its Bronze, quarantine, Silver and history rows into parts of its own,
    with the list of the fetches that it handled, rejected and empty ones too.  Its
    commit makes all of them count at once.  A run that stops before counts for nothing, and the
    next one takes its fetches up again.
    """
    runs = committed_runs(spark, f"{workspace}/runs")
    handled = read_parts(spark, f"{workspace}/fetches", runs, FETCHES)
    pending = parse_bodies(responses.join(handled.distinct(), "fetch_id", "left_anti")).drop("body").persist()
    try:
        if not pending.isEmpty():
            run = new_run()
            write_part(rejected_payloads(pending), f"{workspace}/quarantine", run)
            bronze = write_part(accepted_bars(pending), f"{workspace}/bronze", run)
            silver = write_part(fetch_silver(bronze), f"{workspace}/silver", run)
            write_part(silver, f"{workspace}/history", run)
            write_part(pending.select("fetch_id").distinct(), f"{workspace}/fetches", run)
            commit_run(spark, f"{workspace}/runs", run)
    finally:
        pending.unpersist()
    return read_parts(spark, f"{workspace}/history", committed_runs(spark, f"{workspace}/runs"), schemas.FETCH_SILVER)


def received_bars(responses: DataFrame) -> DataFrame:
    """Accepted bars that have a time, with the ``fetched_at`` of their response."""
    received = accepted_bars(responses).filter(F.col("open_time").isNotNull())
    return received.join(responses.select("fetch_id", "fetched_at"), "fetch_id")


def last_versions(responses: DataFrame) -> DataFrame:
    """The bar that counts for each minute of a symbol: the last one received, its nulls included.

    Last means the response with the greatest ``fetched_at``, then ``fetch_id``, and within it the
    last element.  Bars without a time are left out.
    """
    last = F.max_by(F.struct(*schemas.BAR_VALUES), F.struct("fetched_at", "fetch_id", "element_index"))
    bars = received_bars(responses).groupBy("symbol", "open_time").agg(last.alias("bar"))
    return bars.select("symbol", "open_time", "bar.*")


def rebuild_history(spark: SparkSession, responses: DataFrame, workspace: str) -> DataFrame:
    """Build the whole history anew from all landed responses, and put it in place of the one before.

    Every minute counts once, in its last version, and features run over each symbol's
    whole series, so labels are real prices; rows whose label is not known yet are left
    out and nothing is filled.  The new table is written beside the old one, which readers see until
    the new one is complete.  Rejected payloads are listed beside it.  Earlier versions
    are kept, so the workspace needs a rule for how long.
    """
    parsed = parse_bodies(responses).drop("body").persist()
    run = new_run()
    try:
        write_part(rejected_payloads(parsed), f"{workspace}/quarantine", run)
        bars = write_part(last_versions(parsed), f"{workspace}/bars", run)
    finally:
        parsed.unpersist()
    rows = silver_features(bars, order=["open_time"]).filter(F.col("close_t_plus_10").isNotNull())
    write_part(rows.select(*schemas.SILVER_COLUMNS), f"{workspace}/history", run)
    commit_run(spark, f"{workspace}/versions", run)
    return rebuilt_history(spark, workspace)


def rebuilt_history(spark: SparkSession, workspace: str) -> DataFrame:
    """The latest complete rebuild of the history; without one, no rows."""
    return _latest_history(spark, workspace, schemas.SILVER)


def _latest_history(spark: SparkSession, workspace: str, schema: StructType) -> DataFrame:
    run = latest_run(spark, f"{workspace}/versions")
    return spark.read.schema(schema).parquet(f"{workspace}/history/run={run}") if run else spark.createDataFrame([], schema)


def merged_bars(history: DataFrame, landed: DataFrame) -> DataFrame:
    """One bar per symbol and minute of either table, with the ``id`` of the stored row, or none if the minute is new.

    A landed bar replaces the stored one whole, its nulls included.  Of several landed ones the last
    counts, by ``ingested_at`` and ``fetch_id``; of several stored ones that with the greatest ``id``.
    """
    keys, bar = ["symbol", "open_time"], F.struct(*schemas.BAR_VALUES).alias("bar")
    none = F.lit(None).cast("bigint").alias("id")
    version = lambda *parts: F.struct(*[part.alias(name) for name, part in zip(("landed", "at", "number"), parts, strict=True)])
    stored = history.select(*keys, "id", version(F.lit(False), F.lit(None).cast("timestamp"), F.col("id")).alias("version"), bar)
    new = landed.select(*keys, none, version(F.lit(True), F.col("ingested_at"), F.col("fetch_id")).alias("version"), bar)
    merged = stored.unionByName(new).groupBy(*keys).agg(F.max("id").alias("id"), F.max_by("bar", "version").alias("bar"))
    return merged.select("id", *keys, "bar.*")


def merge_history(spark: SparkSession, history: DataFrame, landed: DataFrame, workspace: str) -> DataFrame:
    """Bring late and revised bars into the history, and put the result in place of the history before.

    Labels and features are computed anew over each symbol's merged series, since a bar that joins or changes moves
    those of up to ten rows on either side.  Nothing is filled, and rows whose label is not known yet stay.  Stored
    minutes keep their ids; new ones are numbered after the greatest, by time and symbol, so a repeated merge gives the
    same rows.  Readers see the earlier version until the new one is complete.
    """
    run = new_run()
    bars = write_part(merged_bars(history, landed), f"{workspace}/bars", run)
    last_id = bars.agg(F.max("id")).first()[0] or 0
    is_new = F.col("id").isNull()
    numbered = row_numbers(bars.filter(is_new), "open_time", ["symbol"], name="__n")
    numbered = numbered.withColumn("id", F.col("__n") + F.lit(last_id)).drop("__n")
    rows = silver_features(bars.filter(~is_new).unionByName(numbered), order=["open_time"])
    write_part(rows.select(*schemas.HISTORY_COLUMNS), f"{workspace}/history", run)
    commit_run(spark, f"{workspace}/versions", run)
    return merged_history(spark, workspace)


def merged_history(spark: SparkSession, workspace: str) -> DataFrame:
    """The history after the latest complete merge; without one, no rows."""
    return _latest_history(spark, workspace, schemas.SILVER_HISTORY)


def _with_appended(history: DataFrame, append_path: str) -> DataFrame:
    """History together with what earlier appends stored at ``append_path``."""
    spark, history = history.sparkSession, history.select(*schemas.HISTORY_COLUMNS)
    if not path_exists(spark, append_path):
        return history
    return history.unionByName(spark.read.schema(schemas.SILVER_HISTORY).parquet(append_path))


def _with_new_ids(rows: DataFrame, first_id: int) -> DataFrame:
    """Unique ids from ``first_id`` upward, numbered by time and then every column."""
    others = [c for c in rows.columns if c != "open_time"]
    numbered = row_numbers(rows, "open_time", others, name="__n")
    return numbered.select((F.col("__n") + F.lit(first_id - 1)).cast("bigint").alias("id"), *rows.columns)


def append_history(spark: SparkSession, history: DataFrame, silver: DataFrame, append_path: str) -> DataFrame:
    """Append every Silver row to history with a new unique id; keep all overlaps and repeats.

    Returns history after the append: the existing rows unchanged plus the
    rows stored at ``append_path``.
    """
    next_id = (_with_appended(history, append_path).agg(F.max("id")).first()[0] or 0) + 1
    new_rows = _with_new_ids(silver.select(*schemas.SILVER_COLUMNS), next_id)
    new_rows.write.mode("append").parquet(append_path)
    appended = spark.read.schema(schemas.SILVER_HISTORY).parquet(append_path)
    return history.select(*schemas.HISTORY_COLUMNS).unionByName(appended)


def idempotent_rows(history: DataFrame, silver: DataFrame) -> DataFrame:
    """Silver rows whose (symbol, open_time) history lacks; one per key, the greatest by volume then close."""
    one_per_key = greatest_per_key(silver.select(*schemas.SILVER_COLUMNS), ["symbol", "open_time"], ["volume", "close"])
    return new_keys_only(one_per_key, history, ["symbol", "open_time"])


def append_history_idempotent(spark: SparkSession, history: DataFrame, silver: DataFrame, append_path: str) -> DataFrame:
    """Append only (symbol, minute) keys that neither history nor earlier appends hold; return all appended rows."""
    history = _with_appended(history, append_path)
    added = idempotent_rows(history, silver)
    next_id = (history.agg(F.max("id")).first()[0] or 0) + 1
    _with_new_ids(added, next_id).write.mode("append").parquet(append_path)
    return spark.read.schema(schemas.SILVER_HISTORY).parquet(append_path).select(*schemas.SILVER_COLUMNS)


def bronze_partitioned_write(spark: SparkSession, bronze: DataFrame, path: str, times: int = 1) -> DataFrame:
    """Replace the dataset at ``path`` with ``bronze`` partitioned by day (``times`` writes) and read it back."""
    for _ in range(max(times, 1)):
        write_by_day(bronze, path)
    back = read_by_day(spark, path)
    return back.select(*schemas.BRONZE_COLUMNS, "day")


def history_snapshot(spark: SparkSession, history: DataFrame, path: str, min_rows: int = 500) -> DataFrame:
    """All history with a stable ``unique_id`` in (open_time, id) order, written as a snapshot.

    Fails on an empty history and warns below ``min_rows`` rows.
    """
    rows = history.count()
    if rows == 0:
        raise RuntimeError("history is empty")
    if rows < min_rows:
        log.warning("history has only %d rows", rows)
    tagged = row_numbers(history, "open_time", ["id"], name="unique_id")
    tagged.select(*schemas.HISTORY_COLUMNS, "unique_id").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Columns renamed from the job's names to the declared history table's names.
DECLARED_NAMES = {
    "quote_asset_volume": "quote_volume",
    "number_of_trades": "count",
    "taker_buy_base_volume": "taker_buy_volume",
    "MA_5": "ma_5",
    "MA_10": "ma_10",
}

# Column order of the declared history table.
DECLARED_ORDER = [
    "id",
    "symbol",
    "open_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time",
    "quote_volume",
    "count",
    "taker_buy_volume",
    "taker_buy_quote_volume",
    "taker_ratio",
    "ma_5",
    "ma_10",
    "prev_close",
    "return",
    "close_t_plus_10",
]


def conform_history(history: DataFrame) -> DataFrame:
    """History rows in the declared names, types and order; rows without ``open_time`` are left out."""
    renamed = history.filter(F.col("open_time").isNotNull()).withColumnsRenamed(DECLARED_NAMES)
    return renamed.select(
        *[F.col(c).try_cast("int").alias(c) if c == "count" else F.col(c) for c in DECLARED_ORDER]
    )


def jdbc_roundtrip(
    spark: SparkSession,
    history: DataFrame,
    url: str,
    table: str,
    partitions: int | None = None,
    properties: dict | None = None,
    rows_per_partition: int = 500_000,
) -> DataFrame:
    """Append history to a database table over JDBC, then read it back split into id ranges.

    Without ``partitions``, the read uses one range per ``rows_per_partition``
    rows, at least four, so large tables are read by many tasks in parallel.
    """
    props = dict(properties or {})
    history.write.jdbc(url, table, mode="append", properties=props)
    bounds = history.agg(F.min("id").alias("lo"), F.max("id").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
    if partitions is None:
        partitions = max(4, -(-(bounds["n"] or 0) // rows_per_partition))
    back = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", "id")
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi + 1))
        .option("numPartitions", str(partitions))
        .option("preferTimestampNTZ", "true")
        .options(**props)
        .load()
    )
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in history.schema.fields])


__all__ = [
    "ingest_bronze",
    "scheduled_etl",
    "rebuild_history",
    "rebuilt_history",
    "merge_history",
    "merged_history",
    "append_history",
    "append_history_idempotent",
    "bronze_partitioned_write",
    "history_snapshot",
    "conform_history",
    "jdbc_roundtrip",
]
