"""Streams equal their batch results whatever the batch boundaries, across restarts and replayed batches."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barflow import expected, jobs
from barflow.streaming import features as stream_features
from rows import compare


def _split_files(src_dir, name, order_by, parts, out_dir):
    """Copy table ``name`` into ``parts`` files, in ``order_by`` order (landing order)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    table = table.sort_by([(c, "ascending") for c in order_by])
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * size, size)
        path = os.path.join(out_dir, f"{name}_{i:03d}.parquet")
        paths.append((path, chunk))
    return paths


def _land(files):
    for path, chunk in files:
        pq.write_table(chunk, path)


def _in_folders(tables_dir):
    """The tables of ``tables_dir``, each as a folder of two files, as Spark writes them."""
    out = tempfile.mkdtemp(prefix="barflow-tables-")
    for name in ("kline_bars", "fetch_responses", "silver_history", "app_users", "prediction_requests", "prediction_log"):
        os.mkdir(os.path.join(out, f"{name}.parquet"))
        table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
        half = table.num_rows // 2
        for i, part in enumerate((table.slice(0, half), table.slice(half))):
            pq.write_table(part, os.path.join(out, f"{name}.parquet", f"part-{i}.parquet"))
    return out


def test_requests_stored_as_a_folder_are_all_scored(spark, sf001):
    columns = ["request_id", "status", "reason", "predicted_price"]
    streamed = jobs.stream_scoring_job(spark, _in_folders(sf001)).select(*columns).orderBy("request_id").collect()
    assert streamed == jobs.score_and_log_job(spark, sf001).select(*columns).orderBy("request_id").collect()


def _partitioned(spark, tables_dir, name, column):
    """The tables of ``tables_dir``, with table ``name`` split into one folder per value of ``column``."""
    out = tempfile.mkdtemp(prefix="barflow-tables-")
    for file in os.listdir(tables_dir):
        if file != f"{name}.parquet":
            os.symlink(os.path.join(tables_dir, file), os.path.join(out, file))
    table = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    table.withColumn("part", F.crc32(F.col(table.columns[0]).cast("string")) % 2).write.partitionBy(column).parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("column", ["symbol", "part"])
def test_features_of_a_partitioned_table(spark, odd, column):
    tables = _partitioned(spark, odd, "kline_bars", column)
    assert not compare(jobs.stream_features_job(spark, tables), odd, expected.load("stream_features"))


def test_requests_of_a_partitioned_table_are_all_scored(spark, sf001):
    replies = jobs.stream_scoring_job(spark, _partitioned(spark, sf001, "prediction_requests", "part"))
    requests = spark.read.parquet(os.path.join(sf001, "prediction_requests.parquet"))
    answered = sorted(row.request_id for row in replies.select("request_id").collect())
    assert answered == sorted(row.request_id for row in requests.select("request_id").collect())
