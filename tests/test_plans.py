"""Physical plans: no Python in batch transforms, no single-partition exchange of bar rows, pruned scans."""

from barflow import jobs
from barflow.operators import features as feat
from barflow.operators import reports
from barflow.plans import silver
from barflow.sources.tables import read_table


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_runs_without_python_and_without_single_partition(spark, sf001):
    p = plan(silver.bronze_to_silver(read_table(spark, sf001, "kline_bars")))
    assert "Python" not in p
    assert "SinglePartition" not in p


def test_features_window_runs_per_symbol_and_day(spark, sf001):
    bars = feat.distinct_bars(read_table(spark, sf001, "kline_bars"))
    p = plan(feat.silver_features(bars))
    assert "SinglePartition" not in p
    assert "hashpartitioning(symbol" in p


def test_reports_read_only_the_columns_they_need(spark, sf001):
    p = plan(reports.hourly_close_report(read_table(spark, sf001, "silver_history")))
    scan = [line for line in p.splitlines() if "FileScan" in line][0]
    assert "ReadSchema: struct<open_time:timestamp_ntz,close:double>" in scan


def test_usable_row_filters_reach_the_scan(spark, sf001):
    p = plan(jobs.assemble_features_job(spark, sf001))
    scan = [line for line in p.splitlines() if "FileScan" in line][0]
    assert "IsNotNull(close_t_plus_10)" in scan
