"""Large logs are dealt out so that a task's share does not grow with the log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rallyscope.operators import dedupe
from rallyscope.plans import serves, streams
from rallyscope.sources.tables import SERVE_LOG
from tests.oracle import rows_of_spark


@pytest.fixture
def log_root(spark, tmp_path):
    """A made-up log of 2000 serves, each with a repeat and a correction; cleaning rejects half."""
    versions = spark.range(6000).select(
        (F.col("id") % 2000).alias("serve_id"), F.lit(1).cast("long").alias("match_id"),
        F.when(F.col("id") < 4000, "7").when(F.col("id") % 2 == 0, "9").otherwise("0").alias("server"), F.lit("60").alias("serve_speed"),
        F.when(F.col("id") < 4000, F.lit("2024-01-01")).otherwise(F.lit("2024-01-02"))
        .cast("timestamp_ntz").alias("recorded_at"))
    columns = [F.col(f.name) if f.name in versions.columns else F.lit(None).cast(f.dataType).alias(f.name)
               for f in SERVE_LOG]
    versions.select(*columns).write.parquet(f"{tmp_path}/serve_log.parquet")
    return str(tmp_path)


def _most_rows_in_a_task(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_latest_rows_of_a_large_log_lie_in_many_tasks(spark, log_root, monkeypatch):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 100)
    latest = serves.latest_serves(spark, log_root)
    assert latest.count() == 2000 and latest.filter("server <> '7'").count() == 2000
    assert _most_rows_in_a_task(latest) <= 100


def test_distinct_values_of_a_large_log_are_dealt_out(spark, log_root, monkeypatch):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 100)
    counts = serves.distinct_counts(spark, log_root)
    assert {r.column_name: r.distinct_values for r in counts.collect()}["serve_id"] == 2000
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(column_name" in plan and ", 180), REPARTITION_BY_NUM" in plan


def test_stream_latest_serves_of_a_large_log_lie_in_many_tasks(spark, log_root, monkeypatch):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 50)
    kept = streams.stream_latest_serves(spark, log_root)
    assert kept.count() == 2000 and _most_rows_in_a_task(kept) <= 100


def test_clean_serves_of_a_large_log_lie_in_many_tasks(spark, log_root, monkeypatch):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 100)
    clean = serves.clean_serves(spark, log_root)
    assert clean.count() == 1000 and _most_rows_in_a_task(clean) <= 100


def test_stream_clean_serves_of_a_large_log_lie_in_many_tasks(spark, log_root, monkeypatch):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 50)
    kept = streams.stream_clean_serves(spark, log_root)
    assert kept.count() == 1000 and _most_rows_in_a_task(kept) <= 100


def test_stream_quarantine_serves_of_a_large_log_lie_in_many_tasks(spark, log_root, monkeypatch):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 50)
    kept = streams.stream_quarantine_serves(spark, log_root)
    assert kept.count() == 1000 and _most_rows_in_a_task(kept) <= 100


def test_validation_and_cleaning_agree_on_a_large_log(spark, log_root, monkeypatch):
    jobs = [serves.clean_serves, serves.validate_serve_log, serves.distinct_counts]
    small = [rows_of_spark(job(spark, log_root)) for job in jobs]
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 100)
    assert [rows_of_spark(job(spark, log_root)) for job in jobs] == small
    plan = serves.validate_serve_log(spark, log_root)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(serve_id" in plan and ", 60), REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("job, rows_per_task", [
    (serves.distinct_counts, 20),
    (serves.clean_serves, 20),
    (streams.stream_clean_serves, 5),
    (streams.stream_quarantine_serves, 5),
    (serves.validate_serve_log, 20),
    (streams.stream_latest_serves, 5),
])
def test_a_very_large_log_is_dealt_out_without_sorting_file_splits(spark, log_root, monkeypatch, job, rows_per_task):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", rows_per_task)
    plan = job(spark, log_root)._jdf.queryExecution().executedPlan().toString()
    assert ", 200), REPARTITION_BY_NUM" in plan
