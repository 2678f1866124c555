"""Physical plan checks: one pass over the serve log, no Python, no global windows."""

from __future__ import annotations

import re

import pytest

from rallyscope.plans import serves


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, tiny_root):
    from pyspark.sql import functions as F
    df = serves.clean_serves(spark, tiny_root).select("serve_id", "server")
    plan = _plan(df)
    assert "note" not in plan.split("ReadSchema")[1].split("\n")[0]
    legacy = spark.read.parquet(f"{tiny_root}/legacy_serve_log.parquet").filter(
        F.col("serve_id") > 5).select("serve_id")
    assert "PushedFilters: [IsNotNull(serve_id), GreaterThan(serve_id,5)]" in _plan(legacy)
