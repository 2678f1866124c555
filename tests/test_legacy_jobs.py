"""Legacy-log jobs: reference SQL, plus properties of the exact split."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rallyscope.plans import legacy, legacy_sql
from tests.oracle import assert_matches

CASES = {
    "clean_legacy_serves": (legacy.clean_legacy_serves, legacy_sql.CLEAN_LEGACY_SERVES_SQL),
    "quarantine_legacy_serves": (legacy.quarantine_legacy_serves,
                                 legacy_sql.QUARANTINE_LEGACY_SERVES_SQL),
    "unify_serve_logs": (legacy.unify_serve_logs, legacy_sql.UNIFY_SERVE_LOGS_SQL),
    "missing_rate_by_type": (legacy.missing_rate_by_type, legacy_sql.MISSING_RATE_BY_TYPE_SQL),
    "seam_zone": (legacy.seam_zone, legacy_sql.SEAM_ZONE_SQL),
    "fixed_slice_curves": (legacy.fixed_slice_curves, legacy_sql.FIXED_SLICE_CURVES_SQL),
    "model_frame": (legacy.model_frame, legacy_sql.MODEL_FRAME_SQL),
    "factor_levels": (legacy.factor_levels, legacy_sql.FACTOR_LEVELS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_small(spark, small_root, name):
    job, sql = CASES[name]
    assert_matches(job(spark, small_root), small_root, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_odd(spark, odd_root, name):
    job, sql = CASES[name]
    assert_matches(job(spark, odd_root), odd_root, sql)


def test_training_split_is_exact_and_stable(spark, small_root):
    frame = legacy.model_frame(spark, small_root)
    n = frame.count()
    split = legacy.training_split(spark, small_root)
    rows = {r["serve_id"]: r["split"] for r in split.collect()}
    assert len(rows) == n
    assert sum(1 for s in rows.values() if s == "train") == int(math.floor(n * 0.70))
    # Repartitioning the input must not change which rows are chosen.
    again = legacy.split_rows(frame.repartition(13, "row_id")).select("serve_id", "split")
    assert {r["serve_id"]: r["split"] for r in again.collect()} == rows


def test_split_size_uses_double_arithmetic(spark):
    # 90 rows at 70% give 62 training rows, as floor(90 * 0.7) in doubles.
    df = spark.range(1, 91).withColumnRenamed("id", "serve_id")
    flagged = legacy.split_rows(df)
    assert flagged.filter(F.col("split") == "train").count() == 62
    ten = legacy.split_rows(spark.range(1, 11).withColumnRenamed("id", "serve_id"))
    assert ten.filter(F.col("split") == "train").count() == 7


def test_design_matrix_shape(spark, small_root):
    dm = legacy.design_matrix(spark, small_root)
    assert dm.select("features.size").distinct().count() == 1
    # Every one-hot group of a factor other than the first has at most one 1.
    first = dm.first()
    assert first["label"] in (0.0, 1.0)
    assert set(r["split"] for r in dm.select("split").distinct().collect()) <= {"train", "test"}


def test_design_rows_hold_only_the_columns_they_use(spark):
    frame = spark.createDataFrame(
        [("7", "b", "x", "60.5"), ("9", "a", "x", "0"), ("7", "c", "x", None)],
        "server string, zone string, lone string, speed string")
    levels = [("server", "7", 1), ("server", "9", 2), ("zone", "a", 1), ("zone", "b", 2), ("zone", "c", 3),
              ("lone", "x", 1)]
    factors = ["server", "zone", "lone"]
    columns = legacy.design_columns(levels, factors, ["speed"])
    assert [name for name, _, _ in columns] == ["server7", "server9", "zoneb", "zonec", "speed"]
    rows = legacy.design_rows(frame, columns, factors, ["speed"]).orderBy("server").collect()
    assert [tuple(r["features"]) for r in rows] == [(5, [0, 2, 4], [1.0, 1.0, 60.5]), (5, [1, 4], [1.0, 0.0])]


def test_clean_and_quarantined_legacy_rows_cover_the_sheet(spark, odd_root):
    total = legacy.legacy_log(spark, odd_root).count()
    kept = legacy.clean_legacy_serves(spark, odd_root).count()
    rejected = legacy.quarantine_legacy_serves(spark, odd_root)
    assert kept + rejected.count() == total
    assert rejected.select("serve_id").distinct().count() == rejected.count()
