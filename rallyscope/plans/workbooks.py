"""Jobs over uploaded workbooks: landing, header checks, end-to-end optima."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rallyscope.operators.cleaning import keep_servers, with_typed_columns
from rallyscope.operators.ranking import best_two
from rallyscope.plans.speed import curves_of, profile_of
from rallyscope.presets import CURRENT
from rallyscope.sources.tables import read_table
from rallyscope.sources.workbooks import header_check, land_rows


def workbook_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "workbook_cells")


def ingest_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """One text row per data row of each workbook's serve sheet."""
    return land_rows(workbook_cells(spark, root))


def workbook_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Expected serve-sheet column names each workbook's header lacks."""
    return header_check(workbook_cells(spark, root))


def optimal_speed_from_rows(landed: DataFrame) -> DataFrame:
    """Clean, score, profile, smooth and rank landed rows (each row counts once)."""
    clean = keep_servers(with_typed_columns(landed), CURRENT.excluded_servers)
    profile = profile_of(clean, ["server"], CURRENT.weights)
    return best_two(curves_of(profile, ["server"], CURRENT.bandwidth), ["server"])


def workbook_optimal_speed(spark: SparkSession, root: str) -> DataFrame:
    """From raw workbook cells to the per-player optimal speed table."""
    return optimal_speed_from_rows(ingest_workbooks(spark, root))
