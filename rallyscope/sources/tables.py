"""Declared schemas and readers for the scouting tables.

Every reader applies a declared ``StructType`` instead of inferring one, so
a workbook export with a stray column type fails loudly instead of silently
changing the meaning of a column.  Text columns keep exactly what was typed
into the spreadsheet; cleaning happens in ``operators.cleaning``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SERVE_LOG = T.StructType([
    T.StructField("serve_id", T.LongType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("server", T.StringType()),
    T.StructField("serve_type", T.StringType()),
    T.StructField("serve_speed", T.StringType()),
    T.StructField("server_position", T.StringType()),
    T.StructField("reciever_position", T.StringType()),
    T.StructField("pass_outcome", T.StringType()),
    T.StructField("point_outcome", T.BooleanType()),
    T.StructField("passer_position", T.StringType()),
    T.StructField("passer_hands_arms", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

LEGACY_SERVE_LOG = T.StructType([
    T.StructField("serve_id", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("server", T.StringType()),
    T.StructField("serve_type", T.StringType()),
    T.StructField("serve_speed", T.StringType()),
    T.StructField("serve_from", T.StringType()),
    T.StructField("server_to", T.StringType()),
    T.StructField("serve_outcome", T.StringType()),
    T.StructField("point_outcome", T.StringType()),
    T.StructField("passer_position", T.StringType()),
    T.StructField("serve_tape", T.StringType()),
    T.StructField("seam_positioning", T.StringType()),
    T.StructField("point", T.StringType()),
    T.StructField("passer", T.StringType()),
    T.StructField("serve_outcome_error", T.StringType()),
    T.StructField("serve_outcome_overpass", T.StringType()),
])

WORKBOOK_CELLS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_num", T.IntegerType()),
    T.StructField("col_num", T.IntegerType()),
    T.StructField("cell_type", T.StringType()),
    T.StructField("cell_text", T.StringType()),
])

MATCHES = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("match_date", T.DateType()),
    T.StructField("opponent", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

PLAYERS = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("roster_number", T.IntegerType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

SLICE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("serve_types", T.ArrayType(T.StringType())),
    T.StructField("server", T.IntegerType()),
    T.StructField("targets", T.ArrayType(T.IntegerType())),
    T.StructField("origins", T.ArrayType(T.IntegerType())),
    T.StructField("bandwidth", T.DoubleType()),
])

LEGACY_WORKBOOK_CELLS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_position", T.IntegerType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_num", T.IntegerType()),
    T.StructField("col_num", T.IntegerType()),
    T.StructField("cell_type", T.StringType()),
    T.StructField("cell_text", T.StringType()),
])

SCHEMAS = {
    "serve_log": SERVE_LOG,
    "legacy_serve_log": LEGACY_SERVE_LOG,
    "workbook_cells": WORKBOOK_CELLS,
    "legacy_workbook_cells": LEGACY_WORKBOOK_CELLS,
    "matches": MATCHES,
    "players": PLAYERS,
    "slice_requests": SLICE_REQUESTS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
