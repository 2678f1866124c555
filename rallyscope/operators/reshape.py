"""Long, wide and nested forms of curve tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyscope.functions.labels import series_label

RATE_SERIES = ["point_prob", "error_perc", "ace_perc"]


def to_long(wide: DataFrame, ids: list[str], series: list[str] | None = None,
            name: str = "perc_type", value: str = "percentage",
            labelled: bool = True) -> DataFrame:
    """One row per (ids, series); NULL values are kept."""
    cols = RATE_SERIES if series is None else series
    long = wide.unpivot(ids, cols, name, value)
    if labelled:
        long = long.withColumn("series_label", series_label(name))
        long = long.select(*ids, name, "series_label", value)
    return long


def to_wide(long: DataFrame, ids: list[str], series: list[str] | None = None,
            name: str = "perc_type", value: str = "percentage") -> DataFrame:
    """Inverse of ``to_long``: a column per series with explicit pivot values.

    Written as conditional aggregates over a hash aggregate rather than a
    pivot, so it partially aggregates like any grouping.
    """
    cols = RATE_SERIES if series is None else series
    aggs = [F.max(F.when(F.col(name) == s, F.col(value))).alias(s) for s in cols]
    return long.groupBy(*ids).agg(*aggs)


def nest_curve(curves: DataFrame, keys: list[str], x: str = "serve_velocity",
               y: str = "point_prob", x_name: str = "curve_x",
               y_name: str = "curve_y") -> DataFrame:
    """Pack each group's curve into parallel ascending ``x`` and ``y`` arrays.

    One array per curve is the point of this table; a curve holds one entry
    per grid point (distinct speed), so its size is bounded by the speed
    domain, not by the number of serves.
    """
    packed = curves.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(F.col(x).alias("x"), F.col(y).alias("y"))))
         .alias("_pts"))
    return packed.select(*keys, F.col("_pts.x").alias(x_name), F.col("_pts.y").alias(y_name))


def pack_curves(curves: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per group with an array per column, all in order of the first column.

    NULL values keep their places, so the arrays stay equally long.
    """
    packed = curves.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(*columns))).alias("_points"))
    return packed.select(*keys, *(F.col(f"_points.{c}").alias(c) for c in columns))


def unpack_curves(packed: DataFrame, keys: list[str], columns: list[str],
                  position: str = "position") -> DataFrame:
    """Unpack parallel arrays in step: one row per place in them, counted from 1."""
    rows = packed.select(*keys, F.posexplode(F.arrays_zip(*columns)).alias("_i", "_point"))
    return rows.select(*keys, (F.col("_i") + 1).alias(position),
                       *(F.col(f"_point.{c}").alias(c) for c in columns))
