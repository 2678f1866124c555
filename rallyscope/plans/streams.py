"""Streaming jobs over the serve log, run to completion on what is available.

Each job reads ``serve_log`` as a file stream, keeps its store and
checkpoint in a fresh folder under the session's shared checkpoint folder,
consumes all available input (``availableNow``) and returns the resulting
current table.  Calling the streaming functions again with the same store
and checkpoint resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rallyscope.session import scratch_path
from rallyscope.sources.tables import table_path
from rallyscope.streaming.serve_stream import (current_clean, current_profile,
                                               current_quarantine, current_rows, stream_clean,
                                               stream_latest, stream_profile)


def stream_latest_serves(spark: SparkSession, root: str) -> DataFrame:
    """Current row per serve, maintained by a restartable stream."""
    work = scratch_path(spark, "latest-serves-stream")
    stream_latest(spark, table_path(root, "serve_log"), f"{work}/store", f"{work}/checkpoint")
    return current_rows(spark, f"{work}/store").select(
        "serve_id", "match_id", "server", "serve_speed", "pass_outcome", "point_outcome",
        "recorded_at")


def stream_clean_serves(spark: SparkSession, root: str) -> DataFrame:
    """Clean serves maintained by a restartable stream (corrections replace)."""
    work = scratch_path(spark, "clean-serves-stream")
    stream_clean(spark, table_path(root, "serve_log"), f"{work}/store", f"{work}/checkpoint")
    return current_clean(spark, f"{work}/store").select(
        "serve_id", "server", "serve_type", "serve_speed", "pass_outcome", "point_outcome",
        "recorded_at")


def stream_quarantine_serves(spark: SparkSession, root: str) -> DataFrame:
    """Serves whose latest streamed version cleaning rejects, with the reason.

    Kept by the same cleaning stream as ``stream_clean_serves``: a
    correction that fixes a rejected serve removes it from this table, and
    one that breaks an accepted serve adds it.
    """
    work = scratch_path(spark, "clean-serves-stream")
    stream_clean(spark, table_path(root, "serve_log"), f"{work}/store", f"{work}/checkpoint")
    return current_quarantine(spark, f"{work}/store")


def stream_speed_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-player, per-speed profile kept exact under repeats and corrections."""
    work = scratch_path(spark, "speed-profile-stream")
    stream_profile(spark, table_path(root, "serve_log"), f"{work}/store", f"{work}/checkpoint")
    return current_profile(spark, f"{work}/store")
