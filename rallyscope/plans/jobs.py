"""Scheduled jobs that write tables, built from the query functions.

Each job writes Parquet under an output folder the caller chooses and never
deletes anything it did not create.  Writes use ``overwrite`` on paths the
job owns, so a rerun after a failure replaces a partial result instead of
duplicating it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyscope.operators.cleaning import (clean_current, clean_legacy, keep_servers, quarantine,
                                           rejection_reason, with_typed_columns)
from rallyscope.operators.dedupe import latest_rows
from rallyscope.operators.reshape import to_long
from rallyscope.operators.slices import distinct_requests, for_every_request
from rallyscope.plans.dashboard import (labelled_peaks, request_validation, slice_requests,
                                        slice_speed_profile, wide_curves)
from rallyscope.plans.legacy import unify_serve_logs
from rallyscope.plans.serves import serve_log
from rallyscope.plans.speed import optimal_serve_speed
from rallyscope.plans.workbooks import workbook_cells
from rallyscope.session import scratch_path
from rallyscope.sources.tables import SERVE_LOG, read_table
from rallyscope.sources.workbooks import LEGACY_COLUMNS, header_check, land_rows


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` as read back from where it was written."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_clean_tables(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Write ``clean_serves`` and ``quarantine_serves``; the log is read and deduplicated once."""
    latest = _written(latest_rows(serve_log(spark, root)), scratch_path(spark, "latest-serves"))
    paths = {"clean_serves": f"{out}/clean_serves", "quarantine_serves": f"{out}/quarantine_serves"}
    clean_current(latest).write.mode("overwrite").parquet(paths["clean_serves"])
    quarantine(latest).write.mode("overwrite").parquet(paths["quarantine_serves"])
    return paths


def write_latest_serves(tables: list[DataFrame], path: str) -> DataFrame:
    """Write the newest version of every serve in ``tables`` as a new table.

    The current table is one of them, uploads that came since are others; their
    order and repeats don't matter.  ``path`` must not hold one of ``tables``.
    """
    columns = SERVE_LOG.fieldNames()
    return _written(latest_rows(reduce(DataFrame.unionByName, (t.select(*columns) for t in tables))), path)


def workbook_landing_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the workbooks with a complete header and report what became of each one.

    Writes ``landed_serves`` (raw text), ``clean_serves`` and
    ``rejected_serves`` (raw text with the reason) under ``out``.
    """
    out = out or scratch_path(spark, "workbook-landing")
    cells = workbook_cells(spark, root)
    checked = header_check(cells)
    good = cells.join(checked.filter("ok").select("source_file"), "source_file", "left_semi")
    landed = _written(land_rows(good), f"{out}/landed_serves")
    keep_servers(with_typed_columns(landed)).write.mode("overwrite").parquet(f"{out}/clean_serves")
    judged = landed.withColumn("reason", rejection_reason())
    judged.filter("reason IS NOT NULL").write.mode("overwrite").parquet(f"{out}/rejected_serves")
    counts = judged.groupBy("source_file").agg(
        F.count("*").alias("landed_serves"), F.count_if(F.col("reason").isNull()).alias("clean_serves"),
        F.count("reason").alias("rejected_serves"))
    status = (F.when(F.col("ok").isNull(), "no_serve_sheet").when(~F.col("ok"), "bad_header")
              .otherwise("landed"))
    files = cells.select("source_file").distinct()
    return files.join(checked, "source_file", "left").join(counts, "source_file", "left").select(
        "source_file", status.alias("status"), "missing",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("landed_serves", "clean_serves", "rejected_serves")))


def legacy_workbook_serves(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean serves from the first sheet of each old-layout workbook, written under ``out``."""
    out = out or scratch_path(spark, "legacy-workbooks")
    landed = land_rows(read_table(spark, root, "legacy_workbook_cells"), sheet=None,
                       columns=LEGACY_COLUMNS, notes=False)
    place = F.struct("source_file", "source_row")
    clean = clean_legacy(landed.withColumn("serve_id", place))
    return _written(clean.select("serve_id.*", *clean.columns[1:]), f"{out}/clean_serves")


def answer_slice_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the curves, sample sizes and peaks of all dashboard requests; report each request.

    The log is read once, for the speed profiles; everything else follows from these.
    Requests that ask for the same share one profile and one smoothing.
    """
    requests = slice_requests(spark, root)
    out = out or scratch_path(spark, "slice-answers")
    profiles = _written(slice_speed_profile(
        spark, root, carry=["bandwidth"], requests=distinct_requests(requests)), f"{out}/profiles")
    sizes = profiles.select("request_id", "serve_speed", F.col("serves").cast("bigint").alias("sample_size"))
    sizes = _written(for_every_request(sizes, requests), f"{out}/sample_sizes")
    curves = _written(wide_curves(profiles), f"{out}/wide_curves")
    long = to_long(curves, ["request_id", "serve_velocity"])
    for_every_request(long, requests).write.mode("overwrite").parquet(f"{out}/curves")
    peaks = _written(for_every_request(labelled_peaks(curves), requests), f"{out}/peaks")
    found = sizes.groupBy("request_id").agg(F.sum("sample_size").alias("serves"),
                                            F.count("*").alias("speeds"))
    found = found.join(peaks.groupBy("request_id").agg(F.count("*").alias("peaks")), "request_id", "left")
    status = (F.when(F.col("status") != "valid", F.col("status"))
              .when(F.col("serves").isNull(), "no_serves").otherwise("answered"))
    return request_validation(spark, root).join(found, "request_id", "left").select(
        "request_id", status.alias("status"),
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("serves", "speeds", "peaks")))


def write_optimal_speeds(spark: SparkSession, root: str, out: str) -> str:
    """Write the per-player optimal serve speed table."""
    path = f"{out}/optimal_serve_speed"
    optimal_serve_speed(spark, root).write.mode("overwrite").parquet(path)
    return path


def write_unified_log(spark: SparkSession, root: str, out: str) -> str:
    """Write the unified current + legacy serve table, partitioned by source."""
    path = f"{out}/unified_serves"
    unify_serve_logs(spark, root).write.mode("overwrite").partitionBy("source").parquet(path)
    return path
