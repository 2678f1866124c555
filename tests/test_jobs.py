"""Table-writing jobs round-trip, and the upsert store is idempotent."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from rallyscope.plans import jobs, serves, speed, workbooks
from rallyscope.sources.workbooks import SERVE_COLUMNS, SERVE_SHEET
from tests.oracle import rows_of_spark


def test_written_tables_read_back_equal(spark, tiny_root, scratch_dir):
    out = os.path.join(scratch_dir, "jobs-out")
    paths = jobs.write_clean_tables(spark, tiny_root, out)
    assert rows_of_spark(spark.read.parquet(paths["clean_serves"])) == \
        rows_of_spark(serves.clean_serves(spark, tiny_root))
    assert rows_of_spark(spark.read.parquet(paths["quarantine_serves"])) == \
        rows_of_spark(serves.quarantine_serves(spark, tiny_root))
    assert rows_of_spark(spark.read.parquet(jobs.write_optimal_speeds(spark, tiny_root, out))) \
        == rows_of_spark(speed.optimal_serve_speed(spark, tiny_root))
    report = jobs.workbook_landing_report(spark, tiny_root, out)
    landed = workbooks.ingest_workbooks(spark, tiny_root).join(
        report.filter("status = 'landed'"), "source_file", "left_semi")
    assert rows_of_spark(spark.read.parquet(f"{out}/landed_serves")) == rows_of_spark(landed)
    unified = spark.read.parquet(jobs.write_unified_log(spark, tiny_root, out))
    assert unified.select("source").distinct().count() == 2


def test_merging_uploads_is_idempotent_and_order_free(spark, odd_root, scratch_dir):
    log = serves.serve_log(spark, odd_root)
    late = log.filter(F.col("recorded_at") >= "2024-01-01")
    early = log.filter(F.col("recorded_at") < "2024-01-01")
    # Newer rows first, then older ones, then the newer ones again.
    merged = jobs.write_latest_serves([late], f"{scratch_dir}/merged-1")
    merged = jobs.write_latest_serves([merged, early], f"{scratch_dir}/merged-2")
    merged = jobs.write_latest_serves([merged, late, late], f"{scratch_dir}/merged-3")
    assert rows_of_spark(merged) == rows_of_spark(serves.latest_serves(spark, odd_root))


CELLS = "source_file string, sheet_name string, row_num int, col_num int, cell_type string, cell_text string"


def _sheet(name, header, rows, sheet=SERVE_SHEET):
    return [(name, sheet, i, j, "s", text) for i, row in enumerate([header, *rows], start=1)
            for j, text in enumerate(row, start=1) if text is not None]


def test_only_workbooks_with_a_complete_header_land(spark, scratch_dir):
    root, out = os.path.join(scratch_dir, "books"), os.path.join(scratch_dir, "books-out")
    # Serves made up for this test: a good one, an unknown server, a speed that is no number.
    serves_ = [["7", "float", "61.5"], ["99", "float", "60"], ["7", "spin", "fast"]]
    cells = (_sheet("good.xlsx", SERVE_COLUMNS, serves_)
             + _sheet("bad.xlsx", SERVE_COLUMNS[:-1], serves_)
             + _sheet("other.xlsx", SERVE_COLUMNS, serves_, sheet="Notes"))
    spark.createDataFrame(cells, CELLS).write.parquet(f"{root}/workbook_cells.parquet")
    got = {r["source_file"]: tuple(r)[1:] for r in jobs.workbook_landing_report(spark, root, out).collect()}
    assert got == {"good.xlsx": ("landed", [], 3, 1, 2),
                   "bad.xlsx": ("bad_header", [SERVE_COLUMNS[-1]], 0, 0, 0),
                   "other.xlsx": ("no_serve_sheet", None, 0, 0, 0)}
    rejected = spark.read.parquet(f"{out}/rejected_serves").select("source_row", "reason").collect()
    assert sorted(map(tuple, rejected)) == [(3, "excluded_server"), (4, "bad_speed")]
    assert spark.read.parquet(f"{out}/clean_serves").first()["serve_speed"] == 61.5


def test_old_workbooks_are_read_from_their_first_sheet(spark, scratch_dir):
    root = os.path.join(scratch_dir, "old-books")
    header = ["serve_speed", "server", "remark", "serve_outcome", "server"]
    # Made-up rows; a blank outcome is an error, and a repeated name counts where it comes first.
    first = [(1, *c) for c in _sheet("a.xlsx", header, [["60", "7", "x", None, "8"], ["59"]], "Friday")]
    later = [(2, *c) for c in _sheet("a.xlsx", header, [["70", "9"]], "Draft")
             + _sheet("b.xlsx", header, [["70", "9"]], "Sheet2")]
    spark.createDataFrame(first + later, "sheet_position int, " + CELLS).write.parquet(
        f"{root}/legacy_workbook_cells.parquet")
    got = jobs.legacy_workbook_serves(spark, root).select(
        "source_file", "source_row", "server", "serve_speed", "pass_outcome").collect()
    assert list(map(tuple, got)) == [("a.xlsx", 2, 7, 60.0, "E")]
