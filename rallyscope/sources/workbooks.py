"""Workbook landing: spreadsheet cells to one row per serve.

Uploaded workbooks arrive either as cell tables (file, sheet, row, column,
type, text) or as ``.xlsx`` files, which ``scan_xlsx`` decodes into the same
cell table, one task per file (a zip archive cannot be split).

Landing groups the cells of the serve sheet by (file, row) - a row holds a
handful of cells, so no group is large however big a file is - and maps
each row's cells to column names through the file's header row.  The header
table has one row per file; the join on the file name is left to AQE, which
broadcasts it when small and splits a file that holds a large share of the
rows.
"""

from __future__ import annotations

import posixpath
import re
import zipfile
from io import BytesIO
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyscope.sources.tables import WORKBOOK_CELLS

SERVE_SHEET = "Consolidated Data"

# The nine columns of the current serve sheet, in sheet order.
SERVE_COLUMNS = ["server", "serve_type", "serve_speed", "server_position", "reciever_position",
                 "pass_outcome", "point_outcome", "passer_position", "passer_hands_arms"]


# The columns of the older serve sheet that cleaning reads.
LEGACY_COLUMNS = ["date", "server", "serve_type", "serve_speed", "serve_from", "server_to",
                  "serve_outcome", "point_outcome", "passer_position", "serve_tape",
                  "seam_positioning"]


def _sheet_cells(cells: DataFrame, sheet: str | None) -> DataFrame:
    """Cells of the named sheet, or of each workbook's first one."""
    chosen = F.col("sheet_position") == 1 if sheet is None else F.col("sheet_name") == sheet
    return (cells.filter(chosen)
            .select("source_file", "row_num", "col_num", "cell_text"))


def header_names(cells: DataFrame, sheet: str | None = SERVE_SHEET) -> DataFrame:
    """Per file, the header row as a map from column name to column number."""
    header = (_sheet_cells(cells, sheet).filter("row_num = 1 AND cell_text IS NOT NULL")
              .groupBy("source_file", "cell_text").agg(F.min("col_num").alias("col_num")))
    return (header.groupBy("source_file")
            .agg(F.map_from_entries(F.collect_list(F.struct("cell_text", "col_num")))
                 .alias("_columns")))


def land_rows(cells: DataFrame, sheet: str | None = SERVE_SHEET,
              columns: list[str] | None = None, notes: bool = True) -> DataFrame:
    """One text row per data row of the sheet, headers and note rows dropped.

    ``sheet`` None takes each workbook's first sheet.  A note row is a row 2
    whose only non-empty cell is in column 1 (a scout's remark above the data);
    without ``notes`` such a row is data too.  Values keep their text exactly; a cell with no
    entry is NULL, and so is every value of a workbook without a header.
    """
    names = SERVE_COLUMNS if columns is None else columns
    data = _sheet_cells(cells, sheet).filter(F.col("row_num") >= 2)
    rows = data.groupBy("source_file", "row_num").agg(
        F.array_sort(F.collect_set(F.struct("col_num", "cell_text"))).alias("_cells"))
    filled = F.filter("_cells", lambda c: c["cell_text"] != "")
    note = ((F.col("row_num") == 2) & (F.size(filled) == 1)
            & (F.try_element_at(filled, F.lit(1))["col_num"] == 1))
    if notes:
        rows = rows.filter(~F.coalesce(note, F.lit(False)))
    joined = rows.join(header_names(cells, sheet), "source_file", "left")

    def cell(name: str):
        place = F.try_element_at(F.col("_columns"), F.lit(name))
        return F.try_element_at(F.filter("_cells", lambda c: c["col_num"] == place), F.lit(1))

    picked = [cell(n)["cell_text"].alias(n) for n in names]
    return joined.select("source_file", F.col("row_num").cast("bigint").alias("source_row"),
                         *picked)


def header_check(cells: DataFrame, sheet: str = SERVE_SHEET,
                 expected: list[str] | None = None) -> DataFrame:
    """Per file with the sheet: expected header names it lacks, and ok."""
    want = SERVE_COLUMNS if expected is None else expected
    sheet_cells = _sheet_cells(cells, sheet)
    names = (sheet_cells.groupBy("source_file")
             .agg(F.collect_set(F.when(F.col("row_num") == 1, F.col("cell_text")))
                  .alias("_names")))
    missing = F.array_sort(F.array_except(F.array(*[F.lit(n) for n in want]),
                                          F.col("_names")))
    return names.select("source_file", missing.alias("missing"),
                        (F.size(missing) == 0).alias("ok"))


# --- .xlsx decoding -------------------------------------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)(\d+)")


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def workbook_cells_from_bytes(name: str, data: bytes) -> list[tuple]:
    """Cells of every sheet of one ``.xlsx`` file as workbook_cells rows."""
    out = []
    with zipfile.ZipFile(BytesIO(data)) as z:
        listing = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in listing:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in root.findall("m:si", _NS)]
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
        for sheet in book.findall("m:sheets/m:sheet", _NS):
            target = targets.get(sheet.get(f"{{{_NS['r']}}}id"), "")
            path = target.lstrip("/") if target.startswith("/") else \
                posixpath.normpath(posixpath.join("xl", target))
            if path not in listing:
                continue
            root = ElementTree.fromstring(z.read(path))
            for cell in root.iter(f"{{{_NS['m']}}}c"):
                match = _REF.fullmatch(cell.get("r", ""))
                if not match:
                    continue
                kind = cell.get("t", "n")
                value = cell.find("m:v", _NS)
                if kind == "inlineStr":
                    node = cell.find("m:is", _NS)
                    text, kind = (_text_of(node) if node is not None else ""), "s"
                elif value is None or value.text is None:
                    continue
                elif kind == "s":
                    text = shared[int(value.text)]
                elif kind == "b":
                    text = "TRUE" if value.text.strip() == "1" else "FALSE"
                elif kind == "str":
                    text, kind = value.text, "s"
                else:
                    text, kind = value.text, "n"
                out.append((name, sheet.get("name"), int(match.group(2)),
                            _column_number(match.group(1)), kind, text))
    return out


def scan_xlsx(spark: SparkSession, path: str) -> DataFrame:
    """Decode every ``.xlsx`` under ``path`` into the workbook_cells schema.

    ``source_file`` is the file's full path, as uploads in different folders
    may have the same name.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path)
             .select("path", "content"))

    def decode(batches):
        for pdf in batches:
            for p, content in zip(pdf["path"], pdf["content"]):
                yield pd.DataFrame(workbook_cells_from_bytes(p, bytes(content)),
                                   columns=WORKBOOK_CELLS.fieldNames())

    return files.mapInPandas(decode, WORKBOOK_CELLS)
