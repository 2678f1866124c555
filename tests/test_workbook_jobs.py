"""Workbook landing jobs: reference SQL, note rows and an .xlsx round trip."""

from __future__ import annotations

import io
import zipfile

import pytest

from rallyscope.plans import workbooks, workbooks_sql
from rallyscope.sources.workbooks import (SERVE_COLUMNS, land_rows, scan_xlsx,
                                          workbook_cells_from_bytes)
from tests.oracle import assert_matches

CASES = {
    "ingest_workbooks": (workbooks.ingest_workbooks, workbooks_sql.INGEST_WORKBOOKS_SQL),
    "workbook_header_check": (workbooks.workbook_header_check,
                              workbooks_sql.WORKBOOK_HEADER_CHECK_SQL),
    "workbook_optimal_speed": (workbooks.workbook_optimal_speed,
                               workbooks_sql.WORKBOOK_OPTIMAL_SPEED_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_small(spark, small_root, name):
    job, sql = CASES[name]
    assert_matches(job(spark, small_root), small_root, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_odd(spark, odd_root, name):
    job, sql = CASES[name]
    assert_matches(job(spark, odd_root), odd_root, sql)


def _cells(spark, rows):
    return spark.createDataFrame(
        rows, "source_file string, sheet_name string, row_num int, col_num int, "
              "cell_type string, cell_text string")


def test_note_rows_and_other_sheets_are_dropped(spark):
    sheet = "Consolidated Data"
    header = [(f, sheet, 1, i + 1, "s", c) for f in ("a.xlsx", "b.xlsx")
              for i, c in enumerate(SERVE_COLUMNS)]
    rows = header + [
        # A scout's remark under the header of each workbook (made up for the test).
        ("a.xlsx", sheet, 2, 1, "s", "first half was windy"),
        ("b.xlsx", sheet, 2, 1, "s", "camera moved"),
        ("a.xlsx", sheet, 3, 1, "n", "7"), ("a.xlsx", sheet, 3, 3, "n", "61"),
        ("b.xlsx", sheet, 3, 2, "s", "Float"),
        ("a.xlsx", "Notes", 5, 1, "s", "ignore me"),
    ]
    landed = {(r["source_file"], r["source_row"]): r for r in land_rows(_cells(spark, rows))
              .collect()}
    assert set(landed) == {("a.xlsx", 3), ("b.xlsx", 3)}
    assert landed[("a.xlsx", 3)]["server"] == "7"
    assert landed[("a.xlsx", 3)]["serve_speed"] == "61"
    assert landed[("a.xlsx", 3)]["serve_type"] is None


def _xlsx(sheets: dict[str, list[list]]) -> bytes:
    """A minimal workbook written with zipfile; its content is made up for the test."""
    shared: list[str] = []
    sheet_xml = []
    for rows in sheets.values():
        out = []
        for r, row in enumerate(rows, start=1):
            cells = []
            for c, v in enumerate(row):
                ref = f"{chr(65 + c)}{r}"
                if v is None:
                    continue
                if isinstance(v, bool):
                    cells.append(f'<c r="{ref}" t="b"><v>{int(v)}</v></c>')
                elif isinstance(v, (int, float)):
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
                else:
                    shared.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            out.append(f'<row r="{r}">{"".join(cells)}</row>')
        sheet_xml.append(
            '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
            f'<sheetData>{"".join(out)}</sheetData></worksheet>')
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    book = (f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
            + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                      for i, n in enumerate(sheets)) + "</sheets></workbook>")
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml" '
                      'Type="worksheet"/>' for i in range(len(sheets))) + "</Relationships>")
    strings = (f'<sst xmlns="{main}">' + "".join(f"<si><t>{s}</t></si>" for s in shared)
               + "</sst>")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", strings)
        for i, xml in enumerate(sheet_xml):
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)
    return buf.getvalue()


def test_xlsx_files_round_trip_through_the_scan(spark, scratch_dir):
    import os
    folder = os.path.join(scratch_dir, "uploads")
    os.makedirs(folder, exist_ok=True)
    data = [SERVE_COLUMNS,
            ["note: made-up remark", None, None, None, None, None, None, None, None],
            [7, "Float", 61.5, 5, 2, "3", True, "LL", "Hands"],
            [12, "Cut_Spin", 70, 1, 6, "E", False, "null", "Arms"]]
    os.makedirs(os.path.join(folder, "later"))
    for name in ("one.xlsx", "later/one.xlsx"):
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(_xlsx({"Consolidated Data": data, "Notes": [["text"]]}))
    cells = scan_xlsx(spark, folder)
    direct = workbook_cells_from_bytes("one.xlsx", _xlsx({"Consolidated Data": data}))
    assert ("one.xlsx", "Consolidated Data", 3, 7, "b", "TRUE") in direct
    landed = land_rows(cells).orderBy("source_file", "source_row").collect()
    assert [(r["source_file"].removeprefix(f"file:{folder}/"), r["source_row"]) for r in landed] == \
        [("later/one.xlsx", 3), ("later/one.xlsx", 4), ("one.xlsx", 3), ("one.xlsx", 4)]
    first = landed[0]
    assert (first["server"], first["serve_type"], first["serve_speed"],
            first["point_outcome"]) == ("7", "Float", "61.5", "TRUE")


def test_rows_under_a_blank_header_stay(spark):
    rows = [("blank.xlsx", "Consolidated Data", 3, 1, "n", "7"), ("blank.xlsx", "Consolidated Data", 4, 2, "s", "x")]
    landed = land_rows(_cells(spark, rows + rows[:1])).collect()
    assert sorted(r["source_row"] for r in landed) == [3, 4]
    assert all(r[n] is None for r in landed for n in SERVE_COLUMNS)
