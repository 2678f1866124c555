"""Reference SQL (DuckDB dialect) for the workbook landing jobs."""

from rallyscope.plans.serves_sql import (CURRENT, PROFILE_CTE, _num, _whole, _with, best_two_sql,
                                         curves_cte, grid_cte, weights_case)
from rallyscope.sources.workbooks import SERVE_COLUMNS, SERVE_SHEET

_LANDED_CTE = f"""
sheet AS (
  SELECT DISTINCT source_file, row_num, col_num, cell_text FROM workbook_cells
  WHERE sheet_name = '{SERVE_SHEET}'
), hdr AS (
  SELECT source_file, cell_text AS name, min(col_num) AS col_num FROM sheet
  WHERE row_num = 1 GROUP BY source_file, cell_text
), stats AS (
  SELECT source_file, row_num,
         count(*) FILTER (WHERE cell_text <> '') AS filled,
         min(col_num) FILTER (WHERE cell_text <> '') AS first_col
  FROM sheet WHERE row_num >= 2 GROUP BY source_file, row_num
), kept AS (
  SELECT source_file, row_num FROM stats
  WHERE NOT (row_num = 2 AND filled = 1 AND first_col = 1)
    AND source_file IN (SELECT source_file FROM hdr)
), named AS (
  SELECT s.source_file, s.row_num, h.name, s.cell_text
  FROM sheet s JOIN hdr h ON h.source_file = s.source_file AND h.col_num = s.col_num
  WHERE s.row_num >= 2
), landed AS (
  SELECT k.source_file, CAST(k.row_num AS BIGINT) AS source_row,
         {", ".join(f"max(CASE WHEN n.name = '{c}' THEN n.cell_text END) AS {c}"
                    for c in SERVE_COLUMNS)}
  FROM kept k LEFT JOIN named n ON n.source_file = k.source_file AND n.row_num = k.row_num
  GROUP BY k.source_file, k.row_num
)"""

INGEST_WORKBOOKS_SQL = _with(_LANDED_CTE) + "\nSELECT * FROM landed"

_EXPECTED = "[" + ", ".join(f"'{c}'" for c in SERVE_COLUMNS) + "]"

WORKBOOK_HEADER_CHECK_SQL = f"""
WITH files AS (
  SELECT DISTINCT source_file FROM workbook_cells WHERE sheet_name = '{SERVE_SHEET}'
), names AS (
  SELECT source_file, list(cell_text) AS names FROM workbook_cells
  WHERE sheet_name = '{SERVE_SHEET}' AND row_num = 1 GROUP BY source_file
), checked AS (
  SELECT f.source_file,
         list_sort(list_filter({_EXPECTED},
                               lambda x: NOT list_contains(coalesce(n.names, []), x))) AS missing
  FROM files f LEFT JOIN names n USING (source_file)
)
SELECT source_file, missing, len(missing) = 0 AS ok FROM checked"""

WORKBOOK_OPTIMAL_SPEED_SQL = _with(
    _LANDED_CTE,
    f"""
clean AS (
  SELECT * FROM (
    SELECT {_whole('server')} AS server, {_num('serve_speed')} AS serve_speed, pass_outcome
    FROM landed) AS t
  WHERE server IS NOT NULL AND server NOT IN (0, 99) AND serve_speed IS NOT NULL
), scored AS (
  SELECT *, {weights_case('pass_outcome', CURRENT)} AS point_probability FROM clean
)""",
    PROFILE_CTE, grid_cte(), curves_cte()) + best_two_sql()
