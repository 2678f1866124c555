"""Reference SQL (DuckDB dialect) for the legacy-log and modelling-frame jobs."""

from rallyscope.plans.serves_sql import (BASE, CLEAN_SERVES_SQL, LEGACY, _num, _whole, _with,
                                         curves_cte, grid_cte, weights_case)

LEGACY_TYPED_CTE = f"""
ltyped AS (
  SELECT serve_id,
         CAST(DATE '1899-12-30' + CAST(trunc({_num('date')}) AS INTEGER) AS DATE) AS serve_date,
         {_whole('server')} AS server,
         CASE WHEN replace(serve_type, '_', ' ') IN ('cut spin', 'Cut Spin') THEN 'spin'
              ELSE replace(serve_type, '_', ' ') END AS serve_type,
         {_num('serve_speed')} AS serve_speed,
         {_whole('serve_from')} AS server_position,
         {_whole('server_to')} AS reciever_position,
         serve_outcome,
         CASE point_outcome WHEN 'TRUE' THEN true WHEN 'FALSE' THEN false END AS point_outcome,
         passer_position, serve_tape, seam_positioning
  FROM legacy_serve_log
)"""


def _lclean(excluded: str = "0, 99") -> str:
    return f"""
lclean AS (
  SELECT serve_id, serve_date, server, serve_type, serve_speed, server_position,
         reciever_position,
         CASE WHEN serve_outcome IS NULL OR serve_outcome = '' THEN 'E'
              ELSE serve_outcome END AS pass_outcome,
         point_outcome, passer_position, serve_tape, seam_positioning
  FROM ltyped
  WHERE server IS NOT NULL AND server NOT IN ({excluded}) AND serve_speed IS NOT NULL
)"""


CLEAN_LEGACY_SERVES_SQL = _with(LEGACY_TYPED_CTE, _lclean()) + "\nSELECT * FROM lclean"

QUARANTINE_LEGACY_SERVES_SQL = f"""
SELECT serve_id, reason, server, serve_speed FROM (
  SELECT serve_id, server, serve_speed,
         CASE WHEN {_whole('server')} IS NULL THEN 'bad_server'
              WHEN {_whole('server')} IN (0, 99) THEN 'excluded_server'
              WHEN {_num('serve_speed')} IS NULL THEN 'bad_speed' END AS reason
  FROM legacy_serve_log) AS q
WHERE reason IS NOT NULL"""

UNIFY_SERVE_LOGS_SQL = (
    "WITH cur AS (" + CLEAN_SERVES_SQL.replace("WITH ", "WITH ", 1) + "), "
    + LEGACY_TYPED_CTE + "," + _lclean() + """
SELECT 'current' AS source, serve_id, server, serve_type, serve_speed, server_position,
       reciever_position, pass_outcome, point_outcome, passer_position FROM cur
UNION ALL
SELECT 'legacy', serve_id, server, serve_type, serve_speed, server_position,
       reciever_position, pass_outcome, point_outcome, passer_position FROM lclean""")

MISSING_RATE_BY_TYPE_SQL = _with(LEGACY_TYPED_CTE) + """
SELECT server, serve_type, count(*) AS n,
       avg(CASE WHEN serve_outcome IS NULL OR serve_outcome = '' THEN 1.0 ELSE 0.0 END)
         AS error_perc
FROM ltyped
WHERE server IS NOT NULL AND server NOT IN (0, 99) AND serve_speed IS NOT NULL
GROUP BY server, serve_type"""

SEAM_ZONE_SQL = """
SELECT serve_id,
       CASE WHEN server_to IS NULL OR passer_position IS NULL THEN NULL
            WHEN server_to = '1' AND passer_position IN ('LL', 'LC', 'LH') THEN '1-6'
            ELSE '7' END AS zone
FROM legacy_serve_log"""

FIXED_SLICE_CURVES_SQL = _with(
    LEGACY_TYPED_CTE, _lclean("0, 4, 19, 99"),
    f"""
scored AS (
  SELECT *, {weights_case('pass_outcome', LEGACY)} AS point_probability FROM lclean
  WHERE server = 2 AND serve_type = 'spin' AND server_position = 1
)""",
    BASE[4], grid_cte(h="5.0"), curves_cte()) + """
SELECT serve_velocity, 'point_prob' AS perc_type, 'Earn Percentage' AS series_label,
       point_prob AS percentage FROM curves
UNION ALL SELECT serve_velocity, 'error_perc', 'Error Percentage', error_perc FROM curves
UNION ALL SELECT serve_velocity, 'ace_perc', 'Ace Percentage', ace_perc FROM curves"""

MODEL_FRAME_CTE = f"""
frame AS (
  SELECT serve_id, date, {_whole('server')} AS server,
         CASE WHEN serve_type = 'cut_spin' THEN 'spin' ELSE serve_type END AS serve_type,
         serve_speed, serve_from, server_to, serve_outcome, passer_position, serve_tape,
         seam_positioning, serve_outcome_overpass,
         CASE point_outcome WHEN 'TRUE' THEN 1.0 WHEN 'FALSE' THEN 0.0 END AS label
  FROM legacy_serve_log
), kept AS (
  SELECT * FROM frame
  WHERE server IS NOT NULL AND label IS NOT NULL AND server NOT IN (0, 99)
)"""

MODEL_FRAME_SQL = _with(MODEL_FRAME_CTE) + """
SELECT serve_id, row_number() OVER (ORDER BY serve_id) AS row_id, date, server, serve_type,
       serve_speed, serve_from, server_to, serve_outcome, passer_position, serve_tape,
       seam_positioning, serve_outcome_overpass, CAST(label AS DOUBLE) AS label
FROM kept"""

_FACTORS = ["server", "serve_type", "serve_from", "server_to", "serve_outcome",
            "passer_position", "serve_tape", "seam_positioning"]

FACTOR_LEVELS_SQL = _with(MODEL_FRAME_CTE) + """
, levels AS (
""" + "\nUNION\n".join(
    f"  SELECT DISTINCT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level FROM kept "
    f"WHERE {c} IS NOT NULL" for c in _FACTORS) + """
), typed AS (
  SELECT *, bool_and(""" + _num("level") + """ IS NOT NULL)
              OVER (PARTITION BY column_name) AS numeric_col
  FROM levels
)
SELECT column_name, level, CAST(idx AS INTEGER) AS level_index, idx = 1 AS is_baseline
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY column_name
      ORDER BY CASE WHEN numeric_col THEN """ + _num("level") + """ END NULLS LAST,
               level COLLATE "C") AS idx
  FROM typed) AS r"""
