"""Reference SQL (DuckDB dialect) for the dashboard slice jobs.

Membership is written directly as ``list_contains`` tests on the request's
lists, and smoothing as a band join, independently of the Spark plans.
"""

from rallyscope.plans.serves_sql import (BASE, _with, best_two_sql, curves_cte, grid_cte,
                                         label_sql, peaks_sql)

VALID_CTE = """
valid AS (
  SELECT * FROM slice_requests
  WHERE server IS NOT NULL AND len(serve_types) > 0 AND len(targets) > 0
    AND len(origins) > 0 AND bandwidth IS NOT NULL AND bandwidth > 0
)"""

PAIRS_CTE = """
pairs AS (
  SELECT v.request_id, v.bandwidth, s.serve_id, s.serve_speed, s.point_probability
  FROM valid v JOIN scored s
    ON s.server = v.server
   AND list_contains(v.serve_types, s.serve_type)
   AND list_contains(v.targets, s.reciever_position)
   AND list_contains(v.origins, s.server_position)
)"""

SLICE_PROFILE_CTE = """
slice_profile AS (
  SELECT request_id, serve_speed, any_value(bandwidth) AS bandwidth, count(*) AS serves,
         avg(point_probability) AS avg_prob,
         avg(CASE WHEN point_probability = 0 THEN 1.0 ELSE 0.0 END) AS avg_err_perc,
         avg(CASE WHEN point_probability = 1 THEN 1.0 ELSE 0.0 END) AS avg_ace_perc
  FROM pairs GROUP BY request_id, serve_speed
)"""

_SLICE = [*BASE[:4], VALID_CTE, PAIRS_CTE, SLICE_PROFILE_CTE,
          grid_cte(profile="slice_profile", keys="request_id", h="bandwidth"),
          curves_cte(profile="slice_profile", keys=("request_id",))]

REQUEST_VALIDATION_SQL = """
SELECT request_id,
       CASE WHEN server IS NULL THEN 'no_server'
            WHEN len(serve_types) = 0 OR len(targets) = 0 OR len(origins) = 0 THEN 'empty_choice'
            WHEN bandwidth IS NULL OR bandwidth <= 0 THEN 'bad_bandwidth'
            ELSE 'valid' END AS status
FROM slice_requests"""

SLICE_SERVES_SQL = _with(*BASE[:4], VALID_CTE, PAIRS_CTE) + """
SELECT request_id, serve_id, serve_speed, point_probability FROM pairs"""

SLICE_SPEED_PROFILE_SQL = _with(*BASE[:4], VALID_CTE, PAIRS_CTE, SLICE_PROFILE_CTE) + """
SELECT request_id, serve_speed, serves, avg_prob, avg_err_perc, avg_ace_perc FROM slice_profile"""

SLICE_SAMPLE_SIZES_SQL = _with(*BASE[:4], VALID_CTE, PAIRS_CTE) + """
SELECT request_id, serve_speed, count(*) AS sample_size FROM pairs GROUP BY ALL"""

SLICE_CURVES_SQL = _with(*_SLICE) + """
SELECT request_id, serve_velocity, 'point_prob' AS perc_type, 'Earn Percentage' AS series_label,
       point_prob AS percentage FROM curves
UNION ALL
SELECT request_id, serve_velocity, 'error_perc', 'Error Percentage', error_perc FROM curves
UNION ALL
SELECT request_id, serve_velocity, 'ace_perc', 'Ace Percentage', ace_perc FROM curves"""

SLICE_PEAKS_SQL = (_with(*_SLICE) + "\nSELECT request_id, serve_velocity, "
                   "point_prob AS percentage, "
                   + label_sql("point_prob", "serve_velocity")
                   + " AS peak_label FROM ("
                   + peaks_sql("curves", "request_id") + ") AS p")

SLICE_OPTIMAL_SPEED_SQL = _with(*_SLICE) + best_two_sql(keys="request_id")
