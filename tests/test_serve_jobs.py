"""Serve-log jobs checked against their reference SQL on two table scales."""

from __future__ import annotations

import pytest

from rallyscope.plans import serves, serves_sql, speed
from tests.oracle import assert_matches

CASES = {
    "latest_serves": (serves.latest_serves, serves_sql.LATEST_SERVES_SQL),
    "clean_serves": (serves.clean_serves, serves_sql.CLEAN_SERVES_SQL),
    "quarantine_serves": (serves.quarantine_serves, serves_sql.QUARANTINE_SERVES_SQL),
    "score_serves": (serves.score_serves, serves_sql.SCORE_SERVES_SQL),
    "count_by_serve_type": (serves.count_by_serve_type, serves_sql.COUNT_BY_SERVE_TYPE_SQL),
    "error_rate_by_type": (serves.error_rate_by_type, serves_sql.ERROR_RATE_BY_TYPE_SQL),
    "main_serve_type": (serves.main_serve_type, serves_sql.MAIN_SERVE_TYPE_SQL),
    "main_type_serves": (serves.main_type_serves, serves_sql.MAIN_TYPE_SERVES_SQL),
    "earn_rate_by_position": (serves.earn_rate_by_position,
                              serves_sql.EARN_RATE_BY_POSITION_SQL),
    "count_by_position": (serves.count_by_position, serves_sql.COUNT_BY_POSITION_SQL),
    "distinct_counts": (serves.distinct_counts, serves_sql.DISTINCT_COUNTS_SQL),
    "serve_outcome_mix": (serves.serve_outcome_mix, serves_sql.SERVE_OUTCOME_MIX_SQL),
    "serve_type_labels": (serves.serve_type_labels, serves_sql.SERVE_TYPE_LABELS_SQL),
    "serve_dates": (serves.serve_dates, serves_sql.SERVE_DATES_SQL),
    "validate_serve_log": (serves.validate_serve_log, serves_sql.VALIDATE_SERVE_LOG_SQL),
    "upload_quality_report": (serves.upload_quality_report,
                              serves_sql.UPLOAD_QUALITY_REPORT_SQL),
    "player_match_summary": (serves.player_match_summary,
                             serves_sql.PLAYER_MATCH_SUMMARY_SQL),
    "slice_rate_cube": (serves.slice_rate_cube, serves_sql.SLICE_RATE_CUBE_SQL),
    "player_speed_profile": (speed.player_speed_profile, serves_sql.PLAYER_SPEED_PROFILE_SQL),
    "smoothing_grid": (speed.smoothing_grid_query, serves_sql.SMOOTHING_GRID_SQL),
    "player_speed_curves": (speed.player_speed_curves, serves_sql.PLAYER_SPEED_CURVES_SQL),
    "optimal_serve_speed": (speed.optimal_serve_speed, serves_sql.OPTIMAL_SERVE_SPEED_SQL),
    "top_curve_points": (speed.top_curve_points, serves_sql.TOP_CURVE_POINTS_SQL),
    "ranked_curve_rows": (speed.ranked_curve_rows, serves_sql.RANKED_CURVE_ROWS_SQL),
    "earn_curve_peaks": (speed.earn_curve_peaks, serves_sql.EARN_CURVE_PEAKS_SQL),
    "nested_curves": (speed.nested_curves, serves_sql.NESTED_CURVES_SQL),
    "sorted_speed_profile": (speed.sorted_speed_profile, serves_sql.SORTED_SPEED_PROFILE_SQL),
    "curves_wide": (speed.curves_wide, serves_sql.CURVES_WIDE_SQL),
    "player_curves_long": (speed.player_curves_long, serves_sql.PLAYER_CURVES_LONG_SQL),
    "optimal_speed_by_type": (speed.optimal_speed_by_type,
                              serves_sql.OPTIMAL_SPEED_BY_TYPE_SQL),
    "optimal_speed_main_type": (speed.optimal_speed_main_type,
                                serves_sql.OPTIMAL_SPEED_MAIN_TYPE_SQL),
    "roster_optimal_speeds": (speed.roster_optimal_speeds,
                              serves_sql.ROSTER_OPTIMAL_SPEEDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_tiny(spark, tiny_root, name):
    job, sql = CASES[name]
    assert_matches(job(spark, tiny_root), tiny_root, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_odd(spark, odd_root, name):
    job, sql = CASES[name]
    assert_matches(job(spark, odd_root), odd_root, sql)
