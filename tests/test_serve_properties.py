"""Edge cases and properties of the core operators, on rows built here."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rallyscope.functions.labels import peak_label, range_label, round_half_even
from rallyscope.functions.parsing import (NUMBER_CHARS, WHITE_SPACE, parse_number,
                                          parse_whole, serial_to_date)
from rallyscope.operators.peaks import local_peaks
from rallyscope.operators.ranking import best_two, top_k_with_ties
from rallyscope.plans import serves
from rallyscope.plans.speed import curves_of, profile_of


def _clean(spark, rows):
    return spark.createDataFrame(rows, "server int, serve_speed double, pass_outcome string")


def test_worked_example_curve_and_optimum(spark):
    rows = [(7, 60.0, "3"), (7, 60.0, "4"), (7, 62.0, "0"), (7, 62.0, "1"),
            (7, 65.0, "2"), (7, 69.0, "E"), (7, 69.0, "0")]
    curves = curves_of(profile_of(_clean(spark, rows), ["server"], None), ["server"], 7.0)
    got = {r["serve_velocity"]: r for r in curves.collect()}
    assert sorted(got) == [60.0, 63.0, 66.0, 69.0]
    assert got[60.0]["point_prob"] == pytest.approx(0.540826, abs=5e-7)
    assert got[63.0]["point_prob"] == pytest.approx(0.570732, abs=5e-7)
    assert got[66.0]["error_perc"] == pytest.approx(0.141213, abs=5e-7)
    assert got[69.0]["ace_perc"] == pytest.approx(0.384827, abs=5e-7)
    best = best_two(curves, ["server"]).first()
    assert tuple(best) == (7, 63.0, 0.571, "[61, 65]", 60.0, 0.541, "[58, 62]")
    # Four points cannot fill a five-point window, so there is no peak.
    assert local_peaks(curves, ["server"]).count() == 0


def test_sparse_speeds_leave_grid_points_empty(spark):
    rows = [(3, 40.0, "4"), (3, 41.0, "1"), (3, 100.0, "0")]
    curves = curves_of(profile_of(_clean(spark, rows), ["server"], None), ["server"], 7.0)
    got = {r["serve_velocity"]: r["point_prob"] for r in curves.collect()}
    assert sorted(got) == [40.0, 70.0, 100.0]
    assert got[40.0] == pytest.approx(0.476135, abs=5e-7)
    assert got[70.0] is None
    assert got[100.0] == pytest.approx(1.0)


def test_single_speed_player_has_no_second_choice(spark):
    curves = curves_of(profile_of(_clean(spark, [(5, 70.0, "2"), (5, 70.0, "E")]),
                                  ["server"], None), ["server"], 7.0)
    best = best_two(curves, ["server"]).first()
    assert best["optimal_serve_velocity"] == 70.0
    assert best["second_optimal_serve_velocity"] is None
    assert best["second_optimal_velocity_range"] is None


def test_errors_only_keep_every_point_and_lowest_speeds_win(spark):
    rows = [(9, 50.0, "E"), (9, 55.0, "E"), (9, 61.0, "E")]
    curves = curves_of(profile_of(_clean(spark, rows), ["server"], None), ["server"], 7.0)
    assert top_k_with_ties(curves, ["server"]).count() == 3
    best = best_two(curves, ["server"]).first()
    assert (best["optimal_serve_velocity"], best["second_optimal_serve_velocity"]) == (50.0, 56.0)


def test_peak_example_has_one_peak(spark):
    values = [9, 1, 2, 3, 5, 3, 2, 1, 8]
    df = spark.createDataFrame([(1, float(i), float(v)) for i, v in enumerate(values)],
                               "server int, serve_velocity double, point_prob double")
    peaks = [r["point_prob"] for r in local_peaks(df, ["server"]).collect()]
    assert peaks == [5.0]


def test_text_parsing_rules(spark):
    texts = ["7", "7.0", " 12", "x", "NaN", None, "0", "6 3", "", "n/a", "74.5", "-1", "1e2",
             "Infinity", "3 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r["w"], r["n"]) for r in
           df.select(parse_whole("t").alias("w"), parse_number("t").alias("n")).collect()]
    assert got == [(7, 7.0), (7, 7.0), (12, 12.0), (None, None), (None, None), (None, None),
                   (0, 0.0), (None, None), (None, None), (None, None), (None, 74.5),
                   (-1, -1.0), (100, 100.0), (None, None), (3, 3.0)]


def _plain_number(text):
    """The parse rule stated directly: trim, allowed characters only, then a float."""
    if text is None:
        return None
    body = text.strip(WHITE_SPACE)
    if not body or any(ch not in NUMBER_CHARS for ch in body):
        return None
    try:
        return float(body)
    except ValueError:
        return None


@given(st.lists(st.text(alphabet="0123456789+-.eE \t\n\u000b\u00a0xn", max_size=6),
                min_size=1, max_size=300))
@settings(max_examples=15, deadline=None)
def test_number_parsing_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r["n"] for r in df.select("i", parse_number("t").alias("n")).orderBy("i").collect()]
    assert got == [_plain_number(t) for t in texts]


def test_day_serials_and_rounding(spark):
    df = spark.createDataFrame([("45292",), ("45292.75",), ("x",), ("NaN",)], "d string")
    dates = [r[0] for r in df.select(serial_to_date("d")).collect()]
    assert [str(d) if d else None for d in dates] == ["2024-01-01", "2024-01-01", None, None]
    nums = spark.createDataFrame([(62.5,), (63.5,), (0.5115,), (0.5705,)], "v double")
    out = [tuple(r) for r in nums.select(round_half_even("v", 0), round_half_even("v", 3),
                                         range_label(round_half_even("v", 0))).collect()]
    assert [o[0] for o in out] == [62.0, 64.0, 1.0, 1.0]
    assert out[2][1] == 0.512 and out[0][2] == "[60, 64]"


def test_peak_labels(spark):
    df = spark.createDataFrame([(0.570732, 63.0), (0.4715, 50.25), (0.99999, 100.0),
                                (0.05, 241.0)], "p double, v double")
    labels = [r[0] for r in df.select(peak_label("p", "v")).collect()]
    assert labels == ["57.1% at 63 km/h", "47.2% at 50.2 km/h", "100% at 100 km/h",
                      "5% at 241 km/h"]


def test_approximate_quantiles_are_observed_speeds_within_rank_bounds(spark, small_root):
    quantiles = {r["server"]: r for r in serves.approx_speed_quantiles(spark, small_root).collect()}
    speeds: dict[int, list[float]] = {}
    for r in serves.clean_serves(spark, small_root).select("server", "serve_speed").collect():
        speeds.setdefault(r[0], []).append(r[1])
    for server, values in speeds.items():
        values.sort()
        n = len(values)
        row = quantiles[server]
        assert row["serves"] == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            value = row[name]
            assert value in values
            lo = values.index(value) + 1
            hi = n - values[::-1].index(value)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(40, 90), st.sampled_from(["0", "1", "2", "3", "4", "E"])),
                min_size=1, max_size=30),
       st.floats(0.5, 12.0))
def test_smoothed_values_stay_within_input_range(spark, rows, h):
    clean = _clean(spark, [(1, float(s), o) for s, o in rows])
    profile = profile_of(clean, ["server"], None)
    lo, hi = profile.agg(F.min("avg_prob"), F.max("avg_prob")).first()
    curves = curves_of(profile, ["server"], h).collect()
    assert len(curves) == profile.count()
    for r in curves:
        if r["point_prob"] is not None:
            assert lo - 1e-12 <= r["point_prob"] <= hi + 1e-12


def test_wide_form_undoes_long_form(spark, tiny_root):
    from rallyscope.operators.reshape import to_long, to_wide
    from rallyscope.plans.speed import player_speed_curves
    from rallyscope.presets import REPORT
    from tests.oracle import rows_of_spark
    curves = player_speed_curves(spark, tiny_root, REPORT)
    keys = ["server", "serve_velocity"]
    back = to_wide(to_long(curves, keys), keys).select(*curves.columns)
    assert rows_of_spark(back) == rows_of_spark(curves)
    long = to_long(curves, keys)
    assert long.count() == 3 * curves.count()
    assert long.filter(F.col("percentage").isNull()).count() == \
        3 * curves.filter(F.col("point_prob").isNull()).count()


def test_labels_of_speeds_from_a_thousand_on(spark):
    df = spark.createDataFrame([(0.5, 1234.5), (0.25, 999.6), (0.125, 98765.0)], "p double, v double")
    assert [r[0] for r in df.select(peak_label("p", "v")).collect()] == [
        "50% at 1230 km/h", "25% at 1000 km/h", "12.5% at 98800 km/h"]


def test_day_serials_are_cut_towards_zero(spark):
    df = spark.createDataFrame([("-0.5",), ("-1.5",), ("0.9",), ("45292.75",)], "d string")
    assert [str(r[0]) for r in df.select(serial_to_date("d")).collect()] == [
        "1899-12-30", "1899-12-29", "1899-12-30", "2024-01-01"]


def test_rejected_serve_counts_for_every_file(spark, scratch_dir):
    """A made-up serve whose first version lies in one file and the rejected one in another."""
    rows = [(1, "a", "7", "60", "2024-01-01"), (1, "b", "0", "60", "2024-01-02"),
            (2, "a", "7", "x", "2024-01-01"), (3, "c", "7", "60", "2024-01-01")]
    log = spark.createDataFrame(rows, "serve_id long, source_file string, server string, "
                                      "serve_speed string, at string")
    root = f"{scratch_dir}/two-files"
    log.withColumn("recorded_at", log.at.cast("timestamp_ntz")).drop("at").write.parquet(
        f"{root}/serve_log.parquet")
    report = serves.upload_quality_report(spark, root).collect()
    assert {r.source_file: r.rejected_serves for r in report} == {"a": 2, "b": 1, "c": 0}
