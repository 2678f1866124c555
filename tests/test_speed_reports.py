"""Reports built on the optimal speeds: packed curves, old and new logs, resamples, weights."""

from __future__ import annotations

import numpy as np
import pytest

from rallyscope.operators.resampling import resampled_best_speeds
from rallyscope.plans import serves, speed
from tests.oracle import rows_of_spark


def test_unpacked_curves_are_the_curves(spark, tiny_root):
    rows = speed.unnested_curves(spark, tiny_root)
    curves = speed.player_speed_curves(spark, tiny_root)
    assert rows_of_spark(rows.drop("position").select(curves.columns)) == rows_of_spark(curves)
    ends = rows.groupBy("server").agg({"position": "max", "*": "count"}).collect()
    assert all(r["max(position)"] == r["count(1)"] for r in ends)


def test_new_columns_are_the_optimal_speeds(spark, tiny_root):
    both = speed.optimal_speed_old_new(spark, tiny_root).filter("new_serves > 0")
    best = speed.optimal_serve_speed(spark, tiny_root)
    assert rows_of_spark(both.select("server", "new_velocity", "new_point_prob")) == \
        rows_of_spark(best.select("server", "optimal_serve_velocity", "optimal_point_prob"))


def test_undrawn_serves_give_the_optimal_speed(spark, tiny_root):
    """Drawing each serve exactly once must give the speeds of the plain analysis."""
    from rallyscope.operators import resampling
    best = {r["server"]: r["optimal_serve_velocity"]
            for r in speed.optimal_serve_speed(spark, tiny_root).collect()}
    profile = speed.player_speed_profile(spark, tiny_root).orderBy("serve_speed").toPandas()
    for server, p in profile.groupby("server"):
        got = resampling.best_speed(p["serve_speed"].to_numpy(), p["avg_prob"].to_numpy(float), 7.0)
        assert np.round(got) == best[server]


def test_resamples_do_not_depend_on_partitions(spark):
    cells = spark.createDataFrame([(1, 60.0, 1.0, 3), (1, 70.0, 0.0, 4), (2, 55.0, 0.64, 9)],
                                  "server int, serve_speed double, point_probability double, serves long")
    one = rows_of_spark(resampled_best_speeds(cells.coalesce(1), 7.0))
    assert one == rows_of_spark(resampled_best_speeds(cells.repartition(5), 7.0))
    assert {v for s, v in one if s == 2} == {55.0}


def test_stability_ranges_hold_their_order(spark, tiny_root):
    for r in speed.optimal_speed_stability(spark, tiny_root).collect():
        assert r["low_velocity"] <= r["high_velocity"]
        assert 0 <= r["support"] <= 1


def test_weights_are_shares_of_known_points(spark, tiny_root):
    got = {r["pass_outcome"]: r for r in serves.refit_outcome_weights(spark, tiny_root).collect()}
    assert set(got) == {"0", "1", "2", "3", "4", "E"}
    clean = serves.clean_serves(spark, tiny_root).filter("pass_outcome = '2'").toPandas()
    known = clean["point_outcome"].dropna().astype(float)
    assert (got["2"]["serves"], got["2"]["known_points"]) == (len(clean), len(known))
    assert got["2"]["won_share"] == pytest.approx(known.mean())
    assert got["2"]["change"] == pytest.approx(known.mean() - 0.416)
    assert got["E"]["current_weight"] == 0
