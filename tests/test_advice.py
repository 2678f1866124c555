"""Advice is tested on later serves only, and expectations add up to the points won."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rallyscope.plans import serves
from rallyscope.plans.advice import speed_advice_backtest
from rallyscope.plans.speed import curves_of, profile_of
from rallyscope.operators.ranking import best_two
from rallyscope.presets import CURRENT
from rallyscope.sources.tables import read_table


def test_backtest_equals_an_analysis_per_month(spark, tiny_root):
    months = read_table(spark, tiny_root, "matches").select("match_id", F.trunc("match_date", "month").alias("month"))
    clean = serves.score_serves(spark, tiny_root).select("serve_id", "point_probability").join(
        serves.clean_serves(spark, tiny_root), "serve_id").join(months, "match_id").toPandas()
    got = {(r.server, r.month): r for r in speed_advice_backtest(spark, tiny_root).collect()}
    expected = 0
    for month in sorted(clean.month.unique())[1:]:
        past, now = clean[clean.month < month], clean[clean.month == month]
        rows = spark.createDataFrame(past[["server", "serve_speed", "pass_outcome"]])
        best = best_two(curves_of(profile_of(rows, ["server"], CURRENT.weights), ["server"], CURRENT.bandwidth),
                        ["server"], with_second=False)
        for server, velocity in best.select("server", "optimal_serve_velocity").collect():
            own = now[now.server == server]
            if not len(own):
                continue
            expected += 1
            r = got[server, month]
            near = (own.serve_speed - velocity).abs() <= 2
            assert (r.advised_velocity, r.past_serves) == (velocity, (past.server == server).sum())
            assert (r.followed, r.other) == (near.sum(), (~near).sum())
            for value, part in ((r.followed_prob, own[near]), (r.other_prob, own[~near])):
                assert value == (pytest.approx(part.point_probability.mean()) if len(part) else None)
            assert (r.gain is None) == (near.all() or not near.any())
    assert len(got) == expected > 20
