"""Bandwidths and predictors chosen per player, against direct computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rallyscope.operators.bandwidths import left_out_errors
from rallyscope.operators.smoothing import KERNEL_SCALE, REACH_SIGMAS
from rallyscope.plans import speed, tuning
from tests.oracle import rows_of_spark


def test_errors_match_leaving_each_speed_out(spark):
    """Made-up serves: a usual player, one with a lonely speed, one with no close speeds at all."""
    rng = np.random.default_rng(3)
    serves = [(1, float(x), float(p)) for x, p in zip(rng.integers(-5, 140, 400) / 2, rng.random(400))]
    serves += [(2, x, p) for x, p in ((60.0, 1.0), (62.0, 0.0), (62.0, 0.5), (90.0, 1.0))]
    serves += [(3, 50.0, 1.0), (3, 80.0, 0.0)]
    rows = spark.createDataFrame(serves, "server int, serve_speed double, p double")
    profile = rows.groupBy("server", "serve_speed").agg(
        F.count("*").alias("serves"), F.avg("p").alias("avg_prob"), (F.var_pop("p") * F.count("*")).alias("spread"))
    got = {(r.server, r.bandwidth): r for r in left_out_errors(profile, ["server"], [3, 10, 30]).collect()}
    assert {server for server, _ in got} == {1, 2}

    for server in (1, 2):
        x, p = np.array([s[1:] for s in serves if s[0] == server]).T
        speeds = np.unique(x)
        rates = np.array([p[x == v].mean() for v in speeds])
        away = np.abs(x[:, None] - speeds)
        judged = ((away > 0) & (away <= REACH_SIGMAS * KERNEL_SCALE * 3)).any(axis=1)
        for h in (3, 10, 30):
            sigma = KERNEL_SCALE * h
            weight = np.exp(-0.5 * (away / sigma) ** 2) * (away > 0) * (away <= REACH_SIGMAS * sigma)
            predicted = (weight @ rates)[judged] / weight.sum(axis=1)[judged]
            assert got[server, h].judged_serves == judged.sum()
            assert got[server, h].cv_error == pytest.approx(np.mean((p[judged] - predicted) ** 2))


def test_one_bandwidth_is_chosen_and_the_usual_one_gives_the_usual_speed(spark, odd_root):
    rows = tuning.bandwidth_selection(spark, odd_root).cache()
    best = speed.optimal_serve_speed(spark, odd_root).select("server", "optimal_serve_velocity")
    usual = rows.filter("bandwidth = 7").select("server", "optimal_serve_velocity")
    assert rows_of_spark(usual) == rows_of_spark(best)
    chosen = [r for r in rows.collect() if r.chosen]
    assert len({r.server for r in chosen}) == len(chosen) == best.count()


def _deviance(x, y):
    """Least deviance of a logistic model, by Newton steps that are halved until they help."""
    x = np.linalg.qr(np.column_stack([np.ones(len(y)), x]))[0]
    beta = np.zeros(x.shape[1])

    def deviance(b):
        return 2 * np.logaddexp(0, np.where(y == 1, -1, 1) * (x @ b)).sum()

    for _ in range(60):
        mu = 1 / (1 + np.exp(-(x @ beta)))
        step = np.linalg.pinv((x * (mu * (1 - mu))[:, None]).T @ x) @ (x.T @ (y - mu))
        while deviance(beta + step) > deviance(beta) and np.abs(step).max() > 1e-12:
            step = step / 2
        beta = beta + step
    return deviance(beta)


def _direct_selection(frame):
    """Kept predictors and their losses, refitting the serves themselves in every step."""
    def fit(names):
        parts = [np.ones((len(frame), 1))]
        for n in names:
            v = frame[n].to_numpy()
            parts.append(v[:, None] / 100 if n == "serve_speed" else (v[:, None] == np.unique(v)[1:]) * 1.0)
        x = np.hstack(parts)
        rank = np.linalg.matrix_rank(x)
        u, _, _ = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
        return _deviance(u[:, :rank - 1], frame["label"].to_numpy()) + 2 * rank, rank

    kept = list(tuning.POINT_WIN_TERMS)
    while True:
        aic, rank = fit(kept)
        others = {k: fit([o for o in kept if o != k]) for k in kept}
        idle = [k for k in kept if others[k][1] == rank]
        if idle:
            kept.remove(idle[-1])
        elif kept and min(a for a, _ in others.values()) < aic - 1e-6:
            least = min(round(a, 4) for a, _ in others.values())
            kept.remove([k for k in kept if round(others[k][0], 4) == least][-1])
        else:
            return {k: a - aic for k, (a, _) in others.items()}


def test_factors_match_a_direct_selection(spark, monkeypatch):
    """Made-up serves: an effect, a lone level, a repeated predictor, certain wins, a single serve."""
    rng = np.random.default_rng(11)
    rows = []
    for server, n in ((1, 300), (2, 60), (3, 40), (4, 1), (5, 25)):
        for _ in range(n):
            at, to = int(rng.integers(1, 4)), int(rng.integers(1, 4))
            kmh, passer, hands = float(rng.integers(40, 90)), str(rng.choice(["L", "M"])), str(rng.choice(["a", "h"]))
            won = float(rng.random() < (0.8 if to == 2 else 0.3))
            if server == 2:
                to, passer = at, "L"
            if server == 3 and hands == "a":
                won = 1.0
            if server == 5:
                won = 1.0
            rows.append((server, at, to, kmh, passer, hands, won))
    serves = spark.createDataFrame(
        rows, "server int, server_position int, reciever_position int, serve_speed double, "
              "passer_position string, passer_hands_arms string, label double")
    monkeypatch.setattr(tuning, "point_win_rows", lambda *_: serves)
    monkeypatch.setattr(tuning, "PLAYERS_AT_ONCE", 2)
    got = tuning.player_win_factors(spark, "").toPandas()
    for server, own in serves.toPandas().groupby("server"):
        expected = _direct_selection(own)
        mine = got[got["server"] == server]
        assert set(mine["serves"]) == {len(own)}
        assert mine["predictor"].tolist() == tuning.POINT_WIN_TERMS
        losses = {r.predictor: r.aic_loss for r in mine.itertuples() if r.kept}
        assert losses == pytest.approx(expected, abs=1e-4), server
