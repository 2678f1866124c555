"""Smoothing of players whose serves fill many tasks."""

from __future__ import annotations

import re

import numpy as np
import pytest

from rallyscope.operators.smoothing import KERNEL_SCALE, REACH_SIGMAS, kernel_smooth, smoothing_grid


def _profile(spark, sizes):
    """Made-up rates at random speeds, as many per group as ``sizes`` says."""
    rng = np.random.default_rng(5)
    rows = [(group, float(x), float(y), 2) for group, n in sizes.items()
            for x, y in zip(rng.uniform(30, 130, n), rng.random(n))]
    return spark.createDataFrame(rows, "server int, serve_speed double, rate double, serves long")


def _direct(x, y, h):
    order = np.argsort(x)
    x, y = x[order], y[order]
    grid = np.linspace(x[0], x[-1], len(x))
    away = np.abs(grid[:, None] - x)
    sigma = KERNEL_SCALE * h
    weight = np.where(away <= REACH_SIGMAS * sigma, np.exp(-0.5 * (away / sigma) ** 2), 0.0)
    total = weight.sum(axis=1)
    return grid, np.divide(weight @ y, total, out=np.full(len(x), np.nan), where=total > 0)


def test_groups_of_all_sizes_match_the_direct_sums(spark):
    profile = _profile(spark, {1: 1, 2: 2, 3: 40, 4: 2500, None: 7})
    curves = kernel_smooth(profile, ["server"], {"rate": "smooth"}, 3.0, totals=["serves"]).toPandas()
    points = profile.toPandas()
    for server, own in points.groupby("server", dropna=False):
        got = curves[curves["server"].isna() if np.isnan(server) else curves["server"] == server].sort_values("j")
        grid, smooth = _direct(own["serve_speed"].to_numpy(), own["rate"].to_numpy(), 3.0)
        assert got["j"].tolist() == list(range(len(own)))
        assert got["serve_velocity"].to_numpy() == pytest.approx(grid)
        assert got["smooth"].to_numpy(float) == pytest.approx(smooth, nan_ok=True)
        assert set(got["serves"]) == {2 * len(own)}


def test_no_window_takes_a_whole_player(spark):
    profile = _profile(spark, {1: 3})
    for df in (kernel_smooth(profile, ["server"], {"rate": "smooth"}, 3.0), smoothing_grid(profile, ["server"])):
        plan = df._jdf.queryExecution().executedPlan().toString()
        windows = re.findall(r"\bWindow \[.*", plan)
        assert windows
        assert all(re.search(r"\[server#\d+, _(slice|to)#\d+\]", w) for w in windows), windows
