"""Best serve speeds of resampled serves.

Drawing every serve a Poisson(1) number of times draws a group of n equal
serves Poisson(n) times.  So serves are grouped first, and the work depends on
the number of distinct speeds and outcomes, not on the number of serves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallyscope.operators.ranking import COMPARE_DIGITS
from rallyscope.operators.smoothing import KERNEL_SCALE, REACH_SIGMAS

RESAMPLES = 200
# Resamples that one task draws at a time for one player.
BLOCK = 10
# Grid points smoothed at once, which bounds the memory of a player with many speeds.
GRID_POINTS = 256


def best_speed(speed: np.ndarray, value: np.ndarray, bandwidth: float) -> float:
    """The speed at which the smoothed ``value`` is highest, ties to the lower one."""
    grid = np.linspace(speed[0], speed[-1], len(speed))
    sigma = KERNEL_SCALE * bandwidth
    smooth = np.full(len(grid), -np.inf)
    for i in range(0, len(grid), GRID_POINTS):
        away = np.abs(grid[i:i + GRID_POINTS, None] - speed)
        weight = np.where(away <= REACH_SIGMAS * sigma, np.exp(-0.5 * (away / sigma) ** 2), 0.0)
        total = weight.sum(axis=1)
        np.divide(weight @ value, total, out=smooth[i:i + GRID_POINTS], where=total > 0)
    return float(grid[np.argmax(np.round(smooth, COMPARE_DIGITS))])


def resampled_best_speeds(cells: DataFrame, bandwidth: float, resamples: int = RESAMPLES
                          ) -> DataFrame:
    """One row per player and resample with serves: ``server`` and the whole-km/h ``velocity``.

    ``cells`` counts the ``serves`` of each ``server``, ``serve_speed`` and
    ``point_probability``.  The draws depend on these values alone.
    """
    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["serve_speed", "point_probability"])
        server, block = int(pdf["server"].iloc[0]), int(pdf["block"].iloc[0])
        speed, place = np.unique(pdf["serve_speed"].to_numpy(), return_inverse=True)
        rng = np.random.default_rng([server & 0xFFFFFFFF, block])
        found = []
        for _ in range(min(BLOCK, resamples - block * BLOCK)):
            times = rng.poisson(pdf["serves"].to_numpy())
            n = np.bincount(place, times, len(speed))
            won = np.bincount(place, times * pdf["point_probability"].to_numpy(), len(speed))
            drawn = n > 0
            if drawn.any():
                found.append(np.round(best_speed(speed[drawn], won[drawn] / n[drawn], bandwidth)))
        return pd.DataFrame({"server": [server] * len(found), "velocity": np.array(found, float)})

    blocks = F.explode(F.sequence(F.lit(0), F.lit((resamples - 1) // BLOCK))).alias("block")
    return cells.select("*", blocks).groupBy("server", "block").applyInPandas(
        draw, "server int, velocity double")
