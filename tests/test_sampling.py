"""Dense numbering and exact sampling on skewed rows built here."""

from __future__ import annotations

import numpy as np
import pytest

from rallyscope.operators import sampling


def _skewed(spark, n=4000, seed=7):
    # Half of the rows share one value of the first order column.
    rng = np.random.default_rng(seed)
    first = np.where(rng.uniform(size=n) < 0.5, 7, rng.integers(0, 50, size=n))
    second = rng.permutation(n)
    rows = [(int(a), int(b)) for a, b in zip(first, second)]
    return rows, spark.createDataFrame(rows, "a int, b int")


def test_numbering_follows_the_order_with_a_hot_first_value(spark):
    rows, df = _skewed(spark)
    got = {(r["a"], r["b"]): r["row_id"]
           for r in sampling.ordered_row_ids(df, ["a", "b"]).collect()}
    expected = {key: i + 1 for i, key in enumerate(sorted(rows))}
    assert got == expected


def test_single_column_numbering_is_dense(spark):
    df = spark.createDataFrame([(int(v),) for v in np.random.default_rng(3).permutation(997)],
                               "k int")
    ids = sorted((r["k"], r["row_id"]) for r in sampling.ordered_row_ids(df, ["k"]).collect())
    assert [i for _, i in ids] == list(range(1, 998))
    assert all(i == k + 1 for k, i in ids)


@pytest.mark.parametrize("share", [0.0, 0.3, 0.7, 1.0])
def test_exact_sample_takes_the_floor_share(spark, share):
    _, df = _skewed(spark, n=1500)
    flagged = sampling.exact_sample_flag(df, ["a", "b"], share, 1234)
    assert flagged.filter("in_sample").count() == int(np.floor(1500 * share))
    assert flagged.count() == 1500


def test_sample_looks_up_the_last_row_in_narrow_intervals(spark, monkeypatch):
    monkeypatch.setattr(sampling, "INTERVALS", 4)
    monkeypatch.setattr(sampling, "FEW_ROWS", 3)
    _, df = _skewed(spark, n=1500)
    chosen = {(r["a"], r["b"]) for r in sampling.exact_sample_flag(
        df, ["a", "b"], 0.41, 5).filter("in_sample").collect()}
    ranked = df.orderBy(sampling.seeded_hash(["a", "b"], 5), "a", "b").limit(615).collect()
    assert chosen == {(r["a"], r["b"]) for r in ranked}
