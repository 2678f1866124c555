"""Streaming jobs end equal to their batch counterparts, across restarts."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from rallyscope.plans import serves, speed
from rallyscope.sources.tables import table_path
from rallyscope.streaming import serve_stream as ss
from tests.oracle import rows_of_spark


def _split(root: str, target: str, parts: int, order: str) -> list[str]:
    """Write serve_log as ``parts`` files; arrival order by ``order`` column or shuffled."""
    table = pq.read_table(table_path(root, "serve_log"))
    df = table.to_pandas()
    df = df.sort_values(order, kind="stable") if order != "shuffled" else \
        df.sample(frac=1.0, random_state=4)
    os.makedirs(target, exist_ok=True)
    paths = []
    size = -(-len(df) // parts)
    for i in range(parts):
        chunk = df.iloc[i * size:(i + 1) * size]
        path = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(__import__("pyarrow").Table.from_pandas(
            chunk, schema=table.schema, preserve_index=False), path)
        paths.append(path)
    return paths


def _staged(paths, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        dest = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(dest):
            shutil.copy(p, dest)


@pytest.mark.parametrize("order", ["recorded_at", "shuffled"])
def test_streams_survive_restart_and_match_batch(spark, odd_root, scratch_dir, order):
    base = os.path.join(scratch_dir, f"stream-{order}")
    parts = _split(odd_root, os.path.join(base, "parts"), 6, order)
    source = os.path.join(base, "incoming")
    runs = {
        "latest": (ss.stream_latest, os.path.join(base, "latest")),
        "clean": (ss.stream_clean, os.path.join(base, "clean")),
        "profile": (ss.stream_profile, os.path.join(base, "profile")),
    }
    # First run sees half of the files two at a time, then stops; the second
    # run resumes from the same checkpoints once the rest has arrived.
    for upto in (3, 6):
        _staged(parts, source, upto)
        for job, folder in runs.values():
            job(spark, source, f"{folder}/store", f"{folder}/checkpoint", files_per_batch=2)

    latest = ss.current_rows(spark, f"{runs['latest'][1]}/store")
    assert rows_of_spark(latest) == rows_of_spark(serves.latest_serves(spark, odd_root))

    clean = ss.current_clean(spark, f"{runs['clean'][1]}/store")
    assert rows_of_spark(clean) == rows_of_spark(serves.clean_serves(spark, odd_root))
    rejected = ss.current_quarantine(spark, f"{runs['clean'][1]}/store")
    assert rows_of_spark(rejected) == rows_of_spark(
        serves.quarantine_serves(spark, odd_root).select("serve_id", "reason"))

    assert_same_profile(ss.current_profile(spark, f"{runs['profile'][1]}/store"),
                        speed.player_speed_profile(spark, odd_root))


def assert_same_profile(streamed, batch):
    got = {(r[0], r[1]): tuple(r) for r in streamed.collect()}
    want = {(r[0], r[1]): tuple(r) for r in batch.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][2] == want[k][2]
        assert got[k][3:] == pytest.approx(want[k][3:], abs=1e-9)


def test_corrections_move_serves_and_replays_change_nothing(spark, tiny_root, scratch_dir, monkeypatch):
    base = os.path.join(scratch_dir, "stream-signed")
    store = os.path.join(base, "store")
    row = serves.serve_log(spark, tiny_root).limit(1).drop(
        "serve_id", "server", "serve_speed", "pass_outcome", "recorded_at")
    # Made-up versions: a correction, one that arrives too late, a rejected one, a repeat.
    batches = [[(1, "7", "60", "0", 1), (2, "7", "60", "E", 1), (3, "9", "50", "0", 1)],
               [(1, "7", "62", "0", 5), (3, "0", "50", "0", 2), (2, "7", "60", "E", 1)],
               [(1, "7", "70", "E", 3), (2_000_000, "7", "62", "E", 1), (3, "9", "55", "E", 3)]]
    frames = [spark.createDataFrame(b, "serve_id long, server string, serve_speed string, pass_outcome string, "
                                       "day int").selectExpr(
        "*", "timestamp_ntz'2024-01-01' + make_dt_interval(day) AS recorded_at").drop("day").crossJoin(row)
        for b in batches]
    sinks = []
    monkeypatch.setattr(ss, "_run", lambda stream, sink, checkpoint: sinks.append(sink))
    monkeypatch.setattr(ss, "serve_stream", lambda *a: None)
    ss.stream_profile(spark, "", store, "")
    for epoch in (0, 1, 1, 2, 2):
        sinks[0](frames[epoch], epoch)
    rows = sorted(tuple(r) for r in ss.current_profile(spark, store).collect())
    assert rows == [(7, 60.0, 1, 0.0, 1.0, 0.0), (7, 62.0, 2, 0.5, 0.5, 0.5), (9, 55.0, 1, 0.0, 1.0, 0.0)]


def test_rerun_without_new_files_changes_nothing(spark, tiny_root, scratch_dir):
    base = os.path.join(scratch_dir, "stream-rerun")
    parts = _split(tiny_root, os.path.join(base, "parts"), 3, "recorded_at")
    source = os.path.join(base, "incoming")
    _staged(parts, source, 3)
    store, ckpt = os.path.join(base, "store"), os.path.join(base, "ckpt")
    ss.stream_latest(spark, source, store, ckpt)
    first = rows_of_spark(ss.current_rows(spark, store))
    ss.stream_latest(spark, source, store, ckpt)
    assert rows_of_spark(ss.current_rows(spark, store)) == first
