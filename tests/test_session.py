"""Where intermediate tables go."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from rallyscope.session import shared_dir


def _session(master: str, **settings):
    """A stand-in for a session with these settings, as tests have no cluster."""
    conf = {"spark.sql.warehouse.dir": "/warehouse", **settings}
    return SimpleNamespace(
        conf=SimpleNamespace(get=lambda k, default=None: conf.get(k, default), set=conf.__setitem__),
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None))


def test_only_local_sessions_do_without_a_shared_folder():
    assert shared_dir(_session("local[4]")) == "/warehouse/_checkpoints"
    named = {"spark.checkpoint.dir": "/shared/run/"}
    assert shared_dir(_session("spark://host:7077", **named)) == "/shared/run"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(_session("spark://host:7077"))
