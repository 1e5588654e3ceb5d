"""Where jobs keep intermediate tables."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from merchlens import workspace


def _session(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None,
                              setCheckpointDir=lambda path: None)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.ensure_checkpoint_dir(_session("yarn"))
    with pytest.warns(UserWarning):
        assert workspace.ensure_checkpoint_dir(_session("local[2]"))
