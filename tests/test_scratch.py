"""Tests for intermediate result storage and concurrent actions."""

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tranchebook.scratch import CHECKPOINT_SETTING, checkpoint, get_shared_dir, stage
from tranchebook.session import run_concurrently


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    assert shared_dir.is_relative_to(
        urlparse(spark.conf.get(CHECKPOINT_SETTING, "/")).path
    )
    for materialize, prefix in ((checkpoint, "rdd-"), (stage, "scratch-")):
        existing_paths = set(shared_dir.iterdir())
        materialized = materialize(spark.range(3))
        (new_path,) = set(shared_dir.iterdir()) - existing_paths
        assert new_path.name.startswith(prefix) and materialized.count() == 3


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    completed = []

    def slow_action() -> None:
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed
