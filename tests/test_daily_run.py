"""Tests for the daily run, covering interruptions, failures and restarts."""

from dataclasses import replace
from datetime import timedelta

import numpy as np
import pytest

from holdfast import storage
from holdfast.jobs.daily_run import STAGES
from holdfast.jobs.ledger import StageCheckpointStore
from holdfast.jobs.publish import Sinks
from tests.comparison import collect_sorted_rows
from tests.samples import (
    PREDICTIONS,
    RUN_TS,
)

NEXT_DAY = RUN_TS + timedelta(days=1)


def assert_published_once(sinks: Sinks) -> None:
    assert (
        collect_sorted_rows(sinks.archive.read().drop("run_ts", "label_only"))
        == PREDICTIONS
    )
    assert collect_sorted_rows(sinks.table.read()) == PREDICTIONS


def test_partially_written_checkpoint_does_not_mark_stage_finished(
    spark, tmp_path, monkeypatch
):
    checkpoint_store = StageCheckpointStore(spark, str(tmp_path))
    write_bytes = storage.write_bytes

    def simulate_interrupted_write(session, path, content):
        write_bytes(session, path, content[:5])
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "write_bytes", simulate_interrupted_write)
        checkpoint_store.record("load", {})
    assert not checkpoint_store.is_finished("load")
    checkpoint_store.record("load", {})
    assert checkpoint_store.is_finished("load")
