"""Test scratch storage and code serialization for executors without this package installed."""

import subprocess
import sys
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from holdfast import storage
from holdfast.errors import HoldfastError
from holdfast.models.layers import forward
from holdfast.scratch import materialize, create_scratch_folder, scratch_scope
from tests.samples import create_tenure_model


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_df = materialize(spark.range(5))
        assert inner_df.count() == 5
    assert not storage.exists(spark, inner_df.inputFiles()[0])
    assert outer_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(HoldfastError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")


def test_pickled_task_runs_without_package_installed():
    script = (
        "import pickle, sys; sys.modules['holdfast'] = None;"
        "print(pickle.load(sys.stdin.buffer)([[0.25]])[0])"
    )
    task = cloudpickle.dumps(partial(forward, create_tenure_model().layers))
    assert (
        float(subprocess.check_output([sys.executable, "-c", script], input=task))
        == 0.25
    )
