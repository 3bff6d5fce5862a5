"""Test scratch storage, concurrent actions and required configuration in cluster mode."""

from pathlib import Path
from threading import Event
from types import SimpleNamespace

import pytest

from civicmart.errors import ConfigurationError
from civicmart.runtime.concurrency import run_concurrently
from civicmart.runtime.folder import HadoopFolder
from civicmart.runtime.scratch import new_scratch_path
from civicmart.storage.database import open_database

# Stub of a cluster SparkSession with an empty configuration.
STUB_CLUSTER_SESSION = SimpleNamespace(
    conf={}, sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert f"{checkpoint_dir}/civicmart-" in new_scratch_path(spark)
    assert new_scratch_path(spark) != new_scratch_path(spark)


def test_cluster_does_not_fall_back_to_local_scratch_dir():
    with pytest.raises(ConfigurationError, match="checkpoint"):
        new_scratch_path(STUB_CLUSTER_SESSION)


def test_cluster_does_not_fall_back_to_embedded_database():
    with pytest.raises(ConfigurationError, match="jdbc"), open_database(
        STUB_CLUSTER_SESSION
    ):
        pass


def test_make_temporary_rejects_existing_folder(spark, tmp_path):
    Path(tmp_path, "theirs").mkdir()
    with pytest.raises(FileExistsError):
        HadoopFolder(spark, str(tmp_path)).make_temporary("theirs")


def test_actions_run_concurrently_and_finish_before_error_is_raised(spark):
    failure_event, wait_results = Event(), []

    def fail():
        failure_event.set()
        raise InterruptedError

    with pytest.raises(InterruptedError):
        run_concurrently(
            spark, [lambda: wait_results.append(failure_event.wait(timeout=30)), fail]
        )
    assert wait_results == [True]
