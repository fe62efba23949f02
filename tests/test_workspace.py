from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from kerbflow import workspace
from kerbflow.sources.warehouse import Warehouse
from kerbflow.workspace import (
    SHARED_FOLDER_SETTING,
    IterationState,
    run_concurrently,
    shared_folder,
)


def make_stub_session(master, settings):
    """Return a mock cluster SparkSession, since no real cluster is available in tests."""
    return Mock(
        conf=settings, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_cluster_requires_shared_folder_setting():
    assert (
        shared_folder(
            make_stub_session("yarn", {SHARED_FOLDER_SETTING: "hdfs://store/work/"})
        )
        == "hdfs://store/work"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
            shared_folder(make_stub_session(master, {}))


def test_cluster_requires_warehouse_url():
    with pytest.raises(RuntimeError, match="spark.kerbflow.warehouse.url"):
        Warehouse.from_settings(
            make_stub_session("yarn", {SHARED_FOLDER_SETTING: "/shared"})
        )


def test_iteration_state_retains_only_latest_checkpoint(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    state, df = IterationState(spark), spark.range(1)
    for _ in range(3):
        df = state.save(df.withColumn("id", col("id") + 1))
    assert df.first().id == 3
    assert len(list(Path(tmp_path).glob("*/*/"))) == 1


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
