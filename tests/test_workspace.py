"""Tests for Spark sessions and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from auditlake.operators.graphs import connected_components
from auditlake.session import build_session, with_settings
from auditlake.workspace import run_concurrently, shared_folder, stored


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    (file,) = stored(spark.range(1).coalesce(1)).inputFiles()
    assert shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert shared_folder(spark) in file


def test_connected_components_cleans_up_intermediate_edges(spark):
    nodes_df = spark.range(8).selectExpr("id AS node")
    edges_df = spark.range(7).selectExpr("id AS a", "id + 1 AS b")
    components_df = connected_components(nodes_df, edges_df)
    assert not list(Path(shared_folder(spark)).glob("auditlake/edges-*"))
    assert components_df.groupBy("component").count().first()["count"] == 8


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_derived_session_inherits_config_and_isolates_overrides(spark):
    build_session({"spark.executor.cores": "3", "example.setting": "kept"})
    derived_session = with_settings(spark, {"spark.sql.shuffle.partitions": "11"})
    assert derived_session.conf.get("example.setting") == "kept"
    assert derived_session.conf.get("spark.sql.shuffle.partitions") == "11"
    assert spark.conf.get("spark.sql.shuffle.partitions") != "11"


def test_concurrent_jobs_return_results_in_input_order(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), range(12)) == list(
        range(12)
    )
