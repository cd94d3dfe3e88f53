from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.compare import assert_rows
from tidymill import storage
from tidymill.session import overridden, create_isolated_session, run_concurrently
from tidymill.sources import from_columns
from tidymill.sources.literals import schema_of
from tidymill.sources.versions import RunningTotals
from tidymill.tables import INTEGER, TEXT


def test_workspace_is_created_in_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unrelated_df = storage.materialize_as_parquet(spark.range(2))
    with storage.workspace(spark, "work") as work_dir:
        assert storage.materialize_as_parquet(spark.range(3), work_dir).count() == 3
        assert list(checkpoint_dir.glob("work-*/*/*.parquet"))
    assert not list(checkpoint_dir.glob("work-*")) and unrelated_df.count() == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_propagates_error_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_running_totals_ignore_uncommitted_versions_and_are_idempotent(spark, tmp_path):
    totals = RunningTotals(
        spark, str(tmp_path), schema_of(key=TEXT), schema_of(n=INTEGER)
    )
    totals.add(from_columns(spark, {"key": ["a", None], "n": [1, 100]}), version=0)
    for _ in range(2):
        totals.add(from_columns(spark, {"key": ["a", "b"], "n": [2, 4]}), version=10)
    assert_rows(totals.read(), [("a", 3), ("b", 4)])

    from_columns(spark, {"key": ["half written"], "n": [1]}).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(str(tmp_path / "version=11"))
    assert_rows(totals.read(), [("a", 3), ("b", 4)])
    totals.add(from_columns(spark, {"key": ["b"], "n": [1]}), version=11)
    assert_rows(totals.read(), [("a", 3), ("b", 5)])


def test_isolated_session_tolerates_application_config_set_after_startup(spark):
    session = spark.newSession()
    # Mimic how SparkSession.builder applies its options to an existing session.
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.checkpoint.dir", "elsewhere"
    )
    with overridden(session, {"spark.tidymill.keptVersions": "3"}):
        assert (
            create_isolated_session(session).conf.get("spark.tidymill.keptVersions")
            == "3"
        )
