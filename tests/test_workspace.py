import threading
from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyward.filesystem import Folder
from tallyward.workspace import (
    materialize,
    run_concurrently,
    scratch_scope,
    get_shared_dir,
)


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3), "lasting")
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "passing")
        )
        scratch_file = Path.from_uri(scoped_df.inputFiles()[0])
        assert scratch_file.is_relative_to(
            Path.from_uri(Folder(spark, get_shared_dir(spark)).uri)
        )
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)


def test_steps_run_concurrently_and_exceptions_propagate(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
