"""Scratch space for intermediate tables, in the shared folder named by ``spark.checkpoint.dir``.

Results that several steps read, or that must not change when a task is rerun, are written there
instead of being cached, so they outlive any executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyward.filesystem import TemporaryFolder

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_app_scratch_dirs: dict[str, str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _get_scratch_dir(spark: SparkSession) -> str:
    if scoped_dir := _scoped_scratch_dir.get():
        return scoped_dir
    shared_dir = get_shared_dir(spark)
    if shared_dir not in _app_scratch_dirs:
        temp_dir = TemporaryFolder(spark, shared_dir)
        temp_dir.remove_at_exit()
        _app_scratch_dirs[shared_dir] = temp_dir.path
    return _app_scratch_dirs[shared_dir]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the enclosing scratch scope or the application exits."""
    return f"{_get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit."""
    temp_dir = TemporaryFolder(spark, _get_scratch_dir(spark))
    token = _scoped_scratch_dir.set(temp_dir.path)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        temp_dir.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage and gives downstream plans column pruning and accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def alongside(spark: SparkSession, step: Callable[[], Any]) -> Iterator[Future]:
    """Run ``step`` in a background thread and wait for it when the block exits.

    The step inherits the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(1) as pool:
        yield pool.submit(copy_context().run, inheritable_thread_target(spark)(step))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small stages do not leave the cluster idle.

    Returns their results in order. The first failure is raised after all steps have finished.
    """
    with ExitStack() as stack:
        futures = [stack.enter_context(alongside(spark, step)) for step in steps]
    return [future.result() for future in futures]
