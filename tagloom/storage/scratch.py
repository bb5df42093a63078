"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tagloom.storage.files import TempFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    folder = TempFolder(spark, tempfile.gettempdir(), "tagloom")
    folder.keep_until_exit()
    sc.setCheckpointDir(folder.path)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, cleaned up with the enclosing scope or else on application exit."""
    scope_path = _scope.get()
    if scope_path is not None:
        return f"{scope_path}/{uuid4().hex}"
    folder = TempFolder(spark, get_checkpoint_root(spark), "tagloom")
    folder.keep_until_exit()
    return folder.path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running jobs do not leak storage."""
    with TempFolder(spark, get_checkpoint_root(spark), "tagloom") as folder:
        token = _scope.set(folder.path)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, read_with: SparkSession | None = None) -> DataFrame:
    """Write the rows to a scratch Parquet table and read them back.

    Unlike caching, this survives executor loss, truncates the lineage and gives Spark a known
    size from which to decide whether to broadcast the table.
    """
    path = f"{new_scratch_path(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return (read_with or rows.sparkSession).read.schema(rows.schema).parquet(path)
