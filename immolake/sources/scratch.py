"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage, survives executor loss, supports column pruning and has a
known size that downstream steps can check.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from immolake.session import is_local
from immolake.sources.files import FileSystem

_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="immolake-"))
    return sc.getCheckpointDir()


@cache
def _get_run_folder(spark: SparkSession) -> str:
    folder = f"{get_checkpoint_folder(spark)}/immolake-{uuid.uuid4().hex}"
    fs = FileSystem(spark, folder)
    fs.make_folder(folder)
    fs.remove_own(folder, at_exit=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up on application exit."""
    return f"{_job_folder.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created inside the ``with`` block when the block exits."""
    folder = new_scratch_path(spark, "job")
    token = _job_folder.set(folder)
    try:
        yield
    finally:
        _job_folder.reset(token)
        FileSystem(spark, folder).remove_own(folder)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads from it."""
    return _write_scratch_table(df, new_scratch_path(df.sparkSession, "table"))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return _write_scratch_table(build(), path)


def _write_scratch_table(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _table_folders[table] = path
    return table


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if folder := _table_folders.pop(table, None):
            FileSystem(table.sparkSession, folder).remove_own(folder)
