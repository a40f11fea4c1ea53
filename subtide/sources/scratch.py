"""Materialize intermediate results in the cluster's shared checkpoint folder.

A materialized DataFrame survives executor loss, is computed once however often it is read, and has the size statistics
needed to decide whether to broadcast it.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from subtide.errors import SubtideError
from subtide.session import is_local
from subtide.sources.storage import ManagedFolder


@cache
def _local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='subtide-')}"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may go without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(sc.master):
        raise SubtideError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_temp_folder()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the checkpoint folder. It is deleted when the application exits."""
    folder = ManagedFolder(spark, get_checkpoint_folder(spark), f"subtide-{purpose}")
    folder.remove_at_exit()
    return str(folder)


def _write_and_reopen(
    rows: DataFrame, folder: ManagedFolder, spark: SparkSession
) -> DataFrame:
    folder.write_parquet(rows)
    return spark.read.schema(rows.schema).parquet(str(folder))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to Parquet and read them back. The files are deleted when the application exits."""
    folder = ManagedFolder(
        rows.sparkSession, get_checkpoint_folder(rows.sparkSession), "subtide-rows"
    )
    try:
        return _write_and_reopen(rows, folder, rows.sparkSession)
    finally:
        folder.remove_at_exit()


@contextmanager
def staged(
    rows: DataFrame, read_with: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the context exits, so long-running jobs do not accumulate them.

    Pass `read_with` to read them in another session, since a streaming query's session has adaptive execution disabled.
    """
    folder = ManagedFolder(
        rows.sparkSession, get_checkpoint_folder(rows.sparkSession), "subtide-rows"
    )
    try:
        yield _write_and_reopen(rows, folder, read_with or rows.sparkSession)
    finally:
        folder.remove()
