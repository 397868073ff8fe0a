"""Staging and caching of intermediate results that tolerates executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from salesflow.errors import ConfigurationError
from salesflow.storage.filesystem import OwnedFolder

_staged_folders: WeakKeyDictionary[DataFrame, OwnedFolder] = WeakKeyDictionary()
# Directories of the tables staged within the innermost `stage_result` call.
_intermediate_folders: ContextVar[list[OwnedFolder]] = ContextVar("steps")


def shared_root(spark: SparkSession) -> str:
    """The shared folder named in spark.checkpoint.dir.

    Only a local session may lack one. Its executors share this machine's temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salesflow-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted on application exit."""
    return _new_folder(spark).path


def _new_folder(spark: SparkSession) -> OwnedFolder:
    return OwnedFolder(spark, shared_root(spark), "salesflow", transient=True)


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` as a scratch Parquet table and return that table.

    This truncates the lineage, freezes non-deterministic results and gives the optimizer accurate
    size statistics for choosing join strategies.
    """
    folder = _new_folder(rows.sparkSession)
    rows.write.parquet(f"{folder.path}/rows")
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder.path}/rows"
    )
    _staged_folders[staged_df] = folder
    _intermediate_folders.get([]).append(folder)
    return staged_df


def stage_result(build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `build`, then delete any intermediate tables it staged."""
    folders = []
    token = _intermediate_folders.set(folders)
    try:
        rows = build()
    finally:
        _intermediate_folders.reset(token)
    staged_df = stage(rows)
    for folder in folders:
        folder.discard()
    return staged_df


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by `stage`. They must not be read afterwards.

    DataFrames that did not come from `stage` are ignored.
    """
    for table in tables:
        if folder := _staged_folders.pop(table, None):
            folder.discard()


def stage_and_measure(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage `rows` and collect named aggregates as observed metrics, without an extra job."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return stage(rows.observe(observation, *metrics)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
