"""Scratch storage that is shared by all executors and survives executor loss."""

import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from meterhouse.sources.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Without one, a single-machine session works in its warehouse."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/meterhouse-scratch"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage and return its URI. It is deleted when the application exits."""
    return _create_folder(spark, prefix).uri


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once by writing it to shared storage and reading it back.

    This truncates the lineage and gives Spark accurate size statistics, so downstream joins broadcast the result
    only if it is under `spark.sql.autoBroadcastJoinThreshold`, and shuffle otherwise.
    """
    return _write_and_read(df, _create_folder(df.sparkSession, "step"))


class IntermediateTables:
    """Context manager that stores a job's intermediate tables, as `materialize` does, and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: dict[str, Folder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        while self._folders:
            self._folders.popitem()[1].remove_temporary()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize `df` as `name`. The previous version is deleted only afterwards, since `df` may depend on it."""
        folder = _create_folder(df.sparkSession, name)
        materialized_df = _write_and_read(df, folder)
        if name in self._folders:
            self._folders[name].remove_temporary()
        self._folders[name] = folder
        return materialized_df

    def keep(self, *names: str) -> None:
        """Retain the named tables until the application exits, because the job's result depends on them."""
        for name in names:
            del self._folders[name]


def _create_folder(spark: SparkSession, prefix: str) -> Folder:
    folder = Folder(spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}")
    folder.create_temporary()
    return folder


def _write_and_read(df: DataFrame, folder: Folder) -> DataFrame:
    df.write.mode("append").parquet(folder.uri)
    return df.sparkSession.read.schema(df.schema).parquet(folder.uri)
