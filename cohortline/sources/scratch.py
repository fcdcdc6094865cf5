"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from functools import cache
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from cohortline.errors import StudyError
from cohortline.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_FOLDER_LOCK = threading.RLock()
_APP_TEMP_FOLDERS: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="cohortline-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave the setting out."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.conf.get("spark.master").split("[")[0] != "local":
        raise StudyError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    with _FOLDER_LOCK:
        return f"file:{_get_local_temp_dir().name}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return files.join(get_shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


def new_temp_path(spark: SparkSession, purpose: str, suffix: str = "") -> str:
    """Return a unique, application-scoped temporary path that is deleted when the application exits."""
    with _FOLDER_LOCK:
        folder = _APP_TEMP_FOLDERS.get(spark.sparkContext)
        if folder is None:
            folder = new_scratch_path(spark, "scratch")
            fs, hadoop_path = files.get_fs_and_path(spark, folder)
            if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
                raise StudyError(f"could not make a new folder at {folder}")
            fs.deleteOnExit(hadoop_path)
            _APP_TEMP_FOLDERS[spark.sparkContext] = folder
    return files.join(folder, f"{purpose}-{uuid.uuid4().hex}{suffix}")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to the shared folder and read them back, to avoid recomputing a reused DataFrame.

    Unlike a cache, the copy survives executor loss and gives Spark size statistics for join planning.
    """
    path = new_temp_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Use instead of `materialize` when partitioning and row order must be preserved."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()
