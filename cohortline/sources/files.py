"""File utilities built on the Hadoop FileSystem API, so that they work with any path the cluster supports."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(base_dir: str, *names: str) -> str:
    """Join path components onto `base_dir`."""
    return "/".join([str(base_dir).rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether `directory` has the `_SUCCESS` marker of a committed Spark write."""
    return exists(spark, join(directory, "_SUCCESS"))


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of the entries in `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of the names, sizes and modification times of all files at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return f"{path}: absent"
    status = fs.getFileStatus(hadoop_path)
    if status.isFile():
        return f"{qualify_path(spark, path)}: {status.getLen()} bytes, modified {status.getModificationTime()}"
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    n_files, digest = files_df.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{qualify_path(spark, path)}: {n_files} files, digest {digest}"


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a small file, overwriting it if it exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, overwriting it if it exists."""
    write_bytes(spark, path, text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 text file, or return None if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Write a small dict to a JSON file, overwriting it if it exists."""
    write_text(spark, path, json.dumps(record, indent=2))


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON file written by `write_record`. Return an empty dict if it is missing, truncated or invalid JSON."""
    try:
        return json.loads(read_text(spark, path) or "{}")
    except json.JSONDecodeError:
        return {}
