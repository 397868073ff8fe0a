"""Lightweight metadata operations on any path that Spark can read.

These use the session's Hadoop FileSystem API, so local, HDFS and object-store paths behave
alike. They are not used to read or write table data.
"""

import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import SparkSession

from salesflow.errors import ConfigurationError, EmptyInputError, MissingInputError

_PARALLEL_CALLS = 16


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so it resolves the same on every node."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List sorted names in `folder`, excluding markers and checksums; empty if it is missing."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(filter(_is_visible, names))


def require_input(spark: SparkSession, path: str) -> None:
    """Raise unless `path` (a file, directory or glob) includes a non-empty data file."""
    fs, hadoop_path = _resolve(spark, path)
    matches = fs.globStatus(hadoop_path)
    if not matches:
        raise MissingInputError(f"input does not exist: {path}")
    for match in matches:
        files = fs.listFiles(match.getPath(), True)
        while files.hasNext():
            status = files.next()
            if status.getLen() > 0 and _is_visible(status.getPath().getName()):
                return
    raise EmptyInputError(f"input has no bytes: {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small UTF-8 file atomically."""
    write_bytes_atomically(spark, folder, name, text.encode())


def write_bytes_atomically(
    spark: SparkSession, folder: str, name: str, content: bytes
) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    fs, temp_path = _resolve(spark, f"{folder}/_draft-{uuid4().hex}")
    _, target_path = _resolve(spark, f"{folder}/{name}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"another writer published {folder}/{name} first")


def set_ascending_mtimes(spark: SparkSession, paths: Sequence[str]) -> None:
    """Set ascending modification times so that a file stream reads `paths` in order.

    Object stores often ignore this, so read the times back and raise if they are out of order.
    """
    base_timestamp = int(time.time()) - len(paths)

    def set_mtime(index: int, path: str) -> int:
        fs, hadoop_path = _resolve(spark, path)
        fs.setTimes(hadoop_path, (base_timestamp + index) * 1000, -1)
        return fs.getFileStatus(hadoop_path).getModificationTime()

    with ThreadPoolExecutor(_PARALLEL_CALLS) as pool:
        mtimes = list(pool.map(set_mtime, range(len(paths)), paths))
    if any(earlier >= later for earlier, later in pairwise(mtimes)):
        raise ConfigurationError(
            f"cannot set the order of files on the storage of {paths[0]}"
        )


class OwnedFolder:
    """A new, uniquely named directory under `parent` that only its creator can delete."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str, *, transient: bool = False
    ):
        """Create the directory. If `transient`, mark it for deletion on application exit."""
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._filesystem, self._location = _resolve(spark, self.path)
        self._filesystem.mkdirs(self._location)
        if transient:
            self._filesystem.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the directory and its contents immediately."""
        self._filesystem.delete(self._location, True)
        self._filesystem.cancelDeleteOnExit(self._location)
