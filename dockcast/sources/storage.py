"""Utilities for small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")


class Folder:
    """A folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path: str = self._files.makeQualified(self._hadoop_path(path)).toString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden files and subfolders, or an empty list if the folder is missing."""
        folder = self._hadoop_path(self.path)
        if not self._files.exists(folder):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(folder)
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def has(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(self.path, name))

    def file_sizes(self, name: str) -> list[int]:
        """Return the size in bytes of each Parquet file in the given subfolder."""
        return [
            status.getLen()
            for status in self._files.globStatus(
                self._hadoop_path(self.path, f"{name}/*.parquet")
            )
        ]

    def move(self, name: str, new_name: str) -> None:
        """Rename a file within this folder without overwriting an existing file."""
        source = self._hadoop_path(self.path, name)
        target = self._hadoop_path(self.path, new_name)
        if self.has(new_name) or not self._files.rename(source, target):
            raise FileExistsError(
                f"{self.path}/{new_name} was already written, possibly by another job."
            )

    def read_json(self, name: str) -> Any:
        stream = self._files.open(self._hadoop_path(self.path, name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a JSON file without overwriting an existing file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._hadoop_path(self.path, temp_name), False)
        try:
            stream.write(json.dumps(content, indent=2).encode())
        finally:
            stream.close()
        self.move(temp_name, name)


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders the caller named and created in this run."""
    folder = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def find_empty_files(spark: SparkSession, pattern: str) -> dict[str, datetime]:
    """Map zero-byte files at a path, folder or glob to their modification times. Spark's readers skip these files."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(pattern)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return {
        status.getPath().toString(): datetime.fromtimestamp(
            status.getModificationTime() / 1000, UTC
        )
        for match in filesystem.globStatus(path)
        for status in filesystem.listStatus(match.getPath())
        if not status.getLen()
        and status.isFile()
        and not status.getPath().getName().startswith(_HIDDEN_PREFIXES)
    }


class Journal:
    """An append-only log of JSON records in one folder, numbered consecutively from 1.

    The latest record is the current state. Supports one writer at a time and any number of readers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._last_seen = 0
        self.path = self._folder.path

    def last_number(self) -> int:
        """Return the sequence number of the latest record, or 0 if the journal is empty.

        Uses exponential search instead of listing the folder, because a stream adds a record per micro-batch.
        """
        number, step = self._last_seen, 1
        while step:
            if self._folder.has(_record_name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        self._last_seen = number
        return number

    def read(self, number: int) -> dict:
        return self._folder.read_json(_record_name(number))

    def write(self, number: int, record: dict) -> None:
        self._folder.create_json(_record_name(number), record)


def _record_name(number: int) -> str:
    return f"{number:010d}.json"


def total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files at a path, folder or glob."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(pattern)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sum(
        filesystem.getContentSummary(match.getPath()).getLength()
        for match in filesystem.globStatus(path)
    )
