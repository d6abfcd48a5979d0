"""Folder operations and small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

# Matches names generated by `Folder.reserve`; group 1 is the prefix.
RESERVED_NAME = re.compile(r"([^/]+)-[0-9a-f]{16}")

# Locations reserved by this process. The library never deletes anything outside them.
_reserved: set[str] = set()


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. None of this writer's changes became visible."""


class Folder:
    """A location accessed through the Hadoop FileSystem API. Names are relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location).rstrip("/")
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_class(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @cached_property
    def absolute_location(self) -> str:
        """The fully qualified location. A catalog would resolve a relative path against its own folder."""
        return self._fs.makeQualified(self._path_class(self.location)).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._hadoop_path(name))

    def is_file(self) -> bool:
        """Return whether the location is a file. Some file systems reject lookups of paths under a file."""
        return self._fs.isFile(self._path_class(self.location))

    def children(self, name: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path(name))
        ]

    def reserved_children(self) -> dict[str, str]:
        """Map each child name matching `RESERVED_NAME` to its prefix, regardless of which run created it."""
        matches = map(
            RESERVED_NAME.fullmatch, self.children(".") if self.exists(".") else ()
        )
        return {match[0]: match[1] for match in matches if match}

    def rename(self, name: str, new_name: str) -> None:
        if self.exists(new_name) or not self._fs.rename(
            self._hadoop_path(name), self._hadoop_path(new_name)
        ):
            raise ConcurrentWriteError(
                f"{self.path(new_name)} was written by another run"
            )

    def reserve(self, prefix: str) -> str:
        """Reserve and return a name that is unique across runs. Only reserved names can be deleted."""
        name = f"{prefix}-{uuid4().hex[:16]}"
        _reserved.add(f"{self.absolute_location}/{name}")
        return name

    def discard(self, name: str) -> None:
        """Recursively delete a path at or under a name reserved by this process; ignore any other path."""
        if f"{self.absolute_location}/{name.partition('/')[0]}" in _reserved:
            _reserved.discard(f"{self.absolute_location}/{name}")
            self._fs.delete(self._hadoop_path(name), True)

    def discard_all(self, names: Iterable[str]) -> list[str]:
        """Delete the given paths where present, and return those skipped because another run created them."""
        existing_names = [name for name in names if self.exists(name)]
        for name in existing_names:
            self.discard(name)
        return [self.path(name) for name in existing_names if self.exists(name)]

    def make_temporary(self, prefix: str) -> str:
        """Create a temporary folder that is deleted on application exit, and return its location."""
        name = self.reserve(prefix)
        self._fs.mkdirs(self._hadoop_path(name))
        self._fs.deleteOnExit(self._hadoop_path(name))
        return self.path(name)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically, without overwriting an existing one."""
        temp_name = self.reserve("_draft")
        stream = self._fs.create(self._hadoop_path(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            self.rename(temp_name, name)
        finally:
            self.discard(temp_name)

    def _hadoop_path(self, name: str):
        return self._path_class(self.path(name))


class Journal:
    """A commit log of sequentially numbered JSON records. The latest record is the current state.

    Parquet folders cannot be swapped atomically, but a small file can be created atomically. Jobs
    therefore write data to a new folder and then commit a record that references it. An instance
    sees the state as of when it was opened, plus its own commits.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._folder = Folder(spark, location)
        self.length = self._find_length()
        self.current = self.record(self.length)

    def record(self, number: int) -> dict[str, Any]:
        """Read a record by its 1-based sequence number; 0 returns the empty initial state."""
        return json.loads(self._folder.read_text(self._name(number))) if number else {}

    def add(self, **changes: Any) -> None:
        """Commit a new record with `changes` merged into the current state."""
        record_json = json.dumps({**self.current, **changes}, indent=1)
        self._folder.create_file(self._name(self.length + 1), record_json.encode())
        self.length, self.current = self.length + 1, json.loads(record_json)

    def _find_length(self) -> int:
        """Find the last record number by exponential search. Numbers are contiguous, so no listing is needed."""
        length, stride = 0, 1
        while stride:
            if self._folder.exists(self._name(length + stride)):
                length, stride = length + stride, stride * 2
            else:
                stride //= 2
        return length

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:09d}.json"
