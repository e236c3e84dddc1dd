"""File operations via the Hadoop FileSystem API, supporting any location that Spark can read."""

from __future__ import annotations

import json
import os
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import SparkSession

VERSION_CACHE_SIZE = 16_384


class Storage:
    """A wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI of `path`, which resolves the same way on every node."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def any_match(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        return bool(self._files.globStatus(self._path(pattern)))

    def is_file(self, path: str) -> bool:
        return self._files.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def names(self, path: str) -> list[str]:
        """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
        if not self.exists(path):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path(path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_json(self, path: str) -> dict:
        stream = self._files.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write `content` to a new file."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_json(self, path: str, content: dict) -> None:
        """Atomically create a small JSON file, failing if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        self.write_bytes(temp_path, json.dumps(content).encode())
        if not self.qualified(path).startswith("file:"):
            self.move(temp_path, path)
            return
        # On a mounted file system, a rename overwrites an existing target, but a hard link fails.
        try:
            os.link(
                *(self.qualified(p).removeprefix("file:") for p in (temp_path, path))
            )
        finally:
            self._files.delete(self._path(temp_path), False)

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, raising `FileExistsError` if `target` exists."""
        self._files.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            error_type = FileExistsError if self.exists(target) else OSError
            raise error_type(f"cannot create {target}")

    def set_modified(self, path: str, epoch_millis: int) -> None:
        self._files.setTimes(self._path(path), epoch_millis, -1)


class Versions:
    """A commit log of numbered metadata files. New data becomes visible when one is published."""

    def __init__(self, storage: Storage, log_dir: str) -> None:
        self.folder = log_dir
        self._storage = storage
        self._newest = -1
        self._read_json = lru_cache(VERSION_CACHE_SIZE)(storage.read_json)

    def newest(self) -> int:
        """Return the latest version, or -1 if the log is empty."""
        # Versions are contiguous, so an exponential search avoids listing the whole log.
        step = 1
        while step:
            candidate = self._newest + step
            if self._storage.exists(self._file(candidate)):
                self._newest, step = candidate, step * 2
            else:
                step //= 2
        return self._newest

    def read(self, version: int) -> dict:
        return self._read_json(self._file(version))

    def publish(self, version: int, content: dict) -> None:
        """Commit a version, raising `FileExistsError` if another writer already committed it."""
        self._storage.publish_json(self._file(version), content)
        self._newest = version

    def _file(self, version: int) -> str:
        return f"{self.folder}/{version:010d}.json"
