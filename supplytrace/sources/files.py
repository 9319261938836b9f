"""File operations on any Hadoop-compatible file system, and a commit log for atomic writes."""

from __future__ import annotations

import json
from collections.abc import Container, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from posixpath import basename, dirname
from uuid import uuid4

from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``.

    An instance can only delete directories it created, so a wrong path cannot cause data loss.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._created: set[str] = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, in the same format as :meth:`matching`."""
        return self._system.makeQualified(self._path(path)).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def move(self, path: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(dirname(target)))
        if not self._system.rename(self._path(path), self._path(target)):
            raise OSError(f"Could not move {path} to {target}")

    def read_bytes(self, path: str) -> bytes:
        """Read a small file as bytes."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes(path).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file atomically."""
        stream = self._system.create(self._path(f"{path}.draft"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(f"{path}.draft", path)

    def create_folder(self, path: str) -> str:
        """Create a directory, which must not already exist, and return its path."""
        if self.exists(path):
            raise FileExistsError(path)
        self._system.mkdirs(self._path(path))
        self._created.add(path)
        return path

    def discard(self, path: str) -> None:
        """Recursively delete a directory created by this instance's :meth:`create_folder`."""
        if path not in self._created:
            raise PermissionError(f"{path} was not created by this run")
        self._system.delete(self._path(path), True)


@dataclass(frozen=True)
class Commit:
    """A numbered version directory and its commit metadata."""

    number: int
    path: str
    note: dict = field(default_factory=dict)


class CommitLog:
    """Numbered version directories under one root, each committed by writing a marker file.

    No data is moved or overwritten, so this is as safe on an object store as on HDFS.
    Each root supports one writer at a time and any number of readers.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._files = FileSystem(spark, root)
        self._root = self._files.qualified(root)
        self._written: list[str] = []
        self._failed: list[str] = []

    def paths(self) -> dict[int, str]:
        """Return the committed directories keyed by version number, oldest first."""
        commit_dirs = [
            dirname(marker)
            for marker in self._files.matching(f"{self._root}/v*/{COMMIT_MARKER}")
        ]
        return {int(basename(path)[1:].split("-")[0]): path for path in commit_dirs}

    def newest_first(self) -> Iterator[Commit]:
        """Yield commits from newest to oldest, reading their metadata lazily."""
        for version, path in reversed(self.paths().items()):
            yield Commit(
                version,
                path,
                json.loads(self._files.read_text(f"{path}/{COMMIT_MARKER}")),
            )

    def newest(self) -> Commit | None:
        """Return the commit with the highest version number, or None if there are no commits."""
        return next(self.newest_first(), None)

    def unfinished(self) -> list[str]:
        """Return uncommitted directories from in-progress writes or killed processes."""
        return sorted(
            set(self._files.matching(f"{self._root}/v*")) - set(self.paths().values())
        )

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[Commit]:
        """Yield a pending commit with a new directory. Commit it on success, or delete it if the block raises."""
        if version is None:
            version = max(self.paths(), default=0) + 1
        pending = Commit(
            version,
            self._files.create_folder(
                f"{self._root}/v{version:010d}-{uuid4().hex[:12]}"
            ),
        )
        try:
            yield pending
        except BaseException:
            self._failed.append(pending.path)
            self._files.discard(pending.path)
            raise
        self._files.write_text(
            f"{pending.path}/{COMMIT_MARKER}", json.dumps(pending.note)
        )
        self._written.append(pending.path)
        # Clean up failed writes again, since their tasks may have created files after the first delete.
        while self._failed:
            self._files.discard(self._failed.pop())

    def discard_own(self, keep: int, needed: Container[str] = ()) -> None:
        """Delete commits written by this instance, except the ``keep`` most recent and the paths in ``needed``."""
        for path in self._written[:-keep]:
            if path not in needed:
                self._files.discard(path)
                self._written.remove(path)
