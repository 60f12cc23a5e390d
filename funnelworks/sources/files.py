"""Small-file I/O on Spark's configured file system, and a commit log built on top of it."""

import json
import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Fail on corrupt or missing files instead of silently dropping rows, regardless of cluster config.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class Folder:
    """A path on a Hadoop-compatible file system. Never overwrites or deletes files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._system, self._path = resolve_hadoop_path(spark, path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file rather than a directory."""
        return self._system.isFile(self._path)

    def has_data(self) -> bool:
        """Return whether the path is, or recursively contains, a non-empty data file."""
        pending = [self._path] if self._system.exists(self._path) else []
        while pending:
            for child in self._system.listStatus(pending.pop()):
                if child.getPath().getName().startswith(("_", ".")):
                    continue
                if child.isDirectory():
                    pending.append(child.getPath())
                elif child.getLen():
                    return True
        return False

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            child.getPath().getName() for child in self._system.listStatus(self._path)
        )

    def holds(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Fail if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(temp_path, target_path):
            raise FileExistsError(
                f"another writer has already created {target_path.toString()}"
            )

    def _child(self, name: str) -> JavaObject:
        return self._path.suffix(f"/{name}")


class CommitLog:
    """Versioned JSON entries that record which directories under ``root`` are visible to readers.

    A writer writes to a new directory and commits an entry last. If it fails before committing,
    readers see no change, and the retry uses a different directory.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._folder = Folder(spark, f"{root}/_commits")
        self._last_seen = 0

    def last_version(self) -> int:
        """Return the latest version, or 0. Once one is cached, only later versions are checked."""
        version = self._last_seen or max(self._versions(), default=0)
        while self._folder.holds(_commit_file_name(version + 1)):
            version += 1
        self._last_seen = version
        return version

    def newest_first(self) -> Iterator[dict]:
        """Lazily read the entries in descending version order."""
        return map(self.entry, reversed(self._versions()))

    def newest(self) -> dict | None:
        """Return the latest entry, or None if the log is empty."""
        version = self.last_version()
        return self.entry(version) if version else None

    def entry(self, version: int) -> dict:
        """Read the entry for the given version."""
        return json.loads(self._folder.read_text(_commit_file_name(version)))

    def commit(self, version: int, **metadata: object) -> None:
        """Append an entry. Fail if a concurrent writer has already committed this version."""
        self._folder.create_text(
            _commit_file_name(version), json.dumps({"version": version, **metadata})
        )

    def _versions(self) -> list[int]:
        names = self._folder.names()
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]


def _commit_file_name(version: int) -> str:
    return f"{version:020d}.json"
