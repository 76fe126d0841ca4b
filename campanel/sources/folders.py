"""Folder utilities for any Hadoop-compatible file system."""

import json
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    """Return a name that is unique across runs and sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"


class Folder:
    """Hadoop FileSystem wrapper for metadata and small-file operations. Names are relative to `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def has_match(self, pattern: str) -> bool:
        return bool(self._files.globStatus(self._at(pattern)))

    def size_in_bytes(self, name: str = "") -> int:
        return self._files.getContentSummary(self._at(name)).getLength()

    def hidden_content(self) -> list[str]:
        """Recursively list non-empty files and folders that Spark ignores because of a `_` or `.` prefix."""
        hidden_paths, prefix = [], ""
        while self.has_match(f"{prefix}*"):
            hidden_paths += [
                status.getPath()
                for status in self._files.globStatus(self._at(f"{prefix}[_.]*"))
            ]
            prefix += "*/"
        return [
            path.toString()
            for path in hidden_paths
            if self._files.getContentSummary(path).getLength()
        ]

    def new_temporary(self) -> str:
        """Create an empty subfolder that is deleted on application exit, and return its path."""
        name = generate_unique_name()
        self._files.mkdirs(self._at(name))
        self._files.deleteOnExit(self._at(name))
        return self / name

    def read_json(self, name: str) -> dict:
        stream = self._files.open(self._at(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, document: dict) -> None:
        """Write a JSON file atomically. The file must not already exist."""
        staging_name = self.new_staging_name()
        stream = self._files.create(self._at(staging_name), False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        self.move(staging_name, name)

    def move(self, name: str, new_name: str) -> None:
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        target = self._at(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._at(name), target):
            raise OSError(f"could not move {self / name} to {self / new_name}")

    def new_staging_name(self) -> str:
        """Return a unique relative path under `_staging/`, which Spark's readers ignore."""
        return f"_staging/{generate_unique_name()}"

    def swap_in(self, staging_name: str, name: str) -> None:
        """Replace `name` with the staged output. If nothing was staged, `name` will no longer exist.

        Previous output is never deleted: it is archived under `_replaced/` for the owner to restore or expire.
        """
        if self.exists(name):
            self.move(name, f"_replaced/{generate_unique_name()}/{name}")
        if self.exists(staging_name):
            self.move(staging_name, name)

    def _at(self, name: str):
        return self._hadoop_path(self / name)


class VersionLog:
    """A log of versioned JSON documents, where the highest version is current. Assumes a single writer."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def newest(self) -> dict | None:
        """Return the latest document, including its 'version' number, or None if the log is empty."""
        version, step = 0, 1
        while step:
            if self._folder.exists(self._name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return self._folder.read_json(self._name(version)) if version else None

    def documents(self) -> list[dict]:
        """Return all documents, oldest first."""
        n_versions = (self.newest() or {}).get("version", 0)
        return [
            self._folder.read_json(self._name(version + 1))
            for version in range(n_versions)
        ]

    def add(self, document: dict, after: dict | None) -> None:
        """Commit the version following `after`. Raises `FileExistsError` if another writer committed it first."""
        version = after["version"] + 1 if after else 1
        self._folder.write_json(self._name(version), {**document, "version": version})

    @staticmethod
    def _name(version: int) -> str:
        return f"versions/{version:08d}.json"
