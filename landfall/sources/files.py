"""Utilities for directories and small control files on any file system Spark is configured for."""

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a literal path, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def random_token() -> str:
    """Generate a short random token for use in unique names."""
    return uuid.uuid4().hex[-12:]


def run_token(run_id: str) -> str:
    """Derive a short token that is unique to a run and stable across its attempts."""
    return hashlib.sha256(run_id.encode()).hexdigest()[:12]


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Supports local, HDFS and object store paths."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry."""
        return self._system.makeQualified(self._at(name)).toString()

    def parent_and_name(self) -> tuple["Folder", str]:
        """Return the parent directory and this directory's basename."""
        qualified_path = self._system.makeQualified(self._to_path(self.path))
        if qualified_path.isRoot():
            raise ValueError(f"{self.path} has no folder above it")
        return (
            Folder(self._spark, qualified_path.getParent().toString()),
            qualified_path.getName(),
        )

    def exists(self, name: str = "") -> bool:
        """Return whether the entry exists. Checks the directory itself if no name is given."""
        return self._system.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        """Return whether the entry is a regular file."""
        return self._system.getFileStatus(self._at(name)).isFile()

    def names(self, pattern: str) -> list[str]:
        """List the basenames of the entries matching a glob, in ascending order."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last of :meth:`names`, if any, without fetching the others from the JVM."""
        statuses = self._matching(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._system.open(self._at(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Serialize ``content`` as JSON and write it with :meth:`create`."""
        self.create(name, json.dumps(content, indent=1).encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it. Fails if the target exists."""
        with self.new_entry(".draft") as temp_name:
            stream = self._system.create(self._at(temp_name), False)
            try:
                stream.write(content)
            finally:
                stream.close()
            self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target exists. The check and rename are atomic only on HDFS-like systems."""
        target = self._at(new_name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._at(name), target
        ):
            raise FileExistsError(f"{self.path}/{new_name} was written by another job")

    @contextmanager
    def new_entry(
        self, prefix: str, temporary: bool = False, run_id: str | None = None
    ) -> Iterator[str]:
        """Yield a unique entry name to write to. The entry is deleted on failure, or always if ``temporary``.

        The name is derived from ``run_id`` if given and is random otherwise. A killed run cannot clean up,
        so its leftover output is deleted when it is resumed.
        """
        name = f"{prefix}-{run_token(run_id) if run_id else random_token()}"
        if run_id:
            self._system.delete(self._at(name), True)
        keep_entry = False
        try:
            yield name
            keep_entry = not temporary
        finally:
            if not keep_entry:
                self._system.delete(self._at(name), True)

    @contextmanager
    def entry_until_exit(self, prefix: str) -> Iterator[str]:
        """Like :meth:`new_entry`, but also delete the entry when the application exits."""
        with self.new_entry(prefix) as name:
            yield name
        self._system.deleteOnExit(self._at(name))

    def _at(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def _matching(self, pattern: str):
        return (
            self._system.globStatus(
                self._to_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
