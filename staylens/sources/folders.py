"""Helpers for small metadata files on any file system the session can write tables to."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(str(path))
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(self._location).toString()

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._files.mkdirs(self._location)

    def holds(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the total size of a file or subfolder in bytes."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this folder."""
        matches = self._files.globStatus(self._child(pattern)) or []
        return [
            match.getPath().toString().removeprefix(f"{self.path}/")
            for match in matches
        ]

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder, raising `FileExistsError` if the target exists."""
        if self.holds(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._files.rename(self._child(name), self._child(new_name)):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def read_json(self, name: str) -> Any:
        """Parse a file written by `write_json`."""
        stream = self._files.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: Any) -> None:
        """Write a new JSON file atomically."""
        temp_name = f"_unfinished-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, randomly named folder. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder immediately instead of at application exit."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)
