"""Helpers for directories and small metadata files on any file system Spark writes to.

This is the only module that deletes files, and it only deletes paths created by the running application.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_made_here: set[str] = set()


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._root = path
        self._files = self._path_class(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, for non-Spark clients."""
        return (
            self._files.makeQualified(self._path_class(self._root))
            .toUri()
            .toASCIIString()
        )

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def children(self, name: str = ".") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._path(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Raise `FileExistsError` if the target already exists."""
        target = self._path(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._path(name), target
        ):
            raise FileExistsError(f"{self._root}/{new_name} was written by another job")

    def claim(self, name: str) -> bool:
        """Register a new subdirectory as owned by this application. Return False if it already exists."""
        if self.exists(name):
            return False
        _made_here.add(f"{self._root}/{name}")
        return True

    def remove_if_own(self, name: str) -> bool:
        """Delete a subdirectory owned by this application, or a path inside one. Return False for any other path."""
        if f"{self._root}/{name.split('/')[0]}" not in _made_here:
            return False
        self._files.delete(self._path(name), True)
        _made_here.discard(f"{self._root}/{name}")
        return True

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a temporary subdirectory, yield its name and delete it recursively when the context exits."""
        name = f"temporary-{uuid.uuid4().hex}"
        self.claim(name)
        self._files.mkdirs(self._path(name))
        try:
            yield name
        finally:
            self.remove_if_own(name)

    def subfolder_until_exit(self, prefix: str) -> str:
        """Create a subdirectory that is deleted recursively on application exit, and return its path."""
        path = self._path(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(path)
        self._files.deleteOnExit(path)
        return path.toString()

    def _path(self, name: str):
        return self._path_class(f"{self._root}/{name}")
