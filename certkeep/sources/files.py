"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FileIdentity(NamedTuple):
    """File metadata at listing time. A rewrite changes ``modified``, a time in milliseconds."""

    path: str
    length: int
    modified: int


class Folder:
    """Directory listings and small text file I/O under a root path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(path)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.url = self._fs.makeQualified(root).toString()

    def _child(self, name: str):
        return self._path_class(f"{self.url}/{name}")

    def names(self, subfolder: str) -> list[str]:
        """List the entry names in a subfolder, or return an empty list if it does not exist."""
        path = self._child(subfolder)
        if not self._fs.exists(path):
            return []
        return [status.getPath().getName() for status in self._fs.listStatus(path)]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, without overwriting an existing file."""
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.url}/{name}")

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a randomly named subfolder and delete it on exit."""
        path = self._child(f"certkeep-{uuid4().hex}")
        self._fs.mkdirs(path)
        try:
            yield path.toString()
        finally:
            self._fs.delete(path, True)

    def data_files(self) -> list[FileIdentity]:
        """Recursively list the files Spark would read, sorted by path. Empty if the root is missing."""

        def walk(path) -> Iterator[FileIdentity]:
            for status in self._fs.listStatus(path):
                child = status.getPath()
                if child.getName().startswith(("_", ".")):
                    continue
                if status.isDirectory():
                    yield from walk(child)
                else:
                    modified = status.getModificationTime()
                    yield FileIdentity(child.toString(), status.getLen(), modified)

        root = self._path_class(self.url)
        return sorted(walk(root)) if self._fs.exists(root) else []

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._fs.getContentSummary(self._path_class(self.url)).getLength()
