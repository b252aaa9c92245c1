"""Small-file I/O and folder listings on any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def depth(self, path: str) -> int:
        """Return the number of path components below the file system root."""
        return self._fs.makeQualified(self._path(path)).depth()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def mounted_path(self, path: str) -> str | None:
        """Return the local OS path, or None if the path is only accessible through Spark's connectors."""
        uri = self._fs.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def make_folder(self, folder: str) -> str:
        """Create the folder if it does not exist, and return its fully qualified path."""
        self._fs.mkdirs(self._path(folder))
        return self.qualified(folder)

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def list_names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, path: str) -> str:
        if not self.exists(path):
            raise FileNotFoundError(path)
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically. Raise `FileExistsError` rather than overwrite an existing file."""
        if self.exists(path):
            raise FileExistsError(path)
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f"_{uuid.uuid4().hex}")
        self._write(temp_path, content, overwrite=False)
        if not self._fs.rename(temp_path, target_path):
            raise FileExistsError(path)

    def rewrite_text(self, path: str, text: str) -> None:
        """Create or overwrite a small text file, for outputs that every run updates in place."""
        self._write(self._path(path), text.encode(), overwrite=True)

    def new_folder(self, parent: str, prefix: str) -> ManagedFolder:
        """Return a uniquely named folder under `parent`. It is not created until the first write."""
        return ManagedFolder(self, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")

    def _write(self, path: JavaObject, content: bytes, overwrite: bool) -> None:
        stream = self._fs.create(path, overwrite)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()


class ManagedFolder:
    """A uniquely named folder created by this run. The library never deletes any other kind of path."""

    def __init__(self, fs: FileSystem, path: str):
        self._files = fs
        self.path = path

    def discard(self) -> None:
        self._files._fs.delete(self._files._path(self.path), True)
