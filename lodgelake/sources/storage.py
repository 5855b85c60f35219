"""File operations on any Hadoop-compatible file system, using the Spark session's credentials."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

# Folders written and published by this process. No other published folder is ever deleted.
_OWNED_FOLDERS: set[str] = set()


class FileEntry(NamedTuple):
    """File metadata, with the path relative to the listed folder."""

    path: str
    modified_millis: int
    size: int


class Storage:
    """A wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )

    def files(self, folder: str, recursive: bool = False) -> Iterator[FileEntry]:
        """Lazily yield a folder's files in file system listing order."""
        status_iterator = self._fs.listStatusIterator(self._path(folder))
        while status_iterator.hasNext():
            status = status_iterator.next()
            name = status.getPath().getName()
            if status.isFile():
                yield FileEntry(name, status.getModificationTime(), status.getLen())
            elif recursive:
                for entry in self.files(f"{folder}/{name}", recursive):
                    yield entry._replace(path=f"{name}/{entry.path}")

    def make_folder(self, path: str) -> None:
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    def new_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the Spark application ends."""
        folder = self.qualified(f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder and delete only that folder when the `with` block exits."""
        folder = self.new_folder(parent, prefix)
        try:
            yield folder
        finally:
            self._fs.delete(self._path(folder), True)
            self._fs.cancelDeleteOnExit(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        """Rename a folder, raising FileExistsError if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def publish(self, staging_dir: str, target: str) -> None:
        """Rename a newly written staging folder to `target` and mark it as owned by this process."""
        self.rename(staging_dir, target)
        _OWNED_FOLDERS.add(self.qualified(target))

    def retire(self, folder: str) -> bool:
        """Delete a folder only if this process published it. Return whether it was deleted."""
        folder = self.qualified(folder)
        if folder not in _OWNED_FOLDERS:
            return False
        _OWNED_FOLDERS.remove(folder)
        return self._fs.delete(self._path(folder), True)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str, replace: bool = False) -> None:
        self.write_bytes(path, text.encode(), replace)

    def write_bytes(self, path: str, content: bytes, replace: bool = False) -> None:
        """Write a small file. Fail if it already exists, unless `replace` is set."""
        stream = self._fs.create(self._path(path), replace)
        try:
            stream.write(content)
        finally:
            stream.close()
