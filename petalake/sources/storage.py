"""Small-file I/O and directory listing on any file system that Spark is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Storage:
    """Hadoop FileSystem wrapper that uses the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, location: str) -> bool:
        """Return whether a file or folder exists at ``location``."""
        return self._files.exists(self._path(location))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._path(folder))
        )
        # Fetch the listing as a single string to avoid a Py4J round trip per path.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def read_bytes(self, location: str) -> bytes:
        """Read a small file fully into memory."""
        stream = self._files.open(self._path(location))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def size_of(self, location: str) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path(location)).getLen()

    def create(self, location: str, text: str) -> ManagedPath:
        """Create a file atomically. Never overwrites an existing file."""
        temp_path = f"{location.rpartition('/')[0]}/_pending-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._rename(temp_path, location)
        return ManagedPath(self, location)

    def new_folder(self, parent: str, prefix: str) -> ManagedPath:
        """Generate a unique folder path under ``parent`` without creating it."""
        return ManagedPath(self, f"{parent}/{prefix}{uuid.uuid4().hex}")

    def _rename(self, source: str, destination: str) -> None:
        self._files.mkdirs(self._path(destination).getParent())
        if self.exists(destination) or not self._files.rename(
            self._path(source), self._path(destination)
        ):
            raise FileExistsError(destination)

    def _remove(self, location: str) -> None:
        self._files.delete(self._path(location), True)


class ManagedPath:
    """A new file or folder owned by the current run. The library never deletes any other path."""

    def __init__(self, storage: Storage, location: str):
        self._storage = storage
        self.location = location

    def partitions(self, column: str) -> dict[str, ManagedPath]:
        """Return the partition folders for ``column``, keyed by partition value."""
        return {
            name.removeprefix(f"{column}="): ManagedPath(
                self._storage, f"{self.location}/{name}"
            )
            for name in self._storage.names_in(self.location)
            if name.startswith(f"{column}=")
        }

    def hand_over(self, destination: str) -> None:
        """Move the completed folder to ``destination``, which must not exist."""
        self._storage._rename(self.location, destination)

    def remove(self) -> None:
        """Recursively delete the path if it exists."""
        self._storage._remove(self.location)
