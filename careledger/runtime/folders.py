"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop FileSystem API, so they support any location that Spark can write to.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on shared storage, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def absolute_path(self) -> str:
        """Return the fully qualified path, for contexts where a relative path would resolve differently."""
        return self._files.makeQualified(self._location).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder."""
        return self._files.getContentSummary(self._location).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        entries = self._files.globStatus(self._entry(pattern)) or []
        return sorted(entry.getPath().getName() for entry in entries)

    def holds(self, pattern: str) -> bool:
        """Return whether any entry matches a name or glob pattern."""
        return bool(self._files.globStatus(self._entry(pattern)))

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a newly written file or subfolder to its final name. An existing entry is never overwritten."""
        if self._files.exists(self._entry(name)) or not self._files.rename(
            self._entry(temp_name), self._entry(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _entry(self, name: str):
        return self._hadoop_path(self._location, name)


class UniqueFolder(Folder):
    """A new, uniquely named subfolder. Only this folder type supports deletion, as it cannot contain unrelated data."""

    def __init__(self, parent: Folder, label: str):
        self.name = f"{label}-{uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._files.delete(self._location, True)


class TemporaryFolder(UniqueFolder):
    """A folder that is deleted when its ``with`` block exits, or otherwise on application shutdown."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent, label)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
        self._files.cancelDeleteOnExit(self._location)
