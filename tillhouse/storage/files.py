"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import json
from uuid import uuid4

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modifies a table or job record between a read and the subsequent write."""


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(location)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._fs.makeQualified(path).toString()
        self._last_seen = 0

    def _path(self, name: str):
        return self._path_class(f"{self.location}/{name}")

    def _record(self, sequence_number: int):
        return self._path(f"{sequence_number:010d}.json")

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._path(pattern)) or []

    def _relative(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.location}/")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [self._relative(status) for status in self._matches(pattern)]

    def size(self, name: str) -> int:
        """Return the size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._path(name)).getLength()

    def latest_record(self) -> dict | None:
        """Return the JSON record with the highest sequence number, or None if there are no records.

        Records are numbered consecutively from 1, so an exponential search from the last one seen avoids a listing.
        """
        sequence_number, step = self._last_seen, 1
        while self._fs.exists(self._record(sequence_number + step)):
            sequence_number = sequence_number + step
            step = 2 * step
        while step := step // 2:
            if self._fs.exists(self._record(sequence_number + step)):
                sequence_number += step
        if not sequence_number:
            return None
        self._last_seen = sequence_number
        stream = self._fs.open(self._record(sequence_number))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> str:
        """Write a new file and return its location."""
        stream = self._fs.create(self._path(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return f"{self.location}/{name}"

    def add_record(self, record: dict) -> None:
        """Atomically write a JSON record under its ``number``, without overwriting an existing record."""
        sequence_number = record["number"]
        temp_path = self._path_class(
            self.write(f"_{uuid4().hex}.draft", json.dumps(record).encode())
        )
        target_path = self._record(sequence_number)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise ConcurrentWriteError(
                f"record {sequence_number} of {self.location} was written by another run"
            )


class UniqueFolder(Folder):
    """A subdirectory of ``parent`` with a generated unique name. Only these directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self, subdirectory: str = "") -> None:
        """Delete the directory or one of its subdirectories."""
        self._fs.delete(self._path(subdirectory), True)


class TemporaryFolder(UniqueFolder):
    """A new directory that is deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "step")
        self._fs.mkdirs(self._path(""))
        self._fs.deleteOnExit(self._path(""))

    def remove(self, subdirectory: str = "") -> None:
        """Immediately delete the directory or one of its subdirectories."""
        self._fs.cancelDeleteOnExit(self._path(subdirectory))
        super().remove(subdirectory)
