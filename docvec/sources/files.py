"""Hadoop file system operations that the DataFrame API does not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path and its file system, resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def set_modified(self, epoch_ms: int) -> None:
        self._fs.setTimes(self._path, epoch_ms, -1)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> bool:
        """Write atomically by renaming a temporary file. Return False if the target exists."""
        temp_path = self._new_path(self._path.getParent(), f".draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        published = not self.exists() and self._fs.rename(temp_path, self._path)
        if not published:
            self._fs.delete(temp_path, False)
        return published


class TemporaryFolder:
    """A new, uniquely named directory under `parent`, deleted on `remove` or application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/docvec-{uuid4().hex}"
        self._made = Location(spark, self.path)
        self._made.make_folder()
        self._made._fs.deleteOnExit(self._made._path)

    def remove(self) -> None:
        self._made._fs.cancelDeleteOnExit(self._made._path)
        self._made._fs.delete(self._made._path, True)
