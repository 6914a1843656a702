"""Small-file operations on any file system that Spark can access."""

import uuid

from pyspark.sql import DataFrameWriter, SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet.

    ``path`` is fully qualified because Spark's catalog would resolve a relative path against its own directory.
    """

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._to_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(path)
        self._fs = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._fs.exists(self._child(name))

    def last_match(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or None if there is no match."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def matches(self, pattern: str) -> list[str]:
        """Return the names of all entries matching a glob pattern."""
        return [
            match.getPath().getName()
            for match in self._fs.globStatus(self._child(pattern)) or ()
        ]

    def size_bytes(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._fs.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self._publish(temp_path, name)

    def publish_rows_once(self, name: str, writer: DataFrameWriter) -> None:
        """Write a Parquet directory atomically, skipping the write if it already exists."""
        if not self.has(name):
            temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
            writer.parquet(temp_path.toString())
            self._publish(temp_path, name)

    def _publish(self, temp_path, name: str) -> None:
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def _child(self, name: str):
        return self._to_path(f"{self.path}/{name}")


class ScratchFolder(Folder):
    """A randomly named temporary directory. The library never deletes any other kind of directory."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._root, True)

    def remove_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits. It must already exist."""
        self._fs.deleteOnExit(self._root)
