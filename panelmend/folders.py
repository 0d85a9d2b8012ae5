"""Path utilities for any file system Spark supports: local, HDFS or an object store."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrameWriter, SparkSession

_DRAFTED_MARKER = "_drafted"
_WRITTEN_MARKER = "_written"


@dataclass(frozen=True)
class Location:
    """A file or directory path. No method deletes or overwrites existing data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on any machine."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        fs, path = self._resolve()
        return fs.isDirectory(path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._resolve()
        entries = fs.listStatus(path) if fs.exists(path) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Atomically create a small binary file."""
        temp_file = self._draft()
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file._move_to(self)

    def is_written(self) -> bool:
        """Return whether ``write_rows`` has completed for this path."""
        return (self / _WRITTEN_MARKER).exists()

    def write_rows(self, writer: DataFrameWriter) -> None:
        """Write Spark output to this directory exactly once, even if interrupted and retried.

        Object stores cannot rename directories atomically. Instead, one marker file records the
        completed temp directory, its files are moved individually, and a second marker commits
        the write.
        """
        if self.is_written():
            return
        if not (self / _DRAFTED_MARKER).exists():
            name = f"_draft-{uuid.uuid4().hex}"
            writer.save((self / name).path)
            (self / _DRAFTED_MARKER).write_text(name)
        temp_dir = self / (self / _DRAFTED_MARKER).read_text()
        for name in temp_dir.names():
            if not name.startswith("_"):
                (temp_dir / name)._move_to(self / name)
        (self / _WRITTEN_MARKER).write_text("")

    def _draft(self) -> "Location":
        # Spark's readers skip names that start with an underscore.
        parent = self._resolve()[1].getParent().toString() or "."
        return Location(self.spark, parent) / f"_draft-{uuid.uuid4().hex}"

    def _move_to(self, target: "Location") -> None:
        fs, source_path = self._resolve()
        _, target_path = target._resolve()
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise FileExistsError(
                f"cannot create {target.path}; is another job writing there?"
            )

    def _resolve(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
