"""File operations for any Hadoop-compatible file system that Spark is configured to access."""

import time
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# These columns have high cardinality, so Parquet dictionary encoding only adds overhead.
_WRITE_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false" for name in ("seq", "ts", "payload")
}
_CLAIM_MARKER = "_claim"


def write_files(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    file_format: str = "parquet",
) -> None:
    """Write ``df`` to a new directory, failing if it already exists."""
    df.write.save(path, file_format, "errorifexists", partition_by, **_WRITE_OPTIONS)


class Folder:
    """A directory that may not exist yet. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._file_system.exists(self._at(name))

    def is_file(self) -> bool:
        return self._file_system.isFile(self._at(""))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._file_system.getContentSummary(self._at("")).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the base name of each path that matches a glob pattern."""
        return [path.getName() for path in self._matching(pattern)]

    def holders(self, name: str) -> list[str]:
        """Return the names of the subdirectories that contain an entry called ``name``."""
        return [path.getParent().getName() for path in self._matching(f"*/{name}")]

    def date_in_order(self, pattern: str) -> None:
        """Set the mtimes of matching files in path order, since file streams read in mtime order."""
        now_ms = time.time_ns() // 1_000_000
        for index, path in enumerate(sorted(self._matching(pattern), key=str)):
            self._file_system.setTimes(path, now_ms + index, -1)

    def claim(self, purpose: str) -> None:
        """Record the directory's purpose in a marker file, raising if another is already recorded."""
        if not self.exists(_CLAIM_MARKER):
            self.write_text(_CLAIM_MARKER, purpose)
        elif (existing_purpose := self.read_text(_CLAIM_MARKER)) != purpose:
            raise ValueError(
                f"{self.path} is in use for {existing_purpose}, not for {purpose}."
            )

    def create(self) -> None:
        self._file_system.mkdirs(self._at(""))

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, raising ``OSError`` if the target already exists."""
        target = self._at(new_name)
        self._file_system.mkdirs(target.getParent())
        if self._file_system.exists(target) or not self._file_system.rename(
            self._at(name), target
        ):
            raise OSError(f"Cannot move {name} to {new_name} in {self.path}.")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories the caller created in this run."""
        self._file_system.delete(self._at(""), True)

    def _matching(self, pattern: str) -> list:
        return [
            status.getPath()
            for status in self._file_system.globStatus(self._at(pattern)) or []
        ]

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    @cached_property
    def _path_class(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self):
        return self._at("").getFileSystem(self.spark._jsc.hadoopConfiguration())
