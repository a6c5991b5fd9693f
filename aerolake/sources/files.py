"""File system operations missing from the DataFrame API, for any storage that Spark can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that Spark's readers treat the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


class Location:
    """A file or directory, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        filesystem, path = self._resolve()
        return Location(
            self.spark, filesystem.makeQualified(path).getParent().toString()
        )

    def absolute(self) -> Location:
        filesystem, path = self._resolve()
        return Location(self.spark, filesystem.makeQualified(path).toString())

    def exists(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def modified_millis(self) -> int:
        filesystem, path = self._resolve()
        return filesystem.getFileStatus(path).getModificationTime()

    def glob(self, pattern: str) -> list[Location]:
        """Return the entries under this directory that match a glob pattern, sorted by path."""
        filesystem, path = (self / pattern)._resolve()
        matches = sorted(
            status.getPath().toString() for status in filesystem.globStatus(path) or []
        )
        return [Location(self.spark, match) for match in matches]

    def visible_children(self) -> list[Location]:
        """List the entries that Spark would read: those not starting with an underscore or a dot."""
        return self.glob("[^_.]*")

    def holds_parquet(self) -> bool:
        """Return whether this is a Parquet file or contains a non-hidden one. Recurses until the first match."""
        filesystem, path = self._resolve()
        if filesystem.isFile(path):
            return self.name.endswith(".parquet")
        return any(child.holds_parquet() for child in self.visible_children())

    def read_text(self) -> str:
        filesystem, path = self._resolve()
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file. Fails if it already exists."""
        filesystem, path = self._resolve()
        stream = filesystem.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self) -> None:
        filesystem, path = self._resolve()
        filesystem.mkdirs(path)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``. Fails if ``target`` already exists."""
        filesystem, path = self._resolve()
        target_path = target._resolve()[1]
        if filesystem.exists(target_path) or not filesystem.rename(path, target_path):
            raise OSError(f"could not move {self} to {target}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class TempFolder(Location):
    """A uniquely named temporary directory created by this process. No other location supports deletion."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        """Delete the directory recursively."""
        filesystem, path = self._resolve()
        filesystem.delete(path, True)

    def remove_at_exit(self) -> None:
        """Register the directory for deletion when the Spark application exits."""
        filesystem, path = self._resolve()
        filesystem.deleteOnExit(path)
