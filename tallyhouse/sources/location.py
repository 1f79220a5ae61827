"""Path operations on any file system available to the session: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder path. Intended for metadata and small files; use Spark jobs for bulk data."""

    spark: SparkSession = field(repr=False)
    path: str

    def __truediv__(self, name: str) -> Location:
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in any session."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Location]:
        """Create a uniquely named subfolder and delete it on exit."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        recursive = True
        folder.make_folder()
        try:
            yield folder
        finally:
            self._file_system.delete(folder._hadoop_path, recursive)

    def touch(self) -> bool:
        """Create an empty file. Return False if the path already exists."""
        return self._file_system.createNewFile(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._file_system.create(self._hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def copy_to(self, target: Location) -> None:
        """Copy a small folder, such as a finished report, to a path that does not exist yet."""
        delete_source = overwrite = False
        self._hadoop_class("FileUtil").copy(
            self._file_system,
            self._hadoop_path,
            target._file_system,
            target._hadoop_path,
            delete_source,
            overwrite,
            self._file_system.getConf(),
        )

    def _hadoop_class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    @cached_property
    def _hadoop_path(self):
        return self._hadoop_class("Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
