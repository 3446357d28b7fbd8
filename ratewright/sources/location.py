"""Path operations for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def parent(self) -> Location:
        return Location(
            self.spark,
            self._file_system.makeQualified(self._hadoop_path).getParent().toString(),
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def require(self) -> Location:
        if not self.exists():
            raise FileNotFoundError(self.path)
        return self

    def children(self) -> list[Location]:
        """List non-hidden entries sorted by name. Return an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )
        return [self / name for name in names if not name.startswith(("_", "."))]

    def read_text(self) -> str:
        with closing(self.require()._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        with closing(self._file_system.create(self._hadoop_path, False)) as stream:
            stream.write(content)

    def write_json(self, document: Any) -> None:
        self.write_bytes(json.dumps(document, indent=2).encode())

    def publish_json(self, document: Any) -> None:
        """Atomically create a small JSON file."""
        with self.staged() as staging_location:
            staging_location.write_json(document)

    def json_once(self, factory: Callable[[], Any]) -> Any:
        """Return the stored JSON document, first creating it with ``factory`` if it does not exist."""
        if not self.exists():
            self.publish_json(factory())
        return self.read_json()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def rename_to(self, target: Location) -> None:
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(f"{target.path} was written by another job")

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Location]:
        """Yield a temporary subdirectory and delete it on exit."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        try:
            self._file_system.mkdirs(temp_dir._hadoop_path)
            yield temp_dir
        finally:
            self._file_system.delete(temp_dir._hadoop_path, True)

    @contextmanager
    def staged(self) -> Iterator[Location]:
        """Yield a hidden staging location to write to, and rename it to this location on success.

        Readers never see partial output, and existing data is never overwritten. If the block fails,
        or another writer commits first, only the staging directory is deleted.
        """
        with self.parent.temporary_child("_staging") as staging_dir:
            staging_location = staging_dir / self.name
            yield staging_location
            staging_location.rename_to(self)
