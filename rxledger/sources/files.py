"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
from contextlib import closing
from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._parse = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._text, self._path = path, self._parse(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return self._at(posixpath.join(self._text, name))

    def _at(self, path: str) -> Location:
        location = copy(self)
        location._text, location._path = path, self._parse(path)
        return location

    def absolute(self) -> str:
        """Return the fully qualified path, which does not depend on the session's working directory."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def modified_at(self) -> int:
        return self._system.getFileStatus(self._path).getModificationTime()

    def is_folder(self) -> bool:
        return self._system.getFileStatus(self._path).isDirectory()

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def create(self, content: str | bytes) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_file = self._at(f"{self._text}.{uuid4().hex}.draft")
        with closing(self._system.create(temp_file._path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or directory, failing if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(target._text)
        if not (
            self._system.mkdirs(target._path.getParent())
            and self._system.rename(self._path, target._path)
        ):
            raise OSError(f"Could not move {self._text} to {target._text}")

    def merge_into(self, target: Location) -> None:
        """Like :meth:`move_to`, but recursively merge the contents if both paths are directories."""
        if not (target.exists() and self.is_folder()):
            self.move_to(target)
            return
        for name in [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]:
            (self / name).merge_into(target / name)
