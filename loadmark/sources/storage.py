"""Hadoop file system operations that Spark's readers and writers do not provide."""

import os
import uuid
from collections.abc import Callable
from contextlib import suppress
from io import BytesIO
from typing import Self

import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadmark.session import Records, as_arrow, materialize, scratch_folder


class Storage:
    """A wrapper for the file system of ``root``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._file_tools = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a file."""
        return self._files.isFile(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._files.mkdirs(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """List the entry names in a directory, non-recursively.

        A missing directory is treated as empty, as object stores have no empty directories.
        """
        if not self.exists(directory):
            return []
        statuses = self._files.listStatus(self._path(directory))
        return [path.getName() for path in self._file_tools.stat2Paths(statuses)]

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def create_once(self, path: str, content: str | bytes) -> bool:
        """Atomically create a file with ``content``; return False if it already exists."""
        # Spark's readers skip names that start with an underscore.
        temp_path = f"{path.rpartition('/')[0]}/_pending-{uuid.uuid4().hex}"
        self.write(temp_path, content.encode() if isinstance(content, str) else content)
        try:
            return self._claim(self._path(temp_path), self._path(path))
        finally:
            self._files.delete(self._path(temp_path), False)

    def last_number(self, get_path: Callable[[int], str], after: int) -> int:
        """Find the highest file sequence number without listing the directory.

        Files must be numbered consecutively starting at ``after`` + 1.
        """
        number, stride = after, 1
        while stride:
            if self.exists(get_path(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return number

    def _claim(self, src: JavaObject, dst: JavaObject) -> bool:
        """Link or rename ``src`` to ``dst`` unless ``dst`` exists; return whether it succeeded."""
        if self._files.getUri().getScheme() == "file":
            # A local rename could overwrite a concurrently created file; a hard link cannot.
            with suppress(OSError):
                os.link(src.toUri().getPath(), dst.toUri().getPath())
                return True
        return not self._files.exists(dst) and self._files.rename(src, dst)


class WorkFolder(Storage):
    """A unique temporary directory in shared storage, deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = scratch_folder(spark, prefix)
        super().__init__(spark, self.path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self._files.delete(self._path(self.path), True)

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in this directory. The result is valid while the directory exists."""
        return materialize(df, self.path)


def as_parquet(records: Records, schema: StructType) -> bytes:
    """Serialize a few metadata records to Parquet without the overhead of a Spark job."""
    buffer = BytesIO()
    pq.write_table(as_arrow(records, schema), buffer)
    return buffer.getvalue()


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so Spark's readers treat it literally."""
    return "".join(f"\\{char}" if char in "*?[]{}\\" else char for char in path)
