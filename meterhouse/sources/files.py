"""File utilities for any file system that Spark supports."""

from __future__ import annotations

import hashlib
import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession


def as_glob(path: str) -> str:
    """Escape glob metacharacters so ``path`` matches literally. Spark treats every input path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystemClient:
    """Wraps the Hadoop ``FileSystem`` for ``location``, supporting local folders, HDFS and object stores."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = self._class("org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """``path`` as Spark spells it in ``_metadata.file_path``: absolute, with a scheme, and percent-encoded."""
        return (
            self._path(self._system.makeQualified(self._path(path)).toString())
            .toUri()
            .toString()
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        return [
            posixpath.basename(path) for path in self.matching(f"{as_glob(folder)}/*")
        ]

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern))
        if not statuses:
            return []
        # Fetch all paths as a single string to avoid a Py4J round trip per entry.
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return sorted(
            self._class("scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\0")
            .split("\0")
        )

    def size(self, uri: str) -> int:
        """Return the size of a file in bytes, given its URI from ``DataFrame.inputFiles``."""
        return self._system.getFileStatus(
            self._path(self._class("java.net.URI")(uri))
        ).getLen()

    def total_size(self, folder: str) -> int:
        """Return the total size in bytes of all files under ``folder``."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named subfolder of ``parent`` that is deleted when the application exits."""
        folder = posixpath.join(parent, f"{prefix}-{uuid4().hex}")
        self.make_folder(folder)
        self._system.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def short_lived_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder of ``parent`` that is deleted when the ``with`` block exits."""
        folder = self.make_temporary_folder(parent, prefix)
        try:
            yield folder
        finally:
            self._system.delete(self._path(folder), True)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``. Raises ``FileExistsError`` instead of overwriting."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if ``path`` already exists."""
        temp_path = f"{path}.{uuid4().hex}.unfinished"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def _class(self, name: str) -> JavaClass:
        return getattr(self._jvm, name)


def input_file_sizes(df: DataFrame) -> Iterator[int]:
    """Return the size in bytes of each input file of ``df``. Sizes are fetched lazily."""
    return (
        FileSystemClient(df.sparkSession, uri).size(uri) for uri in df._jdf.inputFiles()
    )


def fingerprint(*dfs: DataFrame) -> str | None:
    """Hash the input files' paths, sizes and modification times. Return ``None`` if any DataFrame has no files."""
    uris = [sorted(df.inputFiles()) for df in dfs]
    if not all(uris):
        return None
    # Spark fetches file metadata in parallel and does not open the files unless their content is selected.
    paths = [as_glob(unquote(uri)) for uri in set(chain(*uris))]
    files_df = dfs[0].sparkSession.read.format("binaryFile").load(paths)
    (metadata_hash,) = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return hashlib.sha256(repr((uris, metadata_hash)).encode()).hexdigest()
