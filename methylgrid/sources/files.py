"""File system utilities for any storage Spark can read: local disks, HDFS and object stores."""

from __future__ import annotations

import json
import re
import uuid
from contextlib import closing
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_MAGIC_BYTES = 4


class DataFile(NamedTuple):
    """A file to scan. ``uri`` is ``path`` in the format of Spark's ``_metadata.file_path``.

    ``magic`` holds the file's magic bytes, or None if it cannot be opened.
    """

    path: str
    uri: str
    size: int
    magic: bytes | None


def escape_glob(path: str) -> str:
    """Escape the characters in ``path`` that Spark's readers treat as glob syntax."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFileSystems:
    """Wrapper around a session's Hadoop file systems. It never overwrites or deletes files."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def require(self, path: str, description: str) -> None:
        """Raise ``FileNotFoundError`` unless ``path`` exists."""
        if not self.exists(path):
            raise FileNotFoundError(f"The {description} does not exist: {path}")

    def require_unused(self, directory: str) -> None:
        """Raise ``FileExistsError`` if ``directory`` exists and is not empty."""
        fs, hadoop_path = self._locate(directory)
        if fs.exists(hadoop_path) and len(fs.listStatus(hadoop_path)):
            raise FileExistsError(f"The output folder is already in use: {directory}")

    def absolute(self, path: str) -> str:
        """Return the fully qualified ``path``, which is independent of the working directory."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def data_files(self, path: str) -> list[DataFile] | None:
        """List the file at ``path``, or a directory's non-hidden files sorted by name.

        Returns None if ``path`` does not exist.
        """
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return None
        if _is_hidden(path) and fs.getFileStatus(hadoop_path).isFile():
            raise ValueError(
                f"Spark cannot read a file whose name starts with _ or .: {path}"
            )
        files = []
        for status in fs.listStatus(hadoop_path):
            child = status.getPath()
            child_path = child.toString()
            if not _is_hidden(child_path) and status.isFile():
                uri = self._path(child_path).toUri().toString()
                files.append(
                    DataFile(
                        child_path, uri, status.getLen(), _read_magic_bytes(fs, child)
                    )
                )
        return sorted(files)

    def children(self, directory: str) -> set[str]:
        """Return the names of a directory's files and subdirectories."""
        fs, hadoop_path = self._locate(directory)
        return {status.getPath().getName() for status in fs.listStatus(hadoop_path)}

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(f"The file already exists: {path}")
        temp_path = self._path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not fs.rename(temp_path, hadoop_path):
            raise FileExistsError(f"Another writer created the file first: {path}")

    def write_json(self, path: str, value: Any) -> None:
        """Create a small JSON file."""
        self.write_bytes(path, json.dumps(value, indent=2, ensure_ascii=False).encode())


def _read_magic_bytes(fs, hadoop_path) -> bytes | None:
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readNBytes(_MAGIC_BYTES))
    except Py4JJavaError:
        return None


def _is_hidden(path: str) -> bool:
    return path.rsplit("/", 1)[-1].startswith(("_", "."))
