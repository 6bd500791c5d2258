"""Binary file I/O on shared storage for Spark tasks."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from basketcast.sources.filesystem import find, qualify_path


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return an output folder's fully qualified URI; raise FileExistsError if it is not empty."""
    if find(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty")
    return qualify_path(spark, folder)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, folder = _resolve_filesystem(folder_uri)
    return file_system.open_input_file(f"{folder}/{name}")


class AtomicFileWriter:
    """Writer that stages data in a hidden file, so a failed task never exposes partial output."""

    def __init__(self, folder_uri: str):
        self._file_system, self._folder = _resolve_filesystem(folder_uri)
        self._file_system.create_dir(self._folder)
        self._draft = f"{self._folder}/.draft-{uuid.uuid4().hex}"
        self._stream = self._file_system.open_output_stream(
            self._draft, buffer_size=2**20
        )
        self.size = 0

    def append(self, content: bytes) -> int:
        """Append bytes and return their start offset."""
        self._stream.write(content)
        self.size += len(content)
        return self.size - len(content)

    def publish(self, name: str) -> None:
        """Close the temporary file and rename it to ``name``.

        All attempts of a task must write identical content for a given name.
        """
        self._stream.close()
        self._file_system.move(self._draft, f"{self._folder}/{name}")
