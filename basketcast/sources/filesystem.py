"""Small-file utilities that use the Hadoop FileSystem API to support any storage Spark can read."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

_FILES_PER_CALL = 1000


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.isDirectory(hadoop_path)


def file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each file in ``folder``, keyed by file name."""
    file_system, hadoop_path = _open(spark, folder)
    statuses = file_system.listStatus(hadoop_path)
    return {status.getPath().getName(): status.getLen() for status in statuses}


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves consistently across the cluster."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to ``folder``."""
    escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", str(folder))
    file_system, hadoop_path = _open(spark, f"{escaped_folder}/{pattern}")
    paths = [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]
    depth = pattern.count("/") + 1
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def get_path_signature(spark: SparkSession, path: str) -> str:
    """Summarize a path's size, file count and modification time for cheap change detection."""
    file_system, hadoop_path = _open(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    modified_at = file_system.getFileStatus(hadoop_path).getModificationTime()
    return f"{summary.getLength()} bytes in {summary.getFileCount()} files at {modified_at}"


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    file_system, hadoop_path = _open(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new small file, creating parent directories as needed."""
    file_system, hadoop_path = _open(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file as a string."""
    return read_bytes(spark, path).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small UTF-8 file, creating parent directories as needed."""
    write_bytes(spark, path, text.encode())


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or directory, creating parent directories. ``new_path`` must not exist."""
    (file_system, source), (_, target) = _open(spark, path), _open(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"Could not move {path} to {new_path}")


def can_concatenate(spark: SparkSession, path: str) -> bool:
    """Return whether the file system supports native file concatenation."""
    file_system, hadoop_path = _open(spark, path)
    return file_system.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concatenate(spark: SparkSession, path: str, parts: Sequence[str]) -> None:
    """Append ``parts`` to ``path`` using native concatenation, which removes the part files.

    The parts must be non-empty and in the same directory as ``path``.
    """
    file_system, target = _open(spark, path)
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    for start in range(0, len(parts), _FILES_PER_CALL):
        batch = parts[start : start + _FILES_PER_CALL]
        sources = spark.sparkContext._gateway.new_array(path_class, len(batch))
        sources[:] = list(map(path_class, batch))
        file_system.concat(target, sources)


class TemporaryFolder:
    """A uniquely named temporary directory, deleted on ``close`` or at application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._created = _open(spark, self.path)
        self._file_system.mkdirs(self._created)
        self._file_system.deleteOnExit(self._created)

    def close(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._created, True)
        self._file_system.cancelDeleteOnExit(self._created)
