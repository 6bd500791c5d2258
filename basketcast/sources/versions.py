"""Versioned outputs that are replaced without overwriting existing data.

An output is a directory of versions: ``v000001``, ``v000002`` and so on. A version is committed
once its marker file exists, and readers use the latest committed version. A rerun therefore
replaces an output atomically, a failed run leaves the last good version in place, and concurrent
readers are unaffected. The owner must expire old versions. Each output supports a single writer.

External tools are not version-aware, so their outputs are written to a fixed path by ``published``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from basketcast.sources.filesystem import (
    exists,
    find,
    read_text,
    rename,
    get_path_signature,
    write_text,
)

_COMMIT_MARKER = "_COMMITTED"
_SOURCES = "_SOURCES"


@contextmanager
def new_version(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield the path for a new version of ``output`` and commit it if the block succeeds."""
    latest_version = _get_latest_version_number(spark, output)
    if not latest_version and exists(spark, output):
        raise FileExistsError(
            f"{output} already holds something that is not a versioned output"
        )
    path = f"{output}/v{latest_version + 1:06}"
    yield path
    write_text(spark, f"{path}/{_COMMIT_MARKER}", "")


@contextmanager
def published(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a staging path and rename it to ``output`` if the block succeeds.

    Previously published data is backed up as the next version in ``<output>.earlier``. Any other
    data at ``output`` is left untouched and causes a ``FileExistsError``.
    """
    if exists(spark, output) and not exists(
        spark, f"{resolve_read_path(spark, output)}/{_COMMIT_MARKER}"
    ):
        raise FileExistsError(
            f"{output} already holds something that was not published there"
        )
    staging_path = f"{output}.earlier/draft-{uuid.uuid4().hex}"
    yield staging_path
    write_text(spark, f"{staging_path}/{_COMMIT_MARKER}", "")
    replace_with_backup(spark, output, staging_path)


def replace_with_backup(spark: SparkSession, output: str, draft: str) -> None:
    """Move a staged file or directory to ``output``, backing up existing data in ``.earlier``."""
    if exists(spark, output):
        backup_folder = f"{output}.earlier"
        rename(
            spark,
            output,
            f"{backup_folder}/v{_get_latest_version_number(spark, backup_folder) + 1:06}",
        )
    rename(spark, draft, output)


def get_or_build_version(
    spark: SparkSession, output: str, sources: str, build: Callable[[str], None]
) -> str:
    """Return the current version's path if it was built from ``sources``, else build a new one."""
    current_path = current_version(spark, output)
    if current_path and read_text(spark, f"{current_path}/{_SOURCES}") == sources:
        return current_path
    with new_version(spark, output) as path:
        build(path)
        write_text(spark, f"{path}/{_SOURCES}", sources)
    return path


def describe_sources(spark: SparkSession, folder: str, names: Iterable[str]) -> str:
    """Return a signature that changes when any named file or output in ``folder`` is replaced."""
    folder = resolve_read_path(spark, folder)
    paths = [resolve_read_path(spark, f"{folder}/{name}") for name in names]
    return "; ".join(f"{path}: {get_path_signature(spark, path)}" for path in paths)


def current_version(spark: SparkSession, output: str) -> str | None:
    """Return the path of the latest committed version, or ``None`` if there is none."""
    markers = find(spark, output, f"v*/{_COMMIT_MARKER}")
    return f"{output}/{markers[-1].split('/')[0]}" if markers else None


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest committed version, falling back to ``path`` itself."""
    return current_version(spark, path) or path


def _get_latest_version_number(spark: SparkSession, folder: str) -> int:
    names = (name for name in find(spark, folder, "v*") if re.fullmatch(r"v\d+", name))
    return max((int(name[1:]) for name in names), default=0)
