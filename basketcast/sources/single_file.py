"""Write a single sorted text file of any size, for consumers that cannot read part files.

Spark sorts the lines and writes part files to a staging directory next to the target. File systems
that can relink blocks, such as HDFS, then concatenate them natively. On a shared mount, tasks copy
the parts in parallel, each to its own offset. Neither strategy sends all data through one process.
"""

from __future__ import annotations

import re
import shutil
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from basketcast.functions.csv_text import format_record
from basketcast.sources import filesystem
from basketcast.sources.tables import create_local_table
from basketcast.sources.versions import replace_with_backup

# Part file paths, in output order, mapped to their sizes in bytes.
PartSizes = dict[str, int]


def write_csv_file(
    df: DataFrame,
    path: str,
    sort_cols: Sequence[str] = (),
    *,
    separator: str = ",",
    header: bool = True,
    quote_text: bool = False,
    quote_names: bool = False,
) -> str:
    """Write ``df`` to a single delimited file using ``write_lines`` and return its path.

    Nulls are written as empty fields and numbers as plain decimals. Strings and column names are
    quoted only when necessary; set ``quote_text`` and ``quote_names`` to always quote them.
    """

    def format_column_name(name: str) -> str:
        skip_quoting = not quote_names and set(name).isdisjoint(f'{separator}"\r\n')
        return name if skip_quoting else '"{}"'.format(name.replace('"', '""'))

    header_line = (
        separator.join(map(format_column_name, df.columns)) if header else None
    )
    write_lines(
        df,
        format_record(df.schema, separator, quote_text),
        path,
        sort_cols,
        header_line,
    )
    return path


def write_lines(
    df: DataFrame,
    line_expr: Column,
    path: str,
    sort_cols: Sequence[str] = (),
    header: str | None = None,
) -> None:
    """Write one UTF-8 file with an optional header and one line per row, sorted by ``sort_cols``.

    Sorting reads ``df`` twice, so it should be materialized. The file becomes visible only when
    complete, and any existing file is backed up in ``<path>.earlier``. Object stores support
    neither concatenation nor random writes and are rejected before any work starts.
    """
    spark = df.sparkSession
    path = filesystem.qualify_path(spark, path)
    concat_parts, (folder, name) = _select_concat_strategy(spark, path), path.rsplit(
        "/", 1
    )
    if filesystem.is_folder(spark, path):
        raise IsADirectoryError(f"{path} is a folder")

    staging = filesystem.TemporaryFolder(spark, folder, f".{name}-draft")
    try:
        lines_df = (df.orderBy(*sort_cols) if sort_cols else df).select(line_expr)
        lines_df.write.text(f"{staging.path}/parts", compression="none", lineSep="\n")
        merged_path = f"{staging.path}/parts/whole"
        header_text = "" if header is None else f"{header}\n"
        concat_parts(
            spark,
            merged_path,
            header_text.encode(),
            _list_sorted_parts(spark, f"{staging.path}/parts"),
        )
        replace_with_backup(spark, path, merged_path)
    finally:
        staging.close()


def _select_concat_strategy(
    spark: SparkSession, uri: str
) -> Callable[[SparkSession, str, bytes, PartSizes], None]:
    if uri.startswith("file:"):
        return _copy_parts_in_parallel
    if filesystem.can_concatenate(spark, uri):
        return _concatenate
    raise OSError(
        f"The file system of {uri} cannot join files. Write to HDFS or to a folder that all "
        "executors have mounted, or deliver a folder of parts."
    )


def _list_sorted_parts(spark: SparkSession, folder: str) -> PartSizes:
    """List non-empty part files with their sizes, sorted by task number and then file number.

    Sorting by name would give the wrong order beyond 99,999 tasks.
    """

    def parse_part_numbers(name: str) -> list[int]:
        return list(map(int, re.fullmatch(r"part-(\d+)-.*c(\d+)\.txt", name).groups()))

    sizes = filesystem.file_sizes(spark, folder)
    names = (name for name in sizes if name.startswith("part-") and sizes[name])
    return {
        f"{folder}/{name}": sizes[name]
        for name in sorted(names, key=parse_part_numbers)
    }


def _concatenate(
    spark: SparkSession, whole: str, opening: bytes, parts: PartSizes
) -> None:
    filesystem.write_bytes(spark, whole, opening)
    filesystem.concatenate(spark, whole, list(parts))


def _copy_parts_in_parallel(
    spark: SparkSession, whole: str, opening: bytes, parts: PartSizes
) -> None:
    """Write the header bytes ``opening`` to the file ``whole``, then copy in the parts in parallel.

    Task retries are idempotent because they write the same bytes at the same offset.
    """
    target = whole.removeprefix("file:")
    offsets = list(accumulate(parts.values(), initial=len(opening)))
    with open(target, "xb") as file:
        file.write(opening)
        file.truncate(offsets[-1])

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, offset in zip(*batch.to_pydict().values()):
                with open(source.removeprefix("file:"), "rb") as part, open(
                    target, "r+b"
                ) as file:
                    file.seek(offset)
                    shutil.copyfileobj(part, file, 2**20)
            yield batch

    if parts:
        offsets_df = create_local_table(
            spark, zip(parts, offsets), "source string, offset long"
        )
        copied_df = offsets_df.repartition(len(parts)).mapInArrow(
            copy_parts, offsets_df.schema
        )
        copied_df.write.save(format="noop", mode="overwrite")
