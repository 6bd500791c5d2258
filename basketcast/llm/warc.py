"""Write and read indexed WARC archives.

Writing produces ``archives/*.warc.gz`` and ``index.parquet``, which holds the file, offset, length,
URL and payload digest of every record. To read, select index rows with any DataFrame operation.
The selection is sorted by file and offset, and nearby byte ranges are coalesced into one read, so
no archive is ever scanned. The index is committed last and references only complete files.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from basketcast.llm.arrays import split_batches
from basketcast.llm.blobs import AtomicFileWriter, require_empty_folder, open_file
from basketcast.llm.runtime import (
    Batches,
    map_arrow_batches,
    get_shuffle_partitions,
    materialize,
    utf8_bytes,
)
from basketcast.llm.warc_records import (
    REVISIT_PROFILE,
    Record,
    build_http_header,
    make_record_id,
    make_target_uri,
)
from basketcast.sources.filesystem import qualify_path
from basketcast.sources.workspace import scratch_scope

MIN_REVISIT_BYTES = 100
MAX_FILE_BYTES = 2**30
SLICE_BYTES = 2**26
MAX_GAP_BYTES = 2**16
MAX_READ_BYTES = 2**22

_MAX_FILE_RECORDS = 100_000
_PAGE_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "payload_digest": pa.string(),
}
_LOCATION_FIELDS = {"offset": pa.int64(), "length": pa.int64(), "file": pa.string()}
_INDEX_SCHEMA = pa.schema(
    {**_PAGE_FIELDS, "payload_bytes": pa.int64(), **_LOCATION_FIELDS}
)
_RECORD_SCHEMA = pa.schema(
    {**_PAGE_FIELDS, "refers_to": pa.int64(), "payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
    compression_level: int = 3,
) -> None:
    """Write one record per ``(page_id, url, html)`` row into a new or empty folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is written
    as a response, and its duplicates as revisit records that refer to it and store no payload.

    Null html becomes an empty payload, and a null or empty URL becomes ``urn:page:<page_id>``.
    Whitespace and non-ASCII characters in URLs are percent-encoded. Pages with a null id, and all
    rows tied for the smallest id, are responses. Large pages are never split across records.
    Extra columns are ignored, and an empty table gives an empty index.
    """
    spark = pages.sparkSession
    uri = require_empty_folder(spark, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    # Salt the key to spread the pages of a heavily duplicated payload across tasks.
    salted_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        utf8_bytes("html").alias("payload"),
        F.sha2(utf8_bytes("html"), 256).alias("digest"),
        F.pmod(F.xxhash64("page_id"), F.lit(get_shuffle_partitions(spark))).alias(
            "salt"
        ),
    )
    digest_window = Window.partitionBy("digest")
    originals = (
        salted_pages.where(
            F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
        )
        .groupBy("digest", "salt")
        .agg(
            F.min(F.struct("page_id", "url")).alias("first"),
            F.count("*").alias("pages"),
        )
        .withColumn("first", F.min("first").over(digest_window))
        .withColumn("pages", F.sum("pages").over(digest_window))
        .where("pages > 1")
        .drop("pages")
    )
    with scratch_scope():
        join_keys = ["digest", "salt"]
        joined_df = salted_pages.repartition(*join_keys).join(
            materialize(originals, "originals"), join_keys, "left"
        )
        sorted_df = joined_df.sortWithinPartitions("page_id", "url", "digest")
        write_partition = partial(
            _write_files, f"{uri}/archives", date, max_file_bytes, compression_level
        )
        map_arrow_batches(
            sorted_df, write_partition, from_arrow_schema(_INDEX_SCHEMA)
        ).write.parquet(f"{uri}/index.parquet")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of an archive folder, with one row per page."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index.parquet"
    )


def read_records(
    index_df: DataFrame, folder: str, max_gap_bytes: int = MAX_GAP_BYTES
) -> DataFrame:
    """Read the records for the given index rows as stored, so revisits have a null payload.

    Columns: ``page_id``, ``url``, ``record_type``, ``payload_digest``, ``refers_to`` and
    ``payload``, all parsed from the archives. A corrupt record fails the read.
    """
    spark = index_df.sparkSession
    # Index rows are much smaller than their records, so their size must not set the task count.
    ranges = (
        index_df.select("file", "offset", "length")
        .repartitionByRange(get_shuffle_partitions(spark), "file", "offset")
        .sortWithinPartitions("file", "offset")
    )
    read_partition = partial(
        _read_ranges, qualify_path(spark, f"{folder}/archives"), max_gap_bytes
    )
    return map_arrow_batches(ranges, read_partition, from_arrow_schema(_RECORD_SCHEMA))


def read_pages(
    index_df: DataFrame, folder: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Like ``read_records``, but resolve each revisit's payload from its original response.

    The response need not be in ``index_df``. To avoid skew, revisits of a frequent payload are
    salted across tasks, in slices that each produce about ``slice_bytes`` of output.
    """
    n_partitions = get_shuffle_partitions(index_df.sparkSession)
    is_revisit = F.col("record_type") == "revisit"
    revisits = index_df.where(is_revisit)
    required_slices = F.least(
        F.ceil(F.sum("payload_bytes") / slice_bytes), F.lit(n_partitions)
    ).alias("slices")
    slice_counts = materialize(
        revisits.groupBy("payload_digest").agg(required_slices), "revisit-slices"
    )
    originals = (
        read_index(index_df.sparkSession, folder)
        .where(~is_revisit)
        .join(slice_counts, "payload_digest", "left_semi")
        .dropDuplicates(["payload_digest"])
    )
    join_keys = ["payload_digest", "slice"]
    n_slices = F.coalesce("slices", F.lit(1))

    def read_salted_records(index_rows: DataFrame, salt: Column) -> DataFrame:
        records = read_records(index_rows, folder).join(
            slice_counts.where("slices > 1"), join_keys[0], "left"
        )
        return (
            records.withColumn("slice", salt)
            .drop("slices")
            .repartition(n_partitions, *join_keys)
        )

    payloads = read_salted_records(
        materialize(originals, "revisited"),
        F.explode(F.sequence(F.lit(0), n_slices - 1)),
    )
    references = read_salted_records(
        revisits, F.pmod(F.xxhash64("page_id"), n_slices)
    ).drop("payload")
    # Force a sort-merge join: Spark sizes the payloads by their index rows and might broadcast them.
    payloads = payloads.select(*join_keys, "payload").hint("merge")
    resolved_revisits = references.join(payloads, join_keys, "left").drop("slice")
    return read_records(index_df.where(~is_revisit), folder).unionByName(
        resolved_revisits
    )


def coalesce_ranges(
    ranges: Iterator[tuple[int, int]], max_gap: int, max_read: int = MAX_READ_BYTES
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(start, end)`` byte ranges so that nearby ones are fetched in one read."""
    group: list[tuple[int, int]] = []
    for start, end in ranges:
        if group and (start - group[-1][1] > max_gap or end - group[0][0] > max_read):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


class _ArchiveWriter:
    """Writer for one archive file, named by content hash so a task retry cannot corrupt it."""

    def __init__(self, uri: str, date: str, level: int):
        self.file = AtomicFileWriter(uri)
        self.entries = []
        self._date = date
        self._level = level
        self._digest = hashlib.sha256()

    def add(self, page: dict, duplicate_index: int) -> None:
        record = _build_page_record(page, duplicate_index, self._date)
        if not self.entries:
            self._append(_build_warcinfo_record(record, self._date))
        record_type = record.fields["WARC-Type"]
        payload_bytes = len(page["payload"])
        offset = self._append(record)
        location = (offset, self.file.size - offset)
        self.entries.append(
            (
                page["page_id"],
                page["url"],
                record_type,
                page["digest"],
                payload_bytes,
                *location,
            )
        )

    def publish(self) -> pa.RecordBatch:
        filename = f"pages-{self._digest.hexdigest()[:32]}.warc.gz"
        self.file.publish(filename)
        columns = [*zip(*self.entries, strict=True), [filename] * len(self.entries)]
        return pa.record_batch(columns, _INDEX_SCHEMA)

    def _append(self, record: Record) -> int:
        member = record.compressed(self._level)
        self._digest.update(member)
        return self.file.append(member)


def _write_files(
    uri: str, date: str, max_file_bytes: int, level: int, batches: Batches
) -> Batches:
    pages = (
        page
        for batch in split_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    writer = None
    for page, duplicates in groupby(pages):
        for duplicate_index, _ in enumerate(duplicates):
            writer = writer or _ArchiveWriter(uri, date, level)
            writer.add(page, duplicate_index)
            if (
                writer.file.size >= max_file_bytes
                or len(writer.entries) >= _MAX_FILE_RECORDS
            ):
                yield writer.publish()
                writer = None
    if writer:
        yield writer.publish()


def _build_warcinfo_record(first_record: Record, date: str) -> Record:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": make_record_id(first_record.fields["WARC-Record-ID"]),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: basketcast\r\nformat: WARC File Format 1.1\r\n")


def _build_page_record(page: dict, duplicate_index: int, date: str) -> Record:
    page_id = page["page_id"]
    url = page["url"]
    digest = page["digest"]
    original = page["first"]
    http_header = build_http_header(len(page["payload"]))
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(date, page_id, url, digest, duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": make_target_uri(url, page_id),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or page_id in (None, original["page_id"]):
        return Record(fields, http_header + page["payload"])
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(
            date, original["page_id"], original["url"], digest, 0
        ),
        "WARC-Refers-To-Target-URI": make_target_uri(
            original["url"], original["page_id"]
        ),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return Record(fields | revisit_fields, http_header)


def _read_ranges(uri: str, max_gap: int, batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for member in _fetch_members(uri, max_gap, batches):
        rows.append(row := _record_to_row(Record.parse(member)))
        buffered_bytes += len(member) + len(row[-1] or b"")
        if buffered_bytes >= MAX_READ_BYTES:
            yield pa.record_batch(list(zip(*rows, strict=True)), _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows, strict=True)), _RECORD_SCHEMA)


def _fetch_members(uri: str, max_gap: int, batches: Batches) -> Iterator[bytes]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for filename, file_entries in groupby(entries, lambda entry: entry["file"]):
        ranges = (
            (entry["offset"], entry["offset"] + entry["length"])
            for entry in file_entries
        )
        with open_file(uri, filename) as archive:
            for group in coalesce_ranges(ranges, max_gap):
                base_offset = group[0][0]
                content = archive.read_at(group[-1][1] - base_offset, base_offset)
                yield from (
                    content[start - base_offset : end - base_offset]
                    for start, end in group
                )


def _record_to_row(record: Record) -> tuple:
    record_type = record.fields["WARC-Type"]
    digest = record.fields["WARC-Payload-Digest"].removeprefix("sha256:")
    payload = record.payload if record_type == "response" else None
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"The payload of {record.fields['WARC-Record-ID']} fails its digest"
        )
    page_id = record.number("Page-ID")
    refers_to = record.number("Refers-To-Page-ID")
    return (
        page_id,
        record.fields["WARC-Target-URI"],
        record_type,
        digest,
        refers_to,
        payload,
    )
