"""Exact substring deduplication with a sparse suffix array.

A *window* is a string of ``min_length`` bytes within one text. A byte is removed if it lies in a
window that also occurs anywhere else. Sorting every suffix would shuffle hundreds of times the
corpus size, so only the suffixes that can reveal a duplicate are sorted. The result is still exact:

1. Each window has an *anchor*, the position of its fixed-length gram with the lowest hash (its
   minimizer). Identical windows have identical grams at identical offsets. Adjacent windows usually
   share an anchor, and together they form a *region*.
2. Only hashes are shuffled to find the grams that occur more than once. Identical regions form one
   *variant*. Two occurrences are enough to detect a duplicate, so at most two are fetched.
3. Variants are grouped by gram. Deep-shallow sorting orders the suffixes that start at their
   anchors, and likewise the reversed prefixes before the anchors. A window is a duplicate if and
   only if another occurrence is close enough to it in both orders, as determined by the longest
   common prefix (LCP) arrays.
4. The duplicate span of each variant is joined back to all its occurrences.

To keep the first copy of a passage, occurrences also carry a corpus-order sort key (``place``), and
a window is a duplicate only if it also occurs earlier. A variant's last occurrence then represents
all but the first, whose sort key it stores in ``spared``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from basketcast.llm.arrays import split_batches
from basketcast.llm.runtime import (
    ROW_KEY_TYPE,
    Batches,
    map_arrow_batches,
    map_groups,
    row_key,
    get_shuffle_partitions,
    materialize,
    materialize_with_cleanup,
    unique_column_name,
    utf8_bytes,
)
from basketcast.llm.suffix_sorting import common_prefix_length, deep_shallow_sort
from basketcast.operators.groups import split_oversized

MIN_LENGTH = 400
MAX_GROUP_VARIANTS = 20_000

# Long texts are scanned in overlapping segments, within which a position fits into 16 bits.
_SEGMENT_SIZE = 2**16
_HASH_BASE = 0x9E3779B97F4A7C15
# An oversized group is split into this many bands of anchor offsets at each recursion level.
_NUM_BANDS = 16
_SMALL_GROUP_VARIANTS = 500

_ANCHOR_REGIONS_SCHEMA = (
    f"document {ROW_KEY_TYPE}, variant binary, gram long, start long, length long, anchor long, "
    "copies long, overhang long"
)
_OCCURRENCES_SCHEMA = (
    "gram long, variant binary, anchor long, text binary, place binary, spared binary"
)
_BAND_PARTS_SCHEMA = f"parent binary, shift long, {_OCCURRENCES_SCHEMA}"
_VARIANT_SPANS_SCHEMA = "variant binary, spared binary, begin long, end long"


def with_repeated_spans(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    max_group_variants: int = MAX_GROUP_VARIANTS,
    *,
    keep_first: bool = False,
) -> DataFrame:
    """Add ``repeated_spans``, the maximal ``(begin, end)`` ranges of duplicated bytes in ``text``.

    All occurrences of a window count, including overlapping ones and those in the same text, but
    windows never cross documents. Null text is treated as empty and has no spans. Duplicate rows
    match each other. Null or duplicate ``doc_id`` values are allowed. Other columns are preserved,
    but an existing ``repeated_spans`` is overwritten. Very long texts are scanned in full, in
    overlapping segments. Empty input produces empty output.

    With ``keep_first``, a window is a duplicate only if it also starts earlier, either in the same
    text or in one with a smaller id. Null ids sort last, and ties are broken by text hash.
    Duplicate rows are then treated as one document and all get the same spans, and a periodic text
    keeps its first period.

    To limit skew, a gram with more variants than the per-partition average, or than
    ``max_group_variants``, is split across tasks. This does not change the result.
    """
    if not 1 <= min_length <= _SEGMENT_SIZE // 2:
        raise ValueError(f"min_length must lie between 1 and {_SEGMENT_SIZE // 2}")
    texts = documents.select(
        row_key().alias("document"), utf8_bytes("text").alias("text")
    )
    find_spans = partial(_find_spans, texts, min_length, max_group_variants, keep_first)
    key_col = unique_column_name(documents, "key")
    spans_col = unique_column_name(documents, "found")
    spans = materialize_with_cleanup(
        documents.sparkSession, "repeats", find_spans
    ).toDF(key_col, spans_col)
    # Never broadcast the spans: they grow with the corpus and are far larger in memory than on disk.
    return (
        documents.withColumn(key_col, row_key())
        .join(spans.hint("merge"), key_col, "left")
        .withColumn("repeated_spans", F.coalesce(spans_col, F.array()))
        .drop(key_col, spans_col)
    )


def remove_repeats(
    documents: DataFrame, min_length: int = MIN_LENGTH, *, keep_first: bool = False
) -> DataFrame:
    """Remove the spans found by ``with_repeated_spans`` from each document's ``text``.

    A character is removed if any of its bytes is in a span. All rows and nulls are preserved.
    """
    backup_col = unique_column_name(documents, "saved")
    renamed = documents.withColumnRenamed("repeated_spans", backup_col)
    return (
        with_repeated_spans(renamed, min_length, keep_first=keep_first)
        .withColumn("text", text_outside_spans("text", "repeated_spans"))
        .drop("repeated_spans")
        .withColumnRenamed(backup_col, "repeated_spans")
    )


def text_outside_spans(text_col: str, spans_col: str) -> Column:
    """Return the text without the characters that overlap a span, preserving nulls."""
    remaining = bytes_outside_spans(text_col, spans_col, whole_characters=True)
    return F.when(F.col(text_col).isNotNull(), remaining.cast("string"))


def bytes_outside_spans(
    text_col: str, spans_col: str, whole_characters: bool = False
) -> Column:
    """Return the bytes of a text that lie outside its sorted, disjoint spans."""

    def remove_spans(content: bytes, spans: list[dict[str, int]]) -> bytes:
        bounds = [
            0,
            *(bound for span in spans for bound in span.values()),
            len(content),
        ]
        parts = [
            content[begin:end]
            for begin, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]
        if whole_characters:
            parts = [part.decode(errors="ignore").encode() for part in parts]
        return b"".join(parts)

    @F.arrow_udf("binary")
    def cut_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(remove_spans, contents.to_pylist(), spans.to_pylist()), pa.binary()
        )

    # Avoid sending texts without spans to the Python worker. Unless the UDF is marked
    # non-deterministic, Spark evaluates it a second time for any filter on its result.
    has_spans = F.size(spans_col) > 0
    udf_input = F.when(has_spans, utf8_bytes(text_col)).otherwise(F.lit(b""))
    remaining = cut_spans.asNondeterministic()(udf_input, spans_col)
    return F.when(has_spans, remaining).otherwise(utf8_bytes(text_col))


def _find_spans(
    texts: DataFrame, window: int, limit: int, keep_first: bool
) -> DataFrame:
    find_shared = partial(_find_shared_regions, texts, window)
    regions = materialize_with_cleanup(
        texts.sparkSession, "shared-stretches", find_shared
    )
    variants = materialize(_fetch_variants(texts, regions, keep_first), "variants")
    variants_per_partition = variants.count() // get_shuffle_partitions(
        texts.sparkSession
    )
    limit = min(limit, max(variants_per_partition, _SMALL_GROUP_VARIANTS))
    variant_spans = _find_variant_spans(
        variants, window, _anchor_offset_count(window), limit, keep_first
    )
    # Only the first in a run of identical regions can be kept; the next follows its last window.
    is_retained = _anchor_sort_key(F.col("start"), keep_first) == F.col("spared")
    skip_bytes = F.when(is_retained, F.col("length") - window + 1).otherwise(0)
    duplicates = regions.join(variant_spans, "variant").where(
        skip_bytes <= F.col("overhang")
    )
    spans = duplicates.select(
        "document",
        (F.col("start") + F.col("begin") + skip_bytes).alias("begin"),
        (F.col("start") + F.col("end") + F.col("overhang")).alias("end"),
    )
    return _merge_spans(spans)


def _anchor_sort_key(start: Column, keep_first: bool) -> Column:
    """Build a binary key that sorts anchors by document and position; null if order is unused."""
    if not keep_first:
        return F.lit(None).cast("binary")
    doc_id = F.col("document.id")
    unsigned_id = F.coalesce(doc_id, F.lit(0)).bitwiseXOR(-(2**63))
    fields = (
        doc_id.isNull().cast("int"),
        unsigned_id,
        "document.text_hash",
        start + F.col("anchor"),
    )
    return F.unhex(F.format_string("%02x%016x%016x%08x", *fields))


def _anchor_offset_count(window: int) -> int:
    """Return the number of possible anchor offsets in a window.

    More offsets give fewer anchors, but shorter and more frequent grams.
    """
    return max(1, window * 16 // 25)


def _find_shared_regions(texts: DataFrame, window: int) -> DataFrame:
    """Return the regions whose gram occurs at more than one anchor."""
    regions = materialize(
        map_arrow_batches(
            texts, partial(_extract_anchor_regions, window), _ANCHOR_REGIONS_SCHEMA
        ),
        "stretches",
    )
    shared_grams = (
        regions.groupBy("gram")
        .agg(F.sum("copies").alias("anchors"))
        .where("anchors > 1")
    )
    return regions.join(
        materialize(shared_grams.select("gram"), "shared-grams"), "gram", "left_semi"
    )


def _extract_anchor_regions(window: int, batches: Batches) -> Batches:
    """Emit one row per region, collapsing each run of identical regions into a single row.

    ``overhang`` is the number of bytes by which a run extends past its first region.
    """
    for batch in split_batches(batches, "text"):
        row_indices, variants, regions = [], [], []
        for row_index, text in enumerate(batch["text"].to_pylist()):
            previous = None
            for gram, start, end, anchor in _iter_anchor_regions(text, window):
                variant = xxh3_128_digest(text[start:end])
                if variant == previous:
                    gram, run_start, length, anchor, copies, _ = regions[-1]
                    regions[-1] = (
                        gram,
                        run_start,
                        length,
                        anchor,
                        copies + 1,
                        start - run_start,
                    )
                else:
                    row_indices.append(row_index)
                    variants.append(previous := variant)
                    regions.append((gram, start, end - start, anchor - start, 1, 0))
        if row_indices:
            yield pa.record_batch(
                [
                    batch["document"].take(row_indices),
                    variants,
                    *np.array(regions, np.int64).T,
                ],
                [
                    "document",
                    "variant",
                    "gram",
                    "start",
                    "length",
                    "anchor",
                    "copies",
                    "overhang",
                ],
            )


def _iter_anchor_regions(
    text: bytes, window: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(gram_hash, start, end, anchor)`` per region; every window is in exactly one."""
    num_offsets = _anchor_offset_count(window)
    gram_length = window - num_offsets + 1
    powers, inverse_powers, positions = _rolling_hash_tables()
    for base in range(0, len(text) - window + 1, _SEGMENT_SIZE - window + 1):
        segment = np.frombuffer(text, np.uint8)[base : base + _SEGMENT_SIZE]
        prefix_sums = np.zeros(len(segment) + 1, np.uint64)
        np.cumsum(segment * powers[: len(segment)], out=prefix_sums[1:])
        grams = prefix_sums[gram_length:] - prefix_sums[:-gram_length]
        grams *= inverse_powers[: len(grams)]

        # Sliding minimum by doubling. The low bits hold the position, so ties go to the leftmost.
        minima = (grams >> 48).astype(np.uint32) << 16 | positions[: len(grams)]
        covered = 1
        while covered < num_offsets:
            step = min(covered, num_offsets - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step

        run_starts = [0, *(np.flatnonzero(minima[1:] != minima[:-1]) + 1).tolist()]
        anchors = minima[run_starts] & 0xFFFF
        hashes = grams[anchors].view(np.int64).tolist()
        runs = pairwise([*run_starts, len(minima)])
        for gram, (start, stop), anchor in zip(
            hashes, runs, anchors.tolist(), strict=True
        ):
            yield gram, base + start, base + stop + window - 1, base + anchor


@cache
def _rolling_hash_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the powers of the hash base and of its inverse (mod 2**64), and segment positions."""
    powers = np.cumprod(np.full(_SEGMENT_SIZE, _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(_SEGMENT_SIZE, pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    return powers, inverse_powers, np.arange(_SEGMENT_SIZE, dtype=np.uint32)


def _fetch_variants(
    texts: DataFrame, regions: DataFrame, keep_first: bool
) -> DataFrame:
    """Fetch the bytes of each variant's first occurrence and, if it has several, of its last."""

    def build_occurrence(start: Column) -> Column:
        sort_key = _anchor_sort_key(start, keep_first).alias("place")
        return F.struct(
            sort_key, "document", start.alias("start"), "length", "gram", "anchor"
        )

    first = build_occurrence(F.col("start"))
    last = build_occurrence(F.col("start") + F.col("overhang"))
    request = F.struct(
        "start", "length", "gram", "variant", "anchor", "place", "spared"
    )
    requests = (
        _first_and_last(regions.groupBy("variant"), first, last, F.sum("copies"))
        .groupBy("document")
        .agg(F.collect_list(request).alias("requests"))
    )
    requested_texts = texts.dropDuplicates(["document"]).join(
        materialize(requests, "requests"), "document"
    )
    return map_arrow_batches(
        requested_texts.select("text", "requests"),
        _read_requested_ranges,
        _OCCURRENCES_SCHEMA,
    )


def _first_and_last(
    groups: GroupedData, first: Column, last: Column, count: Column
) -> DataFrame:
    """Return a row for each group's minimum ``first`` and, if ``count`` > 1, maximum ``last``."""
    aggregated = groups.agg(
        F.min(first).alias("first"), F.max(last).alias("last"), count.alias("count")
    )
    candidates = F.array(
        F.col("first").withField("spared", F.lit(None).cast("binary")),
        F.col("last").withField("spared", F.col("first.place")),
    )
    selected = F.slice(candidates, 1, F.least("count", F.lit(2)).cast("int"))
    return aggregated.select("*", F.inline(selected)).drop("first", "last", "count")


def _read_requested_ranges(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        texts = batch["text"].to_pylist()
        requests = pa.RecordBatch.from_struct_array(batch["requests"].flatten())
        row_indices = np.repeat(
            np.arange(len(batch)), batch["requests"].value_lengths()
        )
        ranges = np.column_stack(
            [row_indices, requests["start"], requests["length"]]
        ).tolist()
        contents = [
            texts[row_index][start : start + length]
            for row_index, start, length in ranges
        ]
        yield requests.drop_columns(["start", "length"]).add_column(
            3, "text", pa.array(contents)
        )


def _find_variant_spans(
    variants: DataFrame, window: int, band: int, limit: int, keep_first: bool
) -> DataFrame:
    """Find each variant's duplicate spans, which apply to all its occurrences except ``spared``.

    The anchor offsets within a group lie in one band of width ``band``. Oversized groups are split
    recursively into narrower bands. Windows in a narrower band share more bytes, giving a longer
    gram, and have fewer bytes outside it, so more of them are identical. At width 1 the gram is the
    whole window and each group has a single variant.
    """
    regular, oversized = variants, None
    if band > 1:
        regular, oversized = split_oversized(variants, ["gram"], limit)
    match = partial(_match_variants, window, keep_first)
    spans = map_groups(regular, ["gram"], match, _VARIANT_SPANS_SCHEMA)
    if oversized is None:
        return spans

    band = -(-band // _NUM_BANDS)
    parts = materialize(
        map_arrow_batches(
            oversized, partial(_split_into_bands, window, band), _BAND_PARTS_SCHEMA
        ),
        "bands",
    )
    grouped = parts.groupBy("gram", "variant", "anchor", "text")
    sort_key = F.struct("place")
    occurrences = materialize(
        _first_and_last(grouped, sort_key, sort_key, F.count("*")), "band-variants"
    )
    part_spans = _find_variant_spans(occurrences, window, band, limit, keep_first)
    parent_spans = (
        parts.join(part_spans.withColumnRenamed("spared", "spared_part"), "variant")
        .where("spared_part IS NULL OR spared_part != place")
        .select(
            "parent",
            "spared",
            F.col("shift") + F.col("begin"),
            F.col("shift") + F.col("end"),
        )
    )
    return spans.union(parent_spans.distinct())


def _split_into_bands(window: int, band: int, batches: Batches) -> Batches:
    """Split each variant's windows into bands by anchor offset."""
    for batch in split_batches(batches, "text", 2**20):
        parts = []
        for row in batch.to_pylist():
            text, anchor = row["text"], row["anchor"]
            min_offset = anchor - (len(text) - window)
            for band_min in range(min_offset - min_offset % band, anchor + 1, band):
                band_max = min(band_min + band, _anchor_offset_count(window)) - 1
                shift = max(anchor - band_max, 0)
                content = text[shift : anchor - band_min + window]
                gram = text[anchor - band_min : anchor - band_max + window]
                parts.append(
                    {
                        **row,
                        "parent": row["variant"],
                        "shift": shift,
                        "gram": xxh3_64_intdigest(gram, band_min) - 2**63,
                        "variant": xxh3_128_digest(content),
                        "text": content,
                        "anchor": anchor - shift,
                    }
                )
        schema = pa.schema(
            [("parent", pa.binary()), ("shift", pa.int64()), *batch.schema]
        )
        yield pa.RecordBatch.from_pylist(parts, schema)


class _SuffixArray:
    """The sort order of a set of strings, with its longest common prefix (LCP) array."""

    def __init__(self, strings: Sequence[bytes]):
        order = deep_shallow_sort(strings)
        lcp = [common_prefix_length(strings[i], strings[j]) for i, j in pairwise(order)]
        self._shared = np.array([0, *lcp])
        self._rank = np.argsort(order)
        self.longest_match = np.maximum(self._shared, [*lcp, 0])[self._rank]

    def classes(self, indices: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return class ids that are equal for strings sharing the first ``prefix_length`` bytes."""
        return np.cumsum(self._shared < prefix_length)[self._rank[indices]]


def _match_variants(
    window: int, keep_first: bool, batch: pa.RecordBatch
) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    anchors = batch["anchor"].to_numpy()
    ranks = pc.rank(batch["place"], tiebreaker="dense").to_numpy()
    anchored_texts = list(zip(texts, anchors.tolist(), strict=True))
    suffixes = _SuffixArray([text[anchor:] for text, anchor in anchored_texts])
    prefixes = _SuffixArray([text[:anchor][::-1] for text, anchor in anchored_texts])

    # All windows of a variant contain its anchor, so the duplicated ones form a single span.
    begin = np.array(list(map(len, texts)))
    end = np.zeros(len(texts), np.int64)
    for offset in range(_anchor_offset_count(window)):
        suffix_length = window - offset
        candidates = np.flatnonzero(
            (prefixes.longest_match >= offset)
            & (suffixes.longest_match >= suffix_length)
        )
        if len(candidates) > 1:
            class_ids = prefixes.classes(candidates, offset) << 32 | suffixes.classes(
                candidates, suffix_length
            )
            duplicates = candidates[
                (
                    _has_earlier_duplicate(class_ids, ranks[candidates])
                    if keep_first
                    else _is_duplicated(class_ids)
                )
            ]
            begin[duplicates] = np.minimum(
                begin[duplicates], anchors[duplicates] - offset
            )
            end[duplicates] = np.maximum(
                end[duplicates], anchors[duplicates] + suffix_length
            )
    columns = {
        "variant": batch["variant"],
        "spared": batch["spared"],
        "begin": begin,
        "end": end,
    }
    spans = pa.record_batch(columns)
    if keep_first:
        return spans.filter(begin < end)
    # Both occurrences of a variant have the same span, so deduplicate by variant.
    unique_indices = np.unique(
        batch["variant"].dictionary_encode().indices, return_index=True
    )[1]
    return spans.take(unique_indices[begin[unique_indices] < end[unique_indices]])


def _is_duplicated(class_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the items whose class id occurs more than once."""
    _, inverse, counts = np.unique(class_ids, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _has_earlier_duplicate(class_ids: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the items that share a class id with a lower-ranked item."""
    inverse = np.unique(class_ids, return_inverse=True)[1]
    min_ranks = np.full_like(ranks, ranks.max())
    np.minimum.at(min_ranks, inverse, ranks)
    return ranks > min_ranks[inverse]


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and return a sorted array of spans per document."""
    window_spec = Window.partitionBy("document").orderBy("begin", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("begin") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window_spec))
        .groupBy("document", "run")
        .agg(
            F.struct(F.min("begin").alias("begin"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("document")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
