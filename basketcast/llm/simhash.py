"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated before the search, so exact duplicates cost as much as a single
document. The distinct fingerprints are bucketed into cells: the bits are split into
``max_distance + 1`` blocks, so two fingerprints within that Hamming distance must match on at least
one block. Each task searches its cells with a Gray-order index and emits only a spanning forest of
the edges that it finds.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketcast.llm.arrays import group_offsets, split_batches
from basketcast.llm.components import connected_components, merge_components
from basketcast.llm.gray_index import GrayIndex, gray_rank
from basketcast.llm.runtime import (
    ROW_KEY_TYPE,
    Batches,
    map_arrow_batches,
    map_groups,
    replicate_rows,
    row_key,
    materialize,
    materialize_with_cleanup,
    utf8_bytes,
)
from basketcast.operators.groups import split_oversized

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_CELL_ROWS = 50_000

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    The text is lowercased (ASCII only) and split on ASCII whitespace. A bit is set if it is set in
    the XXH64 of more than half of the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, num_shingles, _SHINGLES_PER_BATCH):
        size = min(_SHINGLES_PER_BATCH, num_shingles - offset)
        shifted_words = (
            words[start : start + size] for start in range(offset, offset + width)
        )
        shingles = map(b" ".join, zip(*shifted_words, strict=True))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8", size
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(size, 64)
            .sum(0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group ``(doc_id, text)`` rows into connected components of similar fingerprints.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the group's
    smallest id), ``kept`` (whether this is the group's first document) and the row's ``key``.

    Null and blank texts have fingerprint 0 and are matched like any other text. Null ids sort last,
    so ``component_id`` is null only if every id in the group is null. Duplicate rows get identical
    results, extra columns are ignored, and empty input produces empty output. Long texts are not
    truncated.
    """
    texts_df = documents.select(
        row_key().alias("key"), utf8_bytes("text").alias("text")
    )
    schema = f"key {ROW_KEY_TYPE}, fingerprint long"
    fingerprints_df = materialize(
        map_arrow_batches(
            texts_df, partial(_fingerprint_batches, shingle_words), schema
        ),
        "simhashes",
    )

    def find_canonical_documents() -> DataFrame:
        nulls_last = F.struct(F.isnull("key.id").alias("unnamed"), "key")
        distinct_df = fingerprints_df.groupBy("fingerprint").agg(
            F.min(nulls_last).alias("first")
        )
        components_df = link_fingerprints(
            materialize(distinct_df, "distinct-simhashes"), max_distance
        )
        components_df = materialize(components_df, "simhash-roots")
        canonical_df = materialize(
            components_df.groupBy("root").agg(F.min("first").alias("first")), "firsts"
        )
        return (
            components_df.drop("first")
            .join(canonical_df, "root")
            .select("fingerprint", "first")
        )

    groups_df = materialize_with_cleanup(
        documents.sparkSession, "simhash-groups", find_canonical_documents
    )
    return fingerprints_df.join(groups_df, "fingerprint").select(
        F.col("key.id").alias("doc_id"),
        "fingerprint",
        F.col("first.key.id").alias("component_id"),
        (F.col("key") == F.col("first.key")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``group_near_duplicates``.

    If several rows share the group's smallest id, the tie is broken deterministically.
    """
    groups_df = group_near_duplicates(documents, shingle_words, max_distance)
    canonical_keys_df = (
        groups_df.where("kept").select("key", F.lit(1).alias("copies")).distinct()
    )
    return replicate_rows(documents, row_key(), canonical_keys_df)


def link_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, max_cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Add a ``root`` column with the smallest fingerprint in each row's connected component.

    ``fingerprint`` must be unique. Cells with more than about ``max_cell_rows`` rows are split
    recursively on their unmasked bits, which preserves all edges.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    oversized_df = df.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    cell_dfs, free_bits = [], 64
    while oversized_df is not None:
        level_df = materialize(
            _split_cells(oversized_df, max_distance + 1), "simhash-cells"
        )
        free_bits -= -(-free_bits // (max_distance + 1))
        leaf_cells_df, oversized_df = level_df, None
        if free_bits > max_distance:
            leaf_cells_df, oversized_df = split_oversized(
                level_df, ["mask", "cell"], max_cell_rows
            )
        cell_dfs.append(leaf_cells_df)

    search = partial(_search_cells, max_distance)
    all_cells_df = reduce(DataFrame.union, cell_dfs)
    edges_df = map_groups(
        all_cells_df, ["mask", "cell"], search, "node long, other long"
    )
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    joined_df = df.drop("root").join(roots_df, "fingerprint", "left")
    return joined_df.withColumn("root", F.coalesce("root", "fingerprint"))


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        fingerprints = [
            compute_simhash(text, shingle_words) for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {"key": batch["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
        )


def _split_cells(df: DataFrame, num_blocks: int) -> DataFrame:
    """Explode each row into one row per block of unmasked bits, adding that block to ``mask``."""

    def extend_masks(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        child_masks = [
            _extend_mask(mask, num_blocks) for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(child_masks, pa.list_(pa.int64())).take(encoded.indices)

    def add_child_masks(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.select(["fingerprint"]).append_column(
                "masks", extend_masks(batch["mask"])
            )

    masks_df = map_arrow_batches(
        df, add_child_masks, "fingerprint long, masks array<long>"
    )
    exploded_df = masks_df.select("fingerprint", F.explode("masks").alias("mask"))
    return exploded_df.withColumn(
        "cell", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )


def _extend_mask(mask: int, num_blocks: int) -> list[int]:
    free_bits = [bit for bit in (1 << np.arange(64)).tolist() if not mask & bit]
    return [mask | sum(free_bits[block::num_blocks]) for block in range(num_blocks)]


def _search_cells(max_distance: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    offsets = group_offsets(batch, ["mask", "cell"])
    cell_ends = np.repeat(offsets[1:], np.diff(offsets))
    codes = batch["fingerprint"].to_numpy().view(np.uint64)
    codes = codes[np.lexsort((gray_rank(codes), cell_ends))]

    roots = np.arange(len(codes))
    for left, right in GrayIndex(codes).pairs(max_distance, cell_ends):
        roots = merge_components(roots, left, right)
    signed_codes = codes.view(np.int64)
    forest = pa.record_batch({"node": signed_codes, "other": signed_codes[roots]})
    return forest.filter(roots != np.arange(len(codes)))
