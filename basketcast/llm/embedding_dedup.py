"""Near-duplicate embedding detection using learned binary hash codes.

Identical vectors are deduplicated first. Each distinct vector is encoded by iterative quantisation,
and each substring of its code is its key in one hash table. The tables store only ids and 32-byte
sketches. Vectors that share a bucket and lie within a Hamming radius become candidates, and the
original vectors are fetched only for candidates, to verify their cosine similarity. A pair is
counted only in the first table where it collides, so tasks can aggregate link counts and emit
spanning forests instead of pairs. Substring length grows with the size of the largest label, which
keeps buckets small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.arrays import (
    to_binary_array,
    unpack_binary_array,
    group_offsets,
    to_list_array,
)
from basketcast.llm.components import connected_components, merge_components
from basketcast.llm.quantizing import Quantizer
from basketcast.llm.runtime import (
    Batches,
    in_hash_sample,
    map_arrow_batches,
    map_groups,
    materialize,
    materialize_with_cleanup,
)
from basketcast.llm.vectors import (
    as_matrix,
    count_and_width,
    normalize_rows,
    is_valid_vector,
)

MIN_COSINE = 0.93
RECALL = 0.9995
SAMPLE_ROWS = 10_000
TILE_ROWS = 512

_BUCKET_ROWS = 256
_MIN_BITS, _MAX_BITS = 8, 31
_TILE_KEYS = ["label", "table", "bucket", "low", "high"]
_LINKS_SCHEMA = "node long, other long, links long"


def find_embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    *,
    recall: float = RECALL,
    sample_rows: int = SAMPLE_ROWS,
    tile_rows: int = TILE_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Link ``(vec_id, embedding, label)`` rows with the same label and cosine >= ``min_cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the smallest id in the connected component) and ``kept``. There are no false
    positives. A pair exactly at ``min_cosine`` is found with probability ``recall``, and more
    similar pairs with higher probability. The quantizer is fitted on at most ``sample_rows``
    vectors. Buckets larger than ``tile_rows`` are split into tiles across tasks, which does not
    change the result. With ``recall=1`` each label is a single bucket, which is exact but
    quadratic; a lower recall that hashing cannot achieve raises an error.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite component. Shorter vectors are zero-padded. Duplicate rows link to each other, and a
    row with a null id is never kept. Extra columns are ignored, and empty input gives empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall <= 1):
        raise ValueError("min_cosine and recall must be above 0 and at most 1")
    input_df = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding")
    is_valid = is_valid_vector("embedding") & F.col("label").isNotNull()

    def build_groups() -> DataFrame:
        distinct_vectors = (
            input_df.where(is_valid)
            .groupBy("label", "embedding")
            .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        )
        nodes = materialize(
            distinct_vectors.withColumn("node", F.monotonically_increasing_id()),
            "vectors",
        )
        quantizer = _fit_quantizer(nodes, min_cosine, recall, sample_rows, seed)
        tiles = _assign_tiles(nodes, quantizer, tile_rows)
        filter_candidates = partial(_filter_candidate_rows, quantizer)
        candidates = materialize(
            map_groups(tiles, _TILE_KEYS, filter_candidates, tiles.schema.toDDL()),
            "candidates",
        )
        candidate_vectors = candidates.join(
            nodes.select("node", "embedding", "copies"), "node"
        )
        links = map_groups(
            candidate_vectors,
            _TILE_KEYS,
            partial(_rerank, quantizer, min_cosine),
            _LINKS_SCHEMA,
        )
        links = materialize(links, "embedding-links")

        degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
        nodes_with_roots = (
            nodes.join(connected_components(links), "node", "left")
            .join(degrees, "node", "left")
            .withColumn("root", F.coalesce("root", "node"))
            .withColumn("n_links", F.col("copies") - 1 + F.coalesce("links", F.lit(0)))
        )
        nodes_with_roots = materialize(nodes_with_roots, "rooted-vectors")
        component_ids = nodes_with_roots.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        components = nodes_with_roots.join(materialize(component_ids, "firsts"), "root")
        return components.select("label", "embedding", "n_links", "component_id")

    groups = materialize_with_cleanup(
        embeddings.sparkSession, "embedding-groups", build_groups
    )
    valid_df = input_df.where(is_valid).join(groups, ["label", "embedding"])
    invalid_df = input_df.where(~is_valid).select("vec_id", F.lit(0), "vec_id")
    result = valid_df.select("vec_id", "n_links", "component_id").union(invalid_df)
    is_representative = F.col("vec_id") == F.col("component_id")
    return result.withColumn("kept", F.coalesce(is_representative, F.lit(False)))


def _fit_quantizer(
    nodes: DataFrame, min_cosine: float, recall: float, sample_rows: int, seed: int
) -> Quantizer:
    num_vectors, width = count_and_width(nodes, "embedding")
    if recall == 1 or num_vectors == 0:
        return Quantizer.exhaustive(width)
    sample_hash = F.xxhash64("embedding", F.lit(seed))
    sampled_df = nodes.select("embedding").where(
        in_hash_sample(sample_rows / num_vectors, sample_hash)
    )
    sample = as_matrix(
        sampled_df.orderBy(sample_hash).limit(sample_rows).toArrow()["embedding"], width
    )
    max_label_size = nodes.groupBy("label").count().agg(F.max("count")).first()[0]
    bits = min(
        max(math.ceil(math.log2(max_label_size / _BUCKET_ROWS)), _MIN_BITS), _MAX_BITS
    )
    return Quantizer.fit(normalize_rows(sample), bits, min_cosine, recall, seed)


def _assign_tiles(nodes: DataFrame, quantizer: Quantizer, tile_rows: int) -> DataFrame:
    """Bucket each sketch in every hash table, splitting large buckets into a tile per part pair."""

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            unit_vectors = normalize_rows(
                as_matrix(batch["embedding"], len(quantizer.centre))
            )
            codes = quantizer.substrings(unit_vectors)
            row_offsets = np.arange(len(batch) + 1)
            sketches = quantizer.sketches(codes)
            yield (
                batch.drop_columns("embedding")
                .append_column(
                    "sketch",
                    to_binary_array(sketches.ravel(), row_offsets * sketches.shape[1]),
                )
                .append_column(
                    "code", to_list_array(codes.ravel(), row_offsets * codes.shape[1])
                )
            )

    node_labels = nodes.select("node", "label")
    schema = f"{node_labels.schema.toDDL()}, sketch binary, code array<int>"
    encoded_df = materialize(
        map_arrow_batches(
            nodes.select(*node_labels.columns, "embedding"), encode, schema
        ),
        "codes",
    )
    entries = encoded_df.select(
        *node_labels.columns, "sketch", F.posexplode("code").alias("table", "bucket")
    )
    bucket_keys = ["label", "table", "bucket"]
    part_counts = entries.groupBy(*bucket_keys).agg(
        F.ceil(F.count("*") / tile_rows).alias("parts")
    )
    return (
        entries.join(
            materialize(part_counts.where("parts > 1"), "large-buckets"),
            bucket_keys,
            "left",
        )
        .fillna(1, ["parts"])
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns(
            {"low": F.least("part", "partner"), "high": F.greatest("part", "partner")}
        )
        .drop("parts", "partner")
    )


def _iter_candidate_pairs(
    quantizer: Quantizer, batch: pa.RecordBatch
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each tile's row slice and its pairs of sketches within the Hamming radius, if any.

    Pairs whose sketches show that they collided in an earlier hash table are skipped.
    """
    bits = quantizer.sketch_bits(
        unpack_binary_array(batch["sketch"])[0].reshape(len(batch), -1)
    )
    signs = 2 * bits.reshape(len(batch), -1).astype(np.float32) - 1
    codes = bits @ (1 << np.arange(quantizer.bits))
    min_dot_product = signs.shape[1] - 2 * quantizer.radius
    table, part, low, high = (
        batch[name].to_numpy() for name in ("table", "part", "low", "high")
    )
    for start, end in pairwise(group_offsets(batch, _TILE_KEYS).tolist()):
        if end - start < 2:
            continue
        tile = slice(start, end)
        low_rows, high_rows = (
            np.flatnonzero(part[tile] == side[start]) for side in (low, high)
        )
        in_radius = (
            signs[start + low_rows] @ signs[start + high_rows].T >= min_dot_product
        )
        rows, columns = (
            in_radius if low[start] < high[start] else np.triu(in_radius, 1)
        ).nonzero()
        left, right = _drop_seen_pairs(
            low_rows[rows], high_rows[columns], codes[tile, : table[start]]
        )
        if len(left):
            yield tile, left, right


def _drop_seen_pairs(
    left: np.ndarray, right: np.ndarray, earlier_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for codes in earlier_codes.T:
        if not len(left):
            break
        codes_differ = codes[left] != codes[right]
        left = left[codes_differ]
        right = right[codes_differ]
    return left, right


def _filter_candidate_rows(
    quantizer: Quantizer, batch: pa.RecordBatch
) -> pa.RecordBatch:
    is_candidate = np.zeros(len(batch), bool)
    for tile, left, right in _iter_candidate_pairs(quantizer, batch):
        is_candidate[tile][left] = is_candidate[tile][right] = True
    return batch.filter(is_candidate)


def _rerank(
    quantizer: Quantizer, min_cosine: float, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Verify pairs by cosine; return each linked vector's component root and degree per tile."""
    unit_vectors = normalize_rows(as_matrix(batch["embedding"], len(quantizer.centre)))
    nodes, copies, table = (
        batch[name].to_numpy() for name in ("node", "copies", "table")
    )
    codes = quantizer.substrings(unit_vectors)
    degrees = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    for tile, left, right in _iter_candidate_pairs(quantizer, batch):
        is_similar = (unit_vectors[tile] @ unit_vectors[tile].T)[
            left, right
        ] >= min_cosine
        codes_beyond_sketch = codes[tile, quantizer.sketch_tables : table[tile.start]]
        left, right = _drop_seen_pairs(
            left[is_similar], right[is_similar], codes_beyond_sketch
        )
        np.add.at(degrees[tile], left, copies[tile][right])
        np.add.at(degrees[tile], right, copies[tile][left])
        roots[tile] = tile.start + merge_components(
            np.arange(tile.stop - tile.start), left, right
        )
    return pa.record_batch(
        {"node": nodes, "other": nodes[roots], "links": degrees}
    ).filter(degrees > 0)
