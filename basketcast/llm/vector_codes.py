"""Compress vectors to a few bytes each with product quantisation.

Each vector is split into subvectors, and each subvector is replaced by the index of the nearest
centroid in its subspace's codebook. Codebooks are trained on all vectors with Lloyd's algorithm.
An iteration is one scan in which every task emits a partial sum and count per centroid, so the
vectors are never shuffled. Integer arithmetic keeps the result independent of partitioning and
retries.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketcast.llm.arrays import to_binary_array, unpack_binary_array, to_list_array
from basketcast.llm.grid_cells import CellSearch
from basketcast.llm.runtime import Batches, map_arrow_batches, get_shuffle_partitions
from basketcast.llm.vectors import all_finite, as_matrix, count_and_width
from basketcast.sources.filesystem import read_text, write_text
from basketcast.sources.versions import new_version, resolve_read_path

MAX_ENTRIES = 256

_SEARCH_ROWS = 8192


@dataclass(frozen=True)
class Codebooks:
    """Product quantisation codebooks in fixed point: a component x is stored as floor(scale * x).

    ``entries`` holds the centroids, indexed by subspace, centroid and dimension.
    """

    entries: np.ndarray
    scale: int

    @classmethod
    def fit(
        cls,
        embeddings: DataFrame,
        n_subspaces: int = 4,
        n_centroids: int = MAX_ENTRIES,
        n_iterations: int = 4,
        scale: int = 1024,
    ) -> Codebooks:
        """Train on all ``(vec_id, embedding)`` rows, seeded with the ``n_centroids`` smallest ids.

        Each iteration moves every centroid to the floored mean of its assigned subvectors; empty
        clusters keep their centroid. Vectors that are null or have a null or non-finite component
        are excluded. Shorter vectors, including empty ones, are zero-padded to the maximum length,
        rounded up to a multiple of ``n_subspaces``. Components large enough to overflow a 64-bit
        squared distance (above about 100,000 with the default settings) are clamped.

        Null ids sort last, ties are broken by the vector, and duplicate rows are all counted. With
        fewer than ``n_centroids`` vectors there are fewer centroids, and an empty table gives none.
        """
        if n_subspaces < 1 or scale < 1 or not 1 <= n_centroids <= MAX_ENTRIES:
            raise ValueError(
                f"parts and scale must be positive, and size 1 to {MAX_ENTRIES}"
            )
        vectors = embeddings.where(all_finite("embedding")).select(
            "vec_id", "embedding"
        )
        count, width = count_and_width(vectors, "embedding")
        codebooks = cls(
            np.zeros((n_subspaces, 0, -(-width // n_subspaces)), np.int64), scale
        )
        if count == 0:
            return codebooks
        seeds = (
            vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding")
            .limit(n_centroids)
            .toArrow()
        )
        codebooks = replace(codebooks, entries=codebooks._cut(seeds["embedding"]))
        for _ in range(n_iterations):
            codebooks = codebooks._refined(vectors.select("embedding"))
        return codebooks

    def encode(self, embeddings: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``label``, ``code`` and ``error`` for each vector valid for ``fit``.

        ``code`` has one byte per subspace: the index of the nearest centroid, the lowest on a tie.
        ``error`` is the sum of squared distances to those centroids, in fixed-point units. Null and
        duplicate ids and labels pass through, extra columns are ignored, and an empty table gives
        no rows. A vector longer than the fitted dimension raises an error.
        """
        valid_df = embeddings.where(all_finite("embedding")).select(
            "vec_id", "label", "embedding"
        )
        passthrough_ddl = valid_df.drop("embedding").schema.toDDL()
        return map_arrow_batches(
            valid_df, self._encode, f"{passthrough_ddl}, code binary, error long"
        )

    def decode(self, codes: DataFrame) -> DataFrame:
        """Return ``vec_id`` and the reconstructed ``embedding`` for each non-null ``code``."""
        valid_df = codes.where(F.col("code").isNotNull()).select("vec_id", "code")
        passthrough_ddl = valid_df.drop("code").schema.toDDL()
        return map_arrow_batches(
            valid_df, self._decode, f"{passthrough_ddl}, embedding array<double>"
        )

    def digest(self) -> str:
        """Return a SHA-256 of all centroids, so stored codes can identify their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks as a new version of ``path``."""
        shape = self.entries.shape
        entries = self.entries.ravel().tolist()
        content = {"scale": self.scale, "shape": shape, "entries": entries}
        with new_version(spark, path) as folder:
            write_text(spark, f"{folder}/codebooks.json", json.dumps(content))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Codebooks:
        """Load codebooks written by ``save``."""
        saved = json.loads(
            read_text(spark, f"{resolve_read_path(spark, path)}/codebooks.json")
        )
        return cls(
            np.array(saved["entries"], np.int64).reshape(saved["shape"]), saved["scale"]
        )

    def _cut(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Split vectors into fixed-point subvectors, indexed by subspace, vector and dimension."""
        n_subspaces, _, subspace_dim = self.entries.shape
        bound = math.isqrt(2**60 // (n_subspaces * subspace_dim)) / self.scale
        scaled = np.floor(
            as_matrix(vectors, n_subspaces * subspace_dim).clip(-bound, bound)
            * self.scale
        )
        return (
            scaled.reshape(-1, n_subspaces, subspace_dim)
            .swapaxes(0, 1)
            .astype(np.int64, order="C")
        )

    def _assign(self, batches: Batches) -> Iterator[tuple]:
        """Yield batch slices with their subvectors, nearest centroid ids and squared distances."""
        searchers = []
        for batch in batches:
            searchers = searchers or [CellSearch(codebook) for codebook in self.entries]
            for start in range(0, len(batch), _SEARCH_ROWS):
                rows = batch.slice(start, _SEARCH_ROWS)
                subvectors = self._cut(rows["embedding"])
                yield rows, subvectors, *np.stack(
                    list(map(CellSearch.nearest, searchers, subvectors)), axis=1
                )

    def _refined(self, vectors: DataFrame) -> Codebooks:
        partial_sums = map_arrow_batches(
            vectors, self._tally, "place long, total long, members long"
        )
        totals = (
            partial_sums.groupBy("place")
            .agg(F.sum("total"), F.sum("members"))
            .toArrow()
        )
        flat_indices, sums, counts = (column.to_numpy() for column in totals.columns)
        centroids = self.entries.copy()
        centroids.flat[flat_indices] = sums // counts
        return replace(self, entries=centroids)

    def _tally(self, batches: Batches) -> Batches:
        """Yield this task's partial sum and count for each component of each non-empty cluster."""
        sums, counts = np.zeros((2, *self.entries.shape), np.int64)
        for _, subvectors, assignments, _ in self._assign(batches):
            for subspace, (values, centroid_ids) in enumerate(
                zip(subvectors, assignments, strict=True)
            ):
                np.add.at(sums[subspace], centroid_ids, values)
                counts[subspace] += np.bincount(
                    centroid_ids, minlength=counts.shape[1]
                )[:, None]
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "place": flat_indices,
                "total": sums.flat[flat_indices],
                "members": counts.flat[flat_indices],
            }
        )

    def _encode(self, batches: Batches) -> Batches:
        for rows, subvectors, assignments, distances in self._assign(batches):
            offsets = np.arange(len(rows) + 1) * len(subvectors)
            yield (
                rows.drop_columns("embedding")
                .append_column(
                    "code",
                    to_binary_array(assignments.T.astype(np.uint8).ravel(), offsets),
                )
                .append_column("error", pa.array(distances.sum(axis=0)))
            )

    def _decode(self, batches: Batches) -> Batches:
        n_subspaces, _, subspace_dim = self.entries.shape
        for batch in batches:
            assignments = unpack_binary_array(batch["code"])[0].reshape(
                len(batch), n_subspaces
            )
            bin_midpoints = (
                self.entries[np.arange(n_subspaces), assignments].ravel() + 0.5
            ) / self.scale
            vectors = to_list_array(
                bin_midpoints, np.arange(len(batch) + 1) * n_subspaces * subspace_dim
            )
            yield batch.drop_columns("code").append_column("embedding", vectors)


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` per label, to the stored output of ``encode``.

    Null labels form one group. Labels are salted by id and the totals are joined back on the salted
    key, so that a frequent label does not cause skew.
    """
    n_salts = get_shuffle_partitions(codes.sparkSession)
    salted_df = codes.withColumn(
        "slice",
        F.struct("label", F.pmod(F.xxhash64("vec_id"), F.lit(n_salts)).alias("number")),
    )
    label_totals = (
        salted_df.groupBy("slice")
        .agg(F.sum("error").alias("label_error"))
        .withColumn(
            "label_error", F.sum("label_error").over(Window.partitionBy("slice.label"))
        )
    )
    return salted_df.join(label_totals, "slice").drop("slice")
