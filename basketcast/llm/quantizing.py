"""Binary codes from iterative quantisation (ITQ), split into substrings for multi-index hashing.

Based on Gong and Lazebnik, "Iterative Quantization" (2011), and Norouzi, Punjani and Fleet, "Fast
Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from basketcast.llm.vectors import normalize_rows

_ITERATIONS = 30
_NUM_PROBE_PAIRS = 20_000
_MAX_TABLES = 1024
_SKETCH_BITS = 256
# Centring balances the bits but widens the angle between close vectors, without limit if the centre
# is near them. The centre is therefore shrunk towards the origin, more strongly for small samples.
_MAX_CENTRE_NORM = 0.5
_CENTRE_PRIOR_ROWS = 1000


@dataclass(frozen=True)
class Quantizer:
    """Encodes unit vectors as one substring of ``bits`` bits per hash table.

    The first few substrings form the vector's *sketch*, which stays short regardless of the number
    of tables. Pairs whose sketches are more than ``radius`` apart in Hamming distance are skipped.
    """

    centre: np.ndarray
    projection: np.ndarray
    bits: int
    radius: int

    @classmethod
    def exhaustive(cls, width: int) -> Quantizer:
        """Create a quantizer with one table and one bucket, so that every pair is compared."""
        return cls(np.zeros(width), np.zeros((width, 1)), bits=1, radius=0)

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        bits: int,
        min_cosine: float,
        recall: float,
        seed: int = 0,
    ) -> Quantizer:
        """Learn rotations until there are enough tables to reach ``recall`` on worst-case pairs.

        Recall is measured on synthetic pairs at exactly ``min_cosine``, generated near the sample
        vectors. One rotation gives one bit per dimension, so longer codes use several, each with
        its own random initialisation. Raises ``ValueError`` if ``_MAX_TABLES`` tables cannot reach
        the target recall.
        """
        rng = np.random.default_rng(seed)
        centre = sample.sum(axis=0) / (len(sample) + _CENTRE_PRIOR_ROWS)
        centre /= max(1, np.linalg.norm(centre) / _MAX_CENTRE_NORM)
        left, right = (
            side - centre for side in _generate_threshold_pairs(sample, min_cosine, rng)
        )

        projection = np.empty((sample.shape[1], 0))
        num_tables = 0
        found = np.zeros(len(left), bool)
        distances = np.zeros(len(left), int)
        while found.mean() < recall:
            if num_tables == _MAX_TABLES:
                raise ValueError(
                    f"Hashing finds only {found.mean():.4f}; recall=1 compares all"
                )
            while projection.shape[1] < (num_tables + 1) * bits:
                projection = np.hstack(
                    [projection, learn_rotation(sample - centre, rng)]
                )
            hyperplanes = projection[:, num_tables * bits : (num_tables + 1) * bits]
            differing_bits = (
                (left @ hyperplanes > 0) != (right @ hyperplanes > 0)
            ).sum(axis=1)
            found |= differing_bits == 0
            distances += differing_bits * (num_tables < _SKETCH_BITS // bits)
            num_tables += 1
        radius = int(distances.max() + distances.std())
        return cls(centre, projection[:, : num_tables * bits], bits, radius)

    def substrings(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the code substrings, with one row per vector and one column per table."""
        signs = ((unit_vectors - self.centre) @ self.projection > 0).reshape(
            len(unit_vectors), -1, self.bits
        )
        return (signs @ (1 << np.arange(self.bits))).astype(np.int32)

    @property
    def sketch_tables(self) -> int:
        """The number of substrings in a sketch."""
        return min(self.projection.shape[1], _SKETCH_BITS) // self.bits

    def sketches(self, substrings: np.ndarray) -> np.ndarray:
        """Return each row's sketch, packed into bytes."""
        unpacked = (
            substrings[:, : self.sketch_tables, None] >> np.arange(self.bits)
        ) & 1
        return np.packbits(unpacked.reshape(len(substrings), -1), axis=1)

    def sketch_bits(self, sketches: np.ndarray) -> np.ndarray:
        """Unpack sketches into a bit array of shape ``(vectors, sketch_tables, bits)``."""
        unpacked = np.unpackbits(sketches, axis=1, count=self.sketch_tables * self.bits)
        return unpacked.reshape(len(sketches), -1, self.bits)


def learn_rotation(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that minimises quantisation error, the distance to the hypercube's vertices.

    Starts from a random rotation, then alternates between taking the signs and solving the
    orthogonal Procrustes problem for them.
    """
    rotation = np.linalg.qr(rng.normal(size=(centred.shape[1],) * 2)).Q
    for _ in range(_ITERATIONS):
        # Regularise slightly towards the current rotation to stabilise directions with no data.
        u, _, vt = np.linalg.svd(
            centred.T @ np.sign(centred @ rotation) + 1e-6 * rotation
        )
        rotation = u @ vt
    return rotation


def _generate_threshold_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Generate vector pairs with the given cosine similarity.

    Neither side is a sample vector: the rotations are fitted on those, which would inflate recall.
    """
    if sample.shape[1] == 1 or not len(sample):
        return (np.ones((1, sample.shape[1])),) * 2

    def perturb(vectors: np.ndarray) -> np.ndarray:
        noise = rng.normal(size=vectors.shape)
        orthogonal = normalize_rows(
            noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
        )
        return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal

    left = perturb(sample[rng.integers(len(sample), size=_NUM_PROBE_PAIRS)])
    return left, perturb(left)
