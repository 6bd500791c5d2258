"""Helpers for validating embedding columns and converting them to NumPy matrices in a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.llm.arrays import expand_counts


def all_finite(vector_col: str) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    return F.coalesce(
        F.forall(vector_col, lambda value: F.abs(value) < float("inf")), F.lit(False)
    )


def is_valid_vector(vector_col: str) -> Column:
    """Return whether a vector is ``all_finite`` and non-zero."""
    return all_finite(vector_col) & F.exists(vector_col, lambda value: value != 0)


def count_and_width(df: DataFrame, vector_col: str) -> tuple[int, int]:
    """Return the row count and the maximum vector length."""
    count, width = df.agg(F.count("*"), F.max(F.size(vector_col))).first()
    return count, width or 1


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding them to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(values) == len(vectors) * width:
        return values.reshape(-1, width)
    matrix = np.zeros((len(vectors), width))
    matrix[expand_counts(vectors.value_lengths().to_numpy())] = values
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit L2 norm, avoiding overflow and underflow at any magnitude."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
