"""Shared helpers for embedding operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_valid_vector(vector_col: str) -> Column:
    """Check that a vector is non-null, non-zero and contains only finite numbers."""
    is_finite = forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return coalesce(is_finite & exists(vector_col, lambda x: x != 0), lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack valid vectors as rows of a float64 matrix, zero-padding shorter ones."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dimensions))
    value_mask = np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = vectors.flatten().to_numpy()
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero rows, rescaling first to avoid overflow or underflow when squaring."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
