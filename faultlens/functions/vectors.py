"""Column expressions for embeddings, and Arrow/NumPy conversions used inside tasks."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_nonzero(vector: Column | str) -> Column:
    """Check that all elements are non-null and finite, and at least one is nonzero. Never returns null."""
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    # With no match, array_contains returns null rather than false if the array has null elements.
    has_no_missing_values = ~F.array_contains(vector, F.lit(math.nan).cast("float"))
    return F.coalesce(
        has_no_missing_values & (max_abs > 0) & (max_abs < math.inf), F.lit(False)
    )


def is_valid_vector(vector: Column | str, dimensions: int) -> Column:
    """Check that the vector has the given dimensions and is valid for cosine similarity."""
    return (F.size(vector) == dimensions) & is_finite_nonzero(vector)


def l2_norm(vector: Column | str) -> Column:
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a float64 matrix, one row per vector."""
    length_range = pc.min_max(pc.list_value_length(vectors)).as_py()
    if length_range["min"] != length_range["max"]:
        raise ValueError(
            f"embeddings have from {length_range['min']} to {length_range['max']} values"
        )
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), length_range["max"])


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors with ``to_matrix`` and L2-normalize each row. All-zero rows are left unchanged."""
    matrix = to_matrix(vectors)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=matrix, where=norms > 0)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array, one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
