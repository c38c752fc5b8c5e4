"""Embedding vector helpers: validation, quantization and Arrow/NumPy conversion."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite elements."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce(all_finite, F.lit(False))


def quantize_vector(vector: Column, scale: int, offset: int = 0) -> Column:
    """Quantize each element x to floor(scale * x) + offset. Return null for a non-finite vector."""
    quantized = F.transform(
        vector, lambda x: F.floor(x.cast("double") * scale) + offset
    )
    return F.when(is_finite_vector(vector), quantized)


def as_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert equal-length Arrow lists with no nulls to a matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
