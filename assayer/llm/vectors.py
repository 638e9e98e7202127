"""Shared helpers for embedding operators: vector validation and conversion between Arrow lists and matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.llm.batches import to_list_array


def is_finite_vector(vector_col: Column | str) -> Column:
    """Check that a vector is non-empty and has no null, NaN or infinite elements. The result is never null."""
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    all_finite = F.forall(vector_col, lambda x: F.abs(x.cast("double")) < float("inf"))
    return F.coalesce((F.array_size(vector_col) > 0) & all_finite, F.lit(False))


def get_most_common_length(df: DataFrame, vector_col: str) -> int:
    """Return the most common vector length, choosing the largest on a tie, or 0 for empty input."""
    length_counts_df = df.groupBy(F.array_size(vector_col).alias("length")).count()
    return (
        length_counts_df.agg(F.max(F.struct("count", "length"))["length"]).first()[0]
        or 0
    )


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert Arrow lists of length ``dim`` to a float64 matrix with one row per list. Null lists are dropped."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        list_array.flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(list_array) - list_array.null_count, dim)
    )


def matrix_to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to Arrow lists. This is the inverse of ``vectors_to_matrix``."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
