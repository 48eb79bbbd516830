"""Shared model utilities: the error type and conversions between Arrow arrays and NumPy matrices."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringsieve.operators.ordering import exact_quantile


class ModelError(RuntimeError):
    """Raised when a model cannot be fitted to the data. Jobs fail rather than continue without that model's vote."""


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a NumPy matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def as_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a NumPy matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )


def apply_to_vectors(
    func: Callable[[np.ndarray], np.ndarray],
    vector_col: str,
    return_type: str,
    rows: int,
) -> Column:
    """Apply a matrix function to a vector column in chunks of ``rows`` rows to bound memory usage."""

    @F.arrow_udf(return_type)
    def apply(batch: pa.Array) -> pa.Array:
        matrix = as_matrix(batch)
        result = np.concatenate(
            [
                func(matrix[start : start + rows])
                for start in range(0, len(matrix), rows)
            ]
        )
        return pa.array(result) if result.ndim == 1 else as_list_array(result)

    return apply(vector_col)


def score_quantile(scored_df: DataFrame, score_col: str, quantile: float) -> float:
    """Return the exact, linearly interpolated quantile of ``score_col`` in a non-empty DataFrame."""
    return exact_quantile(scored_df, [], score_col, quantile, "cut").first()[0]
