"""Conversions between Arrow list columns and NumPy matrices, for use inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert lists of ``width`` numbers to matrix rows. Raise ValueError for any other length."""
    if not np.all(
        pc.list_value_length(vectors).to_numpy(zero_copy_only=False) == width
    ):
        raise ValueError(f"every example must have exactly {width} features")
    return (
        pc.list_flatten(vectors)
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), width)
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow list column."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
