"""NumPy helpers for processing a batch of vectors within a task."""

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a float64 matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), dim)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    return to_ragged_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def to_ragged_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Split flat values into an Arrow column of consecutive lists with the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, lengths.cumsum()).astype(np.int32), values
    )


def normalize_rows(matrix: np.ndarray, min_norm: float = 0.0) -> np.ndarray:
    """Divide each row by its L2 norm, or by `min_norm` if that is larger."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.maximum(norms, min_norm)[:, None]


def sum_by_label(matrix: np.ndarray, labels: np.ndarray, num_labels: int) -> np.ndarray:
    """Sum the rows for each label from 0 to `num_labels` - 1."""
    return np.stack(
        [np.bincount(labels, column, num_labels) for column in matrix.T], axis=1
    )
