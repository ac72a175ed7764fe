"""Moving array columns between Arrow and NumPy inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of arrays of one length, as a matrix with a row for each."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(-1, width)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of arrays."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
