"""Convert array columns between Arrow and NumPy on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(
    column: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert an Arrow list column to a matrix with one row per list.

    If `width` is given, shorter lists are zero-padded. Otherwise the column must be non-empty
    and all lists must have the same length.
    """
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    if width is None:
        return values.reshape(len(column), len(values) // len(column))
    matrix = np.zeros((len(column), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(column).to_numpy()[:, None]] = values
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list column with one list per row."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least `min_rows` rows. The last may be smaller, but never empty."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += batch.num_rows
        if n_buffered_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer)
