"""Conversions between Arrow columns and flat NumPy arrays inside a task.

A ragged column is stored as a flat `values` array plus `offsets`: row i is
values[offsets[i] : offsets[i + 1]].
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

type ArrowColumn = pa.Array | pa.ChunkedArray

# Text is processed in slices of this size to bound Python worker memory.
SLICE_BYTES = 2 << 20


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most SLICE_BYTES of `text`, plus one row of any length."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(byte_lengths(batch["text"]))[:-1]
        starts = np.flatnonzero(run_start_mask(byte_offsets // SLICE_BYTES))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def byte_lengths(column: ArrowColumn) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for null."""
    return pc.binary_length(column).fill_null(0).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to cumulative offsets, starting at 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values`, returning the distinct values and the indices into them."""
    encoded = pc.dictionary_encode(pa.array(values))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def look_up(
    lookup_keys: np.ndarray, keys: np.ndarray, values: np.ndarray, default: int
) -> np.ndarray:
    """Return the value for each lookup key, or `default` if it is not in `keys`."""
    indices = (
        pc.index_in(pa.array(lookup_keys), pa.array(keys))
        .fill_null(len(keys))
        .to_numpy()
    )
    return np.append(values, values.dtype.type(default))[indices]


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's values as raw bytes into an Arrow binary column."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(
    column: ArrowColumn, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into values and offsets, treating null rows as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data = column.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(
        memoryview(data or b"")[byte_offsets[0] : byte_offsets[-1]], dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
