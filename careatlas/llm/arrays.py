"""Utilities for ragged arrays: variable-length texts, words or id lists stored as a flat NumPy array plus offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

BYTE_DTYPE = np.dtype("u1")
ID_DTYPE = np.dtype("<u4")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row given the row sizes, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def flatten(
    array: pa.Array, dtype: np.dtype = BYTE_DTYPE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data of a string or binary array as flat values of ``dtype``, along with the row offsets."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
    values = np.frombuffer(data or b"", BYTE_DTYPE)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // dtype.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose rows are the ``values`` between consecutive ``offsets``. Inverse of ``flatten``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def concat_runs(array: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the rows between each pair of consecutive ``offsets`` into a single row."""
    values, row_offsets = flatten(array)
    return to_binary_array(values, row_offsets[offsets])


def split_runs(
    values: np.ndarray, offsets: np.ndarray, start_mask: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split rows where ``start_mask`` is set. Return the dictionary-encoded parts and each row's offset into them."""
    boundaries = np.append(start_mask, True)
    boundaries[offsets] = True
    split_points = np.flatnonzero(boundaries)
    return to_binary_array(values, split_points).dictionary_encode(), np.searchsorted(
        split_points, offsets
    )


def iter_balanced_ranges(
    offsets: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Partition the rows into ranges of similar size, each with at most ``target_size`` values plus one row."""
    split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // target_size) + 1)[1:-1]
    return pairwise(
        sorted({0, *np.searchsorted(offsets, split_points).tolist(), len(offsets) - 1})
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to about ``target_bytes`` of ``column`` each, to bound the memory used per batch."""
    for batch in batches:
        for start, stop in iter_balanced_ranges(
            flatten(batch[column])[1], target_bytes
        ):
            yield batch.slice(start, stop - start)


def compress_arrays(*arrays: np.ndarray) -> bytes:
    """Compress uint32 arrays. Values are split into byte planes, since bytes of equal significance are similar."""
    byte_widths = [
        (int(array.max(initial=0)).bit_length() + 7) // 8 for array in arrays
    ]
    parts = [
        np.array([len(arrays), *map(len, arrays), *byte_widths], ID_DTYPE).tobytes()
    ]
    for array, byte_width in zip(arrays, byte_widths):
        parts += [
            (array >> 8 * plane).astype(BYTE_DTYPE).tobytes()
            for plane in range(byte_width)
        ]
    return zstandard.compress(b"".join(parts), 1)


def decompress_arrays(compressed: bytes) -> list[np.ndarray]:
    """Restore the arrays compressed by ``compress_arrays``."""
    data = np.frombuffer(zstandard.decompress(compressed), BYTE_DTYPE)
    offset = ID_DTYPE.itemsize * (
        1 + 2 * int(data[: ID_DTYPE.itemsize].view(ID_DTYPE)[0])
    )
    arrays = []
    for length, byte_width in (
        data[ID_DTYPE.itemsize : offset].view(ID_DTYPE).reshape(2, -1).T.tolist()
    ):
        planes = np.zeros((length, ID_DTYPE.itemsize), BYTE_DTYPE)
        for plane in range(byte_width):
            planes[:, plane] = data[offset : offset + length]
            offset += length
        arrays.append(planes.view(ID_DTYPE).ravel())
    return arrays
