"""NumPy and Arrow helpers for code that runs on executors.

A ragged array is stored as flat ``values`` plus ``offsets``: segment ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_bounds(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of a ragged array. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key changes."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit hashes and the inverse indices, as ``np.unique`` does.

    ``sort`` is much faster than ``argsort``, so each index is packed into the low bits of its hash
    before sorting. A merge sort, which is linear on nearly sorted input, then fixes the order of
    the few hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        reorder = np.argsort(sorted_hashes, kind="stable")
        order = order[reorder]
        sorted_hashes = sorted_hashes[reorder]
    is_first = run_start_mask(sorted_hashes)
    inverse = np.empty(len(hashes), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return sorted_hashes[is_first], inverse


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers that mixes all bits."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def extend_hash(hashes: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Return each sequence's hash after appending the corresponding element of ``more``."""
    return splitmix64(hashes * np.uint64(0x9E3779B97F4A7C15) + more)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_ragged(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Serialize a ragged numeric array to a binary column, which Spark treats as opaque bytes."""
    offsets = np.array([0, len(values)]) if offsets is None else offsets
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view("u1")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_ragged(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a column produced by ``pack_ragged`` into values and offsets."""
    data, byte_offsets = flatten_bytes(column)
    return data.view(dtype), byte_offsets // np.dtype(dtype).itemsize


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def chunk_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive segments that total at most ``max_size`` values.

    Segments are never split, so an oversized segment gets its own slice.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(texts: pa.Array, max_bytes: int = 1 << 19) -> Iterator[pa.Array]:
    """Split a text column into chunks whose intermediate arrays fit in the CPU cache."""
    return (texts[chunk] for chunk in chunk_slices(flatten_bytes(texts)[1], max_bytes))


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds at most ``max_bytes`` of ``text``.

    An oversized document gets its own batch.
    """
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in chunk_slices(flatten_bytes(batch["text"])[1], max_bytes)
        )
