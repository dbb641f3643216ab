"""NumPy utilities for the ragged arrays that Python workers receive from Spark."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent index of each element in a flattened array with these segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def whole(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return an Arrow table or batch column as a single array, combining chunks if needed."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def unpack(
    strings: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack non-null binary strings into a flat numeric array and the string offsets into it."""
    strings = whole(strings.cast(pa.large_binary()))
    if not len(strings):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat values and offsets. Inverse of ``unpack``."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view("u1")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def uint64_windows(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian uint64, preserving lexicographic order.

    The data is zero-padded, and the result includes ``beyond`` extra positions past its end.
    """
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, ">u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective, non-linear mixing function to 64-bit integers. The high bits mix best."""
    mixed = values >> 29
    mixed ^= values
    mixed *= 0x9E3779B97F4A7C15
    return mixed


def sliding_reduce(
    values: np.ndarray, window_size: int, combine_fn, covered: int = 1
) -> np.ndarray:
    """Reduce each sliding window along the last axis in log(window_size) steps.

    Each input value already aggregates ``covered`` positions. The two partial windows passed to
    ``combine_fn`` may overlap.
    """
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = combine_fn(values[..., :-step], values[..., step:])
        covered += step
    return values


def window_hashes(hashes: np.ndarray, window_size: int, covered: int = 1) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``window_size`` hashes."""
    return sliding_reduce(
        hashes, window_size, lambda left, right: mix64(left) + right, covered
    )


def group_fingerprints(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal 128-bit values, given as two rows. Return the sort indices and group offsets."""
    order = np.argsort(fingerprints[0])
    high = fingerprints[0][order]
    low = fingerprints[1][order]
    if np.any((high[1:] == high[:-1]) & (low[1:] != low[:-1])):
        order = np.lexsort(fingerprints[::-1])
        low = fingerprints[1][order]
    return order, find_run_bounds(high, low)


def find_sorted(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query value in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(queries), -1)
    indices = np.searchsorted(sorted_keys, queries).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == queries, indices, -1)


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find in place. ``roots`` maps each element to the smallest member of its set."""
    while np.any(roots[left] != roots[right]):
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while np.any((grandparents := roots[roots]) != roots):
            roots[:] = grandparents
