"""NumPy helpers for processing Arrow batches within a Spark task."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Intermediate arrays are tens of times larger than the text. This size keeps them cache-friendly.
SLICE_BYTES = 1 << 19

# SplitMix64 generator constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_aranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(count)` for each count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment delimited by `offsets`."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Compute `argsort` faster by presorting the hashes with indexes packed into their low bits."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
    approx_order = (packed & index_mask).view(np.int64)
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_binary_array(rows: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Split rows at `starts` and pack each segment as bytes so Spark transfers it as one value."""
    row_bytes = rows.itemsize * math.prod(rows.shape[1:])
    offsets = pa.array(np.append(starts, len(rows)) * row_bytes, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(rows.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def from_binary_array(binaries: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack the output of `to_binary_array` into a flat NumPy array."""
    if not len(binaries):
        return np.empty(0, dtype)
    if isinstance(binaries, pa.ChunkedArray):
        binaries = binaries.combine_chunks()
    return flatten_bytes(binaries)[0].view(dtype)


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most `SLICE_BYTES` of `text`, excluding its last row."""
    for batch in batches:
        byte_offsets = flatten_bytes(batch["text"])[1][:-1]
        splits = np.flatnonzero(is_run_start(byte_offsets // SLICE_BYTES))
        for start, stop in pairwise([*splits, len(batch)]):
            yield batch.slice(start, stop - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, column: str, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch key-sorted rows at the first `key` change after every `min_bytes` of `column`."""
    buffer, buffered_bytes, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        offsets = flatten_bytes(batch[column])[1]
        is_new_key = is_run_start(keys)
        is_new_key[0] = keys[0] != last_key
        splits = np.flatnonzero(is_new_key)
        split_offsets, start = offsets[splits], 0
        while (
            i := split_offsets.searchsorted(offsets[start] + min_bytes - buffered_bytes)
        ) < len(splits):
            yield pa.concat_batches([*buffer, batch.slice(start, splits[i] - start)])
            buffer, buffered_bytes, start = [], 0, splits[i]
        buffer.append(batch.slice(start))
        buffered_bytes = buffered_bytes + offsets[-1] - offsets[start]
        last_key = keys[-1]
    if buffer:
        yield pa.concat_batches(buffer)
