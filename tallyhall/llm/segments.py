"""Split texts into minimizer-based segments and find duplicate windows among them.

A window's anchor is its fixed-length substring with the smallest hash (a minimizer; Roberts et
al., 2004). Equal windows have the same anchor at the same offset. Consecutive windows usually share
an anchor, and the bytes covered by such a run form a segment. Each window belongs to one segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from tallyhall.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    concat_aranges,
    flatten_bytes,
    is_run_start,
)
from tallyhall.llm.collection_bwt import iter_sorted_suffixes

# Number of windows processed at a time, which bounds memory usage on long texts.
CHUNK_SIZE = 1 << 16

# Target number of symbols per window. Determines how many bytes form one suffix array symbol.
_SYMBOLS_PER_WINDOW = 25


def cut_segments(
    batches: Iterator[pa.RecordBatch], window: int, choices: int
) -> Iterator[pa.RecordBatch]:
    """Split each (`key`, `data`) row into segments, with `choices` candidate anchors per window.

    Each segment has its `start` and `length` in the text, the byte offset of its anchor within the
    segment (`lead`), and the `anchor` and `content` hashes.
    """
    max_length = CHUNK_SIZE + window
    powers = np.cumprod(np.full(max_length, GOLDEN_GAMMA))
    inverses = (
        np.cumprod(np.full(max_length, pow(int(GOLDEN_GAMMA), -1, 1 << 64), np.uint64))
        * GOLDEN_GAMMA
    )
    position_mask = np.uint64((1 << max_length.bit_length()) - 1)
    anchor_bytes = window - choices + 1
    for batch in batches:
        data, row_offsets = flatten_bytes(batch["data"])
        for chunk_start in range(0, len(data) - window + 1, CHUNK_SIZE):
            chunk = data[chunk_start : chunk_start + max_length - 1]
            prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
            hashes = prefix_sums[anchor_bytes:] - prefix_sums[:-anchor_bytes]
            hashes *= inverses[: len(hashes)]
            packed_keys = (hashes & ~position_mask) | np.arange(
                len(hashes), dtype=np.uint64
            )
            anchors = (_sliding_minima(packed_keys, choices) & position_mask).view(
                np.int64
            )
            rows, starts, stops = _find_anchor_runs(
                anchors, row_offsets - chunk_start, window
            )
            view, spans = memoryview(chunk), zip(starts.tolist(), stops.tolist())
            content_hashes = [
                xxhash.xxh3_64_intdigest(view[start:stop]) for start, stop in spans
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "start": chunk_start + starts - row_offsets[rows],
                    "length": stops - starts,
                    "lead": anchors[starts] - starts,
                    "anchor": hashes[anchors[starts]].view(np.int64),
                    "content": np.array(content_hashes, np.uint64).view(np.int64),
                }
            )


def find_duplicate_windows(
    segments: pa.RecordBatch, window: int, folder: str
) -> pa.RecordBatch:
    """Return the spans (`key`, `start`, `stop`) covered by duplicate windows in the segments.

    Symbols are byte blocks aligned to the anchor, so equal windows contain equal symbols. Adjacent
    suffix array entries with a long enough common prefix (LCP) share the same full symbols. The
    remaining bytes at either end of the window are then compared directly.
    """
    data, row_offsets = flatten_bytes(segments["data"])
    width = max(window // _SYMBOLS_PER_WINDOW, 1)
    min_lcp = (window - width + 1) // width
    alignment = segments["lead"].to_numpy() % width
    symbol_counts = (np.diff(row_offsets) - alignment) // width
    symbol_rows = np.repeat(np.arange(len(segments)), symbol_counts)
    symbol_offsets = (row_offsets[:-1] + alignment)[symbol_rows] + concat_aranges(
        symbol_counts
    ) * width
    symbols = _factorize_rows(_gather_bytes(data, symbol_offsets, width)) + 1
    suffixes = np.concatenate(
        list(iter_sorted_suffixes(symbols, counts_to_offsets(symbol_counts), folder))
    )

    matches_prev = suffixes["lcp"] >= min_lcp
    has_match = matches_prev | np.append(matches_prev[1:], False)
    group_ids = np.cumsum(~matches_prev, dtype=np.int32)[has_match]
    matched = suffixes["start"][has_match]
    match_starts = symbol_offsets[matched]
    match_rows = symbol_rows[matched]
    remainder = window - min_lcp * width
    match_stops = match_starts + min_lcp * width
    context = np.hstack(
        [
            _gather_bytes(data, match_starts - width, width),
            _gather_bytes(data, match_stops, remainder),
        ]
    )
    is_repeated = np.zeros(len(data) + 2, bool)
    for left in range(width):
        in_bounds = (match_starts - left >= row_offsets[match_rows]) & (
            match_starts - left + window <= row_offsets[match_rows + 1]
        )
        edge_bytes = context[in_bounds, width - left : width - left + remainder]
        codes = _factorize_rows(
            np.hstack([group_ids[in_bounds, None].view(np.uint8), edge_bytes])
        )
        is_repeated[
            1 + match_starts[in_bounds][np.bincount(codes)[codes] > 1] - left
        ] = True

    starts = np.flatnonzero(is_repeated[1:] & ~is_repeated[:-1])
    stops = np.flatnonzero(is_repeated[:-1] & ~is_repeated[1:]) + window - 1
    rows = row_offsets.searchsorted(starts, "right") - 1
    shift = segments["start"].to_numpy()[rows] - row_offsets[rows]
    spans = {
        "key": segments["key"].take(rows),
        "start": starts + shift,
        "stop": stops + shift,
    }
    return pa.record_batch(spans)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_anchor_runs(
    anchors: np.ndarray, row_offsets: np.ndarray, window: int
) -> list[np.ndarray]:
    """Return the row, start and stop of each run of windows that share an anchor within a text."""
    is_boundary = np.append(is_run_start(anchors), True)
    for positions in (row_offsets, row_offsets - window + 1):
        is_boundary[positions.clip(0, len(anchors))] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    stops = boundaries[1:] + window - 1
    rows = row_offsets.searchsorted(starts, "right") - 1
    return [column[stops <= row_offsets[rows + 1]] for column in (rows, starts, stops)]


def _gather_bytes(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return one row of `width` bytes per start offset. Out-of-bounds bytes are only padding."""
    padded = np.pad(data, width)
    return np.lib.stride_tricks.sliding_window_view(padded, width)[starts + width]


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Dictionary-encode byte rows as zero-based integer codes, one per distinct row."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(rows))]
    values = pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), buffers)
    return values.dictionary_encode().indices.to_numpy()
