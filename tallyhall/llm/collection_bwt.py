"""Column-wise suffix array construction for a collection of strings.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). Each iteration extends every
string's suffix one symbol to the left. The suffixes sorted so far are stored in a file, each with
its preceding symbol (the Burrows-Wheeler transform, BWT) and the length of its longest common
prefix (LCP) with the previous suffix. An iteration rewrites that file page by page, inserting one
suffix per string. The same scan yields the next insert positions, so suffixes are never compared.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhall.llm.arrays import is_run_start
from tallyhall.llm.task_files import resolve_filesystem

# `start` is the suffix's offset in the symbol array; an empty suffix starts at its string's end.
SUFFIX_ENTRY_DTYPE = np.dtype([("before", "<i4"), ("lcp", "<i4"), ("start", "<i4")])

# Sentinel BWT symbol for a suffix that spans its whole string. Real symbols are numbered from 1.
END = 0

PAGE_ENTRIES = 1 << 16


@dataclass(frozen=True)
class _SuffixColumn:
    """One iteration's suffixes, sorted by output position (`places`), with their successors' LCPs."""

    places: np.ndarray
    entries: np.ndarray
    next_lcps: np.ndarray


def iter_sorted_suffixes(
    symbols: np.ndarray, offsets: np.ndarray, folder: str
) -> Iterator[np.ndarray]:
    """Yield all suffixes in sorted order, as pages of `SUFFIX_ENTRY_DTYPE`.

    `offsets` delimits the non-empty strings in `symbols`. Ties are broken by string order.
    Temporary files are written to a new subdirectory of `folder`, which is deleted afterwards.
    """
    prev_symbols = np.append(END, symbols).astype(np.int32)
    num_strings = len(offsets) - 1
    empty_suffixes = _build_entries(prev_symbols[offsets[1:]], 0, offsets[1:])
    column = _SuffixColumn(
        np.arange(num_strings), empty_suffixes, np.zeros(num_strings, np.int32)
    )
    prev_symbols[offsets] = END
    symbol_counts = np.zeros(symbols.max(initial=0) + 1, np.int64)
    size = 0

    fs, temp_dir = resolve_filesystem(f"{folder}/{uuid.uuid4().hex}")
    fs.create_dir(temp_dir)
    try:
        fs.open_output_stream(f"{temp_dir}/0").close()
        while len(column.places):
            prev_path, size = f"{temp_dir}/{size}", size + len(column.places)
            np.add.at(symbol_counts, column.entries["before"], 1)
            with (
                fs.open_input_stream(prev_path) as source,
                fs.open_output_stream(f"{temp_dir}/{size}") as target,
            ):
                pages = _merge_column_into_file(source, target, column, size)
                column = _extend_suffixes(
                    pages, column, prev_symbols, symbol_counts, num_strings
                )
            fs.delete_file(prev_path)
        with fs.open_input_stream(f"{temp_dir}/{size}") as source:
            while page := source.read(PAGE_ENTRIES * SUFFIX_ENTRY_DTYPE.itemsize):
                yield np.frombuffer(page, SUFFIX_ENTRY_DTYPE)
    finally:
        fs.delete_dir(temp_dir)


def _build_entries(
    prev_symbols: np.ndarray, lcp: np.ndarray | int, start: np.ndarray
) -> np.ndarray:
    entries = np.empty(len(start), SUFFIX_ENTRY_DTYPE)
    entries["before"], entries["lcp"], entries["start"] = prev_symbols, lcp, start
    return entries


def _merge_column_into_file(
    source: pa.NativeFile, target: pa.NativeFile, column: _SuffixColumn, size: int
) -> Iterator[np.ndarray]:
    """Merge `source` and `column` into `target` (`size` entries), yielding each page written."""
    raw_dtype = np.dtype(f"V{SUFFIX_ENTRY_DTYPE.itemsize}")
    for page_start in range(0, size, PAGE_ENTRIES):
        page = np.empty(min(PAGE_ENTRIES, size - page_start), SUFFIX_ENTRY_DTYPE)
        inserts = slice(
            *column.places.searchsorted([page_start, page_start + len(page)])
        )
        is_existing = np.ones(len(page), bool)
        is_existing[column.places[inserts] - page_start] = False
        existing_bytes = source.read(
            np.count_nonzero(is_existing) * SUFFIX_ENTRY_DTYPE.itemsize
        )
        page.view(raw_dtype)[is_existing] = np.frombuffer(existing_bytes, raw_dtype)
        page[column.places[inserts] - page_start] = column.entries[inserts]
        lcp_updates = slice(
            *column.places.searchsorted([page_start - 1, page_start + len(page) - 1])
        )
        page["lcp"][column.places[lcp_updates] + 1 - page_start] = column.next_lcps[
            lcp_updates
        ]
        target.write(page.view(np.uint8))
        yield page


def _extend_suffixes(
    pages: Iterable[np.ndarray],
    column: _SuffixColumn,
    prev_symbols: np.ndarray,
    symbol_counts: np.ndarray,
    num_strings: int,
) -> _SuffixColumn:
    """Extend each suffix in the column by prepending its BWT symbol.

    Suffixes with the same BWT symbol keep their relative order when it is prepended (LF mapping).
    The LCP of two that become adjacent is 1 plus the minimum LCP between their old positions.
    """
    symbol_mask = np.zeros(len(symbol_counts), bool)
    symbol_mask[column.entries["before"]] = True
    symbol_mask[END] = False
    positions, entries, min_lcps = _find_occurrences(pages, symbol_mask)
    order = np.argsort(entries["before"], kind="stable")
    symbols = entries["before"][order]
    indexes = np.arange(len(order))
    is_start = is_run_start(symbols)
    ranks = indexes - np.maximum.accumulate(indexes * is_start)
    new_positions = (
        num_strings
        - symbol_counts[END]
        + (np.cumsum(symbol_counts) - symbol_counts)[symbols]
        + ranks
    )
    lcps = np.zeros(len(order) + 1, np.int32)
    repeat_idx = np.flatnonzero(~is_start)
    lcps[repeat_idx] = 1 + _range_minima(
        min_lcps, order[repeat_idx - 1] + 1, order[repeat_idx] + 1
    )
    new_idx = np.flatnonzero(np.isin(positions[order], column.places, kind="table"))
    starts = entries["start"][order[new_idx]] - 1
    return _SuffixColumn(
        new_positions[new_idx],
        _build_entries(prev_symbols[starts], lcps[new_idx], starts),
        lcps[new_idx + 1],
    )


def _find_occurrences(
    pages: Iterable[np.ndarray], symbol_mask: np.ndarray
) -> list[np.ndarray]:
    """Return each `symbol_mask` match's position, entry and minimum LCP since the previous match."""
    matches = []
    page_start = 0
    int32_max = np.iinfo(np.int32).max
    running_min = int32_max
    for page in pages:
        match_idx = np.flatnonzero(symbol_mask.take(page["before"]))
        lcps = np.concatenate([[running_min], page["lcp"], [int32_max]], dtype=np.int32)
        min_lcps = np.minimum.reduceat(lcps, np.append(0, match_idx + 2))
        matches.append((page_start + match_idx, page[match_idx], min_lcps[:-1]))
        page_start = page_start + len(page)
        running_min = min_lcps[-1]
    return [np.concatenate(parts) for parts in zip(*matches)]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range, using sparse table doubling."""
    minima = np.empty(len(starts), values.dtype)
    lengths = stops - starts
    width = 1
    while width <= lengths.max(initial=0):
        range_idx = np.flatnonzero((lengths >= width) & (lengths < 2 * width))
        minima[range_idx] = np.minimum(
            values[starts[range_idx]], values[stops[range_idx] - width]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
