"""Count all n-grams in a corpus into a compact table, sharded by n-gram hash.

One row per n-gram takes ten times the space of the source text. Instead, many n-grams are packed
into each shuffled row, and a shard's counts are stored as one compressed value per n-gram length.
Shards are built in a few passes over the text, each freeing its shuffle files before the next.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhall.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    counts_to_offsets,
    from_binary_array,
    mix64,
    is_run_start,
    argsort_hashes,
    split_text_batches,
)
from tallyhall.llm.tables import text_or_empty
from tallyhall.llm.words import TokenizedBatch
from tallyhall.sources.scratch import ScratchScope, materialize_bucketed

# Approximate bytes of text whose n-grams a task holds at once, including start and end markers.
PART_BYTES = 3 << 20
_MARK_BYTES = 16

# Each pass rescans all the text, so the number of passes is capped regardless of corpus size.
_SHARDS_PER_PASS, _MAX_PASSES = 8, 10

# Number of n-grams to buffer for map-side aggregation before the shuffle.
_BUFFER_ROWS = 1 << 18

# The leading `_SHARD_BITS` bits of a key determine its shard.
_SHARD_BITS = np.uint64(20)
_OWN_BITS = np.uint64(44)

_START, _END = np.uint64(1), np.uint64(2)

_COUNTS_SCHEMA = pa.schema(
    {
        "length": pa.int32(),
        "shard": pa.int32(),
        "entries": pa.binary(),
        "total": pa.int64(),
        "by_count": pa.list_(pa.int64()),
        "by_frequency": pa.list_(pa.int64()),
        "shorter": pa.binary(),
    }
)


@dataclass(frozen=True)
class NgramLayout:
    """Hashing and sharding scheme for n-grams of up to `order` words."""

    order: int
    shards: int

    def keys(self, ngrams: np.ndarray) -> np.ndarray:
        """Hash each n-gram to a 64-bit key. Highest-order n-grams share their context's shard."""
        keys = mix64(reduce(lambda acc, word: acc * GOLDEN_GAMMA + word, ngrams.T))
        if ngrams.shape[1] == self.order > 1:
            return (
                self.keys(ngrams[:, :-1]) >> _OWN_BITS << _OWN_BITS
                | keys >> _SHARD_BITS
            )
        return keys

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard of each key, using range partitioning."""
        return ((keys >> _OWN_BITS) * np.uint64(self.shards) >> _SHARD_BITS).astype(
            np.int32
        )


def count_ngrams(texts: DataFrame, order: int) -> tuple[DataFrame, NgramLayout]:
    """Count the n-grams in `text` into a table bucketed by `length` and `shard`.

    Decode `entries` with `unpack_entries`. Its columns are the sorted keys and their counts. Below
    `order`, a count is the number of distinct preceding words, and four more columns describe the
    n-gram as a context: the sum of its continuations' counts, and how many are 1, 2 and 3+.
    `total` is the sum of the counts, `by_count` is a histogram of counts (0 to 4, and 5+), and
    `by_frequency` is a histogram of `frequencies` in power-of-two bins.
    """
    spark = texts.sparkSession
    materialized: list[tuple[DataFrame, ScratchScope]] = []

    def materialize_counts(counts: DataFrame) -> DataFrame:
        scratch = cleanup.enter_context(ScratchScope(spark))
        counts = scratch.materialize(counts, "counts")
        materialized.append((counts, scratch))
        return counts

    def drain_counts() -> Iterator[DataFrame]:
        """Yield each part and free it once written, to avoid storing two full copies."""
        for counts, scratch in materialized:
            yield counts.drop("shorter")
            scratch.close()

    with ExitStack() as cleanup:
        with ScratchScope(spark) as text_scratch:
            texts = texts.select(text_or_empty().alias("text"))
            texts = text_scratch.materialize(texts, "texts", compression="zstd")
            layout = NgramLayout(order, estimate_partition_count(texts))
            parts = []
            for shards in _plan_shrinking_passes(layout.shards):
                partition_fn = partial(
                    _partition_highest_order, layout=layout, shards=shards
                )
                parts.append(
                    materialize_counts(
                        _shuffle_and_aggregate(texts, partition_fn, layout, order)
                    )
                )
        higher_order = reduce(DataFrame.union, parts)
        for length in range(order - 2, 0, -1):
            partial_counts = higher_order.select("shorter").dropna()
            partition_fn = partial(_partition_lower_order, layout=layout, length=length)
            higher_order = materialize_counts(
                _shuffle_and_aggregate(partial_counts, partition_fn, layout, length)
            )
        bucket_cols = ["length", "shard"]
        return (
            materialize_bucketed(
                spark, drain_counts(), "ngrams", layout.shards, bucket_cols
            ),
            layout,
        )


def estimate_partition_count(texts: DataFrame) -> int:
    """Estimate how many task-sized partitions are needed for the n-grams of the `text` column."""
    total_bytes = texts.agg(
        F.sum(octet_length("text").cast("bigint") + _MARK_BYTES)
    ).first()[0]
    return (total_bytes or 0) // PART_BYTES + 1


def plan_passes(num_partitions: int, per_pass: int, max_passes: int) -> list[range]:
    """Split partition ids into even ranges of up to `per_pass`, or more to fit `max_passes`."""
    num_passes = min(math.ceil(num_partitions / per_pass), max_passes)
    return [
        range(num_partitions * n // num_passes, num_partitions * (n + 1) // num_passes)
        for n in range(num_passes)
    ]


def hash_padded_tokens(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and offsets, padding texts with `order` start markers and an end marker."""
    words = TokenizedBatch.of(texts)
    offsets = counts_to_offsets(words.counts + order + 1)
    tokens = np.full(offsets[-1], _START)
    word_indices = np.arange(order, order + len(words.starts)) + words.owners() * (
        order + 1
    )
    tokens[word_indices], tokens[offsets[1:] - 1] = words.hashes(), _END
    return tokens, offsets


def unpack_entries(packed: pa.BinaryScalar) -> list[np.ndarray]:
    """Decode a packed value into columns. All but the first use the narrowest dtype that fits."""
    planes = pa.ipc.open_stream(packed.as_buffer()).read_next_batch()
    columns = []
    for name in dict.fromkeys(planes.column_names):
        plane_indices = sorted(planes.schema.get_all_field_indices(name))
        column = np.zeros(
            len(planes), np.min_scalar_type(256 ** len(plane_indices) - 1)
        )
        for byte, plane in enumerate(plane_indices):
            column.view(np.uint8)[byte :: column.itemsize] = planes[plane].to_numpy()
        columns.append(column)
    return [np.cumsum(columns[0], dtype=np.uint64), *columns[1:]]


def frequencies(counters: Sequence[np.ndarray]) -> np.ndarray:
    """Return a lower bound on each entry's frequency, as an n-gram or as a context."""
    return reduce(np.maximum, counters[:2])


def _plan_shrinking_passes(shards: int) -> list[range]:
    """Like `plan_passes`, but shrink later passes, whose shuffles share disk with earlier counts."""
    num_passes = len(plan_passes(shards, _SHARDS_PER_PASS, _MAX_PASSES))
    remaining = (
        math.ceil(shards * (n / num_passes) ** (4 / 3))
        for n in range(num_passes, -1, -1)
    )
    return [
        range(shards - before, shards - after) for before, after in pairwise(remaining)
    ]


def _pack_entries(rows: np.ndarray) -> bytes:
    """Serialize integer rows sorted by the first column, compressing each byte plane separately.

    The first column is delta-encoded because the deltas need fewer bytes than the hashes.
    """
    keys, *value_columns = rows.take(np.argsort(rows[:, 0], kind="stable"), axis=0).T
    planes, names = [], []
    for index, column in enumerate(
        [np.diff(keys, prepend=np.uint64(0)), *value_columns]
    ):
        for shift in range(0, int(column.max(initial=1)).bit_length(), 8):
            planes.append((column >> np.uint64(shift)).astype(np.uint8))
            names.append(str(index))
    batch = pa.record_batch(planes, names=names)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _shuffle_and_aggregate(
    source: DataFrame, partition_fn: Callable, layout: NgramLayout, length: int
) -> DataFrame:
    """Map `source` to (words, counters) rows with `partition_fn`, then shuffle and sum by shard."""
    width = length + (1 if length == layout.order else 5)

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.empty((0, width), np.uint64)
        for batch in batches:
            batch_rows = from_binary_array(batch["rows"], np.uint64).reshape(-1, width)
            rows = _sum_counters(np.concatenate([rows, batch_rows]), layout, length)
        records = _settle(rows, layout, length, batch["shard"][0].as_py())
        yield pa.RecordBatch.from_pylist(list(records), _COUNTS_SCHEMA)

    sharded = source.mapInArrow(partition_fn, "shard int, rows binary")
    return sharded.groupBy("shard").applyInArrow(
        aggregate_shard, from_arrow_schema(_COUNTS_SCHEMA)
    )


def _partition_highest_order(
    batches: Iterator[pa.RecordBatch], layout: NgramLayout, shards: range
) -> Iterator[pa.RecordBatch]:
    """Route each highest-order n-gram to its context and suffix shards, if they are in `shards`."""
    order = layout.order
    span = max(layout.order - 1, 1)

    def assign_shards(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shard = layout.shard_of(layout.keys(ngrams))
        return shard, (shard >= shards.start) & (shard < shards.stop)

    def extract_ngrams(batch: pa.RecordBatch) -> np.ndarray:
        tokens, _ = hash_padded_tokens(batch["text"], order)
        ngrams = sliding_window_view(tokens, order)
        _, in_pass = assign_shards(sliding_window_view(tokens, span))
        in_pass = in_pass[: len(ngrams)] | in_pass[-len(ngrams) :]
        ngrams = ngrams[in_pass & (ngrams[:, -1] != _START)]
        return np.column_stack([ngrams, np.ones(len(ngrams), np.uint64)])

    for rows in _buffer_rows(map(extract_ngrams, split_text_batches(batches))):
        rows = _sum_counters(rows, layout, order)
        context_shard, context_in_pass = assign_shards(rows[:, :span])
        suffix_shard, suffix_in_pass = assign_shards(rows[:, order - span : order])
        indices = np.flatnonzero(
            np.concatenate(
                [context_in_pass, suffix_in_pass & (suffix_shard != context_shard)]
            )
        )
        yield _to_shard_batch(
            rows.take(indices, axis=0, mode="wrap"),
            np.concatenate([context_shard, suffix_shard])[indices],
        )


def _partition_lower_order(
    batches: Iterator[pa.RecordBatch], layout: NgramLayout, length: int
) -> Iterator[pa.RecordBatch]:
    """Route partial lower-order counts, derived from higher-order n-grams, to their shards."""
    partial_counts = (
        np.column_stack(unpack_entries(packed))
        for batch in batches
        for packed in batch["shorter"]
    )
    for rows in _buffer_rows(partial_counts):
        rows = _sum_counters(rows, layout, length)
        yield _to_shard_batch(rows, layout.shard_of(layout.keys(rows[:, :length])))


def _buffer_rows(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (size := size + len(chunk)) >= _BUFFER_ROWS:
            rows, buffer, size = np.concatenate(buffer), [], 0
            yield rows
    if size:
        yield np.concatenate(buffer)


def _to_shard_batch(rows: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    sort_indices = np.argsort(shards, kind="stable")
    rows = rows.take(sort_indices, axis=0)
    shards = shards[sort_indices]
    run_starts = np.flatnonzero(is_run_start(shards))
    return pa.record_batch(
        {"shard": shards[run_starts], "rows": to_binary_array(rows, run_starts)}
    )


def _sum_counters(rows: np.ndarray, layout: NgramLayout, length: int) -> np.ndarray:
    keys = layout.keys(rows[:, :length])
    sort_indices = argsort_hashes(keys)
    run_starts = np.flatnonzero(is_run_start(keys[sort_indices]))
    aggregated = rows.take(sort_indices[run_starts], axis=0)
    for counter in range(length, rows.shape[1]):
        aggregated[:, counter] = np.add.reduceat(
            rows[:, counter][sort_indices], run_starts
        )
    return aggregated


def _settle(
    rows: np.ndarray, layout: NgramLayout, length: int, shard: int
) -> Iterator[dict]:
    """Yield a shard's output records. The highest order also finalizes the next lower order."""
    if length == layout.order > 1:
        suffix_rows = rows[layout.shard_of(layout.keys(rows[:, 1:length])) == shard]
        rows = rows[layout.shard_of(layout.keys(rows[:, : length - 1])) == shard]
        yield _stored(rows, layout, length, shard)
        rows = _derive_lower_order_counts(suffix_rows, rows, layout, length)
        length = length - 1
    observed = rows[rows[:, length] > 0]
    partial_counts = (
        _pack_entries(_derive_lower_order_counts(observed, observed, layout, length))
        if length > 1
        else None
    )
    yield _stored(rows, layout, length, shard) | {"shorter": partial_counts}


def _derive_lower_order_counts(
    suffix_rows: np.ndarray, context_rows: np.ndarray, layout: NgramLayout, length: int
) -> np.ndarray:
    """Aggregate distinct n-grams: `suffix_rows` by suffix and `context_rows` by context."""
    rows = np.zeros((len(suffix_rows) + len(context_rows), length + 4), np.uint64)
    suffix = rows[: len(suffix_rows)]
    context = rows[len(suffix_rows) :]
    count = context_rows[:, length]
    suffix[:, : length - 1], suffix[:, length - 1] = suffix_rows[:, 1:length], 1
    context[:, : length - 1] = context_rows[:, : length - 1]
    for counter, values in enumerate(
        [count, count == 1, count == 2, count > 2], length
    ):
        context[:, counter] = values
    return _sum_counters(rows, layout, length - 1)


def _stored(rows: np.ndarray, layout: NgramLayout, length: int, shard: int) -> dict:
    counters = rows[:, length:].T
    return {
        "length": length,
        "shard": shard,
        "entries": _pack_entries(
            np.column_stack([layout.keys(rows[:, :length]), *counters])
        ),
        "total": int(counters[0].sum()),
        "by_count": np.bincount(np.minimum(counters[0], 5).astype(int), minlength=6),
        "by_frequency": np.bincount(np.frexp(frequencies(counters))[1] - 1),
    }
