"""Distributed proportionate-fair (Pfair) scheduling (Baruah et al., 1996) for any number of slots.

For a source with normalized weight `w`, block `j` (zero-based) is released at slot `floor(j / w)`
and has the exclusive deadline `ceil((j + 1) / w)`. Each slot is assigned to the released block with
the earliest deadline, with ties broken by the lowest source index.

A slot range depends on earlier ranges only through its backlog: the blocks, at most one per source,
that are released but still pending at its start. All ranges are therefore first scheduled in
parallel with an empty backlog. Their unscheduled blocks determine the actual backlogs, in one step
per range, and the ranges are then rescheduled. The result is identical to a sequential pass.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyhall.settings import MIX_RANGE_SLOTS, shuffle_partitions

# (deadline, source index, block index), so that tuples sort in priority order.
Block = tuple[int, int, int]

_RANGE_SCHEMA = "start bigint, stop bigint, blocks array<array<bigint>>"

# Backlog propagation costs one step per source, which must stay small relative to the range size.
_MIN_SLOTS_PER_SOURCE = 16


def deadline(block: int, weight: int, total_weight: int) -> int:
    """Return a block's exclusive deadline slot, given its source's weight and the total weight."""
    return -(-(block + 1) * total_weight // weight)


def build_schedule(
    spark: SparkSession, weights: Sequence[int], num_slots: int
) -> DataFrame:
    """Assign a `source` (an index into `weights`) and `block` to each `slot` below `num_slots`."""
    range_size = max(MIX_RANGE_SLOTS.of(spark), _MIN_SLOTS_PER_SOURCE * len(weights))
    num_partitions = max(1, min(-(-num_slots // range_size), shuffle_partitions(spark)))
    ranges = spark.range(0, num_slots, range_size, num_partitions).selectExpr(
        "id AS start", f"least(id + {range_size:d}, {num_slots:d}) AS stop"
    )
    unscheduled = ranges.mapInArrow(
        partial(_compute_unscheduled_blocks, weights=weights), _RANGE_SCHEMA
    )
    sorted_ranges = unscheduled.repartition(1).sortWithinPartitions("start")
    backlogs = sorted_ranges.mapInArrow(
        partial(_compute_backlogs, weights=weights), _RANGE_SCHEMA
    )
    return backlogs.repartition(num_partitions).mapInArrow(
        partial(_assign_slots, weights=weights),
        "slot bigint, source bigint, block bigint",
    )


def schedule_range(
    weights: Sequence[int], start: int, stop: int, backlog: Sequence[Block] = ()
) -> tuple[list[Block], list[Block]]:
    """Return the blocks scheduled in `[start, stop)`, and the pending blocks in priority order."""
    total_weight = sum(weights)
    pending = sorted(backlog)
    scheduled = []
    first_blocks = enumerate(-(-start * weight // total_weight) for weight in weights)
    upcoming = sorted(
        (block * total_weight // weights[source], source, block)
        for source, block in first_blocks
    )
    for slot in range(start, stop):
        while upcoming[0][0] <= slot:
            _, source, block = upcoming[0]
            heapq.heappush(
                pending, (deadline(block, weights[source], total_weight), source, block)
            )
            heapq.heapreplace(
                upcoming,
                ((block + 1) * total_weight // weights[source], source, block + 1),
            )
        if pending:
            scheduled.append(heapq.heappop(pending))
    return scheduled, sorted(pending)


def propagate_backlog(
    weights: Sequence[int],
    start: int,
    stop: int,
    backlog: Sequence[Block],
    unscheduled: Sequence[Block],
) -> list[Block]:
    """Compute a range's outgoing backlog from its incoming `backlog`.

    `unscheduled` holds the blocks left pending when the range starts with an empty backlog.

    For any priority threshold, either blocks at or above it fill the whole range and only the
    excess remains, or none of them is pending at some slot, after which the backlog has no effect.
    Whichever case leaves more of those blocks pending applies.
    """
    total_weight = sum(weights)
    released_counts = [-(-stop * weight // total_weight) for weight in weights]
    last_released = [
        (deadline(count - 1, weight, total_weight), source, count - 1)
        for source, (weight, count) in enumerate(zip(weights, released_counts))
        if (count - 1) * total_weight // weight >= start
    ]
    excess = heapq.nlargest(sum(released_counts) - stop, [*backlog, *last_released])[
        ::-1
    ]
    return [*map(min, excess, unscheduled), *excess[len(unscheduled) :]]


def _compute_unscheduled_blocks(
    batches: Iterator[pa.RecordBatch], weights: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for start, stop, _ in _iter_ranges(batches):
        yield _to_range_batch(start, stop, schedule_range(weights, start, stop)[1])


def _compute_backlogs(
    batches: Iterator[pa.RecordBatch], weights: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    backlog = []
    for start, stop, unscheduled in _iter_ranges(batches):
        yield _to_range_batch(start, stop, backlog)
        backlog = propagate_backlog(weights, start, stop, backlog, unscheduled)


def _assign_slots(
    batches: Iterator[pa.RecordBatch], weights: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for start, stop, backlog in _iter_ranges(batches):
        _, sources, blocks = zip(*schedule_range(weights, start, stop, backlog)[0])
        columns = [
            pa.array(values, pa.int64())
            for values in (range(start, stop), sources, blocks)
        ]
        yield pa.record_batch(columns, names=["slot", "source", "block"])


def _iter_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, list[Block]]]:
    for batch in batches:
        for index in range(len(batch)):
            (row,) = batch.slice(index, 1).to_pylist()
            yield row["start"], row["stop"], list(map(tuple, row.get("blocks", ())))


def _to_range_batch(start: int, stop: int, blocks: Sequence[Block]) -> pa.RecordBatch:
    blocks_array = pa.array([blocks], pa.list_(pa.list_(pa.int64())))
    return pa.record_batch({"start": [start], "stop": [stop], "blocks": blocks_array})
