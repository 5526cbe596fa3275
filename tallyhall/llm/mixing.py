"""Interleave sources by target weight using proportionate-fair scheduling (Baruah et al., 1996).

Each source's documents are shuffled and split into blocks, and `pfair.build_schedule` assigns each
block a slot. After any `t` slots, a source with normalized weight `w` is less than one block away
from `w * t`. Weights are applied exactly regardless of magnitude, and only a few values per source
are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    struct,
    try_divide,
)

from tallyhall.llm import pfair
from tallyhall.llm.numbering import add_shuffled_index
from tallyhall.llm.tables import unique_column_name
from tallyhall.sources.scratch import materialize

Source = str | None


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: integer `weights` per source, rows per block and maximum number of blocks."""

    weights: Mapping[Source, int]
    block_size: int = 1
    max_blocks: int | None = None
    seed: int = 0


def count_blocks_per_source(docs: DataFrame, block_size: int) -> dict[Source, int]:
    """Count the blocks of `block_size` rows in each source, including a partial last block."""
    if block_size < 1:
        raise ValueError("block_size must be at least 1")
    counts = docs.groupBy("source").count().collect()
    return {source: -(-count // block_size) for source, count in counts}


def compute_balanced_weights(
    block_counts: Mapping[Source, int], share: float
) -> dict[Source, int]:
    """Return the most uniform weights that select `share` of all blocks without repetition.

    Small sources are used in full, and the remaining budget is split equally among the others
    (Chung et al., 2023). A source's weight is the number of blocks it contributes.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    remaining = math.ceil(share * sum(block_counts.values()))
    weights = {}
    for source in sorted(
        block_counts,
        key=lambda source: (block_counts[source], _source_sort_key(source)),
    ):
        weights[source] = min(
            block_counts[source], -(-remaining // (len(block_counts) - len(weights)))
        )
        remaining -= weights[source]
    return weights


def compute_capped_weights(block_counts: Mapping[Source, int]) -> dict[Source, int]:
    """Return each source's block count, capped at the block-weighted mean source size.

    If all sources are the same size, they are used in full. An unweighted mean would let a long
    tail of small sources lower the cap enough to drop most of the corpus.
    """
    cap = -(
        -sum(blocks**2 for blocks in block_counts.values())
        // max(sum(block_counts.values()), 1)
    )
    return {source: min(blocks, cap) for source, blocks in block_counts.items()}


def build_balanced_config(
    docs: DataFrame, share: float | None = None, block_size: int = 4
) -> MixConfig:
    """Build a config in which each source's weight is exactly the number of blocks it contributes.

    Uses `compute_capped_weights` by default, so only oversized sources are downsampled. If `share`
    is set, uses `compute_balanced_weights` to limit the mix to that fraction of all blocks.
    """
    block_counts = count_blocks_per_source(docs, block_size)
    weights = (
        compute_capped_weights(block_counts)
        if share is None
        else compute_balanced_weights(block_counts, share)
    )
    return MixConfig(weights, block_size, sum(weights.values()))


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Annotate every row with its position in a weighted mix of the `source` values.

    Adds the source's `target_weight`, the row's `block`, that block's `release`, `deadline` and
    `mix_slot`, the row's `position` in read order, and `selected`. The mix ends at `max_blocks` or
    at the first slot whose source is exhausted. Rows past the end and rows from sources without a
    weight are not selected and have a null slot and position.

    A null source is treated as a regular source. Every row counts once regardless of its text,
    including duplicates and rows with a null id. Deadline ties are broken by source name.
    Existing columns with the names above are overwritten. Empty input returns no rows.
    """
    weights = _reduce_weights(config.weights)
    block_size = config.block_size
    total = sum(weights.values())
    block_counts = count_blocks_per_source(docs, block_size)
    # The mix ends no later than the deadline of any source's first missing block.
    deadlines = [
        pfair.deadline(block_counts.get(source, 0), weights[source], total)
        for source in weights
    ]
    if max([total, *deadlines]) >= 1 << 63:
        raise ValueError(
            "weights in lowest terms, and the deadlines they give, must fit 64 bits"
        )
    num_slots = min(deadlines, default=0)
    num_slots = (
        num_slots if config.max_blocks is None else min(num_slots, config.max_blocks)
    )
    sources = _build_source_table(docs, weights, block_counts)
    schedule = pfair.build_schedule(
        docs.sparkSession, list(weights.values()), num_slots
    )
    schedule = _truncate_at_first_exhausted(materialize(schedule, "mix-slots"), sources)

    rank_col, source_col, schedule_col = (
        unique_column_name(docs, name) for name in ("_rank", "_source", "_place")
    )
    ranked = add_shuffled_index(docs, col("source"), rank_col, config.seed)
    block = f"({rank_col} div {block_size:d})"
    weight = f"{source_col}.weight"
    with_weights = ranked.join(
        broadcast(
            sources.select(struct("source", "index", "weight").alias(source_col))
        ),
        expr(f"source <=> {source_col}.source"),
        "left",
    )
    with_slots = with_weights.join(
        schedule.select(struct("source", "block", "slot").alias(schedule_col)),
        expr(
            f"{source_col}.index = {schedule_col}.source AND {block} = {schedule_col}.block"
        ),
        "left",
    )
    slot = col(f"{schedule_col}.slot")
    scaled_block = f"CAST({block} AS decimal(38, 0)) * {total}"
    new_columns = {
        "target_weight": coalesce(try_divide(weight, lit(total)), lit(0.0)),
        "block": expr(block),
        "release": expr(f"{scaled_block} div {weight}"),
        "deadline": expr(f"({scaled_block} + {total} + {weight} - 1) div {weight}"),
        "mix_slot": slot,
        "position": slot * block_size + col(rank_col) % block_size,
        "selected": slot.isNotNull(),
    }
    return with_slots.withColumns(new_columns).drop(rank_col, source_col, schedule_col)


def with_mix_positions(
    docs: DataFrame, config: MixConfig, output_col: str
) -> DataFrame:
    """Return the input rows selected by `mix_sources`, with their position in `output_col`."""
    wrapped = docs.select("doc_id", "source", struct("*").alias("row"))
    mixed = mix_sources(wrapped, config)
    return mixed.filter("selected").select("row.*", col("position").alias(output_col))


def select_mixed_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows selected by `mix_sources` in read order, with only the input columns."""
    position_col = unique_column_name(docs, "_position")
    return (
        with_mix_positions(docs, config, position_col)
        .orderBy(position_col)
        .drop(position_col)
    )


def _source_sort_key(source: Source) -> tuple[bool, str]:
    return source is None, source or ""


def _reduce_weights(weights: Mapping[Source, int]) -> dict[Source, int]:
    """Return the positive weights divided by their GCD, sorted by source name."""
    if any(not isinstance(weight, int) or weight < 0 for weight in weights.values()):
        raise ValueError("weights must be whole numbers and not negative")
    divisor = math.gcd(*weights.values())
    return {
        s: weights[s] // divisor
        for s in sorted(weights, key=_source_sort_key)
        if weights[s]
    }


def _build_source_table(
    docs: DataFrame, weights: Mapping[Source, int], block_counts: Mapping[Source, int]
) -> DataFrame:
    """Return each weighted `source` with its schedule `index`, `weight` and block count `supply`."""
    rows = [
        {
            "source": source,
            "index": index,
            "weight": weight,
            "supply": block_counts.get(source, 0),
        }
        for index, (source, weight) in enumerate(weights.items())
    ]
    int_fields = [(name, pa.int64()) for name in ("index", "weight", "supply")]
    table = pa.Table.from_pylist(
        rows, pa.schema([("source", pa.string()), *int_fields])
    )
    return docs.sparkSession.createDataFrame(table)


def _truncate_at_first_exhausted(schedule: DataFrame, sources: DataFrame) -> DataFrame:
    """Truncate the schedule before the first slot assigned to an exhausted source."""
    block_counts = broadcast(sources.selectExpr("index AS source", "supply"))
    end = (
        schedule.join(block_counts, "source")
        .filter("block >= supply")
        .agg(F.min("slot"))
        .first()[0]
    )
    return schedule if end is None else schedule.filter(col("slot") < end)
