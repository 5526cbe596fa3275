"""Assign documents to shards by descending a weighted tree of regions, racks and shards.

Each level uses CRUSH straw selection (Weil et al., 2006): every child of the current node is scored
by a hash of the document id and the child's name, scaled by its weight, and the highest score is
selected. Selection probability is proportional to weight, and a child's score doesn't depend on its
siblings. So when weights change, a document moves only out of a subtree that lost weight or into
one that gained weight.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    from_json,
    get,
    lit,
    log,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from tallyhall.llm.numbering import add_ordered_index, add_shuffled_index

_LEVEL_SCHEMA = "array<array<struct<name: string, weight: double, target: int>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the topology tree. A rack or region's weight is the sum of its shard weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_topology(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, filling racks and regions sequentially.

    If all regions are full, an added shard starts a new region, so rows move only to that shard.
    """
    racks = (number // shards_per_rack for number in range(num_shards))
    return [
        Shard(number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for number, rack in enumerate(racks)
    ]


def shard_of(key: Column, shards: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for a key. Shards with zero weight receive no keys."""

    def score_child(child: Column) -> Column:
        hash_bits = shiftrightunsigned(xxhash64(lit(seed), child["name"], key), 11)
        score = log((hash_bits + 1) / float(1 << 53)) / child["weight"]
        return struct(score.alias("length"), child["target"].alias("target"))

    node = lit(0)
    for level in _build_tree_levels(shards):
        children = get(from_json(lit(json.dumps(level)), _LEVEL_SCHEMA), node)
        node = array_max(transform(children, score_child))["target"]
    return node


def assign_shards(
    docs: DataFrame, shards: Sequence[Shard], seed: int = 0, position: str | None = None
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    The shard key is `doc_id` alone, so texts may be null or of any length. Rows with the same id,
    including null, share a shard and get consecutive slots. Existing `shard` or `slot` columns are
    replaced. Empty input returns no rows.

    Slot order is shuffled unless `position` names a column to order by.
    """
    assigned = docs.withColumn(
        "shard", shard_of(col("doc_id").cast("bigint"), shards, seed)
    )
    if position is not None:
        return add_ordered_index(assigned, col("shard"), "slot", col(position))
    return add_shuffled_index(assigned, col("shard"), "slot", seed)


def write_shards(
    assigned: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write assigned rows, in slot order, to new Parquet partitions `shard=<n>/part=<n>`."""
    parts = assigned.withColumn("part", expr(f"slot div {rows_per_file:d}"))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(output_dir)


def _build_tree_levels(shards: Sequence[Shard]) -> list[list[list[dict]]]:
    """List each node's children by level. `target` is a next-level node index or a shard number."""
    if len({shard.number for shard in shards}) < len(shards):
        raise ValueError("shard numbers must differ")
    weights = [shard.weight for shard in shards]
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )
    leaf_weights = {(s.region, s.rack, s.number): s.weight for s in shards if s.weight}
    levels = []
    for depth in (1, 2, 3):
        subtree_weights = Counter()
        children = defaultdict(list)
        for path, weight in sorted(leaf_weights.items()):
            subtree_weights[path[:depth]] += weight
        for index, (path, weight) in enumerate(subtree_weights.items()):
            target = path[-1] if depth == 3 else index
            child = {
                "name": json.dumps(path),
                "weight": float(weight),
                "target": target,
            }
            children[path[:-1]].append(child)
        levels.append(list(children.values()))
    return levels
