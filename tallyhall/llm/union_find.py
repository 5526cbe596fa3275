"""Distributed union-find over an edge list, using only joins and aggregations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tallyhall.sources.scratch import ScratchScope

# Target number of node id pairs per task.
PAIRS_PER_TASK = 1_000_000

# Broadcast a forest only up to this fraction of PAIRS_PER_TASK: the driver builds and holds a hash
# table for each lookup, and a single run performs dozens of lookups.
_BROADCAST_FRACTION = 0.01


@dataclass(frozen=True)
class UnionFindForest:
    """Maps each non-root `node` to its `root`, the component's minimum; at most `size` rows."""

    roots: DataFrame
    size: int
    scratch: ScratchScope

    @classmethod
    def of(cls, edges: DataFrame, scratch: ScratchScope) -> UnionFindForest:
        """Build the forest of connected components from a two-column edge list.

        Each node with a smaller neighbour is attached to the smallest one, then pointer jumping
        compresses paths until every node points to its root. Edges between trees form a graph of
        roots, which is solved recursively. The number of trees at least halves every two rounds.
        """
        oriented = edges.toDF("a", "b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        )
        oriented = scratch.materialize(oriented.filter("node != root"), "links")
        if not (size := oriented.count()):
            return cls(oriented, size, scratch)
        parents = oriented.groupBy("node").agg(F.min("root").alias("root"))
        forest = cls._stored(parents, size, scratch)._compressed()
        return forest.union(oriented.coalesce(_task_count(size)))

    def find(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Replace the node ids in `columns` with their roots."""
        roots = self.roots.hint(self._join_strategy())
        for column in columns:
            joined = rows.join(roots.toDF(column, "_root"), column, "left")
            rows = joined.withColumn(column, coalesce("_root", column)).select(
                rows.columns
            )
        return rows

    def union(self, edges: DataFrame) -> UnionFindForest:
        """Return a forest in which the components connected by `edges` are merged."""
        root_forest = UnionFindForest.of(self.find(edges, *edges.columns), self.scratch)
        if not root_forest.size:
            return self
        merged_roots = root_forest.find(self.roots, "root").union(root_forest.roots)
        return self._stored(merged_roots, self.size + root_forest.size, self.scratch)

    @classmethod
    def _stored(
        cls, roots: DataFrame, size: int, scratch: ScratchScope
    ) -> UnionFindForest:
        return cls(
            scratch.materialize(roots.coalesce(_task_count(size)), "forest"),
            size,
            scratch,
        )

    def _join_strategy(self) -> str:
        """Choose a join hint by row count. Spark uses file size, but forests compress heavily."""
        if self.size <= PAIRS_PER_TASK * _BROADCAST_FRACTION:
            return "broadcast"
        return "shuffle_hash" if self.size <= PAIRS_PER_TASK else "merge"

    def _compressed(self) -> UnionFindForest:
        grandparents = self.find(self.roots.withColumn("parent", col("root")), "root")
        if grandparents.filter("root != parent").isEmpty():
            return self
        return self._stored(
            grandparents.drop("parent"), self.size, self.scratch
        )._compressed()


def _task_count(num_pairs: int) -> int:
    return num_pairs // PAIRS_PER_TASK + 1
