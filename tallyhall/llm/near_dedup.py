"""Cluster near-duplicate documents using circulant MinHash, LSH banding and exact verification.

Candidate pairs are never materialized. Documents to be compared are shuffled to a shared *tile* of
bounded size, which computes all their exact similarities at once and emits only a spanning forest.

1. Deduplicate documents with identical shingle sets.
2. Compare each document with the first document in each of its buckets. This connects a cluster of
   near-duplicates of any size at linear cost.
3. In buckets that still span multiple components, compare each document with every member outside
   its own component. Documents that share only boilerplate, and so provably have no match there,
   are pruned first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyhall.llm.minhash import MinHash
from tallyhall.llm.tables import (
    select_id_and_text,
    text_key,
    text_version,
    unique_column_name,
)
from tallyhall.operators.components import connected_components
from tallyhall.operators.skew import join_skewed_to_aggregate
from tallyhall.sources.scratch import ScratchScope, materialize

# Shingles per unit of block capacity. Every document uses at least one unit.
_SHINGLES_PER_PLACE = 2_000


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 100
) -> DataFrame:
    """Return `doc_id`, `version`, `n_shingles`, `component_id` and `kept` for each document.

    Each connected component is identified by its minimum id, and that document is kept. Texts that
    are null or have no words never match. Rows with a null id are dropped. Rows that share an id
    are treated as one document, using the text with the lowest `version`. Empty input returns no
    rows, and other columns are ignored. `block_size` is the approximate number of documents on
    each side of a tile.
    """
    texts = (
        select_id_and_text(docs)
        .dropna(subset="doc_id")
        .withColumn("version", text_version())
    )
    with ScratchScope(docs.sparkSession) as scratch:
        search = _DuplicateSearch(texts, minhash, block_size, scratch)
        components = search.finish_buckets(search.meet_first_members())
        labels = components.toDF("original", "component")
        groups = join_skewed_to_aggregate(
            search.documents, labels, "original", "left"
        ).selectExpr(
            "doc_id",
            "version",
            "n_shingles",
            "coalesce(component, original) AS component_id",
        )
        return materialize(
            groups.withColumn("kept", expr("doc_id = component_id")), "groups"
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return one full input row for each document kept by `near_duplicate_groups`.

    Ties between rows with the same id and text are broken by sorting the other columns as JSON.
    """
    key_col = unique_column_name(docs, "_key")
    rank_col = unique_column_name(docs, "_number")
    canonical_docs = near_duplicate_groups(docs, **options).filter("kept")
    keys = canonical_docs.select(struct("doc_id", "version").alias(key_col))
    matched = docs.withColumn(key_col, text_key()).join(keys, key_col, "left_semi")
    dedup_window = Window.partitionBy(key_col).orderBy(rank_col)
    with_sort_key = matched.withColumn(
        rank_col, to_json(struct("*").dropFields("text"))
    )
    ranked = with_sort_key.withColumn(rank_col, row_number().over(dedup_window))
    return ranked.filter(col(rank_col) == 1).drop(key_col, rank_col)


class _DuplicateSearch:
    """Intermediate DataFrames for one near-duplicate search.

    In `documents`, `original` is the minimum id with the same shingle set. `members` has one row
    per original and shared `bucket`, with the bucket's minimum id (`first`) and `size`.
    """

    def __init__(
        self, texts: DataFrame, minhash: MinHash, block_size: int, scratch: ScratchScope
    ):
        self.minhash = minhash
        self.block_size = block_size
        self.keep = scratch.materialize
        schema = "doc_id long, version long, n_shingles long, digest binary, buckets array<long>"
        sketches = texts.mapInArrow(minhash.sketch, schema)
        rank = row_number().over(Window.partitionBy("doc_id").orderBy("version"))
        sketches = self.keep(
            sketches.withColumn("rank", rank).filter("rank = 1"), "sketches"
        )
        min_ids = sketches.groupBy("digest").agg(F.min("doc_id").alias("least"))
        with_min_id = join_skewed_to_aggregate(sketches, min_ids, "digest").drop(
            "digest", "rank"
        )
        original_id = expr("IF(n_shingles = 0, doc_id, least)")
        self.documents = self.keep(
            with_min_id.withColumn("original", original_id), "documents"
        )
        self.members = self.keep(self._shared_buckets(), "members")
        candidate_ids = self.members.select("doc_id").distinct()
        candidate_keys = self.documents.join(
            candidate_ids, "doc_id", "left_semi"
        ).select("doc_id", "version")
        candidates = texts.join(candidate_keys, ["doc_id", "version"]).dropDuplicates(
            ["doc_id", "version"]
        )
        self.texts = self.keep(candidates.select("doc_id", "text"), "candidate-texts")

    def meet_first_members(self) -> DataFrame:
        """Compare each member with its buckets' first members and return the components."""
        candidates = self.members.filter("doc_id != first").groupBy(
            "doc_id", "n_shingles"
        )
        candidates = candidates.agg(
            F.min("first").alias("party"), collect_set("first").alias("of")
        )
        blocks = self._in_blocks(self.keep(candidates, "followers"))
        tile_doc_ids = explode(array_append("of", col("doc_id"))).alias("doc_id")
        tile_assignments = blocks.select(
            xxhash64("party", "block").alias("tile"), tile_doc_ids
        )
        return self._components(self._links(tile_assignments))

    def finish_buckets(self, components: DataFrame) -> DataFrame:
        """Compare each bucket's remaining cross-component pairs and return updated components."""
        candidates = self.members.filter("doc_id != first AND size > 2")
        labelled = candidates.join(
            components.toDF("doc_id", "component"), "doc_id", "left"
        )
        labelled = labelled.withColumn("component", coalesce("component", "doc_id"))
        unresolved = self._still_apart(labelled)
        if not unresolved.filter(col("size") > self.block_size).isEmpty():
            unresolved = self._still_apart(self._without_hopeless(unresolved))
        if unresolved.isEmpty():
            return components
        edges = self._links(self._seats_across_components(unresolved))
        return (
            components if edges.isEmpty() else self._components(components.union(edges))
        )

    def _shared_buckets(self) -> DataFrame:
        originals = self.documents.filter("doc_id = original AND n_shingles > 0")
        entries = originals.select(
            "doc_id", "n_shingles", explode("buckets").alias("bucket")
        )
        agg_exprs = F.min("doc_id").alias("first"), count("*").alias("size")
        shared_buckets = entries.groupBy("bucket").agg(*agg_exprs).filter("size > 1")
        return join_skewed_to_aggregate(entries, shared_buckets, "bucket")

    def _still_apart(self, members: DataFrame) -> DataFrame:
        """Return members of multi-component buckets, with the `lowest` component and new `size`."""
        members = members.select("bucket", "doc_id", "n_shingles", "component")
        bucket_stats = members.groupBy("bucket").agg(
            F.min("component").alias("lowest"),
            F.max("component").alias("highest"),
            count("*").alias("size"),
        )
        mixed_buckets = bucket_stats.filter("lowest != highest").drop("highest")
        return self.keep(
            join_skewed_to_aggregate(members, mixed_buckets, "bucket"), "mixed-buckets"
        )

    def _without_hopeless(self, members: DataFrame) -> DataFrame:
        """Prune members of oversized buckets that have too many unique shingles to match."""
        is_oversized = col("size") > self.block_size
        candidates = (
            members.filter(is_oversized).select("doc_id", "n_shingles").distinct()
        )
        texts = self.texts.join(candidates, "doc_id", "left_semi")
        schema = "doc_id long, shingle long, owners long"
        shingles = texts.mapInArrow(self.minhash.list_shingles, schema)
        doc_frequencies = shingles.groupBy("shingle").agg(
            F.min("doc_id"), F.sum("owners")
        )
        doc_frequencies = doc_frequencies.toDF("shingle", "doc_id", "owners")
        unique_counts = doc_frequencies.filter("owners = 1").groupBy("doc_id").count()
        cannot_match = expr(
            f"100 * (n_shingles - count) < {self.minhash.percent} * n_shingles"
        )
        with_counts = join_skewed_to_aggregate(
            members, unique_counts, "doc_id", "left"
        ).fillna(0, "count")
        return with_counts.filter(~(is_oversized & cannot_match))

    def _seats_across_components(self, members: DataFrame) -> DataFrame:
        """Assign documents to tiles so that every cross-component pair in a bucket shares a tile.

        A large component forms its own group (`party`) and is never compared with itself. Small
        components are grouped by the lowest component in their buckets. Two groups that share a
        bucket get one tile for each pair in the cross product of their blocks.
        """
        documents = members.groupBy("doc_id", "n_shingles", "component").agg(
            F.min("lowest")
        )
        documents = documents.toDF("doc_id", "n_shingles", "component", "lowest")
        is_large = 2 * count("*") > self.block_size
        representative = when(is_large, col("component")).otherwise(F.min("lowest"))
        group_key = xxhash64(is_large, representative)
        groups = self.keep(
            documents.groupBy("component").agg(group_key.alias("party")), "parties"
        )
        blocks = self.keep(
            self._in_blocks(documents.join(groups, "component")), "blocks"
        )

        member_blocks = members.join(
            blocks.select("doc_id", "party", "block", "blocks"), "doc_id"
        )
        bucket_groups = member_blocks.groupBy("bucket", "party", "blocks").agg(
            F.min("component"), F.max("component")
        )
        bucket_groups = bucket_groups.toDF(
            "bucket", "other_party", "other_blocks", "other_low", "other_high"
        )
        comparisons = (
            join_skewed_to_aggregate(member_blocks, bucket_groups, "bucket")
            .filter("component != other_low OR component != other_high")
            .select("doc_id", "party", "block", "other_party", "other_blocks")
            .distinct()
            .withColumn("other_block", explode(expr("sequence(0L, other_blocks - 1)")))
        )
        block_keys = xxhash64("party", "block"), xxhash64("other_party", "other_block")
        tile = xxhash64(least(*block_keys), greatest(*block_keys))
        return comparisons.select(tile.alias("tile"), "doc_id")

    def _in_blocks(self, documents: DataFrame) -> DataFrame:
        """Hash-partition each `party` into blocks, adding the count `blocks` and index `block`."""
        required_capacity = F.sum(
            greatest(lit(1), expr(f"n_shingles div {_SHINGLES_PER_PLACE}"))
        )
        block_counts = documents.groupBy("party").agg(
            ceil(required_capacity / self.block_size).alias("blocks")
        )
        block = pmod(xxhash64("doc_id"), col("blocks"))
        return join_skewed_to_aggregate(documents, block_counts, "party").withColumn(
            "block", block
        )

    def _links(self, tile_assignments: DataFrame) -> DataFrame:
        """Return edges that connect the near-duplicates within each `tile`."""
        tiles = join_skewed_to_aggregate(
            tile_assignments.distinct().hint("rebalance"), self.texts, "doc_id"
        )
        tiles = tiles.repartition("tile").sortWithinPartitions("tile")
        edges = tiles.mapInArrow(self.minhash.link_tiles, "doc_id long, root long")
        return self.keep(edges, "links")

    def _components(self, edges: DataFrame) -> DataFrame:
        return self.keep(connected_components(edges), "components")
