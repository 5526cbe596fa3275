"""Remove near-duplicate lines across a corpus using only built-in Spark functions.

1. Exact duplicates are collapsed, and each distinct line gets a MinHash signature of its character
   shingles, split into LSH bands.
2. Each line is compared exactly with the first line of each of its buckets, and union-find merges
   similar pairs. This resolves most buckets in time linear in their size.
3. If a bucket still spans multiple components, each line is compared with those outside its own.
   In a large bucket, candidates are first narrowed to lines that share one of its rarest shingles
   (prefix filtering; Xiao et al., 2008), which has no false negatives. Each line's most likely
   match is verified first, so a large cluster becomes one component before other pairs are checked.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    encode,
    explode,
    expr,
    first,
    get,
    greatest,
    isnull,
    length,
    lit,
    ltrim,
    make_valid_utf8,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallyhall.llm.hash_filter import build_bloom_filter
from tallyhall.llm.repeated_hashes import find_duplicate_hashes
from tallyhall.llm.tables import text_key, text_or_empty
from tallyhall.llm.union_find import UnionFindForest
from tallyhall.operators.skew import join_skewed_to_aggregate
from tallyhall.sources.scratch import ScratchScope, materialize

# A fixed-width encoding allows slicing a shingle by byte offset without scanning the line.
_ENCODING, _CHAR_BYTES = "UTF-32", 4

# Up to this bucket size, pairwise comparison is cheaper than ranking shingles for prefix filtering.
_SMALL_BUCKET_SIZE = 16

_BITMAP_WORDS = 48

# Bitmaps only prune pairs. A line gets none if it shares at least _MANY_BUCKETS buckets, each with
# at most _FEW_LINES lines: its few pairs will most likely need an exact comparison anyway.
_MANY_BUCKETS, _FEW_LINES = 4, 3

# Shingles per aggregation input row (a power of two), batched because most of the cost is per row.
_SIGNING_BLOCK, _BITMAP_BLOCK = range(8), range(2)

# Two 64-bit hashes identify a line wherever its text isn't needed.
_DIGEST_COLUMNS = ["digest_high", "digest_low"]

# Write options for tables of hashes. Parquet would otherwise build a dictionary only to discard it.
_HASH_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}

_WHITESPACE = " \t\v\f\r"


@dataclass(frozen=True)
class LineMinHash:
    """The similarity threshold and MinHash LSH settings for finding near-duplicate lines.

    Lines match if their sets of `shingle_chars`-character shingles have a Jaccard similarity of at
    least `percent` percent; a shorter line is treated as a single shingle. With the default bands,
    over 99% of pairs at 80% similarity share a band, and about 99.9% of those at 85%.
    """

    shingle_chars: int = 8
    percent: int = 80
    bands: int = 12
    rows: int = 4

    def __post_init__(self):
        if (
            min(self.shingle_chars, self.bands, self.rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError("sizes must be positive, and percent from 1 to 100")

    def buckets(self, lines: DataFrame) -> DataFrame:
        """Replace `line` with `buckets`, an array with one LSH bucket per band.

        Uses one permutation hashing (Li, Owen and Zhang, 2012): the hashes are split into bins,
        and each signature value is the minimum hash in its bin.
        """
        n_bins = self.bands * self.rows

        def bin_min_sql(bin_index: int) -> str:
            # XOR zeroes the upper 32 bits only for this bin's hashes, so the minimum is among them.
            operands = ", ".join(
                f"binned{n} ^ {bin_index << 32}L" for n in _SIGNING_BLOCK
            )
            return f"min(least({operands}))"

        signatures = self._by_bin(lines, n_bins, _SIGNING_BLOCK, bin_min_sql, "minima")
        values = [
            _densify_bin("minima", bin_index, n_bins) for bin_index in range(n_bins)
        ]
        bands = (
            xxhash64(lit(band), *values[band :: self.bands])
            for band in range(self.bands)
        )
        return signatures.withColumn("buckets", array(*bands)).drop("minima")

    def shingles(self, line_col: str) -> Column:
        """Return each line's distinct shingles as 64-bit hashes."""
        return array_distinct(self.all_shingles(line_col))

    def all_shingles(self, line_col: str) -> Column:
        """Return each line's shingles as 64-bit hashes, including duplicates."""

        def hash_shingles(chars: Column) -> Column:
            return transform(
                self._starts(chars), lambda start: self._shingle(chars, start)
            )

        # Inside a lambda, a binary column is copied at every use. A lambda's argument is not.
        return transform(array(_encode_fixed_width(line_col)), hash_shingles)[0]

    def shingle_counts(self, lines: DataFrame) -> DataFrame:
        """Return the occurrence `count` of each `shingle` across all lines."""
        chars = col("chars")
        starts = lines.select(_encode_fixed_width("line").alias("chars"))
        starts = starts.withColumn("start", explode(self._starts(chars)))
        return starts.groupBy(
            self._shingle(chars, col("start")).alias("shingle")
        ).count()

    def bitmaps(self, lines: DataFrame) -> DataFrame:
        """Replace `line` with a `bitmap` in which each shingle sets one bit."""
        block = _BITMAP_BLOCK

        def bitmap_word_sql(word_index: int) -> str:
            bits = (
                f"shiftleft(bigint(bin{n} = {word_index}), int(hash{n} & 63))"
                for n in block
            )
            return f"bit_or({' | '.join(bits)})"

        return self._by_bin(lines, _BITMAP_WORDS, block, bitmap_word_sql, "bitmap")

    def _by_bin(
        self,
        lines: DataFrame,
        n_bins: int,
        block: range,
        agg_sql: Callable[[int], str],
        alias: str,
    ) -> DataFrame:
        """Aggregate each line's shingle blocks by bin into an array with one value per bin.

        A block holds its shingles' 32-bit `hash0`, `hash1`, ... and their `bin0`, `bin1`, ...
        `binned0`, `binned1`, ... pack the bin into the upper 32 bits and the hash into the lower.
        The last block is padded with the line's last shingle. Bitmasks record each block's bins.
        The other columns must uniquely identify a line. Partitioning by them avoids a shuffle.
        """
        chars = col("chars")
        key_cols = lines.drop("line").columns
        blocks = lines.select(*key_cols, _encode_fixed_width("line").alias("chars"))
        blocks = blocks.withColumn("last", self._last_start(chars))
        starts = expr(f"sequence(1, last, {len(block) * _CHAR_BYTES})")
        # Offset the start with bitwise OR, which unlike addition needs no overflow check.
        shingles = (
            self._shingle(chars, expr(f"least(start | {n * _CHAR_BYTES}, last)"))
            for n in block
        )
        blocks = blocks.withColumn("start", explode(starts)).withColumns(
            {
                f"hash{n}": shiftrightunsigned(shingle, 32)
                for n, shingle in enumerate(shingles)
            }
        )
        # A cast from a fractional type is nullable, which would add null checks to every aggregate.
        blocks = blocks.withColumns(
            {f"bin{n}": expr(f"(hash{n} * {n_bins}) >> 32") for n in block}
        )
        blocks = blocks.withColumns(
            {f"binned{n}": expr(f"shiftleft(bin{n}, 32) | hash{n}") for n in block}
        )
        bit_template = "shiftleft(bigint(bin{n} >> 6 = {word}), int(bin{n}))"
        if n_bins <= 64:
            bit_template = "shiftleft(1L, int(bin{n}))"
        masks = {
            f"mask{word}": expr(
                " | ".join(bit_template.format(n=n, word=word) for n in block)
            )
            for word in range((n_bins + 63) // 64)
        }
        aggs = ", ".join(
            f"{agg_sql(n)} FILTER (WHERE (mask{n // 64} & shiftleft(1L, {n % 64})) != 0)"
            for n in range(n_bins)
        )
        return (
            blocks.withColumns(masks)
            .groupBy(key_cols)
            .agg(expr(f"array({aggs}) AS {alias}"))
        )

    def _starts(self, chars: Column) -> Column:
        return sequence(lit(1), self._last_start(chars), lit(_CHAR_BYTES))

    def _last_start(self, chars: Column) -> Column:
        return greatest(length(chars) - self.shingle_chars * _CHAR_BYTES, lit(0)) + 1

    def _shingle(self, chars: Column, start: Column) -> Column:
        return xxhash64(substring(chars, start, self.shingle_chars * _CHAR_BYTES))


def remove_similar_lines(
    docs: DataFrame, minhash: LineMinHash = LineMinHash()
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `removed_lines` (0-based) and deduplicated `text` per document.

    Lines are split on line feeds and compared without normalization. Each connected component of
    similar lines keeps only the earliest line of the lowest `doc_id`, with null ids sorted last.
    Blank lines are always kept, and null text is treated as empty. Rows with the same id and text
    count as one document; rows that share only an id are separate documents. Empty input returns
    no rows, and other columns are ignored.
    """
    texts = docs.select(text_key().alias("key"), text_or_empty().alias("text"))
    occurrences = texts.select(
        "key", posexplode(split("text", "\n")).alias("number", "line")
    )
    digest = {name: xxhash64(lit(name), "line") for name in _DIGEST_COLUMNS}
    occurrences = occurrences.filter(ltrim("line", lit(_WHITESPACE)) != "").withColumns(
        digest
    )
    with ScratchScope(docs.sparkSession) as scratch:
        members, candidates = _build_lsh_buckets(occurrences, minhash, scratch)
        candidate_occurrences = scratch.materialize(
            _select_candidate_occurrences(occurrences, candidates),
            "places",
            **_HASH_WRITE_OPTIONS,
        )
        colliding_lines = candidate_occurrences.select(
            "id", "line", "needs_bitmap"
        ).dropna()
        forest = _cluster_similar_lines(colliding_lines, members, minhash, scratch)
        removals = materialize(
            _find_lines_to_remove(candidate_occurrences, forest), "removed-lines"
        )

    annotated = texts.join(_prevent_broadcast(removals), "key", "left").dropDuplicates(
        ["key"]
    )
    annotated = annotated.select(
        "key.doc_id",
        split("text", "\n").alias("lines"),
        coalesce("removed_lines", array()).alias("removed_lines"),
    )
    retained_indices = array_except(
        sequence(lit(0), size("lines") - 1), "removed_lines"
    )
    text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    n_lines = size("lines").cast("bigint").alias("n_lines")
    return annotated.select("doc_id", n_lines, "removed_lines", text.alias("text"))


def _prevent_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint so that neither side of the next join is broadcast.

    Spark estimates a side's size from its files and assumes `explode` does not add rows. It would
    otherwise send millions of shingles through the driver for a few megabytes of lines.
    """
    return df.hint("merge")


def _encode_fixed_width(line_col: str) -> Column:
    # A non-nullable result lets all downstream expressions skip their null checks.
    return coalesce(encode(make_valid_utf8(line_col), _ENCODING), lit(b""))


def _densify_bin(minima_col: str, bin_index: int, n_bins: int) -> Column:
    """Return a bin's value, densifying the signature if the bin is empty (Shrivastava, 2017).

    An empty bin falls back to the first non-empty bin in its own probe sequence.
    """
    probes = ", ".join(
        f"get({minima_col}, pmod(hash({bin_index}, {n}), {n_bins}))" for n in range(4)
    )
    rank_fn = (
        f"(other, place) -> shiftleft(bigint(hash(place, {bin_index})), 32) | other"
    )
    fallback = f"array_min(transform({minima_col}, {rank_fn}))"
    return expr(f"coalesce(get({minima_col}, {bin_index}), {probes}, {fallback})")


def _build_lsh_buckets(
    occurrences: DataFrame, minhash: LineMinHash, scratch: ScratchScope
) -> tuple[DataFrame, DataFrame]:
    """Return the members of multi-line buckets and the candidate lines for deduplication.

    A member row has a line's `id`, the `bucket`, and the bucket's `first` id and `size`.
    A candidate shares a bucket or has exact duplicates; its row has its `id`, digest, `has_mates`
    (shares a bucket) and `needs_bitmap`. All other lines are kept without further processing.
    """
    lines = occurrences.groupBy(_DIGEST_COLUMNS).agg(
        count("*").alias("copies"), first("line").alias("line")
    )
    with ScratchScope(occurrences.sparkSession) as local_scratch:
        # Parquet writes and reads flat columns far faster than array elements.
        bands = {f"bucket{band}": get("buckets", band) for band in range(minhash.bands)}
        signatures = minhash.buckets(lines).withColumns(bands).drop("buckets")
        signatures = signatures.withColumn("id", monotonically_increasing_id())
        signatures = local_scratch.materialize(
            signatures, "line-buckets", **_HASH_WRITE_OPTIONS
        )
        shared_buckets = local_scratch.materialize(
            find_duplicate_hashes(signatures, bands, "bucket"),
            "buckets",
            **_HASH_WRITE_OPTIONS,
        )
        entries = signatures.select("id", explode(array(*bands)).alias("bucket"))
        prefiltered = entries.filter(build_bloom_filter(shared_buckets, "bucket"))
        prefiltered = local_scratch.materialize(
            prefiltered, "likely-members", **_HASH_WRITE_OPTIONS
        )
        stats = prefiltered.groupBy("bucket").agg(
            expr("min(id) first"), expr("count(*) size")
        )
        members = join_skewed_to_aggregate(
            prefiltered, stats.filter("size > 1").hint("shuffle_hash"), "bucket"
        )
        members = scratch.materialize(members, "members", **_HASH_WRITE_OPTIONS)
        colliding_lines = members.groupBy("id").agg(
            lit(True).alias("has_mates"),
            expr(f"count(*) < {_MANY_BUCKETS} OR max(size) > {_FEW_LINES}").alias(
                "needs_bitmap"
            ),
        )
        candidates = signatures.join(colliding_lines.hint("shuffle_hash"), "id", "left")
        candidates = candidates.filter("has_mates OR copies > 1").drop("copies", *bands)
        return members, scratch.materialize(
            candidates, "involved-lines", **_HASH_WRITE_OPTIONS
        )


def _select_candidate_occurrences(
    occurrences: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each candidate occurrence's `key` and `number`, and its text if it shares a bucket."""
    may_share_bucket = build_bloom_filter(
        candidates.filter("has_mates"), _DIGEST_COLUMNS[0]
    )
    prefiltered = occurrences.filter(build_bloom_filter(candidates, _DIGEST_COLUMNS[0]))
    prefiltered = prefiltered.withColumn("line", when(may_share_bucket, col("line")))
    return prefiltered.join(
        candidates.hint("shuffle_hash"), _DIGEST_COLUMNS
    ).selectExpr(
        "id", "key", "number", "IF(has_mates, line, NULL) AS line", "needs_bitmap"
    )


def _cluster_similar_lines(
    lines: DataFrame, members: DataFrame, minhash: LineMinHash, scratch: ScratchScope
) -> UnionFindForest:
    """Cluster the ids in `members` with union-find. Each must appear at least once in `lines`."""
    with_bitmap, without_bitmap = (
        lines.filter(condition).select("id", "line").dropDuplicates(["id"])
        for condition in ("needs_bitmap", "NOT needs_bitmap")
    )
    candidates = with_bitmap.join(
        _prevent_broadcast(minhash.bitmaps(with_bitmap)), "id"
    )
    candidates = candidates.unionByName(without_bitmap, allowMissingColumns=True)
    candidates = scratch.materialize(candidates, "bitmaps", **_HASH_WRITE_OPTIONS)

    other_members = members.filter("id != first")
    edges = _verify_pairs(other_members.select("id", "first"), candidates, minhash)
    forest = UnionFindForest.of(edges, scratch)

    labelled = forest.find(
        other_members.filter("size > 2").withColumn("tree", col("id")), "tree"
    )
    bucket_flags = labelled.groupBy("bucket").agg(
        (F.min("tree") != F.max("tree")).alias("is_mixed")
    )
    mixed_buckets = _prevent_broadcast(bucket_flags.filter("is_mixed"))
    unresolved = scratch.materialize(
        join_skewed_to_aggregate(labelled, mixed_buckets, "bucket"), "apart"
    )
    small_buckets = _prevent_broadcast(
        unresolved.filter(f"size <= {_SMALL_BUCKET_SIZE}")
    )
    large_buckets = unresolved.filter(f"size > {_SMALL_BUCKET_SIZE}")
    bucket_pairs = (
        small_buckets.alias("a")
        .join(small_buckets.alias("b"), "bucket")
        .filter("a.tree != b.tree AND a.id > b.id")
    )
    pairs = bucket_pairs.select("a.id", "b.id").toDF("a", "b")
    if large_buckets.isEmpty():
        return forest.union(_verify_pairs(pairs, candidates, minhash))
    large_bucket_lines = scratch.materialize(
        _filter_member_lines(large_buckets, candidates),
        "crowded-lines",
        **_HASH_WRITE_OPTIONS,
    )
    prefixes = scratch.materialize(
        _rarest_shingles(large_bucket_lines, minhash), "prefixes", **_HASH_WRITE_OPTIONS
    )
    pairs = pairs.union(
        _find_likely_candidates(_explode_prefixes(prefixes, forest), minhash)
    )
    forest = forest.union(_verify_pairs(pairs, candidates, minhash))
    pairs = _find_all_candidates(_explode_prefixes(prefixes, forest), minhash)
    return forest.union(_verify_pairs(pairs, large_bucket_lines, minhash))


def _filter_member_lines(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Semi-join `lines` to `members` on `id`, dropping most unmatched lines before the shuffle."""
    id_hash = xxhash64("id").alias("hashed")
    prefiltered = lines.select("*", id_hash).filter(
        build_bloom_filter(members.select(id_hash), "hashed")
    )
    return prefiltered.drop("hashed").join(
        _prevent_broadcast(members), "id", "left_semi"
    )


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, minhash: LineMinHash
) -> DataFrame:
    """Return the id pairs (`a`, `b`) whose exact Jaccard similarity meets the threshold.

    Each bit that differs between two bitmaps implies a shingle unique to one line, which prunes
    most pairs before their shingle sets are built. A pair with a missing bitmap is always compared.
    """
    pairs = pairs.toDF("a", "b").distinct().hint("rebalance")
    percent = minhash.percent
    for side in "ab":
        pairs = pairs.join(
            _prevent_broadcast(lines).toDF(side, f"line_{side}", f"bitmap_{side}"), side
        )
    bit_diffs = (
        "zip_with(bitmap_a, bitmap_b, (x, y) -> bit_count(nvl(x, 0L) ^ nvl(y, 0L)))"
    )
    distance = expr(
        f"{100 + percent}L * aggregate({bit_diffs}, 0, (sum, n) -> sum + n)"
    )
    sizes = (
        f"greatest(length(line_{side}) - {minhash.shingle_chars - 1}, 1)"
        for side in "ab"
    )
    max_distance = expr(f"{100 - percent}L * ({' + '.join(sizes)})")
    pairs = pairs.filter(
        isnull("bitmap_a") | isnull("bitmap_b") | (distance <= max_distance)
    )
    shingle_lists = {
        f"list_{side}": minhash.all_shingles(f"line_{side}") for side in "ab"
    }
    # Unlike a projection, a generator blocks filter pushdown, which would recompute the lists.
    overlap = expr("explode(array(size(array_intersect(list_a, list_b))))")
    scored_pairs = pairs.withColumns(shingle_lists).withColumn("common", overlap)
    # List sizes bound set sizes from above, so most similar pairs pass without computing the union.
    fast_check = (
        f"{100 + percent}L * common >= {percent}L * (size(list_a) + size(list_b))"
    )
    exact_check = f"100L * common >= {percent}L * size(array_union(list_a, list_b))"
    return scored_pairs.filter(f"{fast_check} OR {exact_check}").select("a", "b")


def _rarest_shingles(lines: DataFrame, minhash: LineMinHash) -> DataFrame:
    """Compute each line's prefix (`rarest`) for prefix filtering.

    The prefix holds the shingles that could be the first shared with a similar line, in ascending
    frequency order. Of the line's `size` distinct shingles, `shared` occur more than once in
    `lines`. A shingle's frequency replaces 12 bits of its hash so that shingles sort as integers.
    The resulting collisions can add pairs to verify, but never cause false negatives.
    """
    shingle_sets = lines.select("id", minhash.shingles("line").alias("set"))
    shingles = shingle_sets.selectExpr(
        "id", "size(set) AS size", "explode_outer(set) AS shingle"
    )
    counts = minhash.shingle_counts(lines).filter("count > 1")
    sort_key = expr(
        "shiftleft(bigint(32 * log2(count)), 52) | shiftrightunsigned(shingle, 12)"
    )
    counts = counts.select("shingle", sort_key.alias("sortable")).hint("shuffle_hash")
    # collect_list uses sort-based aggregation, which is far faster with a single numeric key.
    by_line = join_skewed_to_aggregate(shingles, counts, "shingle").groupBy("id")
    ranked = sort_array(collect_list("sortable"))
    ranked = by_line.agg(F.max("size").alias("size"), ranked.alias("ranked"))
    prefix_length = (
        f"int(greatest(size(ranked) + 1 - ({minhash.percent}L * size + 99) div 100, 0))"
    )
    return ranked.selectExpr(
        "id",
        "size",
        "size(ranked) AS shared",
        f"slice(ranked, 1, {prefix_length}) AS rarest",
    )


def _explode_prefixes(prefixes: DataFrame, forest: UnionFindForest) -> DataFrame:
    """Return one row per prefix `shingle`. `left` counts the line's shingles from this one on."""
    lines = forest.find(prefixes.withColumn("tree", col("id")), "tree")
    return lines.selectExpr("*", "posexplode(rarest) AS (rarer, shingle)").selectExpr(
        "shingle",
        "id",
        "size",
        "shared - rarer AS left",
        "coalesce(get(rarest, rarer - 1), id) AS previous",
        "tree",
    )


def _find_likely_candidates(prefixes: DataFrame, minhash: LineMinHash) -> DataFrame:
    """For each shingle, pair every line with the line that has the fewest rarer shingles.

    That representative is closest to a cluster's common content, so few pairs connect most of it.
    """
    # A single numeric ordering key avoids a sort. The tiebreaker picks one line for all columns.
    sort_key = expr(
        "shiftleft(bigint(size - left), 32) | shiftrightunsigned(xxhash64(id), 32)"
    )
    aggs = (
        min_by(name, sort_key).alias(name) for name in prefixes.drop("shingle").columns
    )
    representatives = prefixes.groupBy("shingle").agg(*aggs)
    return _join_on_prefix(prefixes, representatives.hint("rebalance"), minhash, "true")


def _find_all_candidates(prefixes: DataFrame, minhash: LineMinHash) -> DataFrame:
    """Return candidate pairs covering all similar lines in different components.

    Each shingle's largest component is left off the probe side, so it is never joined to itself.
    """
    component_sizes = prefixes.groupBy("shingle", "tree").count().groupBy("shingle")
    sort_key = expr("shiftleft(count, 32) | shiftrightunsigned(xxhash64(tree), 32)")
    largest = component_sizes.agg(max_by("tree", sort_key).alias("largest"))
    probes = join_skewed_to_aggregate(prefixes, _prevent_broadcast(largest), "shingle")
    probes = probes.filter("tree != largest").hint("rebalance")
    return _join_on_prefix(
        probes, prefixes, minhash, "b.tree = a.largest OR a.id < b.id"
    )


def _join_on_prefix(
    probes: DataFrame, targets: DataFrame, minhash: LineMinHash, condition: str
) -> DataFrame:
    """Pair lines in different components if enough shingles remain from their first shared one."""
    percent = minhash.percent
    positional_filter = (
        f"{100 + percent}L * least(a.left, b.left) >= {percent}L * (a.size + b.size)"
    )
    joined = (
        probes.alias("a")
        .join(_prevent_broadcast(targets).alias("b"), "shingle")
        .filter(condition)
    )
    matches = joined.filter(
        f"a.tree != b.tree AND a.previous != b.previous AND {positional_filter}"
    )
    return matches.selectExpr("greatest(a.id, b.id) AS a", "least(a.id, b.id) AS b")


def _find_lines_to_remove(occurrences: DataFrame, forest: UnionFindForest) -> DataFrame:
    """Return the line numbers to remove (`removed_lines`) for each affected document `key`."""
    position = struct(isnull("key.doc_id").alias("lacks_id"), "key", "number")
    labelled = forest.find(occurrences.select("id", position.alias("place")), "id")
    earliest = labelled.groupBy("id").agg(F.min("place").alias("earliest"))
    duplicates = join_skewed_to_aggregate(
        labelled, _prevent_broadcast(earliest), "id"
    ).filter("place != earliest")
    line_numbers = sort_array(collect_set("place.number"))
    # collect_set uses sort-based aggregation, which is far faster on a numeric key than a struct.
    removals = duplicates.groupBy("place.key.version", "place.key").agg(
        line_numbers.alias("removed_lines")
    )
    return removals.drop("version")
