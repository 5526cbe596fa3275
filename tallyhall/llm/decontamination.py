"""Detect benchmark contamination in training text, allowing for token substitutions.

A spaced seed (Ma, Tromp and Li, 2002) hashes selected tokens in a short window and skips the rest,
so one substitution doesn't invalidate every seed around it. Documents are joined to benchmark
items on their seeds. Each hit gives a candidate alignment of an item with a document, which is
then verified token by token. The implementation uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhall.llm.tables import text_key, text_or_empty, exclude_documents
from tallyhall.sources.scratch import materialize

# Benchmarks with more seeds than this use a shuffle join instead of a broadcast join.
MAX_BROADCAST_SEEDS = 4_000_000


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class SeedFamily:
    """Overlap criteria and seed masks guaranteed to detect every overlap. A `0` skips a token.

    An overlap is `window` aligned tokens of which at most `substitutions` differ or fall outside
    either text. The defaults therefore also detect any exact 13-gram match.
    """

    masks: Sequence[str] = ("1110111", "111010000011")
    window: int = 16
    substitutions: int = 3

    def __post_init__(self):
        if not all(m[:1] == m[-1:] == "1" and set(m) <= {"0", "1"} for m in self.masks):
            raise ValueError("a mask is made of 0 and 1, and starts and ends with 1")
        placements = [
            {start + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"these masks miss an overlap with substitutions at {mismatches}"
                )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Return each row's `doc_id`, text `version`, benchmark `overlaps` and `contaminated` flag.

    Tokens are lowercased runs of letters and digits. Each overlap has the `item_id`, the item's
    token offset in the document (`shift`, negative if it starts before the document), and how many
    of its `item_tokens` are `matched`. An item too short for an overlap must match in full. Null
    items and items shorter than every mask are ignored.

    Null or empty text is never flagged. Each row is evaluated on its own text, including duplicate
    rows and rows with a null ID. Benchmark items are deduplicated. An empty corpus returns no rows,
    an empty benchmark flags nothing, and extra columns are ignored.
    """
    texts_df = docs.select(text_key().alias("key"), text_or_empty().alias("text"))
    item_key = struct(col("item_id"), xxhash64("text").alias("version"))
    items_df = benchmark.select(
        item_key.alias("item"), _tokenize().alias("item_tokens")
    ).distinct()
    items_df = materialize(items_df, "items")
    alignments_df = materialize(
        _find_candidate_alignments(texts_df, items_df, family), "alignments"
    )
    overlaps_df = materialize(
        _verify_alignments(alignments_df, texts_df, items_df, family), "overlaps"
    )
    joined_df = texts_df.select("key").join(overlaps_df, "key", "left")
    return joined_df.select(
        "key.*",
        coalesce("overlaps", array()).alias("overlaps"),
        col("overlaps").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns."""
    contamination_df = find_contamination(docs, benchmark, **options)
    return exclude_documents(docs, contamination_df.filter("contaminated"))


def _tokenize() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _generate_seeds(
    rows: DataFrame, key: str, tokens: Column, family: SeedFamily
) -> DataFrame:
    """Generate one `seed` for each mask and each token position (`at`) where the mask fits."""
    min_mask_len = min(map(len, family.masks))
    starts_expr = f"IF(size(tokens) < {min_mask_len}, NULL, sequence(0, size(tokens) - {min_mask_len}))"
    positions_df = rows.select(key, tokens.alias("tokens")).selectExpr(
        "*", f"explode({starts_expr}) AS at"
    )
    seeds = [
        when(
            col("at") + len(mask) <= size("tokens"),
            xxhash64(
                lit(mask_idx), *(expr(f"tokens[at + {k}]") for k in _mask_offsets(mask))
            ),
        )
        for mask_idx, mask in enumerate(family.masks)
    ]
    return positions_df.select(key, "at", explode(array(*seeds)).alias("seed")).dropna(
        subset="seed"
    )


def _find_candidate_alignments(
    texts_df: DataFrame, items_df: DataFrame, family: SeedFamily
) -> DataFrame:
    """Join texts to items on seeds and return the distinct (`key`, `item`, `shift`) alignments."""
    item_seeds_df = _generate_seeds(items_df, "item", col("item_tokens"), family)
    item_seeds_df = materialize(
        item_seeds_df.withColumnRenamed("at", "item_at"), "item-seeds"
    )
    if item_seeds_df.count() <= MAX_BROADCAST_SEEDS:
        item_seeds_df = broadcast(item_seeds_df)
    hits_df = _generate_seeds(texts_df, "key", _tokenize(), family).join(
        item_seeds_df, "seed"
    )
    return hits_df.selectExpr("key", "item", "at - item_at AS shift").distinct()


def _verify_alignments(
    alignments_df: DataFrame,
    texts_df: DataFrame,
    items_df: DataFrame,
    family: SeedFamily,
) -> DataFrame:
    """Return verified overlaps grouped by `key`. Each text is tokenized once for all alignments."""
    with_length_df = alignments_df.join(
        items_df.selectExpr("item", "size(item_tokens) AS length"), "item"
    )
    alignment = struct("item", "shift", "length")
    grouped_df = with_length_df.groupBy("key").agg(
        collect_list(alignment).alias("ways")
    )
    candidates_df = texts_df.join(grouped_df, "key").select(
        "key", "ways", _tokenize().alias("tokens")
    )
    aligned_tokens_df = candidates_df.select(
        "key", "tokens", inline("ways")
    ).selectExpr(
        "key",
        "item",
        "shift",
        "transform(sequence(shift, shift + length - 1), at -> get(tokens, at)) AS facing",
    )
    matches_df = aligned_tokens_df.join(items_df, "item").selectExpr(
        "key",
        "item.item_id",
        "shift",
        "size(item_tokens) AS item_tokens",
        "filter(sequence(0, size(facing) - 1), at -> facing[at] = item_tokens[at]) AS equal_at",
    )
    min_matches_expr = f"least(item_tokens, {family.window - family.substitutions})"
    spans_expr = f"transform(equal_at, (at, i) -> get(equal_at, i + {min_matches_expr} - 1) - at)"
    overlap = struct(
        "item_id", "shift", "item_tokens", size("equal_at").alias("matched")
    )
    return (
        matches_df.filter(f"array_min({spans_expr}) < {family.window}")
        .select("key", overlap.alias("overlap"))
        .groupBy("key")
        .agg(sort_array(collect_set("overlap")).alias("overlaps"))
    )
