"""A size-bounded Bloom filter that drops most unmatched rows before a join's shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    collect_list,
    expr,
    get,
    shiftrightunsigned,
    sort_array,
    struct,
)

# With 16 bits allocated and two set per hash, the false positive rate is about 1 in 60.
_HASHES_PER_WORD = 4

# Every task receives the whole filter, so cap it at 8 MB and accept more false positives past that.
MAX_WORDS = 1 << 20


def build_bloom_filter(rows: DataFrame, column: str) -> Column:
    """Return a predicate that tests whether the 64-bit hash in `column` is present in `rows`.

    False positives are possible, but false negatives are not.
    `rows` is scanned twice, so it should be materialized.
    """
    n_words = min(1 << (rows.count() // _HASHES_PER_WORD).bit_length(), MAX_WORDS)
    word_index = shiftrightunsigned(column, 6).bitwiseAND(n_words - 1)
    mask = expr(
        f"shiftleft(1L, int({column} & 63)) | shiftleft(1L, int({column} >>> 58))"
    )
    zeros = rows.sparkSession.range(n_words, numPartitions=1).selectExpr(
        "id AS word", "0L AS bits"
    )
    words = zeros.union(rows.dropna(subset=column).select(word_index, mask))
    words = words.groupBy("word").agg(bit_or("bits").alias("bits"))
    bitset = words.agg(
        sort_array(collect_list(struct("word", "bits")))["bits"]
    ).scalar()
    return get(bitset, word_index.cast("int")).bitwiseAND(mask) == mask
