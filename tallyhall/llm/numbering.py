"""Assign row indices within each group, in sorted or deterministically shuffled order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct, xxhash64

from tallyhall.llm.tables import unique_column_name
from tallyhall.settings import shuffle_partitions

_RANGE_BITS = 12


def add_shuffled_index(
    docs: DataFrame, group: Column, output_col: str, seed: int
) -> DataFrame:
    """Add a contiguous zero-based index per group, ordered by a seeded hash of `doc_id`.

    The hash's leading bits split each group into more ranges than there are shuffle partitions.
    Ranges are indexed in parallel and offset by the row count of preceding ranges, so no task
    processes a whole group. Null is its own group. Rows that share an id get consecutive indices.
    """
    bits = shuffle_partitions(docs.sparkSession).bit_length() + 2
    id_hash = xxhash64(lit(seed), col("doc_id").cast("bigint"))
    return _add_index_by_range(
        docs, group, shiftright(id_hash, 64 - bits), id_hash, output_col
    )


def add_ordered_index(
    docs: DataFrame, group: Column, output_col: str, position: Column
) -> DataFrame:
    """Add a contiguous zero-based index per group, ordered by the integer `position`.

    Ranges of 4,096 positions are indexed in parallel, so no task processes a whole group.
    """
    return _add_index_by_range(
        docs, group, shiftright(position, _RANGE_BITS), position, output_col
    )


def _add_index_by_range(
    docs: DataFrame, group: Column, key_range: Column, sort_key: Column, output_col: str
) -> DataFrame:
    partition_col = unique_column_name(docs, "_part")
    offset_col = unique_column_name(docs, "_before")
    with_range = docs.withColumn(
        partition_col, struct(group.alias("group"), key_range.alias("range"))
    )
    running_count = F.sum("count").over(
        Window.partitionBy(f"{partition_col}.group").orderBy(f"{partition_col}.range")
    )
    offsets = (
        with_range.groupBy(partition_col)
        .count()
        .select(partition_col, (running_count - col("count")).alias(offset_col))
    )
    row_number = col(offset_col) + F.row_number().over(
        Window.partitionBy(partition_col).orderBy(sort_key, "doc_id")
    )
    return (
        with_range.join(offsets, partition_col)
        .withColumn(output_col, row_number - 1)
        .drop(partition_col, offset_col)
    )
