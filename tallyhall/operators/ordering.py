"""Row numbering and lag operators that scale to arbitrarily large groups.

A window function processes a whole group in one task. Here large groups are instead
range-partitioned into slices, processed in parallel, then adjusted with values carried over from
earlier slices. Only identical rows may tie in the sort order, so task retries are deterministic.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    from_json,
    get,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    rank,
    spark_partition_id,
    struct,
    when,
)

from tallyhall.operators.ranking import Order
from tallyhall.operators.skew import HotKeys
from tallyhall.sources.scratch import materialize

SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carried"


def range_partition(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort by `order`, adding the partition ID as `SLICE_COLUMN`.

    Range boundaries are sampled, so materialize the result before reusing it.
    """
    partitioned_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return partitioned_df.withColumn(SLICE_COLUMN, spark_partition_id())


def add_global_row_number(
    df: DataFrame, order: Order, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers across all rows, starting at `after + 1`."""
    indexed_df = range_partition(df, order).withColumn(
        output_col, monotonically_increasing_id()
    )
    indexed_df = materialize(indexed_df, "numbered")
    slice_stats = sorted(
        indexed_df.groupBy(SLICE_COLUMN).agg(F.min(output_col), count("*")).collect()
    )
    offsets = [0] * (slice_stats[-1][SLICE_COLUMN] + 1 if slice_stats else 0)
    for slice_id, min_id, row_count in slice_stats:
        offsets[slice_id] = after + 1 - min_id
        after += row_count
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), SLICE_COLUMN)
    return indexed_df.withColumn(output_col, col(output_col) + offset).drop(
        SLICE_COLUMN
    )


def get_max_id(df: DataFrame | None, id_col: str) -> int:
    """Return a table's maximum ID, or 0 if it has no IDs yet."""
    return 0 if df is None else df.agg(F.max(id_col)).first()[0] or 0


def add_row_number_per_key(
    df: DataFrame, key: str, order: Order, output_col: str
) -> DataFrame:
    """Deduplicate rows and number them from 1 within each key."""

    def number_with_window(subset_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(key).orderBy(*order)
        numbered_df = subset_df.withColumn(
            output_col, dense_rank().over(window).cast("bigint")
        )
        return _deduplicate_in_window(numbered_df, window)

    def number_with_slices(subset_df: DataFrame) -> DataFrame:
        sliced_df = materialize(
            range_partition(subset_df.distinct(), [key, *order]), "slices"
        )
        running_count = F.sum("count").over(
            Window.partitionBy(key).orderBy(SLICE_COLUMN)
        )
        offsets_df = (
            sliced_df.groupBy(key, SLICE_COLUMN)
            .count()
            .withColumn(_CARRY_COLUMN, running_count - col("count"))
        )
        row_number = F.row_number().over(
            Window.partitionBy(key, SLICE_COLUMN).orderBy(*order)
        )
        joined_df = _join_carry_over(sliced_df, offsets_df, key)
        return joined_df.select(
            *subset_df.columns, (col(_CARRY_COLUMN) + row_number).alias(output_col)
        )

    return HotKeys.find(df, key).apply(df, number_with_window, number_with_slices)


def add_lag_per_key(
    df: DataFrame, key: str, order: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Deduplicate rows and add the previous `value_col` within each key; null for the first row."""

    def lag_with_window(subset_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(key).orderBy(*order)
        return _deduplicate_in_window(subset_df, window).withColumn(
            output_col, lag(value_col).over(window)
        )

    def lag_with_slices(subset_df: DataFrame) -> DataFrame:
        sliced_df = materialize(
            range_partition(subset_df.distinct(), [key, *order]), "slices"
        )
        last_values_df = sliced_df.groupBy(key, SLICE_COLUMN).agg(
            max_by(value_col, struct(*order)).alias("last")
        )
        previous_slice_value = lag("last").over(
            Window.partitionBy(key).orderBy(SLICE_COLUMN)
        )
        window = Window.partitionBy(key, SLICE_COLUMN).orderBy(*order)
        is_first_in_slice = F.row_number().over(window) == 1
        lag_value = when(is_first_in_slice, col(_CARRY_COLUMN)).otherwise(
            lag(value_col).over(window)
        )
        joined_df = _join_carry_over(
            sliced_df,
            last_values_df.withColumn(_CARRY_COLUMN, previous_slice_value),
            key,
        )
        return joined_df.select(*subset_df.columns, lag_value.alias(output_col))

    return HotKeys.find(df, key).apply(df, lag_with_window, lag_with_slices)


def _deduplicate_in_window(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Deduplicate rows that tie in the window order, avoiding the extra shuffle of `distinct`."""
    is_first = F.row_number().over(window) == rank().over(window)
    return df.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")


def _join_carry_over(sliced_df: DataFrame, carry_df: DataFrame, key: str) -> DataFrame:
    """Join each slice of a key to the value carried over from its earlier slices.

    The numbers of hot keys and slices are each bounded by the shuffle partition count, so the
    broadcast has at most twice that many rows.
    """
    join_key = struct(key, SLICE_COLUMN).alias("_group")
    lookup_df = broadcast(carry_df.select(join_key, _CARRY_COLUMN))
    return sliced_df.select("*", join_key).join(lookup_df, "_group").drop("_group")
