"""Inserts, updates and upserts as transformations of existing and incoming rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from tallyhall.functions.conditions import any_null
from tallyhall.operators.ranking import Order, first_per_group


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null if `fill_missing`."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Cast and reorder columns to match `schema`. Missing columns get their default, or null."""
    input_types = {field.name: field.dataType for field in df.schema}
    if unknown_cols := input_types.keys() - schema.names:
        raise ValueError(f"the table has no column {', '.join(sorted(unknown_cols))}")

    def resolve_column(name: str) -> Column:
        return (
            col(name) if name in input_types else (defaults or {}).get(name, lit(None))
        )

    mismatched_fields = (
        field for field in schema if input_types.get(field.name) != field.dataType
    )
    casts = {
        field.name: resolve_column(field.name).cast(field.dataType)
        for field in mismatched_fields
    }
    return df.withColumns(casts).select(*schema.names)


def filter_new_rows(
    source_df: DataFrame,
    target_df: DataFrame | None,
    keys: Sequence[str],
    source_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Return source rows whose key isn't in `target_df` (None if the table doesn't exist yet).

    An anti join can broadcast only the target side. Finding the matches first lets Spark
    broadcast a small source batch instead, so a large table is scanned but not shuffled.
    This reads `source_df` twice, unless `source_keys_df` supplies all of its keys.
    """
    if target_df is None:
        return source_df
    matched_df = semi_join(
        target_df.select(*keys),
        source_df if source_keys_df is None else source_keys_df,
        keys,
    )
    return source_df.join(matched_df, list(keys), "left_anti").select(
        *source_df.columns
    )


def semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return left rows whose key is in `right_df`. A small right side avoids shuffling the left."""
    keys_df = right_df.select(*keys).distinct()
    return left_df.join(keys_df, list(keys), "left_semi").select(left_df.columns)


def anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return left rows whose key isn't in `right_df`; the complement of `semi_join`."""
    return left_df.join(right_df.select(*keys), list(keys), "left_anti").select(
        left_df.columns
    )


def prune_partitions(
    target_df: DataFrame, source_df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Filter `target_df` to the partitions present in `source_df`. The others aren't read."""
    partition = struct(*partition_by).cast("string")
    affected_partitions = (
        source_df.select(*partition_by).distinct().select(partition).collect()
    )
    return target_df.filter(partition.isin([name for (name,) in affected_partitions]))


def rows_to_insert(
    source_df: DataFrame, target_df: DataFrame | None, keys: Sequence[str], order: Order
) -> DataFrame:
    """Return the rows to insert, skipping unique key conflicts as in ON CONFLICT DO NOTHING.

    Keeps the first row for each key not yet in the target, plus every distinct row with a null
    in its key, because null keys never conflict.
    """
    keyed_df = source_df.withColumn(
        "_apart", when(any_null(*keys), struct(*source_df.columns))
    )
    return filter_new_rows(
        first_per_group(keyed_df, [*keys, "_apart"], order).drop("_apart"),
        target_df,
        keys,
    )


def update_where(df: DataFrame, condition: Column, **assignments: Column) -> DataFrame:
    """Update columns in rows that match `condition`. All expressions see pre-update values."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def upsert(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all source rows, plus the target rows whose key isn't in the source."""
    return target_df.join(source_df, list(keys), "left_anti").unionByName(source_df)
