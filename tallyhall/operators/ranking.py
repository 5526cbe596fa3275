"""Operators for selecting the top-N, first or latest rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, broadcast, col, desc

from tallyhall.functions.conditions import any_null
from tallyhall.operators.skew import HotKeys

Order = Sequence[Column | str]


def top_rows(rows: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the top `n` rows, ranked in `place`. Each task emits only its local top `n`."""
    top_df = rows.orderBy(*order).limit(n)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, n: int
) -> DataFrame:
    """Return the top `n` rows per group, ranked in `place`.

    Spark applies the limit before the shuffle too, so a hot group sends only `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def first_per_group(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group by `order`."""
    return top_per_group(rows, keys, order, 1).drop("place")


def get_latest_per_key(rows: DataFrame, keys: HotKeys, time_col: str) -> DataFrame:
    """Return each key's latest rows, including ties. Null keys and timestamps are excluded.

    Any number of a hot key's rows may tie, so a broadcast join filters them without a shuffle.
    """

    def filter_with_rank(subset_df: DataFrame) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(keys.key).orderBy(desc(time_col)))
        return subset_df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")

    def filter_with_broadcast(subset_df: DataFrame) -> DataFrame:
        max_time_df = subset_df.groupBy(keys.key).agg(F.max(time_col).alias(time_col))
        return subset_df.join(broadcast(max_time_df), [keys.key, time_col])

    return keys.apply(
        rows.filter(~any_null(keys.key, time_col)),
        filter_with_rank,
        filter_with_broadcast,
    )


def filter_extremes(
    rows: DataFrame, column: str, *agg_funcs: Callable[[str], Column]
) -> DataFrame:
    """Keep rows whose `column` equals the result of any of `agg_funcs`, e.g. `F.max` or `F.min`."""
    extreme_values = rows.agg(
        array(*(agg_func(column) for agg_func in agg_funcs))
    ).scalar()
    return rows.filter(array_contains(extreme_values, col(column)))
