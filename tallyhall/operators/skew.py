"""Data skew handling: detect hot keys and keep them from overloading a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from tallyhall.settings import HOT_GROUP_MIN_ROWS, shuffle_partitions

Transform = Callable[[DataFrame], DataFrame]

# Expected number of sampled rows for the smallest hot key; determines the sampling fraction.
_SAMPLES_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """The values of a key column that have more rows than an average shuffle partition.

    By definition, there are fewer hot keys than shuffle partitions. Classifying a key as hot only
    selects between two exact execution paths, so it is safe to estimate.
    """

    key: str
    values: Sequence

    @classmethod
    def find(cls, df: DataFrame, key: str) -> HotKeys:
        """Detect hot keys by sampling the key column in a single scan."""
        spark = df.sparkSession
        min_rows = HOT_GROUP_MIN_ROWS.of(spark)
        fraction = _SAMPLES_PER_HOT_KEY / max(min_rows, _SAMPLES_PER_HOT_KEY)
        counts_df = df.select(key).sample(fraction, seed=0).groupBy(key).count()
        rows_per_partition = counts_df.agg(
            F.sum("count") / shuffle_partitions(spark)
        ).scalar()
        hot_keys_df = counts_df.filter(
            col("count") > greatest(rows_per_partition, lit(min_rows * fraction))
        )
        return cls(key, [row[key] for row in hot_keys_df.collect()])

    def apply(
        self, df: DataFrame, transform_regular: Transform, transform_hot: Transform
    ) -> DataFrame:
        """Apply separate transforms to regular and hot keys, and union the results."""
        if not self.values:
            return transform_regular(df)
        return transform_regular(df.filter(~self._is_hot())).unionByName(
            transform_hot(df.filter(self._is_hot()))
        )

    def reduce(self, df: DataFrame, transform: Transform) -> DataFrame:
        """Apply a chain of aggregations and windows that all include the key, with few shuffles.

        Regular keys are repartitioned by key once and need no further shuffle. Hot keys run
        `transform` as is, so each aggregation distributes and reduces their rows before the next.
        """
        return self.apply(
            df, lambda subset_df: transform(subset_df.repartition(self.key)), transform
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
    ) -> DataFrame:
        """Inner- or left-join a lookup table that has at most one row per key.

        The few lookup rows for hot keys are broadcast, so hot rows aren't shuffled. Use this when
        a hot key may consist of duplicate rows, which compress too well for adaptive query
        execution (AQE) to detect the skew.
        """
        return self.apply(
            df,
            lambda subset_df: subset_df.join(lookup_df, list(on), how),
            lambda subset_df: subset_df.join(
                broadcast(lookup_df.filter(self._is_hot())), list(on), how
            ),
        )

    def salted(
        self, skewed_df: DataFrame, other_df: DataFrame, salt_by: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Add a `salt` join key to both sides of a join to spread hot keys across partitions.

        Hot rows are salted by a hash of `salt_by` in `skewed_df` and replicated in `other_df`.
        """
        num_salts = when(
            self._is_hot(), shuffle_partitions(skewed_df.sparkSession)
        ).otherwise(1)
        salt = pmod(F.hash(salt_by), num_salts)
        all_salts = explode(sequence(lit(0), num_salts - 1))
        return skewed_df.withColumn("salt", salt), other_df.withColumn(
            "salt", all_salts
        )

    def _is_hot(self) -> Column:
        key = col(self.key)
        is_hot_value = key.isin([value for value in self.values if value is not None])
        return (
            (key.isNull() | is_hot_value)
            if None in self.values
            else (key.isNotNull() & is_hot_value)
        )


def join_skewed_to_aggregate(
    skewed_df: DataFrame,
    aggregated_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join distinct rows with a possibly skewed join key to a DataFrame aggregated by that key.

    AQE splits a skewed partition only when both sides of a join come directly from a shuffle.
    The aggregated side would skip its shuffle, so it is rebalanced first.
    """
    return skewed_df.join(
        aggregated_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )
