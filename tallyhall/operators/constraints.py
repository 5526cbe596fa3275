"""Table constraints, validated by Spark jobs because Parquet does not enforce them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, xxhash64

from tallyhall.functions.conditions import all_matching_labels, any_null, none_met
from tallyhall.operators.merge import union_all
from tallyhall.operators.skew import HotKeys
from tallyhall.session import run_in_parallel
from tallyhall.settings import KEY_COUNT_TASK_ROWS


class ConstraintViolation(Exception):
    """Raised when validation fails. `counts` maps each failed constraint to its violation count."""

    def __init__(self, counts: Mapping[str, int]):
        super().__init__(
            "; ".join(f"{rule}: {count}" for rule, count in sorted(counts.items()))
        )
        self.counts = dict(counts)


@dataclass(frozen=True)
class TableConstraints:
    """The constraints of one table."""

    primary_key: Sequence[str] = ()
    not_null: Sequence[str] = ()
    unique: Sequence[Sequence[str]] = ()
    # Maps each column to its parent table, where the referenced column has the same name.
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    # Maps each column to its allowed non-null values.
    labels: Mapping[str, Sequence[str]] = field(default_factory=dict)


def find_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows with a null in any of `columns`."""
    return df.filter(any_null(*columns))


def find_invalid_value_rows(
    df: DataFrame, column: str, allowed_values: Sequence[str]
) -> DataFrame:
    """Return the rows where `column` is non-null and not in `allowed_values`."""
    return df.filter(~col(column).isin(*allowed_values))


def count_rows_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the `row_count` of each key, excluding keys that contain a null.

    Keys compress so well that one file split can hold tens of millions, and a plain groupBy puts
    them all in one task's hash table. Large tables are therefore repartitioned by key first, in
    proportion to their row count. Only the few hot keys are aggregated without repartitioning.
    """
    keys = df.filter(~any_null(*key)).select(*key)
    num_partitions = -(-df.count() // KEY_COUNT_TASK_ROWS.of(df.sparkSession))

    def count_by_key(subset: DataFrame) -> DataFrame:
        return subset.groupBy(*key).agg(F.count("*").alias("row_count"))

    def repartition_and_count(subset: DataFrame) -> DataFrame:
        return count_by_key(subset.select(*key).repartition(num_partitions, *key))

    if num_partitions <= 1:
        return count_by_key(keys)
    keys = keys.withColumn("_key_hash", xxhash64(*key))
    return HotKeys.find(keys, "_key_hash").apply(
        keys, repartition_and_count, count_by_key
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their `row_count`."""
    return count_rows_per_key(df, key).filter("row_count > 1")


def find_orphan_keys(
    df: DataFrame, parent_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return keys not in `parent_df` with their `row_count`. Pre-aggregating avoids join skew."""
    return count_rows_per_key(df, key).join(parent_df, list(key), "left_anti")


def label_violations(
    df: DataFrame, conditions: Mapping[str, Column], label_column: str
) -> DataFrame:
    """Return each row once per condition it matches, tagged with that condition's label."""
    violations = df.filter(~none_met(conditions))
    return violations.withColumn(label_column, explode(all_matching_labels(conditions)))


def validate(
    read_table: Callable[[str], DataFrame], constraints: Mapping[str, TableConstraints]
) -> None:
    """Validate tables in parallel and raise `ConstraintViolation` if any constraint fails."""
    tables = {name: read_table(name) for name in constraints}

    def count_violations(name: str) -> list[Row]:
        violations = union_all(
            df.select(lit(f"{name} {rule}").alias("rule"))
            for rule, df in _iter_violations(
                read_table, tables[name], constraints[name]
            )
        )
        return violations.groupBy("rule").count().collect()

    spark = next(iter(tables.values())).sparkSession
    results = run_in_parallel(
        spark, *(partial(count_violations, name) for name in tables)
    )
    if counts := {rule: count for rows in results for rule, count in rows}:
        raise ConstraintViolation(counts)


def _iter_violations(
    read_table: Callable[[str], DataFrame], df: DataFrame, constraints: TableConstraints
) -> Iterator[tuple[str, DataFrame]]:
    if required := [*constraints.primary_key, *constraints.not_null]:
        yield f"not null ({', '.join(required)})", find_null_rows(df, required)
    for key in filter(None, [constraints.primary_key, *constraints.unique]):
        yield f"unique ({', '.join(key)})", find_duplicate_keys(df, key)
    for column, parent in constraints.foreign_keys.items():
        yield f"{column} in {parent}", find_orphan_keys(
            df, read_table(parent), [column]
        )
    for column, allowed_values in constraints.labels.items():
        yield f"{column} in its list", find_invalid_value_rows(
            df, column, allowed_values
        )
