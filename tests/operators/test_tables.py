"""Tests for ranking, merging and constraints."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_first, lit, spark_partition_id
from pyspark.sql.types import StructType

from tallyhall.operators import merge, ranking
from tallyhall.operators.constraints import (
    ConstraintViolation,
    TableConstraints,
    count_rows_per_key,
    validate,
)
from tests.support import make_df, physical_plan, collect_rows

KEY_VALUE_SCHEMA = "key string, value int"
ROWS = [("a", 1), ("a", 3), ("a", 3), ("b", None), ("c", 1), (None, 2), (None, 2)]


def test_top_rows_and_top_per_group(spark):
    df = make_df(spark, KEY_VALUE_SCHEMA, ROWS)
    order_by = [desc_nulls_first("value"), "key"]
    assert collect_rows(ranking.top_rows(df, order_by, 2)) == [
        ("a", 3, 2),
        ("b", None, 1),
    ]
    top_df = ranking.top_per_group(df, ["key"], order_by, 1)
    assert collect_rows(top_df) == [
        ("a", 3, 1),
        ("b", None, 1),
        ("c", 1, 1),
        (None, 2, 1),
    ]
    assert "row_number(), 1, Partial" in physical_plan(top_df)


def test_row_matching_both_min_and_max_appears_once(spark):
    df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 2), ("b", 2), ("c", None)])
    assert collect_rows(ranking.filter_extremes(df, "value", F.max, F.min)) == [
        ("a", 2),
        ("b", 2),
    ]


def test_insert_skips_conflicts_but_keeps_null_keys(spark):
    source_df = make_df(spark, KEY_VALUE_SCHEMA, [*ROWS, (None, 5)])
    target_df = make_df(spark, KEY_VALUE_SCHEMA, [("c", 9), (None, 9)])
    inserts_df = merge.rows_to_insert(source_df, target_df, ["key"], ["value"])
    assert collect_rows(inserts_df) == [("a", 1), ("b", None), (None, 2), (None, 5)]


def test_update_reads_original_values_and_skips_null_conditions(spark):
    df = make_df(spark, "a int, b int", [(1, 2), (5, 4), (None, 3)])
    swapped_df = merge.update_where(df, df.a < df.b, a=df.b, b=df.a)
    assert collect_rows(swapped_df) == [(2, 1), (5, 4), (None, 3)]


def test_conform_to_schema_casts_fills_defaults_and_rejects_unknown_columns(spark):
    schema = StructType.fromDDL("note string, value bigint, flag boolean")
    df = make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)])
    conformed_df = merge.conform_to_schema(
        df.drop("key"), schema, {"flag": lit(False), "value": lit(0)}
    )
    assert conformed_df.dtypes == [
        ("note", "string"),
        ("value", "bigint"),
        ("flag", "boolean"),
    ]
    assert collect_rows(conformed_df) == [(None, 1, False)]
    with pytest.raises(ValueError, match="no column key"):
        merge.conform_to_schema(df, schema)


@pytest.mark.parametrize("size", [2_000, 8_000])
def test_keys_per_task_stay_bounded_as_table_grows(spark, configure, size):
    configure({"spark.tallyhall.keyCountTaskRows": "500"})
    counts_df = count_rows_per_key(spark.range(size, numPartitions=1), ["id"])
    plan = physical_plan(counts_df)
    assert plan.rindex("HashAggregate") < plan.index("Exchange ")
    keys_per_task = dict(
        counts_df.groupBy(spark_partition_id()).count().collect()
    ).values()
    assert sum(keys_per_task) == size and max(keys_per_task) < 600


def test_count_rows_per_key_handles_hot_and_null_keys_in_large_table(
    spark, configure, as_if_large
):
    configure({"spark.tallyhall.keyCountTaskRows": "50"})
    df = make_df(
        spark,
        KEY_VALUE_SCHEMA,
        [*ROWS, *[("hot", 0)] * 200, *(("z", n) for n in range(100))],
    )
    expected = [("a", 1, 1), ("a", 3, 2), ("c", 1, 1), ("hot", 0, 200)]
    actual = collect_rows(count_rows_per_key(df, ["key", "value"]))
    assert actual == expected + [("z", n, 1) for n in range(100)]


def test_validate_counts_violations_per_constraint(spark):
    tables = {
        "child": make_df(spark, KEY_VALUE_SCHEMA, ROWS),
        "parent": make_df(spark, KEY_VALUE_SCHEMA, [("a", 0)]),
    }
    validate(tables.get, {"parent": TableConstraints(["key"], not_null=["value"])})
    constraints = TableConstraints(
        ["value"],
        unique=[["key"]],
        foreign_keys={"key": "parent"},
        labels={"key": ["a"]},
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        validate(tables.get, {"child": constraints})
    assert exc_info.value.counts == {
        "child not null (value)": 1,
        "child unique (value)": 3,
        "child unique (key)": 1,
        "child key in parent": 2,
        "child key in its list": 2,
    }
