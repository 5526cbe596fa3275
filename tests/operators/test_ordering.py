"""Tests for row numbering, lag, ordered folds and sessionization on long sequences with hot keys."""

import itertools
import random
from datetime import datetime, timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, greatest, lit, size, zeroifnull

from tallyhall.operators import folds, ordering
from tallyhall.operators.folds import OrderedFold
from tallyhall.operators.ranking import get_latest_per_key
from tallyhall.operators.sessions import sessionize
from tallyhall.operators.skew import HotKeys
from tests.support import make_df, collect_rows, sort_rows

STEP_SCHEMA = "key string, no bigint, value bigint"


@pytest.fixture
def steps():
    """Return skewed rows sorted by key: about a third share one key and a third have a null key."""
    rng = random.Random(11)
    keys = [rng.choice(["hot", None, f"k{rng.randrange(30)}"]) for _ in range(240)]
    return sort_rows(
        (key, seq_no, rng.choice([None, *range(9)])) for seq_no, key in enumerate(keys)
    )


def make_shuffled_df(spark, rows):
    return make_df(
        spark, STEP_SCHEMA, random.Random(0).sample(rows, len(rows))
    ).repartition(5)


def group_by_key(rows):
    return [list(group) for _, group in itertools.groupby(rows, lambda row: row[0])]


def test_only_keys_exceeding_average_partition_size_are_hot(spark):
    df = spark.range(200_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    assert set(HotKeys.find(df, "key").values) == {-1, None}
    assert HotKeys.find(df.filter("key > 0"), "key").values == []


@pytest.mark.parametrize("hot", [[], ["hot"], [None], ["hot", None, "k1", "absent"]])
def test_results_are_independent_of_hot_key_selection(spark, steps, hot):
    def count_distinct_values(df):
        return df.select("key", "value").distinct().groupBy("key").count()

    hot_keys = HotKeys("key", hot)
    df = make_df(spark, STEP_SCHEMA, steps)
    counts_df = count_distinct_values(df)
    assert collect_rows(hot_keys.reduce(df, count_distinct_values)) == collect_rows(
        counts_df
    )
    joined_df = hot_keys.join(df, counts_df, ["key"], "left")
    assert collect_rows(joined_df) == collect_rows(df.join(counts_df, "key", "left"))
    expected_latest = [
        row
        for group in group_by_key(row for row in steps if None not in row)
        for row in group
        if row[2] == max(value for *_, value in group)
    ]
    assert collect_rows(get_latest_per_key(df, hot_keys, "value")) == expected_latest


def test_global_row_number_continues_sequence_without_gaps(spark, as_if_large, steps):
    numbered_df = ordering.add_global_row_number(
        make_shuffled_df(spark, steps), [desc("no")], "id", after=2**40
    )
    assert collect_rows(numbered_df) == [
        (*row, 2**40 + len(steps) - row[1]) for row in steps
    ]


def test_global_row_number_and_max_id_handle_empty_input(spark):
    empty_df = make_df(spark, STEP_SCHEMA, [])
    assert collect_rows(ordering.add_global_row_number(empty_df, ["no"], "id")) == []
    assert ordering.get_max_id(empty_df, "no") == ordering.get_max_id(None, "no") == 0


def test_row_number_per_key_handles_hot_and_regular_keys(spark, as_if_large, steps):
    numbered_df = ordering.add_row_number_per_key(
        make_shuffled_df(spark, steps + steps[::3]), "key", ["no"], "step"
    )
    expected = [
        (*row, step)
        for group in group_by_key(steps)
        for step, row in enumerate(group, 1)
    ]
    assert collect_rows(numbered_df) == expected


def test_lag_per_key_handles_hot_and_regular_keys(spark, as_if_large, steps):
    with_duplicates_df = make_shuffled_df(spark, steps + steps[::3])
    result_df = ordering.add_lag_per_key(
        with_duplicates_df, "key", ["no"], "value", "before"
    )
    expected = [
        (*row, prev_row[2])
        for group in group_by_key(steps)
        for row, prev_row in zip(group, [[None] * 3, *group])
    ]
    assert collect_rows(result_df) == expected


# Each rule has a Spark implementation and an equivalent Python one.
FOLD_RULES = {
    "forgets at a floor": (
        lambda acc, x: greatest(acc + x - 6, lit(0)),
        lambda acc, x: max(acc + x - 6, 0),
    ),
    "soon stays put": (greatest, max),
    "never forgets": (lambda acc, x: (acc * 31 + x) % 1_000_003,) * 2,
}


@pytest.mark.parametrize("rule", FOLD_RULES)
def test_chunked_fold_matches_sequential_fold(
    spark, as_if_large, steps, rule, monkeypatch
):
    spark_fn, python_fn = FOLD_RULES[rule]
    steps = [(key, seq_no, value or 0) for key, seq_no, value in steps if key]
    states = {"hot": 40, "k1": 7, "idle": 3}
    expected_history = []
    initial_states_df = make_df(spark, "key string, state bigint", states.items())
    for key, seq_no, value in steps:
        prev_state, states[key] = states.get(key), python_fn(states.get(key, 0), value)
        expected_history.append((key, seq_no, value, prev_state, states[key]))

    fold = OrderedFold(
        "key",
        ["no"],
        lambda state, step: spark_fn(zeroifnull(state), step.value),
        lambda state, step: python_fn(state or 0, step["value"]),
    )
    monkeypatch.setattr(
        folds, "materialize", materialize_spy := Mock(wraps=folds.materialize)
    )
    chunks_df = fold.run(initial_states_df, make_shuffled_df(spark, steps))
    assert materialize_spy.call_count <= 6
    assert ("idle",) not in collect_rows(
        materialize_spy.call_args.args[0].select("key")
    )
    assert chunks_df.agg(F.max(size("steps"))).first()[0] == 16
    assert collect_rows(fold.finals(chunks_df)) == sorted(states.items())
    assert collect_rows(fold.trail(chunks_df)) == expected_history


def test_sessionize_matches_sequential_reference(spark):
    rng = random.Random(2)
    gap = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    events = [("a", None), (None, datetime(2021, 1, 1))]
    expected = []
    # One timeline crosses the Unix epoch, the other a DST transition in the Spark session time zone.
    for key, event_time in (("a", datetime(1969, 12, 31)), ("b", datetime(2021, 9, 4))):
        for i in range(200):
            idle_time = rng.choice(
                [gap * 0, gap / 7, gap - epsilon, gap, gap + epsilon, gap * 3]
            )
            event_time += idle_time
            events.append((key, event_time))
            if i == 0 or idle_time > gap:
                expected.append([key, event_time, event_time, 0])
            expected[-1][2:] = event_time, expected[-1][3] + 1
    result_df = sessionize(
        make_df(spark, "key string, time timestamp_ntz", events), "key", "time", gap
    )
    assert collect_rows(result_df) == list(map(tuple, expected))
