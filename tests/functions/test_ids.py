"""Tests for UUID normalization and surrogate keys."""

import uuid

from tallyhall.functions.ids import hash_key, to_uuid, uuid_key
from tests.support import evaluate_column_function, make_df, collect_rows

# Synthetic test value.
SAMPLE_UUID = "0a1b2c3d-0000-4000-8000-00000000abcd"

COLLISION_CANDIDATES = [
    ("ab", "c"),
    ("a", "bc"),
    ("a", None),
    (None, "a"),
    ("a", ""),
    ("a", "null"),
]


def test_to_uuid_normalizes_only_case_and_surrounding_spaces(spark):
    raw_ids = [
        f"  {SAMPLE_UUID.upper()} ",
        f"\t{SAMPLE_UUID}",
        f"{SAMPLE_UUID}\n",
        SAMPLE_UUID.replace("-", ""),
        "",
        None,
    ]
    assert (
        evaluate_column_function(spark, to_uuid, "string", raw_ids)
        == [SAMPLE_UUID] + [None] * 5
    )


def test_uuid_keys_are_valid_and_distinct_for_similar_inputs(spark):
    df = make_df(spark, "a string, b string", COLLISION_CANDIDATES)
    keys = {key for (key,) in collect_rows(df.select(uuid_key("a", "b")))}
    assert len(keys) == len(COLLISION_CANDIDATES)
    assert all(
        str(uuid.UUID(key)) == key and uuid.UUID(key).version == 3 for key in keys
    )


def test_hash_keys_are_positive_or_null_when_any_part_is_null(spark):
    keys = evaluate_column_function(
        spark, hash_key, "string; string", COLLISION_CANDIDATES
    )
    assert [key is None for key in keys] == [
        None in parts for parts in COLLISION_CANDIDATES
    ]
    assert len({key for key in keys if key and key > 0}) == 4
