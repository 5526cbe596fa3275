"""Tests for duplicate hash detection in sorted arrays against in-memory counts."""

import random
from collections import Counter

import pytest

from tallyhall.llm import repeated_hashes as module
from tallyhall.llm.repeated_hashes import find_duplicate_hashes
from tests.support import make_df, collect_rows

SCHEMA = "id bigint, x bigint, y bigint"


@pytest.mark.parametrize("per_array", [1, 64, 1_024, module.HASHES_PER_ARRAY])
def test_finds_duplicates_within_and_across_rows_batches_and_ranges(
    spark, monkeypatch, per_array
):
    monkeypatch.setattr(module, "HASHES_PER_ARRAY", per_array)
    rng = random.Random(per_array)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(2_000)]
    hashes += (
        hashes[:500] + hashes[:50] + [7] * 600 + [-(2**63), -1, 0, 2**62, 2**63 - 1] * 2
    )
    rng.shuffle(hashes)
    hashes += [8, 8]
    rows = [
        (n + (n % 3 << 33), *hashes[2 * n : 2 * n + 2]) for n in range(len(hashes) // 2)
    ]
    actual = collect_rows(
        find_duplicate_hashes(make_df(spark, SCHEMA, rows), ["x", "y"], "hash")
    )
    assert actual == sorted(
        (value,) for value, count in Counter(hashes).items() if count > 1
    )


def test_skewed_hash_does_not_exceed_array_size_limit(spark, monkeypatch):
    sizes = []
    original_sorted_per = module._sorted_per

    def sorted_per_spy(df, key):
        arrays_df = original_sorted_per(df, key)
        sizes.extend(len(row.hashes) for row in arrays_df.collect())
        return arrays_df

    monkeypatch.setattr(module, "_sorted_per", sorted_per_spy)
    monkeypatch.setattr(module, "HASHES_PER_ARRAY", 2_048)
    skewed_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS x", "7L AS y")
    assert collect_rows(find_duplicate_hashes(skewed_df, ["x", "y"], "hash")) == [(7,)]
    assert max(sizes) <= 2_048


def test_empty_input_has_no_duplicates(spark):
    assert find_duplicate_hashes(
        make_df(spark, SCHEMA, []), ["x", "y"], "hash"
    ).isEmpty()
