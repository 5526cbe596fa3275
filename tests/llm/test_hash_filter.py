"""Tests for the Bloom filter that prefilters the large side of a join."""

from tallyhall.llm import hash_filter
from tallyhall.llm.hash_filter import build_bloom_filter


def hashes(spark, count):
    return spark.range(count).selectExpr("id", "xxhash64(id) AS hash")


def get_passing_ids(spark, num_inserted):
    filtered_df = hashes(spark, 20_000).filter(
        build_bloom_filter(hashes(spark, num_inserted), "hash")
    )
    return {row.id for row in filtered_df.collect()}


def test_no_false_negatives_and_few_false_positives(spark):
    passing_ids = get_passing_ids(spark, 1_000)
    assert passing_ids >= set(range(1_000)) and len(passing_ids) < 2_500


def test_size_capped_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(hash_filter, "MAX_WORDS", 8)
    assert get_passing_ids(spark, 1_000) >= set(range(1_000))


def test_empty_filter_rejects_all_hashes(spark):
    assert not get_passing_ids(spark, 0)
