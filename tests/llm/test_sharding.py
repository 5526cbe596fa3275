"""Tests for shard assignment by weighted hierarchical hashing."""

import zlib
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tallyhall.llm import queries
from tallyhall.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_topology,
    shard_of,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    read_sample_rows,
)

NUM_KEYS = 100_000


def moves(spark, old_topology, new_topology):
    """Count keys by (old shard, new shard) when switching between two topologies."""
    grouped = spark.range(NUM_KEYS).groupBy(
        shard_of(col("id"), old_topology), shard_of(col("id"), new_topology)
    )
    return {(old, new): count for old, new, count in grouped.count().collect()}


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    assert {(r.shard, r.slot) for r in rows} == {
        (s, n) for s in sizes for n in range(sizes[s])
    }


def test_shard_sizes_are_proportional_to_weights(spark):
    topology = [
        replace(shard, weight=shard.number) for shard in build_uniform_topology(12)
    ]
    expected = {
        (n, n): pytest.approx(NUM_KEYS * n / 66, rel=0.08) for n in range(1, 12)
    }
    assert moves(spark, topology, topology[::-1]) == expected


def test_adding_shard_in_new_region_moves_only_its_share_of_keys(spark):
    counts = moves(spark, build_uniform_topology(16), build_uniform_topology(17))
    moved = {(old, new): count for (old, new), count in counts.items() if old != new}
    assert {new for _, new in moved} == {16}
    assert sum(moved.values()) == pytest.approx(NUM_KEYS / 17, rel=0.05)


def test_rows_move_only_into_subtrees_that_gain_weight(spark):
    topology = build_uniform_topology(24)
    for old, new in moves(
        spark, topology, [replace(topology[0], weight=3), *topology[1:]]
    ):
        assert (
            next((new // size for size in (8, 4, 1) if old // size != new // size), 0)
            == 0
        )


def test_edge_case_rows_get_contiguous_slots_and_are_written_in_order(
    spark, as_if_large, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 20),
        *[(3, "copy")] * 30,
        (None, "w" * 1_000_000),
        (None, None),
    ]
    docs = documents(spark, rows).withColumns({"shard": lit("old"), "slot": lit("old")})
    sharded_df = assign_shards(docs, build_uniform_topology(3))
    actual = sharded_df.collect()
    assert sharded_df.columns == docs.columns and len(actual) == len(rows)
    assert len({(row.doc_id, row.shard) for row in actual}) == len(
        {row.doc_id for row in actual}
    )
    assert_contiguous_slots(actual)

    write_shards(sharded_df, str(tmp_path / "out"), rows_per_file=25)
    tables = [
        pq.read_table(path)
        for path in sorted((tmp_path / "out/shard=1").rglob("*.parquet"))
    ]
    slots = [slot for table in tables for slot in table["slot"].to_pylist()]
    assert (
        slots == list(range(sum(row.shard == 1 for row in actual)))
        and len(tables[0]) == 25
    )


def test_handles_empty_input_and_rejects_invalid_topologies(spark):
    assert assign_shards(make_documents(spark, []), build_uniform_topology(2)).isEmpty()
    for topology in (
        [],
        build_uniform_topology(1) * 2,
        [Shard(0, "r", "k", -1)],
        [Shard(0, "r", "k", 0)],
    ):
        with pytest.raises(ValueError):
            shard_of(lit(1), topology)


def test_shard_placement_on_sample_data(spark, sample_dir):
    rows = queries.shard_placement(spark, sample_dir).collect()
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_sample_rows(sample_dir, "documents")
    }
    expected = {
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    }
    assert {row[:4] for row in rows} == expected
    assert {row.shard for row in rows} == set(range(16))
    assert all(row.grown_shard in (row.shard, 16) for row in rows)
    assert_contiguous_slots(rows)
