"""Tests for fuzzy line deduplication and union-find against a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest
from pyspark.sql import DataFrameWriter

from tallyhall.llm import queries, union_find
from tallyhall.llm.line_dedup import LineMinHash, remove_similar_lines
from tallyhall.llm.union_find import UnionFindForest
from tallyhall.sources.scratch import ScratchScope
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    connected_components,
    documents,
    make_documents,
    generate_text,
    read_sample_rows,
    replace_words,
    split_words,
)
from tests.support import make_df, physical_plan, collect_rows


def get_shingles(line):
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def reference_line_dedup(texts):
    lines_by_doc = {
        doc_id: (text or "").split("\n") for doc_id, text in sorted(texts.items())
    }
    shingles_by_line = {
        line: get_shingles(line)
        for lines in lines_by_doc.values()
        for line in lines
        if split_words(line)
    }
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles_by_line.items(), 2)
        if 0.7 < len(x) / len(y) < 1.3 and 180 * len(x & y) >= 80 * (len(x) + len(y))
    ]
    roots = connected_components(shingles_by_line, edges)
    first_occurrences = {}
    for doc_id, lines in lines_by_doc.items():
        removed = [
            n
            for n, line in enumerate(lines)
            if line in roots
            and first_occurrences.setdefault(roots[line], (doc_id, n)) != (doc_id, n)
        ]
        text = "\n".join(line for n, line in enumerate(lines) if n not in removed)
        yield doc_id, len(lines), removed, text


@pytest.mark.parametrize("pairs_per_task", [10, union_find.PAIRS_PER_TASK])
def test_union_find_handles_shuffled_chain_star_and_cycles(
    spark, monkeypatch, pairs_per_task
):
    monkeypatch.setattr(union_find, "PAIRS_PER_TASK", pairs_per_task)
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, n) for n in range(100, 130)),
        (300, 300),
        (100, 200),
    ]
    with ScratchScope(spark) as scratch:
        actual = collect_rows(
            UnionFindForest.of(
                make_df(spark, "x bigint, y bigint", edges), scratch
            ).roots
        )
    expected = connected_components({node for edge in edges for node in edge}, edges)
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize("pairs_per_task", [10_000, union_find.PAIRS_PER_TASK])
def test_large_forest_is_not_broadcast(spark, monkeypatch, pairs_per_task):
    monkeypatch.setattr(union_find, "PAIRS_PER_TASK", pairs_per_task)
    nodes = spark.range(40_000)
    with ScratchScope(spark) as scratch:
        forest = UnionFindForest.of(nodes.selectExpr("id", "id - id % 4"), scratch)
        roots_df = forest.find(nodes.selectExpr("id", "id AS tree"), "tree")
        assert collect_rows(roots_df) == [
            (node, node - node % 4) for node in range(40_000)
        ]
        assert "Broadcast" not in physical_plan(roots_df)


@pytest.mark.parametrize("shingles", [20, 100, 500])
def test_lsh_bands_have_high_recall_at_threshold(spark, shingles):
    lines = [generate_text(seed, shingles)[: shingles + 7] for seed in range(500)]
    lines += [line[: shingles * 4 // 5 + 7] for line in lines]
    buckets_df = LineMinHash().buckets(
        make_df(spark, "id bigint, line string", enumerate(lines))
    )
    buckets = [set(line_buckets) for _, line_buckets in collect_rows(buckets_df)]
    assert sum(bool(a & b) for a, b in zip(buckets, buckets[500:])) >= 493


def test_bitmap_includes_every_shingle_for_any_line_length(spark):
    minhash = LineMinHash()
    text = f"é😀 {generate_text(0, 80)}"
    prefixes = [(length, text[:length]) for length in [*range(1, 20), *range(200, 205)]]
    lines_df = make_df(spark, "id bigint, line string", prefixes)
    bitmaps = dict(minhash.bitmaps(lines_df).collect())
    for line_id, shingles in lines_df.select("id", minhash.shingles("line")).collect():
        expected = [0] * len(bitmaps[line_id])
        for high_bits in (shingle % 2**64 >> 32 for shingle in shingles):
            expected[high_bits * len(expected) >> 32] |= 1 << high_bits % 64
        assert [(word or 0) % 2**64 for word in bitmaps[line_id]] == expected


@pytest.mark.parametrize("minhash", [LineMinHash(), LineMinHash(bands=22, rows=3)])
def test_buckets_depend_on_shingle_set_not_order(spark, minhash):
    base_text = generate_text(0, 60)
    shifted_rows = [(offset, (base_text * 3)[offset:]) for offset in range(9)]
    buckets_df = minhash.buckets(
        make_df(
            spark, "id bigint, line string", [*shifted_rows, (9, generate_text(1, 60))]
        )
    )
    *shifted_buckets, unrelated_buckets = (
        frozenset(buckets) for _, buckets in collect_rows(buckets_df)
    )
    assert len(set(shifted_buckets)) == 1 and unrelated_buckets.isdisjoint(
        shifted_buckets[0]
    )


def test_near_duplicate_clusters_and_edge_cases_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    base_texts = [generate_text(seed, size) for seed, size in enumerate([12, 25, 40])]

    def make_variant():
        positions = rng.sample(range(12), rng.randint(0, 3))
        return replace_words(
            rng.choice(base_texts), positions, rng.choice(["é", "😀q"])
        )

    texts = [
        "\n".join(make_variant() for _ in range(rng.randint(1, 6))) for _ in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "short\nshort\nShort\n \n ",
        generate_text(7, 40_000),
        generate_text(7, 39_000),
    ]
    actual = collect_rows(remove_similar_lines(make_documents(spark, texts)))
    assert actual == list(reference_line_dedup(dict(enumerate(texts))))


def test_lines_and_shingles_are_not_broadcast_even_when_small(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    monkeypatch.setattr(union_find, "PAIRS_PER_TASK", 100)
    variants = [
        replace_words(generate_text(0, 30), [n % 30, n // 3], f"q{n}")
        for n in range(90)
    ]
    texts = [f"{line}\n{line}!" for line in variants]
    deduplicated_df = remove_similar_lines(make_documents(spark, texts))
    assert collect_rows(deduplicated_df) == list(
        reference_line_dedup(dict(enumerate(texts)))
    )
    assert any("shingle#" in plan for plan in plans)
    assert not any(
        "Broadcast" in plan for plan in [*plans, physical_plan(deduplicated_df)]
    )


def test_lines_without_duplicates_or_bucket_collisions_are_not_materialized(
    spark, monkeypatch
):
    written_lines = set()
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        original_write(writer, path)
        if "line" in writer._df.columns:
            written_lines.update(row.line for row in spark.read.parquet(path).collect())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    near_duplicates = [generate_text(0, 40), f"{generate_text(0, 40)}!"]
    texts = [
        f"{generate_text(n + 1, 40)}\n{near_duplicates[n % 2]}\nall the same"
        for n in range(30)
    ]
    deduplicated_df = remove_similar_lines(make_documents(spark, texts))
    assert collect_rows(deduplicated_df) == list(
        reference_line_dedup(dict(enumerate(texts)))
    )
    assert written_lines - {None} == set(near_duplicates)


def test_unrelated_lines_are_not_shuffled_per_band(spark):
    sc, num_docs = spark.sparkContext, 20_000
    docs = spark.range(num_docs).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    )
    sc.setLocalProperty("spark.jobGroup.id", "unrelated-lines")
    try:
        assert (
            remove_similar_lines(docs).filter("size(removed_lines) = 0").count()
            == num_docs
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("unrelated-lines"))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    shuffle_records = sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )
    assert num_docs <= shuffle_records < num_docs * LineMinHash().bands / 2


def test_highly_similar_pairs_skip_bitmap_prefilter(spark, monkeypatch):
    bitmap_lines = set()
    original_bitmaps = LineMinHash.bitmaps

    def bitmaps_spy(minhash, lines_df):
        bitmap_lines.update(row.line for row in lines_df.collect())
        return original_bitmaps(minhash, lines_df)

    monkeypatch.setattr(LineMinHash, "bitmaps", bitmaps_spy)
    near_duplicates = [
        generate_text(seed, 60) + suffix for seed in range(10) for suffix in ("", "!")
    ]
    below_threshold = [
        generate_text(seed, 99)[:size] for seed in range(10, 20) for size in (307, 244)
    ]
    cluster = [f"{generate_text(20, 60)} {n}" for n in range(6)]
    texts = near_duplicates + below_threshold + cluster
    deduplicated_df = remove_similar_lines(make_documents(spark, texts))
    assert collect_rows(deduplicated_df) == list(
        reference_line_dedup(dict(enumerate(texts)))
    )
    assert (
        bitmap_lines.isdisjoint(near_duplicates)
        and bitmap_lines >= set(cluster)
        and not bitmap_lines >= set(below_threshold)
    )


def test_duplicate_rows_and_null_ids(spark):
    rows = [(None, "a\nb"), (5, "b\nc"), (5, "b\nc"), (7, "d"), (7, "d\nd")]
    actual = collect_rows(
        remove_similar_lines(documents(spark, rows)).select("doc_id", "text")
    )
    assert actual == [(5, "b\nc"), (7, ""), (7, "d"), (None, "a")]


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(make_documents(spark, [])).isEmpty()


def test_sample_data_matches_brute_force(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(small_dir, "documents")
    }
    actual = collect_rows(queries.similar_lines(spark, small_dir))
    assert actual == [(*row, len(row[2])) for row in reference_line_dedup(texts)]
