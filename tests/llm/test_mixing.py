"""Tests for proportionate-fair (Pfair) source mixing."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhall.llm import mixing, pfair, queries
from tallyhall.llm.mixing import MixConfig
from tallyhall.llm.tables import read_table
from tests.llm.corpus import documents, make_documents


def assert_proportional(source_order, shares):
    counts = Counter()
    for num_slots, source in enumerate(source_order, 1):
        counts[source] += 1
        assert all(
            abs(counts[name] - share * num_slots) < 1 for name, share in shares.items()
        )


def sources_by_slot(rows):
    slots = sorted({(row.mix_slot, row.source) for row in rows if row.selected})
    assert [slot for slot, _ in slots] == list(range(len(slots)))
    assert all(
        row.release <= row.mix_slot < row.deadline for row in rows if row.selected
    )
    return [source for _, source in slots]


def reference_schedule(weights, num_slots):
    total = sum(weights)
    counts = [0] * len(weights)
    schedule = []
    for slot in range(num_slots):
        released = [
            s for s, weight in enumerate(weights) if counts[s] * total // weight <= slot
        ]
        source = min(released, key=lambda s: -(-(counts[s] + 1) * total // weights[s]))
        schedule.append((slot, source, counts[source]))
        counts[source] += 1
    return schedule


@settings(max_examples=200)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_each_source_stays_within_one_block_of_target_share(weights):
    scheduled, _ = pfair.schedule_range(weights, 0, sum(weights))
    schedule = [(slot, source) for slot, (_, source, _) in enumerate(scheduled)]
    assert [slot for slot, _ in schedule] == list(range(sum(weights)))
    shares = {source: weight / sum(weights) for source, weight in enumerate(weights)}
    assert_proportional([source for _, source in schedule], shares)


@settings(max_examples=500)
@given(
    st.lists(st.integers(1, 4) | st.integers(1, 90), min_size=1, max_size=12),
    st.integers(1, 60),
)
def test_concatenated_ranges_match_single_pass_schedule(weights, length):
    backlog, blocks = [], []
    for start in range(0, 2 * sum(weights), length):
        range_args = (weights, start, start + length)
        scheduled, remaining = pfair.schedule_range(*range_args, backlog)
        backlog = pfair.propagate_backlog(
            *range_args, backlog, pfair.schedule_range(*range_args)[1]
        )
        assert backlog == remaining and len(scheduled) == length
        blocks += scheduled
    schedule = [(slot, source, block) for slot, (_, source, block) in enumerate(blocks)]
    assert schedule == reference_schedule(weights, len(schedule))


def test_distributed_schedule_matches_single_pass_schedule(spark, as_if_large):
    weights = [70_001, 1, 39, 40_000, 2, 19, 1_234]
    actual = sorted(map(tuple, pfair.build_schedule(spark, weights, 125_000).collect()))
    assert actual == reference_schedule(weights, 125_000)


def test_small_sources_are_not_downsampled_in_large_corpus(spark):
    source_expr = (
        "CASE WHEN id < 1 THEN NULL WHEN id < 40 THEN 'rare' ELSE 'big' END AS source"
    )
    docs = spark.range(300_000).selectExpr("id AS doc_id", source_expr)
    mixed_df = mixing.mix_sources(
        docs, mixing.build_balanced_config(docs, share=0.8, block_size=1)
    )
    selected_counts = dict(
        mixed_df.filter("selected").groupBy("source").count().collect()
    )
    assert selected_counts == {None: 1, "rare": 39, "big": 239_960}


def test_large_weights_do_not_lose_precision(spark):
    weights = {"a": 10**18 + 1, "b": 10**18}
    docs = documents(spark, [(n, None, None, "ab"[n % 2]) for n in range(40)])
    rows = mixing.mix_sources(docs, MixConfig(weights)).collect()
    assert sources_by_slot(rows) == ["a", "b"] * 20
    assert all(
        r.release == r.block * sum(weights.values()) // weights[r.source] for r in rows
    )


def test_balanced_weights_retain_small_sources_at_any_scale():
    assert mixing.compute_balanced_weights({"a": 80, "b": 15, None: 5}, 0.5) == {
        "a": 30,
        "b": 15,
        None: 5,
    }
    weights = mixing.compute_balanced_weights(
        {"a": 10**12, "b": 10**12 + 1, None: 1}, 0.5
    )
    assert weights == {"a": 10**12 // 2, "b": 10**12 // 2, None: 1}
    assert mixing.compute_balanced_weights({}, 0.5) == {}


def test_mix_is_proportional_and_stops_when_a_source_is_exhausted(spark, as_if_large):
    sources = ["big"] * 400 + ["small"] * 31 + [None] * 100 + ["unlisted"] * 5
    rows = [(n, None, None, source) for n, source in enumerate(sources)]
    docs = documents(spark, [*rows, rows[0], (None, "w" * 1_000_000, None, "big")])
    config = MixConfig({"big": 50, "small": 20, None: 30, "off": 0}, block_size=3)
    mixed = mixing.mix_sources(docs, config).collect()
    assert len(mixed) == len(rows) + 2 and {row["_rank"] for row in mixed} == {"extra"}
    assert_proportional(sources_by_slot(mixed), {"big": 0.5, "small": 0.2, None: 0.3})
    selected = sorted(
        (row for row in mixed if row.selected), key=lambda row: row.position
    )
    assert len({row.position for row in selected}) == len(selected)
    # The mix stops at slot 57, where a 12th "small" block is needed, after 29 "big" and 17 null blocks.
    assert Counter(row.source for row in selected) == {"big": 87, "small": 31, None: 51}

    ordered_df = mixing.select_mixed_documents(docs.repartition(3), config)
    assert ordered_df.columns == docs.columns
    assert [row.doc_id for row in ordered_df.collect()] == [
        row.doc_id for row in selected
    ]


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert mixing.mix_sources(make_documents(spark, []), MixConfig({})).isEmpty()
    assert mixing.select_mixed_documents(
        make_documents(spark, ["a"]), MixConfig({"absent": 1})
    ).isEmpty()
    for weights in ({"a": -1}, {"a": 0.5}, {"a": 1, "b": 1 << 63}):
        with pytest.raises(ValueError, match="weights"):
            mixing.mix_sources(make_documents(spark, []), MixConfig(weights))


def test_downsamples_only_oversized_sources(spark):
    sources = ["big"] * 80 + ["small"] * 40 + [None] * 39
    docs = documents(
        spark, [(n, None, None, source) for n, source in enumerate(sources)]
    )
    selected = mixing.select_mixed_documents(
        docs, mixing.build_balanced_config(docs)
    ).collect()
    # For sources of 20, 10 and 10 blocks, the size-weighted mean is 600 / 40 = 15 blocks.
    assert Counter(row.source for row in selected) == {"big": 60, "small": 40, None: 39}


def test_rare_sources_barely_lower_weight_cap():
    rare_counts = {f"rare-{n}": 1 for n in range(100)}
    weights = mixing.compute_capped_weights({"a": 10**6, "b": 10**6, **rare_counts})
    assert weights == {"a": 999_951, "b": 999_951, **rare_counts}
    assert mixing.compute_capped_weights({}) == {}


def test_sample_data_mix_respects_budget(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").select("doc_id", "source")
    rows = mixing.mix_sources(
        docs, mixing.build_balanced_config(docs, share=0.8)
    ).collect()
    assert_proportional(
        sources_by_slot(rows), {row.source: row.target_weight for row in rows}
    )
    assert sum(row.selected for row in rows) / len(rows) == pytest.approx(0.8, abs=0.05)


def test_balanced_sample_data_is_not_downsampled(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    assert_proportional(
        sources_by_slot(rows), {row.source: row.target_weight for row in rows}
    )
    assert rows and all(row.selected for row in rows)
