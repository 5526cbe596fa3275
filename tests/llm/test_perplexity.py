"""Tests for the Kneser-Ney model against a recursive reference, and the perplexity classifier."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from tallyhall.llm import kneser_ney, ngram_counts, queries
from tallyhall.llm.perplexity import classify_by_perplexity, select_trusted_documents
from tallyhall.llm.tables import SCHEMAS
from tallyhall.sources import scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import make_df, collect_rows

TRAINING_TEXTS = [
    generate_text(seed, 150, vocabulary=10 + 5 * seed) for seed in range(30)
] + ["", "x"]


class ReferenceKneserNeyModel:
    """In-memory reference implementation of interpolated modified Kneser-Ney."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            self.discounts[length] = kneser_ney.discounts(Counter(counts.values()))
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = ["<start> "] * (self.order - 1) + split_words(text) + ["<end> "]
        return list(zip(*(tokens[k:] for k in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.after[()]) + 1)
        lower_order_prob = self.probability(ngram[1:])
        counts = self.after.get(ngram[:-1])
        if not counts:
            return lower_order_prob
        discounts = {
            word: self.discounts[len(ngram)][min(n, 3) - 1]
            for word, n in counts.items()
        }
        discounted_count = counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            counts.values()
        )


@pytest.fixture(scope="module")
def model(spark):
    return kneser_ney.train(make_documents(spark, TRAINING_TEXTS))


def test_discounts_are_estimated_from_counts_of_counts():
    assert kneser_ney.discounts({1: 60, 2: 20, 3: 10, 4: 5}) == pytest.approx(
        (0.6, 1.1, 1.8)
    )
    assert kneser_ney.discounts({1: 60}) == (0.5, 1.0, 1.5)


def test_reference_probabilities_sum_to_one():
    reference = ReferenceKneserNeyModel(TRAINING_TEXTS, 3)
    for *context, _ in reference.grams(TRAINING_TEXTS[3])[:5]:
        words = [*reference.after[()], "unknown"]
        assert sum(
            reference.probability((*context, word)) for word in words
        ) == pytest.approx(1)


@pytest.mark.parametrize("max_hot", [0, 100, 1 << 20])
def test_scores_match_reference_for_any_broadcast_limit(spark, model, max_hot):
    texts = [*EDGE_CASE_TEXTS, *TRAINING_TEXTS[:3], generate_text(77, 300, 300)]
    reference = ReferenceKneserNeyModel(TRAINING_TEXTS, 3)
    actual = collect_rows(
        kneser_ney.log_probabilities(make_documents(spark, texts), model, max_hot)
    )
    for (_, n_tokens, log_prob), ngrams in zip(
        actual, map(reference.grams, texts), strict=True
    ):
        assert n_tokens == len(ngrams)
        expected = sum(math.log(reference.probability(ngram)) for ngram in ngrams)
        assert log_prob == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize(
    ("order", "part_bytes"), [(1, 9_000), (2, 9_000), (3, 1_400), (4, 9_000)]
)
def test_scores_match_reference_across_shards_and_passes(
    spark, monkeypatch, order, part_bytes
):
    monkeypatch.setattr(ngram_counts, "PART_BYTES", part_bytes)
    texts = [
        *EDGE_CASE_TEXTS,
        *TRAINING_TEXTS[::2],
        *(generate_text(seed, 150, 300) for seed in range(50, 75)),
    ]
    sharded_model = kneser_ney.train(make_documents(spark, TRAINING_TEXTS), order)
    assert sharded_model.layout.shards > 1
    reference = ReferenceKneserNeyModel(TRAINING_TEXTS, order)
    actual = collect_rows(
        kneser_ney.log_probabilities(
            make_documents(spark, texts), sharded_model, max_hot=100
        )
    )
    for (_, n_tokens, log_prob), ngrams in zip(
        actual, map(reference.grams, texts), strict=True
    ):
        assert n_tokens == len(ngrams)
        expected = sum(math.log(reference.probability(ngram)) for ngram in ngrams)
        assert log_prob == pytest.approx(expected, abs=1e-3)


def test_training_disk_usage_per_word_is_bounded(spark, monkeypatch, tmp_path):
    sizes = []
    original_write = DataFrameWriter.parquet

    def record_disk_usage():
        sizes.append(sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")))

    def write_spy(writer, path):
        original_write(writer, path)
        record_disk_usage()

    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    kneser_ney.train(
        make_documents(spark, [generate_text(seed, 500) for seed in range(100)])
    )
    record_disk_usage()
    assert 0 < max(sizes) < 30 * 500 * 100


def test_training_peak_disk_usage_is_below_twice_model_size(
    spark, monkeypatch, tmp_path
):
    sizes = []
    original_save = DataFrameWriter.saveAsTable

    def get_disk_usage():
        return sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))

    def save_spy(writer, name):
        original_save(writer, name)
        sizes.append(get_disk_usage())

    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    monkeypatch.setattr(DataFrameWriter, "saveAsTable", save_spy)
    monkeypatch.setattr(ngram_counts, "PART_BYTES", 80_000)
    kneser_ney.train(
        make_documents(spark, [generate_text(seed, 2_500, 500) for seed in range(100)])
    )
    assert 0 < max(sizes) < 1.75 * get_disk_usage()


def test_training_passes_cover_each_shard_once_with_smaller_final_pass():
    for num_shards in [*range(1, 200), 5_000]:
        passes = ngram_counts._plan_shrinking_passes(num_shards)
        assert all(passes) and [n for shard_ids in passes for n in shard_ids] == list(
            range(num_shards)
        )
    assert len(passes[-1]) < len(passes[0]) / 2


def test_delta_encoding_round_trips_in_any_order_under_seven_bytes_per_key():
    keys = np.sort(np.random.default_rng(0).integers(0, 1 << 64, 400_000, np.uint64))
    encoded = kneser_ney._delta_encode(keys, np.array([0, 1, 150_000]))
    decoded, offsets = kneser_ney._delta_decode(pa.table(encoded).take([2, 0, 1]))
    assert np.array_equal(decoded, np.roll(keys, -150_000))
    assert offsets.tolist() == [0, 250_000, 250_001]
    assert sum(
        len(pa.compress(column.buffers()[2], "lz4")) for column in encoded.values()
    ) < 7 * len(keys)


def test_applies_per_language_thresholds_and_handles_edge_cases(spark, model):
    low_perplexity = [(n, generate_text(n, 50, 10 + 10 * n), "en") for n in range(10)]
    high_perplexity = [
        (10 + n, generate_text(n, 50, 200 + 200 * n), None) for n in range(10)
    ]
    tied = [(20 + n, "all the same", "fr") for n in range(4)]
    edge_cases = [
        (30, None, "en"),
        (31, " ", "xx"),
        (None, generate_text(1, 200_000), "de"),
        low_perplexity[0],
    ]
    rows = classify_by_perplexity(
        documents(spark, low_perplexity + high_perplexity + tied + edge_cases),
        model,
        0.7,
    ).collect()
    assert len(rows) == 27
    assert Counter(row.lang for row in rows if row.kept) == {
        "en": 7,
        None: 7,
        "fr": 4,
        "de": 1,
    }
    assert {row.doc_id for row in rows if row.perplexity is None} == {30, 31}
    assert all(
        row.kept == (row.perplexity <= row.threshold) for row in rows if row.perplexity
    )


def test_handles_empty_scoring_and_training_input(spark, model):
    assert classify_by_perplexity(make_documents(spark, []), model).isEmpty()
    empty_model = kneser_ney.train(make_documents(spark, []), order=2)
    assert collect_rows(
        kneser_ney.log_probabilities(make_documents(spark, ["a b"]), empty_model)
    ) == [(0, 3, 0)]


def test_only_high_quality_harmless_documents_are_trusted(spark):
    labels = [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, 1),
        (2, 0, 0),
        (3, 1, None),
        (4, 1, 0),
        (None, 1, 0),
    ]
    docs = make_documents(spark, "abcdef")
    labels = make_df(spark, SCHEMAS["labels"], labels)
    assert collect_rows(select_trusted_documents(docs, labels, None)) == [
        (0, "a"),
        (4, "e"),
    ]
    assert select_trusted_documents(docs, labels, max_documents=1).count() == 1


def test_model_is_trained_on_all_trusted_documents(spark, tmp_path):
    texts = [f"{generate_text(n, 3, 50)} own{n}" for n in range(4_500)]
    labels = make_df(spark, SCHEMAS["labels"], [(n, 1, 0) for n in range(len(texts))])
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    scored_df = queries.perplexity_quality(spark, str(tmp_path))
    actual = dict(scored_df.select("doc_id", "perplexity").collect())
    reference = ReferenceKneserNeyModel(texts, 3)
    assert len(actual) == len(texts)
    for doc_id in range(0, len(texts), 50):
        log_probs = [
            math.log(reference.probability(ngram))
            for ngram in reference.grams(texts[doc_id])
        ]
        assert actual[doc_id] == pytest.approx(
            math.exp(-sum(log_probs) / len(log_probs)), rel=1e-4
        )


def test_drops_mostly_low_quality_documents_from_sample_data(spark, sample_dir):
    is_kept = dict(
        queries.perplexity_quality(spark, sample_dir).select("doc_id", "kept").collect()
    )
    passes_rules = dict(
        queries.rule_quality(spark, sample_dir).select("doc_id", "kept").collect()
    )
    unlabeled_ids = is_kept.keys() - {
        row["doc_id"] for row in read_sample_rows(sample_dir, "labels")
    }
    confusion_matrix = Counter(
        (passes_rules[doc_id], is_kept[doc_id]) for doc_id in unlabeled_ids
    )
    assert confusion_matrix[True, True] > 20 * confusion_matrix[True, False]
    assert confusion_matrix[False, False] > 2 * confusion_matrix[True, False]
