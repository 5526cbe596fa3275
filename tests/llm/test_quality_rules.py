"""Tests for text statistics, the label model and quality filtering. Low-quality texts are synthetic."""

from collections import Counter

import numpy as np
import pytest

from tallyhall.llm import queries
from tallyhall.llm.quality_rules import (
    RULES,
    LabelModel,
    drop_low_quality,
    score_quality,
)
from tallyhall.llm.text_statistics import compute_text_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    generate_text,
    read_sample_rows,
    split_words,
)
from tests.support import collect_rows

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_reference_for_edge_cases_and_long_texts(spark):
    phrase = generate_text(1, 8)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        phrase,
        phrase,
        f"{phrase}\n{phrase}\r\n{phrase}",
    ]
    texts += [f"{generate_text(2, 20_000)}\n" * 10 + "end", "w" * 1_000_000]
    actual = collect_rows(
        compute_text_statistics(make_documents(spark, texts)).select(
            "doc_id", *BASE_COUNTS
        )
    )
    assert actual == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_sample_data_matches_reference_counts_and_held_out_labels(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.rule_quality(spark, sample_dir).collect()
    }
    for doc in read_sample_rows(sample_dir, "documents"):
        row, counts = rows_by_id[doc["doc_id"]], reference_counts(doc["text"])
        assert tuple(row[name] for name in BASE_COUNTS) == counts
        assert row.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row.base_failed and row.kept)
    predictions_by_label = {0: [], 1: []}
    for label in read_sample_rows(sample_dir, "labels"):
        if not (row := rows_by_id[label["doc_id"]]).base_failed:
            predictions_by_label[label["quality"]].append(row.kept)
    assert (
        np.mean(predictions_by_label[1]) > 0.98
        and np.mean(predictions_by_label[0]) < 0.1
    )


def test_label_model_learns_accuracies_from_unlabeled_votes():
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.95, 0.9, 0.6, 0.99, 0.8])
    specificity = np.array([0.9, 0.6, 0.55, 0.3, 0.8])
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((100_000, 5)) < 0.8)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.on_good, *model.on_bad] == pytest.approx(
        [*sensitivity, *specificity], abs=0.02
    )


def test_tolerates_one_negative_vote_and_filters_edge_cases_by_text(spark):
    high_quality = [(n, generate_text(n, 100)) for n in range(60)]
    low_quality = [
        (100 + n, generate_text(n, 100).upper().replace(" ", "$$$ ")) for n in range(10)
    ]
    single_violation = (200, generate_text(99, 100) + "\nab.\nab.\ncd.\ncd.")
    edge_cases = [
        (None, generate_text(98, 100)),
        high_quality[0],
        (1, low_quality[0][1]),
        (201, None),
        (202, ""),
    ]
    docs = documents(
        spark, [*high_quality, *low_quality, single_violation, *edge_cases]
    )
    assert score_quality(docs).filter("doc_id = 200").first().votes.count(-1) == 1
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(collect_rows(filtered_df.select("doc_id", "text"))) == Counter(
        [*high_quality, single_violation, *edge_cases[:2]]
    )


def test_handles_clean_and_empty_corpora_and_rejects_invalid_rules(spark):
    clean_df = make_documents(spark, [generate_text(n, 20 + 5 * n) for n in range(40)])
    assert score_quality(clean_df).filter("NOT kept").isEmpty()
    assert score_quality(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="rules"):
        score_quality(clean_df, RULES * 2)
