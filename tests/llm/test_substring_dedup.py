"""Tests for the column-wise suffix array and substring deduplication against brute-force references."""

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from tallyhall.llm import collection_bwt, queries
from tallyhall.llm.arrays import counts_to_offsets
from tallyhall.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_documents,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_rows, sort_rows


def reference_substring_dedup(texts, window):
    """Yield the byte length, removed spans and remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(t[i : i + window]) for t in texts for i in range(len(t) - window + 1)
    )
    for text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[hash(text[i : i + window])] > 1:
                removal_mask[i : i + window] = b"\1" * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield len(text), [(run[0], run[-1] + 1) for run in runs], kept_bytes


def assert_matches_reference(spark, rows, window, **options):
    actual = remove_repeated_substrings(
        documents(spark, rows), window, **options
    ).collect()
    expected = reference_substring_dedup([text for _, text in rows], window)
    assert sort_rows(
        (*row[:3], bytes(row.kept_bytes), row.text) for row in actual
    ) == sort_rows(
        (doc_id, size, spans, kept_bytes, kept_bytes.decode(errors="ignore"))
        for (doc_id, _), (size, spans, kept_bytes) in zip(rows, expected)
    )


@pytest.mark.parametrize("seed", range(30))
def test_index_matches_sorted_suffixes_and_removes_temp_files(
    tmp_path, monkeypatch, seed
):
    rng = random.Random(seed)
    monkeypatch.setattr(collection_bwt, "PAGE_ENTRIES", rng.choice([1, 7, 1000]))
    alphabet = range(1, rng.choice([2, 3, 50]))
    strings = [
        rng.choices(alphabet, k=rng.randint(1, 15)) for _ in range(rng.randint(1, 12))
    ]
    offsets = counts_to_offsets(list(map(len, strings)))
    suffixes = sorted(
        (s[start:], n, start)
        for n, s in enumerate(strings)
        for start in range(len(s) + 1)
    )
    expected = [
        (
            [0, *strings[n]][start],
            len(os.path.commonprefix([previous, suffix])),
            offsets[n] + start,
        )
        for (suffix, n, start), (previous, *_) in zip(suffixes, [([],), *suffixes])
    ]
    pages = collection_bwt.iter_sorted_suffixes(
        np.concatenate(strings), offsets, f"file:{tmp_path}"
    )
    assert np.concatenate(list(pages)).tolist() == expected
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("window", "max_per_anchor"), [(9, 2_000), (130, 2_000), (400, 2)]
)
def test_random_texts_with_shared_passages_match_reference(
    spark, window, max_per_anchor
):
    rng = random.Random(window)
    passages = ["".join(rng.choices("abé", k=3 * window)) for _ in range(4)]
    passages += ["a" * 2 * window, "abc" * window]

    def generate_fragment():
        start = rng.randrange(window)
        passage = rng.choice(passages)
        return passage[start : start + rng.randint(1, 2 * window)] + generate_text(
            rng.random(), 1
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randint(1, 4)))
        for _ in range(60)
    ]
    assert_matches_reference(
        spark, list(enumerate(texts)), window, max_per_anchor=max_per_anchor
    )


def test_boundaries_edge_case_rows_and_long_text_match_reference(spark):
    a, b, c, d = (generate_text(seed, 200)[:400] for seed in range(4))
    long_text = generate_text(9, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        a,
        f"1{a}2",
        f"3{b[:399]}4",
        f"5{b[:399]}6",
        c[:200],
        c[200:],
        c,
    ]
    texts += [
        "z" * 400,
        "y" * 401,
        f"é{d}",
        f"©{d}",
        f"{long_text} {long_text[100_000:101_000]}",
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(5, 99)),
        (0, generate_text(6, 99)),
        *[(99, generate_text(7, 99))] * 2,
    ]
    assert_matches_reference(spark, rows, 400)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents(spark, [])).isEmpty()


def test_sample_data_matches_reference(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents")
    expected = [
        (
            doc["doc_id"],
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (size, spans, kept_bytes) in zip(
            docs, reference_substring_dedup([d["text"] for d in docs], 400)
        )
    ]
    assert collect_rows(queries.repeated_substrings(spark, sample_dir)) == sort_rows(
        expected
    )
