"""Tests for near-duplicate grouping against a brute-force pairwise reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhall.llm import queries
from tallyhall.llm.minhash import CirculantSigner, MinHash
from tallyhall.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    connected_components,
    documents,
    make_documents,
    generate_text,
    read_sample_rows,
    replace_words,
)
from tests.support import collect_rows


def reference_duplicate_groups(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = set(
            map(hash, zip(*(words[k:] for k in range(min(shingle_size, len(words))))))
        )
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if x and 180 * len(x & y) >= 80 * (len(x) + len(y))
    ]
    roots = sorted(connected_components(shingles, edges).items())
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root) for doc_id, root in roots
    ]


def test_signature_uses_circular_shifts_of_one_permutation():
    signer = CirculantSigner(20, seed=3, slots=64)
    slots = np.array([1, 17, 40, 63], np.uint64)
    expected = [
        np.roll(signer.circle, -k)[signer.scatter[slots]].min() for k in range(20)
    ]
    assert signer.sign(slots).tolist() == expected


def test_signature_agreement_estimates_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(1 << 63, size=5_000).astype(np.uint64)
    signer = CirculantSigner(2_000, seed=0)
    agreement = np.mean(signer.sign(hashes[:4_000]) == signer.sign(hashes[1_000:]))
    assert agreement == pytest.approx(0.6, abs=0.04)


@pytest.mark.parametrize("minhash", [MinHash(), MinHash(bands=12, rows=1)])
def test_large_clusters_transitive_chains_and_boilerplate_match_reference(
    spark, as_if_large, minhash
):
    rng = random.Random(0)
    base = generate_text(1, 150)
    boilerplate = generate_text(2, 60)
    texts = [
        replace_words(base, rng.sample(range(150), rng.randint(0, 5)), rng.choice("pq"))
        for _ in range(120)
    ]
    texts += [
        replace_words(generate_text(3, 200), range(0, 20 * n, 10)) for n in range(10)
    ]
    texts += [f"{boilerplate} {generate_text(100 + n // 2, 3 + n)}" for n in range(60)]
    # Boundary cases: pairs with Jaccard similarity of exactly 0.8 and just below 0.8.
    texts += [
        generate_text(4, 104),
        generate_text(4, 84),
        generate_text(5, 104),
        generate_text(5, 83),
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "A b",
        "a\tB",
        "É",
        "é",
        generate_text(6, 50_000),
        generate_text(6, 49_000),
    ]
    rng.shuffle(texts)
    groups_df = near_duplicate_groups(
        make_documents(spark, texts), minhash, block_size=4
    ).drop("version")
    assert collect_rows(groups_df) == reference_duplicate_groups(
        dict(enumerate(texts)), 5
    )


def test_shingles_shared_by_near_duplicates_are_emitted_once():
    texts = [f"{generate_text(1, 104)} own{n}" for n in range(300)]
    batch = pa.record_batch({"doc_id": list(range(300)), "text": texts})
    shingle_rows = pa.Table.from_batches(MinHash().list_shingles([batch])).to_pylist()
    assert len(shingle_rows) == 100 + 300
    assert sum(row["owners"] == 300 for row in shingle_rows) == 100
    assert sorted(row["doc_id"] for row in shingle_rows if row["owners"] == 1) == list(
        range(300)
    )


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text = generate_text(1, 100)
    rows = [
        (2, text),
        (2, text),
        (3, text),
        (None, text),
        (4, None),
        (4, None),
        (5, ""),
        (5, "x"),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert deduplicated_df.columns == documents(spark, rows).columns
    assert collect_rows(deduplicated_df.select("doc_id")) == [(2,), (4,), (5,)]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_sample_data_matches_reference(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    assert collect_rows(
        queries.near_duplicates(spark, sample_dir)
    ) == reference_duplicate_groups(texts, 4)
