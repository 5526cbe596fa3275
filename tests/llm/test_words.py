"""Tests for the array helpers that tasks apply to their batches."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhall.llm.arrays import SLICE_BYTES, split_text_batches, rebatch_by_key
from tallyhall.llm.words import TokenizedBatch
from tests.llm.corpus import split_words

TEXTS = st.lists(st.text("ab\0é😀 \n\t ", max_size=40), max_size=6)


@settings(max_examples=200)
@given(TEXTS)
def test_tokenizes_words_and_hashes_match_iff_words_are_equal(texts):
    words = TokenizedBatch.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_split_text_batches_preserves_rows_and_splits_after_oversized_row():
    texts = ["a", "b" * 2 * SLICE_BYTES, "c", ""]
    batches = split_text_batches([pa.record_batch({"text": texts})])
    assert [batch["text"].to_pylist() for batch in batches] == [texts[:2], texts[2:]]


@settings(max_examples=200)
@given(st.lists(st.integers(0, 8), max_size=30), st.integers(1, 7), st.integers(1, 9))
def test_rebatch_by_key_never_splits_groups(keys, batch_rows, min_bytes):
    table = pa.table(
        {"key": sorted(keys), "text": pa.array(["xy"] * len(keys), pa.string())}
    )
    batches = list(
        rebatch_by_key(table.to_batches(batch_rows), "key", "text", min_bytes)
    )
    assert [key for batch in batches for key in batch["key"].to_pylist()] == sorted(
        keys
    )
    assert sum(len(np.unique(batch["key"])) for batch in batches) == len(set(keys))
    assert all(2 * len(batch) >= min_bytes for batch in batches[:-1])
