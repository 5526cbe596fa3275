"""Per-document text statistics used by the quality rules."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhall.llm.arrays import (
    count_per_segment,
    mix64,
    is_run_start,
    split_text_batches,
)
from tallyhall.llm.tables import select_id_and_text, text_version
from tallyhall.llm.words import TokenizedBatch, window_hashes

PHRASE_WORDS = 8

STATISTICS = {
    "n_words": "runs of characters between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a run of eight that the text has twice or more",
    "n_lines": "lines with a word",
    "n_letters": "ASCII letters and all code points beyond ASCII",
    "n_capitals": "letters from A to Z",
    "n_doubled_marks": "ASCII punctuation marks that follow the same mark",
    "n_letter_words": "words that begin with a letter",
    "n_short_words": "such words of at most three bytes, as most function words are",
    "n_sentences": "words that end in a letter and one of .?!",
    "n_stutters": "words that equal the word before",
}


def _byte_lookup_table(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_SYMBOL = _byte_lookup_table(b"#*$%&|<>")
_IS_PUNCTUATION = _byte_lookup_table(string.punctuation.encode())
_IS_SENTENCE_END = _byte_lookup_table(b".?!")
_IS_LETTER_BYTE = _byte_lookup_table(
    string.ascii_letters.encode() + bytes(range(0x80, 0x100))
)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the text `version` and the `STATISTICS` for each row in a single pass."""
    schema = ", ".join(f"{name} bigint" for name in ("doc_id", "version", *STATISTICS))
    return (
        select_id_and_text(docs)
        .withColumn("version", text_version())
        .mapInArrow(_compute_batch_statistics, schema)
    )


def _compute_batch_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = TokenizedBatch.of(batch["text"])
        stats = (
            _character_counts(words) | _word_counts(words) | _line_counts(batch["text"])
        )
        keys = {name: batch[name] for name in ("doc_id", "version")}
        yield pa.record_batch(keys | {name: stats[name] for name in STATISTICS})


def _character_counts(words: TokenizedBatch) -> dict[str, np.ndarray]:
    data, offsets = words.data, words.byte_borders
    word_bytes = np.diff(
        np.append(0, np.cumsum(words.ends - words.starts))[words.borders]
    )
    continuation_bytes = count_per_segment((data & 0xC0) == 0x80, offsets)
    non_letter_bytes = count_per_segment(~_IS_LETTER_BYTE.take(data), offsets)
    is_repeated_punctuation = np.append(
        ~is_run_start(data) & _IS_PUNCTUATION.take(data), False
    )
    is_repeated_punctuation[offsets] = False
    return {
        "word_chars": word_bytes - continuation_bytes,
        "n_symbols": count_per_segment(_IS_SYMBOL.take(data), offsets),
        "n_letters": np.diff(offsets) - non_letter_bytes - continuation_bytes,
        "n_capitals": count_per_segment(
            (data >= ord("A")) & (data <= ord("Z")), offsets
        ),
        "n_doubled_marks": count_per_segment(is_repeated_punctuation, offsets),
    }


def _word_counts(words: TokenizedBatch) -> dict[str, np.ndarray]:
    data = words.data
    lengths = words.ends - words.starts
    # Salt each word hash with its document index so words don't match across documents.
    hashes = mix64(words.hashes() + words.owners().astype(np.uint64))
    starts_with_letter = _IS_LETTER_BYTE[data[words.starts]]
    penultimate = data[np.maximum(words.ends - 2, words.starts)]
    masks = {
        "n_repeat_words": _repeated_phrase_mask(hashes),
        "n_letter_words": starts_with_letter,
        "n_short_words": starts_with_letter & (lengths <= 3),
        "n_sentences": _IS_SENTENCE_END[data[words.ends - 1]]
        & _IS_LETTER_BYTE[penultimate],
        "n_stutters": ~is_run_start(hashes),
    }
    counts = {
        name: count_per_segment(mask, words.borders) for name, mask in masks.items()
    }
    return counts | {"n_words": words.counts}


def _repeated_phrase_mask(hashes: np.ndarray) -> np.ndarray:
    ngram_hashes = window_hashes(hashes, PHRASE_WORDS)
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(~is_run_start(ngram_hashes[order]))
    starts = np.concatenate([order[duplicate_indices - 1], order[duplicate_indices]])
    mask = np.zeros(len(hashes), bool)
    for offset in range(PHRASE_WORDS):
        mask[starts + offset] = True
    return mask


def _line_counts(texts: pa.Array) -> dict[str, list[int]]:
    counts = {"n_lines": [], "n_dup_lines": []}
    for text in texts.cast(pa.large_binary()).to_pylist():
        lines = [line for line in text.split(b"\n") if line.strip()]
        counts["n_lines"].append(len(lines))
        counts["n_dup_lines"].append(len(lines) - len(set(lines)))
    return counts
